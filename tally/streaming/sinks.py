"""Streaming sinks for topics and the console."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_kafka_sink(records: DataFrame, bootstrap_servers: str, topic: str, checkpoint_dir: str,
                     output_mode: str = "update", processing_time: str | None = None) -> StreamingQuery:
    """Publish a stream of (key, value) records to a Kafka topic. Values may
    be strings or bytes, such as the 8-byte counts of
    :func:`tally.operators.words.big_endian_long`. Needs the Kafka connector."""
    w = (records.selectExpr("CAST(key AS STRING) AS key", "value").writeStream.outputMode(output_mode)
         .format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
         .option("checkpointLocation", checkpoint_dir))
    if processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def start_console(stream: DataFrame, output_mode: str = "update", rows: int = 10,
                  processing_time: str | None = "5 seconds") -> StreamingQuery:
    """Print each micro-batch (``rows`` rows of it) on the driver's console."""
    w = (stream.writeStream.outputMode(output_mode).format("console").option("numRows", str(rows))
         .option("truncate", "false"))
    if processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()
