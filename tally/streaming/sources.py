"""Streaming sources: topic records and text lines.

Topic records come from Kafka when the connector is on the classpath, or
from a folder of Parquet files with the same columns (one file per
delivered chunk), which is how the jobs are exercised without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.clicks import TOPIC_RECORD_SCHEMA
from tally.session import is_folder

TEXT_LINE_SCHEMA = "seq bigint, ts timestamp_ntz, value string"


def parquet_stream(spark: SparkSession, folder: str, schema: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` (optionally those matching
    ``file_glob``), oldest first, ``max_files_per_trigger`` per batch. If
    ``file_glob`` names a table that is itself a folder of files, these are
    streamed."""
    r = spark.readStream.schema(schema)
    if file_glob and is_folder(spark, f"{folder.rstrip('/')}/{file_glob}"):
        folder = f"{folder.rstrip('/')}/{file_glob}"
    elif file_glob:
        r = r.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(folder)


def topic_records_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records (offset, topic_partition, topic, key, value, ts) from files."""
    return parquet_stream(spark, folder, TOPIC_RECORD_SCHEMA, file_glob, max_files_per_trigger)


def kafka_records_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                         starting_offsets: str = "earliest",
                         max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Topic records from Kafka, with string keys and values, in the same
    shape as :func:`topic_records_stream`. Needs the Kafka connector."""
    r = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        r = r.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    df = r.load()
    return df.select(F.col("offset"), F.col("partition").alias("topic_partition"), F.col("topic"),
                     F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                     F.col("timestamp").cast("timestamp_ntz").alias("ts"))


def text_lines_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Text stream records (seq, ts, value) from files."""
    return parquet_stream(spark, folder, TEXT_LINE_SCHEMA, file_glob, max_files_per_trigger)


def socket_lines_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines of a text socket (value, ts), stamped with their arrival time."""
    return stamped(spark.readStream.format("socket").option("host", host).option("port", port).load())


def stamped(lines: DataFrame) -> DataFrame:
    """Lines received just now: their ``value`` and, as ``ts``, the time of the batch."""
    return lines.select(F.col("value"), F.current_timestamp().cast("timestamp_ntz").alias("ts"))
