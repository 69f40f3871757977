"""Streaming word counts: running totals in complete or update mode, a
per-occurrence changelog, tumbling windows and a topic of counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.operators import words as W
from tally.streaming import store as S

COUNTS_SCHEMA = "word string, count bigint"
OCCURRENCE_SCHEMA = "seq bigint, position int, word string"
CHANGELOG_SCHEMA = f"{OCCURRENCE_SCHEMA}, count bigint"
WINDOW_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, word string, count bigint"


def counts_stream(lines: DataFrame, tokenizer: str) -> DataFrame:
    """All-time token counts over a line stream, each seq once."""
    return W.word_counts(W.occurrences(W.distinct_lines(lines), tokenizer))


def start_running(lines: DataFrame, tokenizer: str, store_dir: str, checkpoint_dir: str,
                  complete: bool = False, available_now: bool = True,
                  processing_time: str | None = None) -> StreamingQuery:
    """Checkpointed counts written each batch: every key in ``complete``
    mode, only changed keys otherwise."""
    mode = "complete" if complete else "update"
    return S.store_to_keyed_dir(counts_stream(lines, tokenizer), store_dir, checkpoint_dir, mode,
                                available_now, processing_time)


def read_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    return S.read_latest(spark, store_dir, ["word"], ["count"], COUNTS_SCHEMA)


def occurrence_writer(store_dir: str, tokenizer: str):
    """foreachBatch function storing one record per token occurrence."""
    def write(batch: DataFrame, batch_id: int) -> None:
        W.occurrences(batch, tokenizer).drop("ts").write.mode("overwrite").parquet(f"{store_dir}/batch_id={batch_id}")

    return write


def start_occurrences(lines: DataFrame, store_dir: str, checkpoint_dir: str, tokenizer: str = "lower_space",
                      available_now: bool = True) -> StreamingQuery:
    """Store the token occurrences of a line stream, each seq once."""
    w = W.distinct_lines(lines).writeStream.outputMode("append").foreachBatch(occurrence_writer(store_dir, tokenizer))
    return S.start(w, checkpoint_dir, available_now)


def write_changelog(spark: SparkSession, store_dir: str, changelog_dir: str,
                    bucket_lines: int = W.DEFAULT_BUCKET_LINES) -> DataFrame:
    """Write each stored occurrence with its word's count so far.

    Occurrences are counted by seq and position over all batches, so the
    counts don't depend on the order in which lines arrived.
    """
    occ = S.read_batches(spark, store_dir, OCCURRENCE_SCHEMA)
    W.running_counts(occ, bucket_lines).write.mode("overwrite").parquet(changelog_dir)
    return spark.read.schema(CHANGELOG_SCHEMA).parquet(changelog_dir)


def window_writer(store_dir: str, seconds: int):
    """foreachBatch function storing the batch's own counts per window and word."""
    def write(batch: DataFrame, batch_id: int) -> None:
        counts = W.window_counts(W.occurrences(batch, "ascii_words"), seconds)
        counts.write.mode("overwrite").parquet(f"{store_dir}/batch_id={batch_id}")

    return write


def start_windows(lines: DataFrame, store_dir: str, checkpoint_dir: str, seconds: int = 5,
                  available_now: bool = True) -> StreamingQuery:
    """Count ASCII words per tumbling window of arrival time.

    Every batch stores what it adds to each window. No window is ever closed
    for good: a line that comes late, by however much, adds to its own window.
    """
    w = W.distinct_lines(lines).writeStream.outputMode("append").foreachBatch(window_writer(store_dir, seconds))
    return S.start(w, checkpoint_dir, available_now)


def received_writer(store_dir: str, seconds: int):
    """foreachBatch function storing what the batch's lines (value, ts) add to each window and word."""
    def write(batch: DataFrame, batch_id: int) -> None:
        words = batch.select("ts", F.explode(W.TOKENIZERS["ascii_words"](F.col("value"))).alias("word"))
        W.window_counts(words, seconds).write.mode("overwrite").parquet(f"{store_dir}/batch_id={batch_id}")

    return write


def start_received(lines: DataFrame, store_dir: str, checkpoint_dir: str, seconds: int = 5,
                   available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Count the words of lines (value, ts) without numbers, such as those of a socket.

    Nothing marks copies, so every line counts. Each batch replaces its own
    counts when it is repeated. :func:`read_windows` gives the counts per window of
    arrival and :func:`read_word_totals` those of all lines; both come from the same rows.
    """
    return S.start(lines.writeStream.outputMode("append").foreachBatch(received_writer(store_dir, seconds)),
                   checkpoint_dir, available_now, processing_time)


def read_word_totals(spark: SparkSession, store_dir: str) -> DataFrame:
    """Counts per word over all stored batches."""
    return S.read_batches(spark, store_dir, WINDOW_SCHEMA).groupBy("word").agg(F.sum("count").alias("count"))


def read_windows(spark: SparkSession, store_dir: str) -> DataFrame:
    """Counts per window and word over all stored batches."""
    return S.read_added(spark, store_dir, ["window_start", "window_end", "word"], "count", WINDOW_SCHEMA)


def topic_stream(lines: DataFrame) -> DataFrame:
    """(key, value) records: a word and its running count as 8 bytes."""
    counts = counts_stream(lines, "lower_space")
    return counts.select(F.col("word").alias("key"), W.big_endian_long(F.col("count")).alias("value"))
