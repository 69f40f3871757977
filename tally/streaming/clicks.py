"""Streaming click totals: checkpointed per-user state, keyed stores and
derived running-sum streams.

Totals live in Spark's checkpointed state, so a restarted query resumes
after its last committed batch. Every batch writes absolute values for the
users it changed into its own ``batch_id=N`` folder of a keyed store, which
makes a replayed batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.operators import clicks as C
from tally.streaming import store as S

TOTALS_SCHEMA = "uid string, click_count bigint, row_count bigint"
DERIVED_SCHEMA = "key string, value string"


def totals_stream(records: DataFrame, watermark: str | None = None) -> DataFrame:
    """Running click_count and row_count per uid over a record stream."""
    return C.click_totals(C.valid_clicks(records, watermark))


def start_quarantine(records: DataFrame, quarantine_dir: str, checkpoint_dir: str,
                     available_now: bool = True) -> StreamingQuery:
    """Append invalid messages with their reason to a Parquet folder.

    Stateless (no de-duplication), so it keeps no state between batches.
    """
    w = C.invalid_records(records, distinct=False).writeStream.format("parquet").option("path", quarantine_dir)
    return S.start(w.outputMode("append"), checkpoint_dir, available_now)


def start_totals(records: DataFrame, store_dir: str, checkpoint_dir: str, watermark: str | None = None,
                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep all-time totals per user and write changed users each batch."""
    return S.store_to_keyed_dir(totals_stream(records, watermark), store_dir, checkpoint_dir,
                                "update", available_now, processing_time)


def per_batch_writer(store_dir: str):
    """foreachBatch function: clicks and events per user within the batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("uid").agg(F.sum("click_count").cast("bigint").alias("click_sum"),
                                        F.count(F.lit(1)).alias("event_count"))
        sums.write.mode("overwrite").parquet(f"{store_dir}/batch_id={batch_id}")
    return write


def start_clicks_per_batch(records: DataFrame, store_dir: str, checkpoint_dir: str,
                           available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Per-user click sums and event counts of each micro-batch (every
    ``processing_time``, e.g. '5 seconds'). Redelivered records are dropped
    with streaming state before the batch is summed."""
    w = C.valid_clicks(records).writeStream.outputMode("append").foreachBatch(per_batch_writer(store_dir))
    return S.start(w, checkpoint_dir, available_now, processing_time)


def read_totals(spark: SparkSession, store_dir: str) -> DataFrame:
    return S.read_latest(spark, store_dir, ["uid"], ["click_count", "row_count"], TOTALS_SCHEMA)


def compact_totals(spark: SparkSession, store_dir: str) -> int | None:
    """Snapshot the click totals store so later reads skip older batches."""
    return S.compact_store(spark, store_dir, ["uid"], ["click_count", "row_count"], TOTALS_SCHEMA)


def upsert_writer(store_dir: str, state: DataFrame):
    """foreachBatch function: for the users changed in a batch, the stored
    counters (null as 0) plus the running totals, as decimal text."""
    def write(batch: DataFrame, batch_id: int) -> None:
        C.merge_touched(batch, state).write.mode("overwrite").parquet(f"{store_dir}/batch_id={batch_id}")
    return write


def start_upsert(records: DataFrame, state: DataFrame, store_dir: str, checkpoint_dir: str,
                 available_now: bool = True) -> StreamingQuery:
    """Merge streamed totals into a snapshot of stored per-user counters."""
    w = totals_stream(records).writeStream.outputMode("update").foreachBatch(upsert_writer(store_dir, state))
    return S.start(w, checkpoint_dir, available_now)


def read_upserted(spark: SparkSession, store_dir: str, state: DataFrame) -> DataFrame:
    """Stored rows of untouched users plus the latest counters of touched ones."""
    changed = S.read_latest(spark, store_dir, ["uid"], ["click_count", "row_count"],
                            "uid string, click_count string, row_count string")
    kept = state.select("uid", "click_count", "row_count").join(changed.select("uid"), "uid", "left_anti")
    return kept.unionByName(changed)


def derived_sum_stream(records: DataFrame) -> DataFrame:
    """Records keyed by uid whose value is the user's running click sum as
    decimal text; update mode emits one record per changed user."""
    sums = C.valid_clicks(records).groupBy("uid").agg(F.sum("click_count").cast("bigint").alias("total"))
    return sums.select(F.col("uid").alias("key"), F.col("total").cast("string").alias("value"))


def start_derived_topic(records: DataFrame, topic_dir: str, checkpoint_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Publish the running sums to a topic folder, one subfolder per batch."""
    return S.store_to_keyed_dir(derived_sum_stream(records), topic_dir, checkpoint_dir, "update",
                                available_now)


def start_consumer(spark: SparkSession, topic_dir: str, consumer: str, store_dir: str,
                   checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """An independent reader of the derived topic: its own checkpoint, the
    latest value per key kept in its own store."""
    derived = spark.readStream.schema(DERIVED_SCHEMA + ", batch_id bigint").parquet(topic_dir)
    latest = derived.groupBy("key").agg(F.max_by("value", "batch_id").alias("value"))
    out = latest.select(F.lit(consumer).alias("consumer"), F.col("key").alias("uid"),
                        F.col("value").alias("total"))
    return S.store_to_keyed_dir(out, store_dir, checkpoint_dir, "update", available_now)
