"""Keyed stores fed by streaming queries, and running streams to completion.

A keyed store is a Parquet folder with one ``batch_id=N`` subfolder per
micro-batch. Each batch writes the new absolute values of the keys it
changed and overwrites its own subfolder, so replaying a batch after a
failure rewrites the same rows instead of adding them again. The current
value of a key is the one from its latest batch.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def batch_writer(store_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to its own subfolder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{store_dir}/batch_id={batch_id}")
    return write


def start(writer: DataStreamWriter, checkpoint_dir: str, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Start a stream with a checkpoint, either consuming what is available
    now and stopping, or on a processing-time trigger."""
    w = writer.option("checkpointLocation", checkpoint_dir)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query and re-raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Let a query on a processing-time trigger process everything available
    now, then stop it; re-raise its failure, if any."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def stop_after_first_batch(query: StreamingQuery) -> None:
    """Stop a query on a processing-time trigger once it has finished a batch,
    whatever input is left; re-raise its failure, if any."""
    while query.isActive and not any(p["numInputRows"] for p in query.recentProgress):
        time.sleep(0.05)
    query.stop()
    if query.exception() is not None:
        raise query.exception()


def store_to_keyed_dir(stream: DataFrame, store_dir: str, checkpoint_dir: str,
                       output_mode: str = "update", available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Write every micro-batch of ``stream`` (changed keys) into the store."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(batch_writer(store_dir))
    return start(writer, checkpoint_dir, available_now, processing_time)


def _snapshot_root(store_dir: str) -> str:
    return store_dir.rstrip("/") + ".snapshots"


def _batch_ids(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers N of the ``prefix=N`` subfolders of ``folder`` (a metadata listing)."""
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix + "="):
            out.append(int(name.split("=", 1)[1]))
    return out


def read_latest(spark: SparkSession, store_dir: str, keys: list[str], values: list[str],
                schema: str) -> DataFrame:
    """Current value per key: the row of the key's latest batch.

    Starts from the newest snapshot written by :func:`compact_store`, if
    any, and reads only the batch folders after it (the filter on the
    batch_id partition column skips the older folders). ``max_by`` is
    aggregated partially in each task, so a key written by many batches
    does not gather its history in one place.
    """
    df = spark.read.schema(schema + ", batch_id bigint").parquet(store_dir)
    snaps = _batch_ids(spark, _snapshot_root(store_dir), "upto_batch")
    if snaps:
        upto = max(snaps)
        snap = (spark.read.schema(schema).parquet(f"{_snapshot_root(store_dir)}/upto_batch={upto}")
                .withColumn("batch_id", F.lit(upto).cast("bigint")))
        df = snap.unionByName(df.where(F.col("batch_id") > F.lit(upto)))
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def compact_store(spark: SparkSession, store_dir: str, keys: list[str], values: list[str],
                  schema: str) -> int | None:
    """Write the current value per key as a snapshot beside the store and
    return the last batch it covers. Later reads start from it. Batch
    folders are left in place; a snapshot is written once per batch id."""
    ids = _batch_ids(spark, store_dir, "batch_id")
    if not ids:
        return None
    upto = max(ids)
    if upto in _batch_ids(spark, _snapshot_root(store_dir), "upto_batch"):
        return upto
    current = read_latest(spark, store_dir, keys, values, schema)
    current.write.mode("errorifexists").parquet(f"{_snapshot_root(store_dir)}/upto_batch={upto}")
    return upto


def read_batches(spark: SparkSession, store_dir: str, schema: str) -> DataFrame:
    """Every written row with its batch_id."""
    return spark.read.schema(schema + ", batch_id bigint").parquet(store_dir)


def read_added(spark: SparkSession, store_dir: str, keys: list[str], count: str, schema: str) -> DataFrame:
    """Totals of ``count`` per key, where every batch stores what it adds to a key, in one row.

    While there is only one batch, as after a whole table was read at once, its
    rows are the totals and are not shuffled.
    """
    ids = _batch_ids(spark, store_dir, "batch_id")
    if len(ids) == 1:
        return spark.read.schema(schema).parquet(f"{store_dir}/batch_id={ids[0]}").select(*keys, count)
    return read_batches(spark, store_dir, schema).groupBy(*keys).agg(F.sum(count).alias(count))


def latest_per_key(df: DataFrame, keys: list[str], values: list[str], order: Column) -> DataFrame:
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
