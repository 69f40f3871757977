"""Consecutive 1-based positions over a total order, without one-task windows.

``row_number()`` over an unpartitioned window moves every row into a single
task. Here the rows are range-sorted across many partitions, each row learns
its offset inside its partition from ``monotonically_increasing_id`` (whose
low 33 bits count rows within a partition), and a table with one row per
partition supplies the starting position of each partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` must be total (ties broken) for the positions to be
    deterministic. The sorted rows are checkpointed to the shared checkpoint
    folder so that both passes see the same partitioning.
    """
    from tally.session import shared_dir

    shared_dir(df.sparkSession)
    ids = (df.orderBy(*order)
           .withColumn("_pid", F.spark_partition_id())
           .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
           .checkpoint(eager=True))
    # One row per partition: its size and the number of rows before it.
    starts = (ids.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_start", F.sum("_n").over(
                  Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
              .select("_pid", F.coalesce(F.col("_start"), F.lit(0)).alias("_start")))
    ranked = ids.join(F.broadcast(starts), "_pid")
    return (ranked.withColumn(name, (F.col("_start") + F.col("_pos") + 1).cast("int"))
            .drop("_pid", "_pos", "_start"))
