"""Catalog tables: create, overwrite in place, bucketed and partitioned saves."""

from __future__ import annotations

from pyspark.sql import DataFrame


def overwrite_table(df: DataFrame, table: str) -> None:
    """Replace the whole contents of an existing table with ``df``.

    Columns are matched by position, as ``INSERT OVERWRITE`` does.
    """
    df.write.insertInto(table, overwrite=True)


def create_table_as_select(df: DataFrame, table: str, location: str | None = None) -> None:
    """Create a new Parquet table from ``df``; an existing table is an error."""
    w = df.write.format("parquet").mode("errorifexists")
    if location:
        w = w.option("path", location)
    w.saveAsTable(table)


def save_bucketed_table(df: DataFrame, table: str, bucket_col: str, buckets: int,
                        partition_by: list[str], location: str | None = None) -> None:
    """Overwrite ``table`` partitioned by ``partition_by`` with ``buckets``
    buckets on ``bucket_col``.

    Repartitioning by the partition columns and the bucket column first
    gives each task whole buckets of whole partitions, so a task writes one
    file per (partition, bucket) instead of one per bucket for every
    partition it happens to hold.
    """
    w = (df.repartition(*partition_by, bucket_col).write.format("parquet").mode("overwrite")
         .partitionBy(*partition_by).bucketBy(buckets, bucket_col).sortBy(bucket_col))
    if location:
        w = w.option("path", location)
    w.saveAsTable(table)
