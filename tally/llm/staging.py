"""Steps that several operators share: keeping an intermediate table in the
cluster's shared folder, and joins that broadcast only behind a size check."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.session import work_dir

#: Keys that are broadcast at most; 8 bytes each.
BROADCAST_KEYS = 1_000_000


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark deletes the shuffle files of a query when the
    query ends. Kept tables don't need them any more."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it
    back. Lost executors then cost no recomputation of what led to it."""
    spark = df.sparkSession
    path = work_dir(spark, label)
    with freed_shuffles(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column already."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def only_keys(df: DataFrame, keys: DataFrame, columns: str | list[str], without: bool = False,
              limit: int = BROADCAST_KEYS) -> DataFrame:
    """Rows of ``df`` whose ``columns`` are in ``keys`` (unique rows of just
    these columns, fixed-width), or with ``without`` those that are not. Keys
    are broadcast up to ``limit`` of them; more keys are joined by a shuffle."""
    small = keys.limit(limit + 1).count() <= limit
    return df.join(F.broadcast(keys) if small else keys.hint("merge"), columns, "left_anti" if without else "left_semi")
