"""General relational steps used by the jobs and available on their own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def sql_over_view(spark: SparkSession, df: DataFrame, view: str, query: str,
                  args: dict | None = None) -> DataFrame:
    """Register ``df`` as a temporary view and run ``query`` over it, with
    named parameters (``:name``) bound from ``args``."""
    df.createOrReplaceTempView(view)
    return spark.sql(query, args=args or {})


def join_using(left: DataFrame, right: DataFrame, key: str, how: str = "inner",
               left_alias: str = "a", right_alias: str = "b") -> DataFrame:
    """Join on one key column that appears once in the output; the sides are
    aliased so their other columns can be named ``a.col`` and ``b.col``,
    which also makes a self-join unambiguous."""
    return left.alias(left_alias).join(right.alias(right_alias), [key], how)


def count_rows(df: DataFrame) -> DataFrame:
    """Whole-table row count as a one-row DataFrame."""
    return df.agg(F.count(F.lit(1)).alias("count"))


def preview(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows in ``order``; sort and limit stay adjacent so only
    ``n`` rows per task are kept."""
    return df.orderBy(*order).limit(n)


def write_compacted(df: DataFrame, path: str, files: int, fmt: str = "parquet",
                    mode: str = "overwrite") -> None:
    """Write at most ``files`` files. ``coalesce`` merges partitions at the
    sink without a shuffle; use it only where ``files`` tasks can carry the
    whole output."""
    df.coalesce(files).write.mode(mode).format(fmt).save(path)


def counters_as_map(keys: list[str], values: list[Column]) -> Column:
    """Counters packed as a string map, as a key-value hash stores them."""
    pairs = []
    for k, v in zip(keys, values):
        pairs += [F.lit(k), v.cast("string")]
    return F.create_map(*pairs)


def counter_from_map(m: Column, key: str) -> Column:
    """A counter read from a string map as bigint, 0 when absent."""
    return F.coalesce(F.try_element_at(m, F.lit(key)), F.lit("0")).cast("bigint")


def parse_timestamp_text(c: Column, pattern: str = "yyyy-MM-dd HH:mm:ss", strict: bool = True) -> Column:
    """Text in ``pattern`` to a zone-less timestamp.

    Impossible dates such as February 30 never roll over: strict parsing
    fails the job on them, lenient parsing gives null (it parses in the
    session time zone, UTC in :func:`tally.session.build_session`).
    """
    if strict:
        return F.to_timestamp_ntz(c, F.lit(pattern))
    return F.try_to_timestamp(c, F.lit(pattern)).cast("timestamp_ntz")


def keep_rows(df: DataFrame, columns: list[str], condition) -> DataFrame:
    """Rows of ``df`` (as ``columns``) where ``condition`` holds for the row.

    A plain filter on a column computed by earlier projections is pushed
    below them with every aliased expression inlined, so the JSON work
    would be repeated in the filter. Wrapping the row in a one-element
    array that is filtered and then inlined keeps the filter above the
    projections, and each stage runs once per row.
    """
    row = F.struct(*[F.col(c) for c in columns])
    return df.select(F.inline(F.filter(F.array(row), condition)))
