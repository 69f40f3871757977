"""Date-dimension reports: calendar columns, month statistics, positions.

The dimension has one row per day: date (yyyyMMdd number), year, month,
day, week (ISO week) and quarter. Month statistics group by the month
number alone, across years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions import dates as D


def calendar_enrich(dim: DataFrame) -> DataFrame:
    """Calendar date, previous day, ISO week bounds and month bounds."""
    day = D.yyyymmdd_to_date(F.col("date"))
    return dim.select("date", day.alias("day")).select(
        "date", "day",
        D.previous_day(F.col("day")).alias("prev_day"),
        D.iso_week_start(F.col("day")).alias("week_start"),
        D.iso_week_end(F.col("day")).alias("week_end"),
        D.month_start(F.col("day")).alias("month_start"),
        D.month_end(F.col("day")).alias("month_end"))


def week_bounds_sunday_rule(dim: DataFrame) -> DataFrame:
    """Week start and end under the Sunday-first numbering rule."""
    day = D.yyyymmdd_to_date(F.col("date"))
    return dim.select("date", D.sunday_rule_week_start(day).alias("week_start"),
                      D.sunday_rule_week_end(day).alias("week_end"))


def month_stats(dim: DataFrame) -> DataFrame:
    """Sum, count and average of the date number per month number."""
    return dim.groupBy("month").agg(
        F.sum("date").cast("bigint").alias("sum_date"),
        F.count(F.lit(1)).alias("cnt")).withColumn(
        "date_avg", F.col("sum_date").cast("double") / F.col("cnt"))


def month_row_numbers(dim: DataFrame) -> DataFrame:
    """Every date with its month's total and its position within the month.

    The window partitions by month number. The dimension is a calendar of
    bounded size (tens of thousands of days), so twelve window partitions
    are enough.
    """
    by_month = Window.partitionBy("month")
    return dim.select(
        "date", "month",
        F.sum("date").over(by_month).cast("bigint").alias("month_sum_date"),
        F.row_number().over(by_month.orderBy("date")).cast("int").alias("rn"))


def month_summary(dim: DataFrame) -> DataFrame:
    """First date and total of dates per month number, with rn = 1.

    The first row by date of each month is its smallest date, so a plain
    aggregate gives the result without ranking every row.
    """
    return dim.groupBy("month").agg(
        F.min("date").alias("date"),
        F.sum("date").cast("bigint").alias("month_sum_date")).withColumn("rn", F.lit(1))


def dates_in_quarter(dim: DataFrame, n: int) -> DataFrame:
    """Rows of quarter ``n``; the filter is pushed to the Parquet scan."""
    return dim.where(F.col("quarter") == F.lit(n))


def derive_date_offsets(dim: DataFrame) -> DataFrame:
    """date + 1 and date + month as integer additions on the number."""
    return dim.select("date", (F.col("date") + 1).alias("date_plus_one"),
                      (F.col("date") + F.col("month")).cast("bigint").alias("date_plus_month"))
