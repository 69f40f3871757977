"""Date-dimension jobs: the warehouse ``dim_date`` table and its export as
comma text (``date_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import dimension as M
from tally.session import unique_name, work_dir
from tally.sinks.files import set_rejected_aside, write_partitions_replacing
from tally.sinks.tables import create_table_as_select as ctas
from tally.sinks.tables import save_bucketed_table
from tally.sources import text as T
from tally.sources.tables import read_table

DIM_COLUMNS = ["date", "year", "month", "day", "week", "quarter"]
TYPED_LINE_SCHEMA = "time_day int, year int, month string, day string, week int, quarter int"


def read_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dim_date").select(*DIM_COLUMNS)


def calendar_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous day, ISO week bounds and month bounds of every date."""
    return M.calendar_enrich(read_dim(spark, tables_dir))


def week_bounds_sunday_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week bounds under the Sunday-first rule."""
    return M.week_bounds_sunday_rule(read_dim(spark, tables_dir))


def month_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum, count and average of date numbers per month number."""
    return M.month_stats(read_dim(spark, tables_dir))


def month_row_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates with their month total and position within the month."""
    return M.month_row_numbers(read_dim(spark, tables_dir))


def dates_in_quarter(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """Dimension rows of quarter ``n``."""
    return M.dates_in_quarter(read_dim(spark, tables_dir), n)


def derive_date_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """date + 1 and date + month as plain integer additions."""
    return M.derive_date_offsets(read_dim(spark, tables_dir))


def month_summary_table(spark: SparkSession, tables_dir: str, table: str = "month_summary",
                        location: str | None = None) -> DataFrame:
    """First date and total per month number, saved as a table partitioned
    by month with 4 buckets on date, then read back by name."""
    summary = M.month_summary(read_dim(spark, tables_dir))
    save_bucketed_table(summary, table, "date", 4, ["month"],
                        location or work_dir(spark, "month_summary"))
    return spark.table(table).select("month", "date", "month_sum_date", "rn")


def create_table_as_select(spark: SparkSession, tables_dir: str, table: str | None = None,
                           quarter: int = 1) -> DataFrame:
    """A new Parquet table of one quarter's rows, read back by name."""
    name = table or unique_name("dates_in_quarter")
    ctas(M.dates_in_quarter(read_dim(spark, tables_dir), quarter), name, work_dir(spark, name))
    return spark.table(name)


def _date_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "date_lines").select("line")


def scan_text_typed(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Date text lines as typed records by position, with an ``ok`` flag.

    Strict mode fails on the first line that is not ok.
    """
    typed = T.typed_fields(_date_lines(spark, tables_dir), T.DATE_FIELDS, T.DATE_INT_FIELDS)
    if strict:
        typed = T.fail_on_first(typed, F.col("ok"), F.concat(F.lit("bad date line: "), F.col("line")))
    return typed.select(*T.DATE_FIELDS, "ok")


def scan_text_runtime_schema(spark: SparkSession, tables_dir: str,
                             names: str = "time_day,year,month,day,week,quarter") -> DataFrame:
    """Comma text into string columns named at run time."""
    return T.string_fields(_date_lines(spark, tables_dir), names.split(","))


def scan_csv_schema(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Date text as headerless CSV with a typed schema; malformed lines go
    to quarantine."""
    parsed = T.csv_fields(_date_lines(spark, tables_dir), T.DATE_FIELDS, T.DATE_INT_FIELDS)
    bad = quarantine_dir or work_dir(spark, "scan_csv_schema_quarantine")
    return set_rejected_aside(parsed, T.DATE_FIELDS, ["line", "reason"], bad)


def csv_to_partitioned_parquet(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                               quarantine_dir: str | None = None, strict: bool = False) -> DataFrame:
    """Date text to typed Parquet partitioned by quarter.

    A line is good with exactly 6 fields, unsigned 32-bit integers in
    time_day, year, week and quarter, and non-empty month and day. Only the
    quarters written are replaced. Rejected lines keep their raw text in
    quarantine; strict mode fails on the first one.
    """
    typed = T.typed_fields(_date_lines(spark, tables_dir), T.DATE_FIELDS, T.DATE_INT_FIELDS, int_signs="")
    good = (F.col("ok") & F.coalesce(F.col("month") != "", F.lit(False))
            & F.coalesce(F.col("day") != "", F.lit(False)))
    out = output_dir or work_dir(spark, "dates_by_quarter")
    if strict:
        good_rows = T.fail_on_first(typed, good, F.concat(F.lit("bad date line: "), F.col("line"))).select(*T.DATE_FIELDS)
    else:
        good_rows = set_rejected_aside(typed.withColumn("reason", F.when(~F.coalesce(good, F.lit(False)), F.lit("not a date record"))), T.DATE_FIELDS,
                                       ["line", "reason"], quarantine_dir or work_dir(spark, "dates_by_quarter_quarantine"))
    write_partitions_replacing(good_rows, out, ["quarter"])
    return spark.read.schema(TYPED_LINE_SCHEMA).parquet(out).select(*T.DATE_FIELDS)


def read_quarter(spark: SparkSession, root: str, quarter: int) -> DataFrame:
    """Rows of one quarter from the quarter-partitioned Parquet folder; the
    filter on the partition column prunes the other quarters' folders, so
    only one folder is listed and read."""
    df = spark.read.schema(TYPED_LINE_SCHEMA).parquet(root)
    return df.where(F.col("quarter") == F.lit(quarter)).select(*T.DATE_FIELDS)


def quarter_from_partitions(spark: SparkSession, tables_dir: str, quarter: int = 1) -> DataFrame:
    """Load the date text into quarter partitions, then read one quarter
    back by partition pruning."""
    out = work_dir(spark, "dates_by_quarter")
    csv_to_partitioned_parquet(spark, tables_dir, output_dir=out)
    return read_quarter(spark, out, quarter)


def read_parquet_merged(spark: SparkSession, root: str) -> DataFrame:
    """A partitioned Parquet folder whose files differ in columns, with file
    schemas merged and partition values recovered from folder names."""
    return spark.read.option("mergeSchema", "true").parquet(root)


# Expected results, stated as DuckDB SQL over the same tables; the tests compare the jobs with them.

_DAY = "make_date(CAST(date // 10000 AS INTEGER), CAST(date // 100 % 100 AS INTEGER), CAST(date % 100 AS INTEGER))"

CALENDAR_ENRICH_SQL = f"""
SELECT date, d AS day, CAST(d - 1 AS DATE) AS prev_day,
       CAST(date_trunc('week', d) AS DATE) AS week_start,
       CAST(CAST(date_trunc('week', d) AS DATE) + 6 AS DATE) AS week_end,
       CAST(date_trunc('month', d) AS DATE) AS month_start, last_day(d) AS month_end
FROM (SELECT date, {_DAY} AS d FROM dim_date)
"""

WEEK_BOUNDS_SUNDAY_RULE_SQL = f"""
SELECT date, CAST(d + CAST(1 - dayofweek(d) AS INTEGER) AS DATE) AS week_start,
       CAST(d + CAST(7 - dayofweek(d) AS INTEGER) AS DATE) AS week_end
FROM (SELECT date, {_DAY} AS d FROM dim_date)
"""

MONTH_STATS_SQL = """
SELECT month, CAST(SUM(date) AS BIGINT) AS sum_date, COUNT(*) AS cnt,
       CAST(SUM(date) AS DOUBLE) / COUNT(*) AS date_avg
FROM dim_date GROUP BY month
"""

MONTH_ROW_NUMBERS_SQL = """
SELECT date, month, CAST(SUM(date) OVER (PARTITION BY month) AS BIGINT) AS month_sum_date,
       CAST(row_number() OVER (PARTITION BY month ORDER BY date) AS INTEGER) AS rn
FROM dim_date
"""

MONTH_SUMMARY_TABLE_SQL = """
SELECT month, MIN(date) AS date, CAST(SUM(date) AS BIGINT) AS month_sum_date, 1 AS rn
FROM dim_date GROUP BY month
"""

DATES_IN_QUARTER_SQL = "SELECT date, year, month, day, week, quarter FROM dim_date WHERE quarter = 1"

CREATE_TABLE_AS_SELECT_SQL = DATES_IN_QUARTER_SQL

DERIVE_DATE_OFFSETS_SQL = """
SELECT date, date + 1 AS date_plus_one, CAST(date + month AS BIGINT) AS date_plus_month FROM dim_date
"""

_LINE_FIELDS = r"""
WITH l AS (SELECT regexp_replace(line, '\r$', '') AS line FROM date_lines),
f AS (SELECT CASE WHEN line = '' THEN ['']
                  WHEN rtrim(line, ',') = '' THEN CAST([] AS VARCHAR[])
                  ELSE string_split(rtrim(line, ','), ',') END AS f FROM l)
"""


def _int_sql(i: int, pattern: str) -> str:
    return f"CASE WHEN regexp_full_match(f[{i}], '{pattern}') THEN TRY_CAST(f[{i}] AS INTEGER) END"


SCAN_TEXT_TYPED_SQL = _LINE_FIELDS + f"""
SELECT time_day, year, month, day, week, quarter,
       (n = 6 AND time_day IS NOT NULL AND year IS NOT NULL AND week IS NOT NULL
        AND quarter IS NOT NULL) AS ok
FROM (SELECT {_int_sql(1, '-?[0-9]+')} AS time_day, {_int_sql(2, '-?[0-9]+')} AS year,
             f[3] AS month, f[4] AS day, {_int_sql(5, '-?[0-9]+')} AS week,
             {_int_sql(6, '-?[0-9]+')} AS quarter, len(f) AS n FROM f)
"""

SCAN_TEXT_RUNTIME_SCHEMA_SQL = _LINE_FIELDS + """
SELECT f[1] AS time_day, f[2] AS year, f[3] AS month, f[4] AS day, f[5] AS week, f[6] AS quarter FROM f
"""

CSV_TO_PARTITIONED_PARQUET_SQL = _LINE_FIELDS + f"""
SELECT time_day, year, month, day, week, quarter FROM (
  SELECT {_int_sql(1, '[0-9]+')} AS time_day, {_int_sql(2, '[0-9]+')} AS year, f[3] AS month,
         f[4] AS day, {_int_sql(5, '[0-9]+')} AS week, {_int_sql(6, '[0-9]+')} AS quarter, len(f) AS n
  FROM f)
WHERE n = 6 AND time_day IS NOT NULL AND year IS NOT NULL AND week IS NOT NULL AND quarter IS NOT NULL
  AND month <> '' AND day <> ''
"""

QUARTER_FROM_PARTITIONS_SQL = "SELECT * FROM (" + CSV_TO_PARTITIONED_PARQUET_SQL + ") WHERE quarter = 1"

SCAN_CSV_SCHEMA_SQL = r"""
WITH l AS (SELECT regexp_replace(line, '\r$', '') AS line FROM date_lines),
f AS (SELECT string_split(line, ',') AS f FROM l WHERE trim(line) <> ''),
g AS (SELECT f, len(f) AS n FROM f WHERE len(f) = 6 OR (len(f) = 7 AND f[7] = '')),
t AS (SELECT nullif(f[1], '') AS a, nullif(f[2], '') AS b, nullif(f[3], '') AS month,
             nullif(f[4], '') AS day, nullif(f[5], '') AS e, nullif(f[6], '') AS q FROM g)
SELECT TRY_CAST(a AS INTEGER) AS time_day, TRY_CAST(b AS INTEGER) AS year, month, day,
       TRY_CAST(e AS INTEGER) AS week, TRY_CAST(q AS INTEGER) AS quarter
FROM t
WHERE (a IS NULL OR (regexp_full_match(a, '[+-]?[0-9]+') AND TRY_CAST(a AS INTEGER) IS NOT NULL))
  AND (b IS NULL OR (regexp_full_match(b, '[+-]?[0-9]+') AND TRY_CAST(b AS INTEGER) IS NOT NULL))
  AND (e IS NULL OR (regexp_full_match(e, '[+-]?[0-9]+') AND TRY_CAST(e AS INTEGER) IS NOT NULL))
  AND (q IS NULL OR (regexp_full_match(q, '[+-]?[0-9]+') AND TRY_CAST(q AS INTEGER) IS NOT NULL))
"""
