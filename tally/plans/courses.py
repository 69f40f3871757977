"""Course report jobs over a landing folder listing.

Each job takes the folder of input tables and reads ``landing_files``
(path, modification_time, length, content): the whole text of every file
of the landing tree. Course text files live under ``/landing/courses/``;
pipe-delimited exports under ``/landing/export/courses-pipe/``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import courses as C
from tally.operators import exports as X
from tally.operators.ranking import global_rank
from tally.operators.relational import keep_rows
from tally.session import work_dir
from tally.sinks.files import set_rejected_aside, write_text_lines
from tally.functions.text import drop_final_cr
from tally.sources.files import data_files, file_lines, read_lines
from tally.sources.tables import read_table
from tally.functions.text import split_trailing_dropped

COURSE_TEXT_PREFIX = "/landing/courses/"
EXPORT_PREFIX = "/landing/export/courses-pipe/"
REJECTED_COLUMNS = ["path", "reason", "line"]


def _course_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = read_table(spark, tables_dir, "landing_files").select("path", "content")
    return C.parse_course_lines(C.course_text_lines(files, COURSE_TEXT_PREFIX))


def _good(parsed: DataFrame) -> DataFrame:
    return keep_rows(parsed, ["type", "level", "student", "reason"], lambda r: r["reason"].isNull())


def course_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolment groups (type, level, students, course_count) of good lines."""
    return C.course_groups(_good(_course_lines(spark, tables_dir)))


def course_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                  quarantine_dir: str | None = None) -> DataFrame:
    """Enrolment and course count per (type, level), beside the level totals.

    Writes the report as comma text (one line per row, columns in order,
    replacing earlier output) and the malformed lines with their path and
    reason to a quarantine folder. Returns the report.
    """
    return _report_with_outputs(_course_lines(spark, tables_dir), output_dir, quarantine_dir)


def _report_with_outputs(parsed: DataFrame, output_dir: str | None, quarantine_dir: str | None) -> DataFrame:
    """The report of parsed course lines, written as comma text, with the
    rejected lines written to quarantine."""
    spark = parsed.sparkSession
    bad = quarantine_dir or work_dir(spark, "course_report_quarantine")
    groups = C.course_groups(set_rejected_aside(parsed, ["type", "level", "student"], REJECTED_COLUMNS, bad))
    # Computed once into the shared checkpoint folder; the text output and
    # the returned rows both read it.
    result = C.report(groups, C.level_totals(groups)).checkpoint(eager=True)
    out = output_dir or work_dir(spark, "course_report")
    write_text_lines(result, F.concat_ws(",", *[F.col(c).cast("string") for c in result.columns]), out)
    return result


def course_report_from_folder(spark: SparkSession, root: str, output_dir: str | None = None,
                              quarantine_dir: str | None = None) -> DataFrame:
    """The course report over a real folder tree of course text files.

    Lines are read by Spark's line reader, which splits large files across
    tasks; names starting with '_' or '.' are skipped by the listing. Same
    outputs as :func:`course_report`.
    """
    lines = read_lines(spark, root).select("path", drop_final_cr(F.col("line")).alias("line"))
    parsed = C.parse_course_lines(lines.where(F.col("line") != ""))
    return _report_with_outputs(parsed, output_dir, quarantine_dir)


def course_top_groups(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The first ``k`` groups in report order with their rank."""
    return C.top_groups(course_groups(spark, tables_dir), k)


def course_groups_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every group with its 1-based position in report order."""
    ranked = global_rank(course_groups(spark, tables_dir), C.report_order())
    return ranked.select("rank", "type", "level", "students", "course_count")


def level_totals_with_unknowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-level totals plus the two placeholder rows for unknown levels."""
    return C.with_unknown_levels(C.level_totals(course_groups(spark, tables_dir)))


def _totals_lookup(groups: DataFrame, drop_levels: list[str]) -> DataFrame:
    """Level totals with the placeholder rows, ordered so placeholders come last."""
    spark = groups.sparkSession
    totals = C.level_totals(groups).withColumn("_order", F.lit(0))
    extra = spark.createDataFrame(
        [(lvl, s, n, i + 1) for i, (lvl, s, n) in enumerate(C.UNKNOWN_LEVEL_ROWS)],
        "level string, students bigint, course_count bigint, _order int")
    both = totals.unionByName(extra)
    if drop_levels:
        both = both.where(~F.col("level").isin(list(drop_levels)))
    return both


def course_level_lookup(spark: SparkSession, tables_dir: str,
                        drop_levels: list[str] | None = None) -> DataFrame:
    """Each group with its level's 'students,course_count', or 'No match'."""
    groups = course_groups(spark, tables_dir)
    lookup = _totals_lookup(groups, drop_levels or []).select(
        "level", F.concat_ws(",", F.col("students").cast("string"),
                             F.col("course_count").cast("string")).alias("payload"), "_order")
    return C.lookup_totals(groups, lookup)


def course_level_left_join(spark: SparkSession, tables_dir: str,
                           drop_levels: list[str] | None = None) -> DataFrame:
    """Left outer join of groups to level totals, marking misses."""
    groups = course_groups(spark, tables_dir)
    right = _totals_lookup(groups, drop_levels or []).drop("_order")
    return C.left_join_totals(groups, right)


def course_level_right_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Right outer join of groups to level totals with placeholders."""
    groups = course_groups(spark, tables_dir)
    return C.right_join_totals(groups, C.with_unknown_levels(C.level_totals(groups)))


def _export(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = read_table(spark, tables_dir, "landing_files").select("path", "content")
    return X.split_export(X.export_lines(files, EXPORT_PREFIX))


def course_ranking(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                   quarantine_dir: str | None = None) -> DataFrame:
    """Rank (type, level) groups of the pipe export by total enrolment.

    Writes '(type,level,students,level_count)' text lines (overwriting) and
    the rejected lines to quarantine.
    """
    parsed = X.parse_export(_export(spark, tables_dir))
    bad = quarantine_dir or work_dir(spark, "course_ranking_quarantine")
    groups = set_rejected_aside(parsed, ["type", "level", "student"], REJECTED_COLUMNS, bad).groupBy("type", "level").agg(
        F.sum("student").cast("bigint").alias("students"),
        F.count("level").alias("level_count"))
    ranked = global_rank(groups, [F.col("students").desc_nulls_last(),
                                  F.col("type").asc_nulls_first(), F.col("level").asc_nulls_first()])
    result = ranked.select("rank", "type", "level", "students", "level_count").checkpoint(eager=True)
    out = output_dir or work_dir(spark, "course_ranking")
    line = F.concat(F.lit("("), F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("null"))
                                                   for c in ["type", "level", "students", "level_count"]]),
                    F.lit(")"))
    write_text_lines(result, line, out)
    return result


def large_courses(spark: SparkSession, tables_dir: str, threshold: int = 2000) -> DataFrame:
    """Export courses whose enrolment exceeds ``threshold``."""
    parsed = X.parse_export(_export(spark, tables_dir))
    cols = ["type", "level", "title", "url", "image_path", "image_url", "student", "introduction"]
    return keep_rows(parsed, cols + ["reason"],
                     lambda r: r["reason"].isNull() & (r["student"] > threshold)).select(*cols)


def scan_csv_fields(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Fields 1-8 of every 9-field export line as strings; other widths are
    set aside in quarantine."""
    fields = X.export_fields_as_text(_export(spark, tables_dir), kept=["path", "line", "width"])
    reason = F.when(F.col("width") != X.EXPORT_WIDTH, F.lit("not %d fields" % X.EXPORT_WIDTH))
    return set_rejected_aside(fields.withColumn("reason", reason), X.EXPORT_FIELDS[:8], REJECTED_COLUMNS,
                              quarantine_dir or work_dir(spark, "scan_csv_fields_quarantine"))


def _course_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = read_table(spark, tables_dir, "landing_files")
    files = data_files(files.where(F.col("path").startswith(COURSE_TEXT_PREFIX)))
    return file_lines(files.select("path", "length", "content"))


def scan_whole_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered lines (path, line_number, line) of the course text files."""
    return _course_file_lines(spark, tables_dir)


def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each course text line split at commas, trailing empty fields dropped."""
    lines = _course_file_lines(spark, tables_dir)
    return lines.select("path", "line_number",
                        split_trailing_dropped(F.col("line"), ",").alias("fields"))


# Expected results, stated as DuckDB SQL over the same tables; the tests compare the jobs with them.

COURSE_GOOD_LINES_SQL = r"""
WITH files AS (
  SELECT path, content FROM landing_files
  WHERE starts_with(path, '/landing/courses/')
    AND NOT starts_with(regexp_extract(path, '[^/]*$'), '_')),
lines AS (
  SELECT regexp_replace(line, '\r$', '') AS line
  FROM (SELECT unnest(string_split(content, chr(10))) AS line FROM files)),
parsed AS (SELECT string_split(line, ',') AS f FROM lines WHERE line <> ''),
good AS (
  SELECT f[1] AS type, f[2] AS level, CAST(f[7] AS BIGINT) AS student
  FROM parsed WHERE len(f) >= 7 AND regexp_full_match(f[7], '[0-9]+')),
groups AS (
  SELECT type, level, CAST(SUM(student) AS BIGINT) AS students, COUNT(*) AS course_count
  FROM good GROUP BY type, level),
totals AS (
  SELECT level, CAST(SUM(students) AS BIGINT) AS level_students,
         CAST(SUM(course_count) AS BIGINT) AS level_course_count
  FROM groups GROUP BY level)
"""

COURSE_REPORT_SQL = COURSE_GOOD_LINES_SQL + """
SELECT type, level, students, course_count, level_students, level_course_count
FROM groups JOIN totals USING (level)
"""

COURSE_GROUPS_SORTED_SQL = COURSE_GOOD_LINES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY type DESC, students DESC, level ASC) AS INTEGER) AS rank,
       type, level, students, course_count
FROM groups
"""

COURSE_TOP_GROUPS_SQL = ("SELECT * FROM (" + COURSE_GROUPS_SORTED_SQL + ") WHERE rank <= 20")

LEVEL_TOTALS_WITH_UNKNOWNS_SQL = COURSE_GOOD_LINES_SQL + """
SELECT level, level_students AS students, level_course_count AS course_count FROM totals
UNION ALL SELECT '未知', 123, 456
UNION ALL SELECT '未知1', 1231, 4561
"""

_UNKNOWNS = """
lookup AS (
  SELECT level, level_students, level_course_count, 0 AS o FROM totals
  UNION ALL SELECT '未知', 123, 456, 1
  UNION ALL SELECT '未知1', 1231, 4561, 2)
"""

COURSE_LEVEL_LOOKUP_SQL = COURSE_GOOD_LINES_SQL.rstrip() + "," + _UNKNOWNS + """,
one AS (SELECT level, arg_max(CAST(level_students AS VARCHAR) || ',' || CAST(level_course_count AS VARCHAR), o)
          AS level_info FROM lookup GROUP BY level)
SELECT g.type, g.level, g.students, g.course_count, coalesce(one.level_info, 'No match') AS level_info
FROM groups g LEFT JOIN one ON g.level = one.level
"""

COURSE_LEVEL_LEFT_JOIN_SQL = COURSE_GOOD_LINES_SQL.rstrip() + "," + _UNKNOWNS + """
SELECT g.type, g.level, g.students, g.course_count, l.level_students, l.level_course_count,
       CASE WHEN l.level IS NULL THEN 'No this Skill'
            ELSE CAST(l.level_students AS VARCHAR) || ',' || CAST(l.level_course_count AS VARCHAR) END
         AS right_text
FROM groups g LEFT JOIN lookup l ON g.level = l.level
"""

COURSE_LEVEL_RIGHT_JOIN_SQL = COURSE_GOOD_LINES_SQL.rstrip() + "," + _UNKNOWNS + """
SELECT g.type, l.level, g.students, g.course_count, l.level_students, l.level_course_count,
       CASE WHEN g.level IS NULL THEN 'No this Skill'
            ELSE g.type || ',' || g.level || ',' || CAST(g.students AS VARCHAR) || ','
                 || CAST(g.course_count AS VARCHAR) END AS left_text
FROM groups g RIGHT JOIN lookup l ON g.level = l.level
"""

_EXPORT_SQL = r"""
WITH lines AS (
  SELECT unnest(string_split(content, chr(10))) AS line FROM landing_files
  WHERE starts_with(path, '/landing/export/courses-pipe/')),
split AS (SELECT string_split(line, '|') AS f FROM lines WHERE line <> ''),
typed AS (
  SELECT nullif(f[1], 'null') AS type, nullif(f[2], 'null') AS level, nullif(f[3], 'null') AS title,
         nullif(f[4], 'null') AS url, nullif(f[5], 'null') AS image_path,
         nullif(f[6], 'null') AS image_url, nullif(f[7], 'null') AS student_text,
         nullif(f[8], 'null') AS introduction
  FROM split WHERE len(f) = 9),
good AS (
  SELECT *, CAST(student_text AS BIGINT) AS student FROM typed
  WHERE student_text IS NULL OR regexp_full_match(student_text, '[0-9]+'))
"""

COURSE_RANKING_SQL = _EXPORT_SQL + """
SELECT CAST(row_number() OVER (ORDER BY students DESC NULLS LAST, type ASC NULLS FIRST,
                                        level ASC NULLS FIRST) AS INTEGER) AS rank,
       type, level, students, level_count
FROM (SELECT type, level, CAST(SUM(student) AS BIGINT) AS students, COUNT(level) AS level_count
      FROM good GROUP BY type, level)
"""

LARGE_COURSES_SQL = _EXPORT_SQL + """
SELECT type, level, title, url, image_path, image_url, student, introduction
FROM good WHERE student > 2000
"""

SCAN_CSV_FIELDS_SQL = r"""
WITH lines AS (
  SELECT unnest(string_split(content, chr(10))) AS line FROM landing_files
  WHERE starts_with(path, '/landing/export/courses-pipe/')),
split AS (SELECT string_split(line, '|') AS f FROM lines WHERE line <> '')
SELECT nullif(f[1], '') AS type, nullif(f[2], '') AS level, nullif(f[3], '') AS title,
       nullif(f[4], '') AS url, nullif(f[5], '') AS image_path, nullif(f[6], '') AS image_url,
       nullif(f[7], '') AS student, nullif(f[8], '') AS introduction
FROM split WHERE len(f) = 9
"""

_COURSE_FILE_LINES_SQL = r"""
WITH files AS (
  SELECT path, rtrim(content, chr(10)) AS body FROM landing_files
  WHERE starts_with(path, '/landing/courses/') AND length > 0
    AND NOT starts_with(regexp_extract(path, '[^/]*$'), '_')
    AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.')),
split AS (SELECT path, string_split(body, chr(10)) AS l FROM files WHERE body <> ''),
lines AS (
  SELECT path, CAST(unnest(range(1, len(l) + 1)) AS INTEGER) AS line_number, unnest(l) AS line
  FROM split)
"""

SCAN_WHOLE_FILES_SQL = _COURSE_FILE_LINES_SQL + "SELECT path, line_number, line FROM lines"

SPLIT_FIELDS_SQL = _COURSE_FILE_LINES_SQL + """
SELECT path, line_number,
       CASE WHEN line = '' THEN ['']
            WHEN rtrim(line, ',') = '' THEN CAST([] AS VARCHAR[])
            ELSE string_split(rtrim(line, ','), ',') END AS fields
FROM lines
"""
