"""Course enrolment reports: parsing course text, grouping and level totals.

Course text files hold one course per line, comma separated, with the tag
(type) first, the level second and the enrolment count (student) seventh.
The report counts enrolment and courses per (type, level) and sets each
group beside the totals of its level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.text import count_from_digits, drop_final_cr, is_digits, split_all
from tally.sources.files import file_name

# Placeholder levels appended to the level totals: the level name "unknown"
# and "unknown1" with fixed enrolment and course counts.
UNKNOWN_LEVEL_ROWS = [("未知", 123, 456), ("未知1", 1231, 4561)]

# Text written for the missing side of an outer join, and for a lookup miss.
MISSING_SIDE = "No this Skill"
LOOKUP_MISS = "No match"


def course_text_lines(files: DataFrame, prefix: str) -> DataFrame:
    """Non-empty lines (path, line) of the course text files under ``prefix``.

    Files whose name starts with ``_`` are markers, not data. A CR ending a
    line is dropped.
    """
    picked = files.where(F.col("path").startswith(prefix)
                         & ~file_name(F.col("path")).startswith("_"))
    lines = picked.select("path", F.explode(split_all(F.col("content"), "\n")).alias("line"))
    return (lines.select("path", drop_final_cr(F.col("line")).alias("line"))
            .where(F.col("line") != ""))


def parse_course_lines(lines: DataFrame) -> DataFrame:
    """Add type, level, student and ``reason`` (null for a good line).

    A line is good when it has at least 7 comma-separated fields and the
    7th is a non-empty run of ASCII digits. An enrolment beyond 64 bits fails the job.
    """
    split = lines.select("path", "line", split_all(F.col("line"), ",").alias("_f"))
    fields = F.col("_f")
    student = F.get(fields, 6)
    reason = (F.when(F.size(fields) < 7, F.lit("fewer than 7 fields"))
              .when(~is_digits(student), F.lit("student is not a number")))
    return split.select(
        "path", "line",
        F.get(fields, 0).alias("type"),
        F.get(fields, 1).alias("level"),
        F.when(reason.isNull(), count_from_digits(student, "enrolment")).alias("student"),
        reason.alias("reason"))


def course_groups(good: DataFrame, student: str = "student") -> DataFrame:
    """(type, level, students, course_count) per distinct (type, level).

    Aggregated partially before the shuffle, so a hot group costs one row
    per task in the exchange.
    """
    return good.groupBy("type", "level").agg(
        F.sum(student).cast("bigint").alias("students"),
        F.count(F.lit(1)).alias("course_count"))


def level_totals(groups: DataFrame) -> DataFrame:
    """(level, students, course_count) rolled up from the groups.

    The counts of the groups are summed, not counted again.
    """
    return groups.groupBy("level").agg(
        F.sum("students").cast("bigint").alias("students"),
        F.sum("course_count").cast("bigint").alias("course_count"))


def with_unknown_levels(totals: DataFrame) -> DataFrame:
    """Append the two placeholder rows; duplicates are kept."""
    spark = totals.sparkSession
    extra = spark.createDataFrame(UNKNOWN_LEVEL_ROWS, "level string, students bigint, course_count bigint")
    return totals.unionByName(extra)


def report(groups: DataFrame, totals: DataFrame) -> DataFrame:
    """Every group beside its level's totals (inner join on level).

    The totals have one row per level, so adaptive execution broadcasts
    them once their real size is known and keeps the sort-merge join
    otherwise.
    """
    t = totals.select("level", F.col("students").alias("level_students"),
                      F.col("course_count").alias("level_course_count"))
    return groups.join(t, "level", "inner").select(
        "type", "level", "students", "course_count", "level_students", "level_course_count")


def report_order() -> list[Column]:
    """Type descending, then students descending, then level ascending."""
    return [F.col("type").desc(), F.col("students").desc(), F.col("level").asc()]


def top_groups(groups: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` groups in report order, with their 1-based rank.

    Sort and limit stay adjacent, so Spark keeps only ``k`` rows per task
    (``TakeOrderedAndProject``) instead of sorting everything.
    """
    from pyspark.sql import Window

    top = groups.orderBy(*report_order()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*report_order())).cast("int").alias("rank"),
                      "type", "level", "students", "course_count")


def left_join_totals(groups: DataFrame, totals: DataFrame) -> DataFrame:
    """Left outer join of the groups to level totals.

    ``right_text`` renders the right side as 'students,course_count', or
    the missing-side marker when no level matched.
    """
    t = totals.select("level", F.col("students").alias("level_students"),
                      F.col("course_count").alias("level_course_count"))
    j = groups.join(t, "level", "left")
    right_text = F.when(F.col("level_students").isNull() & F.col("level_course_count").isNull(),
                        F.lit(MISSING_SIDE)).otherwise(
        F.concat_ws(",", F.col("level_students").cast("string"), F.col("level_course_count").cast("string")))
    return j.select("type", "level", "students", "course_count", "level_students",
                    "level_course_count", right_text.alias("right_text"))


def right_join_totals(groups: DataFrame, totals: DataFrame) -> DataFrame:
    """Right outer join: every level total with each group of that level.

    ``left_text`` renders the group as 'type,level,students,course_count',
    or the missing-side marker when no group has the level.
    """
    g = groups.select(F.col("type"), F.col("level").alias("_glevel"), "students", "course_count",
                      F.lit(True).alias("_matched"))
    t = totals.select(F.col("level").alias("_tlevel"), F.col("students").alias("level_students"),
                      F.col("course_count").alias("level_course_count"))
    j = g.join(t, F.col("_glevel") == F.col("_tlevel"), "right")
    left_text = F.when(F.col("_matched").isNull(), F.lit(MISSING_SIDE)).otherwise(
        F.concat_ws(",", F.coalesce(F.col("type"), F.lit("null")),
                    F.coalesce(F.col("_glevel"), F.lit("null")),
                    F.col("students").cast("string"), F.col("course_count").cast("string")))
    return j.select("type", F.col("_tlevel").alias("level"), "students", "course_count", "level_students",
                    "level_course_count", left_text.alias("left_text"))


def lookup_totals(groups: DataFrame, lookup: DataFrame, order: str = "_order") -> DataFrame:
    """Attach each group's level payload from a small lookup, never multiplying rows.

    ``lookup`` has (level, payload, ``order``); when a level appears more
    than once, the row with the greatest ``order`` wins, as the last entry
    put into a map would. The lookup is reduced to one row per level first,
    so the left join keeps exactly one output row per group.
    """
    one = lookup.groupBy("level").agg(F.max_by("payload", order).alias("level_info"))
    j = groups.join(one, "level", "left")
    return j.select("type", "level", "students", "course_count",
                    F.coalesce(F.col("level_info"), F.lit(LOOKUP_MISS)).alias("level_info"))
