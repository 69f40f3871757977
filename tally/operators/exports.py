"""Pipe-delimited course exports: nine fields, no quoting.

Fields are type, level, title, url, image_path, image_url, student,
introduction and in_time. The literal text ``null`` stands for null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.text import count_from_digits, drop_final_cr, is_digits, split_all

EXPORT_FIELDS = ["type", "level", "title", "url", "image_path", "image_url", "student",
                 "introduction", "in_time"]
EXPORT_WIDTH = len(EXPORT_FIELDS)


def export_lines(files: DataFrame, prefix: str) -> DataFrame:
    """Non-empty lines (path, line) of the export files under ``prefix``."""
    picked = files.where(F.col("path").startswith(prefix))
    lines = picked.select("path", F.explode(split_all(F.col("content"), "\n")).alias("line"))
    return lines.where(F.col("line") != "")


def split_export(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (every '|'-separated piece) and ``width``."""
    fields = split_all(F.col("line"), "|")
    return lines.select("path", "line", fields.alias("fields"), F.size(fields).alias("width"))


def export_fields_as_text(split: DataFrame, n: int = 8, kept: list[str] | None = None) -> DataFrame:
    """The columns ``kept`` and the first ``n`` fields as strings; an empty field
    becomes null and the text 'null' is kept as it is."""
    cols = [F.nullif(F.get(F.col("fields"), i), F.lit("")).alias(EXPORT_FIELDS[i]) for i in range(n)]
    return split.select(*(kept or []), *cols)


def parse_export(split: DataFrame) -> DataFrame:
    """Typed export rows with ``reason`` (null when good).

    'null' means null; student must be null or ASCII digits. Good rows have
    student as bigint; a number beyond 64 bits fails the job.
    """
    def field(i):
        v = F.get(F.col("fields"), i)
        return F.when(v == "null", F.lit(None).cast("string")).otherwise(v)

    student = field(6)
    reason = (F.when(F.col("width") != EXPORT_WIDTH, F.lit("not %d fields" % EXPORT_WIDTH))
              .when(student.isNotNull() & ~is_digits(student), F.lit("student is not a number")))
    cols = [field(i).alias(EXPORT_FIELDS[i]) for i in range(8) if i != 6]
    return split.select(
        "path", "line", *cols[:6],
        F.when(reason.isNull() & student.isNotNull(), count_from_digits(student, "enrolment")).alias("student"),
        cols[6], reason.alias("reason"))


def export_rows(files: DataFrame) -> DataFrame:
    """Every line of the export ``files`` (path, modification_time, content and any
    further columns, which are kept) as a catalog row, with ``line_number, line`` and ``reason``.

    A CR that ends a line is dropped and empty lines are skipped. 'null' means
    null, other text stays as written. A good line (``reason`` is null) has nine fields,
    a url and a date; ``in_time`` is that day's midnight.
    """
    file_columns = [c for c in files.columns if c != "content"]
    lines = files.select(*file_columns, F.posexplode(split_all(F.col("content"), "\n")).alias("line_number", "line"))
    split = (lines.withColumn("line", drop_final_cr(F.col("line"))).where("line <> ''")
             .withColumn("fields", split_all(F.col("line"), "|")))
    fields = [F.nullif(F.get("fields", i), F.lit("null")).alias(name) for i, name in enumerate(EXPORT_FIELDS[:-1])]
    day = F.get("fields", EXPORT_WIDTH - 1)
    date = F.when(day.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"), day.try_cast("date"))
    reason = (F.when(F.size("fields") != EXPORT_WIDTH, F.lit(f"not {EXPORT_WIDTH} fields"))
              .when(F.coalesce("url", F.lit("")) == "", F.lit("no url"))
              .when(F.col("in_time").isNull(), F.lit("no date")))
    rows = split.select(*file_columns, "line_number", "line", "fields", *fields, date.cast("timestamp_ntz").alias("in_time"))
    return rows.withColumn("reason", reason).drop("fields")


def latest_by_url(rows: DataFrame, within: list[str] | None = None) -> DataFrame:
    """One export row for each url, and for each value of the columns ``within``: from the
    file modified last, then the greater path, then the later line. Rows are compared in
    each task before they travel."""
    within = within or []
    version = F.struct("modification_time", "path", "line_number")
    best = rows.groupBy("url", *within).agg(F.max_by(F.struct(*EXPORT_FIELDS), version).alias("row"))
    return best.select(*within, "row.*")


def merged_catalog(catalog: DataFrame, latest: DataFrame) -> DataFrame:
    """The catalog with ``latest`` in place of its rows with the same urls. Rows without url stay."""
    known = catalog.where("url IS NOT NULL").join(latest.select("url"), "url", "left_anti")
    return latest.unionByName(known.select(EXPORT_FIELDS)).unionByName(catalog.where("url IS NULL").select(EXPORT_FIELDS))


def course_versions(shown: DataFrame, nights: DataFrame) -> DataFrame:
    """How long each course kept its values.

    ``shown`` has one row for each url and night (``listed_at``) on which it was exported,
    ``nights`` each night once. A version lasts over consecutive nights with equal values;
    a night without the course ends it. ``valid_to`` is the night after the last one, null
    if there is none.
    """
    # one row a night, so a single task can put them in order
    order = Window.orderBy("listed_at")
    calendar = nights.select("listed_at", F.lag("listed_at").over(order).alias("_before"), F.lead("listed_at").over(order).alias("_after"))
    by_url = Window.partitionBy("url").orderBy("listed_at")
    values = F.struct(*EXPORT_FIELDS)
    goes_on = F.lag("listed_at").over(by_url).eqNullSafe(F.col("_before")) & F.lag(values).over(by_url).eqNullSafe(values)
    first = (F.col("_before").isNull() | ~goes_on).cast("int")
    numbered = (shown.join(calendar, "listed_at").withColumn("_first", first)
                .withColumn("_version", F.sum("_first").over(by_url)))
    return (numbered.groupBy("url", "_version")
            .agg(F.min_by(values, "listed_at").alias("row"), F.min("listed_at").alias("valid_from"),
                 F.max_by("_after", "listed_at").alias("valid_to"))
            .select("row.*", "valid_from", "valid_to"))
