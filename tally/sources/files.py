"""File sets as DataFrames: whole files with their paths, and their lines.

A file set is a DataFrame with ``path``, ``modification_time``, ``length``
and ``content`` (the file's text). :func:`read_file_records` builds one from
a folder tree; a listing already stored as a table has the same shape, so
the functions below work on either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.dates import instant_as_utc_ntz
from tally.functions.text import split_trailing_dropped

FILE_COLUMNS = ["path", "modification_time", "length", "content"]


def read_file_records(spark: SparkSession, root: str, recursive: bool = True,
                      path_glob: str | None = None,
                      modified_after: str | None = None,
                      modified_before: str | None = None,
                      time_zone: str | None = None) -> DataFrame:
    """Every file under ``root`` as (path, modification_time, length, content).

    Uses the ``binaryFile`` source, so the listing is distributed and the
    time bounds are applied while listing. Spark's listing skips names that
    start with ``_`` or ``.``. The time bounds ('yyyy-MM-ddTHH:mm:ss') are
    read in ``time_zone`` (the session's when None); modification times come
    back as UTC wall-clock time.
    """
    reader = spark.read.format("binaryFile")
    if time_zone:
        reader = reader.option("timeZone", time_zone)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if modified_after:
        reader = reader.option("modifiedAfter", modified_after)
    if modified_before:
        reader = reader.option("modifiedBefore", modified_before)
    df = reader.load(root)
    return df.select(
        F.col("path"),
        instant_as_utc_ntz(F.col("modificationTime")).alias("modification_time"),
        F.col("length"),
        F.decode(F.col("content"), "UTF-8").alias("content"))


def read_lines(spark: SparkSession, root: str, path_glob: str | None = None) -> DataFrame:
    """Lines of every text file under ``root`` as (path, line).

    Lines end at LF only (a CR stays in its line). The line reader splits
    large files across tasks, so this scales to files of any size; it does
    not number lines. Use :func:`file_lines` over :func:`read_file_records`
    when line numbers are needed.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    df = reader.text(root)
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))


def file_name(path: Column) -> Column:
    """The text after the last ``/`` of a path."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """The path up to, not including, its last ``/``."""
    return F.regexp_extract(path, "^(.*)/[^/]*\\z", 1)


def visible(path: Column) -> Column:
    """Whether the file's name starts with neither ``_`` nor ``.``."""
    name = file_name(path)
    return ~name.startswith("_") & ~name.startswith(".")


def is_data_file(path: Column, length: Column) -> Column:
    """A data file has content and a name not starting with ``_`` or ``.``."""
    return (length > 0) & visible(path)


def data_files(files: DataFrame) -> DataFrame:
    return files.where(is_data_file(F.col("path"), F.col("length")))


def file_lines(files: DataFrame, keep: list[str] | None = None, files_without_lines: bool = False) -> DataFrame:
    """One row per line of each file: path, line_number (1-based), line.

    Content splits at LF; trailing empty pieces are dropped and inner empty
    lines kept as ''; a CR stays in its line. An empty file and one of only
    newlines give no rows, or with ``files_without_lines`` one with null for
    number and line. Extra columns named in ``keep`` are carried along.
    """
    keep = keep or []
    explode = F.posexplode_outer if files_without_lines else F.posexplode
    exploded = files.select(
        "path", *keep,
        explode(F.when(F.col("content") != "", split_trailing_dropped(F.col("content"), "\n"))).alias("pos", "line"))
    return exploded.select(
        "path", *keep, (F.col("pos") + 1).cast("int").alias("line_number"), "line")
