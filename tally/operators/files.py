"""Landing-folder jobs over file sets (path, modification_time, length, content)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.dates import ntz_epoch_millis
from tally.sources.files import data_files, file_lines, file_name, is_data_file, parent_folder, visible


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of a zone-less timestamp read as UTC."""
    return ntz_epoch_millis(ts)


def inventory(files: DataFrame) -> DataFrame:
    """Data files, bytes and latest modification per folder."""
    d = data_files(files).withColumn("folder", parent_folder(F.col("path")))
    return d.groupBy("folder").agg(F.count(F.lit(1)).alias("file_count"),
                                   F.sum("length").cast("bigint").alias("total_bytes"),
                                   F.max("modification_time").alias("latest_modification"))


def lines_with_token(files: DataFrame, token: str) -> DataFrame:
    """Numbered lines of the data files whose full path contains ``token``."""
    picked = data_files(files).where(F.col("path").contains(token))
    return file_lines(picked.select("path", "content"))


def modified_between(files: DataFrame, folder: str | None, after_ms: int, before_ms: int,
                     empty_files: bool = False) -> DataFrame:
    """Data files directly in ``folder`` (any, when None) modified strictly
    between the two epoch-millisecond bounds, with ``empty_files`` also those
    of length 0."""
    ms = epoch_millis(F.col("modification_time"))
    cond = (ms > F.lit(after_ms)) & (ms < F.lit(before_ms))
    if folder is not None:
        cond = cond & (parent_folder(F.col("path")) == folder.rstrip("/"))
    return files.where(cond & (visible(F.col("path")) if empty_files else is_data_file(F.col("path"), F.col("length"))))


def flat_names(files: DataFrame, root: str | None, prefix: str = "") -> DataFrame:
    """Files under ``root`` (every file when None) to move into one flat folder.

    Skips files whose name contains 'SUCCESS' and empty files. target_name
    is ``prefix`` + the name with every '-' turned into '_'; folder names
    are not used. ``written_name`` is the target name for the first source
    (by path) of each target name and the target name plus a hash of the
    source path for the others, so no source overwrites another.
    """
    name = file_name(F.col("path"))
    cond = ~name.contains("SUCCESS") & (F.col("length") > 0)
    if root is not None:
        cond = cond & F.col("path").startswith(root.rstrip("/") + "/")
    picked = files.where(cond)
    named = picked.select(F.col("path").alias("source_path"), F.concat(F.lit(prefix), F.translate(name, "-", "_")).alias("target_name"))
    first = named.groupBy("target_name").agg(F.min("source_path").alias("_first"))
    written = F.when(F.col("source_path") == F.col("_first"), F.col("target_name")).otherwise(
        F.concat(F.col("target_name"), F.lit("."), F.substring(F.sha2(F.col("source_path"), 256), 1, 16)))
    # names are settled without the contents, which are then found by path; many files may share a name
    names = named.join(first, "target_name").select("source_path", "target_name", written.alias("written_name"))
    contents = picked.select(F.col("path").alias("source_path"), "length", "content")
    return contents.join(names, "source_path").select("source_path", "target_name", "length", "written_name", "content")


def lines_in_files(files: DataFrame, target_bytes: int) -> DataFrame:
    """``in_time, line, number``: all lines of the ``files`` (in_time, path, content),
    and for each the file of its day that it belongs to, counted from 0.

    The lines of a day are laid end to end, file after file, and cut every
    ``target_bytes``. So no file has more than that and one line, and there are no
    more files than needed. Only the sizes of the files are added up over a day.
    """
    body = F.regexp_replace("content", "\n\\z", "")
    lines = files.where("content <> ''").select("in_time", "path", F.posexplode(F.split(body, "\n", -1)).alias("at", "line"))
    size = F.octet_length("line").cast("long") + 1
    sizes = lines.groupBy("in_time", "path").agg(F.sum(size).alias("size"))
    day = Window.partitionBy("in_time").orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("path", F.coalesce(F.sum("size").over(day), F.lit(0)).alias("start"))
    file = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("start") + F.coalesce(F.sum(size).over(file), F.lit(0))
    return lines.join(starts, "path").select("in_time", "line", F.floor(before / target_bytes).alias("number"))
