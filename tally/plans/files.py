"""Landing-folder jobs: inventory, loading by path token or modification
time, and flattening a tree into one folder.

They work on a file set (path, modification_time, length, content): the
``landing_files`` listing table, or :func:`tally.sources.files.read_file_records`
over a real folder tree.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import files as FO
from tally.session import path_exists, shared_dir, work_dir
from tally.sources.files import file_lines, read_file_records, visible
from tally.sources.tables import read_table

INCREMENTAL_FOLDER = "/landing/export/courses-pipe"
PATH_TOKEN = "in_time=2017-01-02"
LOADED_COLUMNS = ["path", "modification_time", "line_number", "line"]
LOADED_SCHEMA = "path string, modification_time timestamp_ntz, line_number int, line string"


def read_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files").select(
        "path", "modification_time", "length", "content")


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data files, bytes and latest modification per folder of the tree."""
    return FO.inventory(read_landing(spark, tables_dir).drop("content"))


def file_inventory_folder(spark: SparkSession, root: str) -> DataFrame:
    """The inventory of a real folder tree. Only listing metadata is read:
    the file source does not open files whose content is not selected."""
    return FO.inventory(read_file_records(spark, root).drop("content"))


def ingest_by_path_token(spark: SparkSession, tables_dir: str, token: str = PATH_TOKEN,
                         destination: str | None = None) -> DataFrame:
    """Lines of every data file whose path contains ``token``, written to a
    destination folder and returned."""
    lines = FO.lines_with_token(read_landing(spark, tables_dir), token)
    dest = destination or work_dir(spark, "ingest_by_token")
    lines.write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest).select("path", "line_number", "line")


def ingest_by_path_token_folder(spark: SparkSession, root: str, token: str, destination: str) -> DataFrame:
    """Lines of every data file under a real folder whose path contains
    ``token``, written to ``destination`` and returned."""
    lines = FO.lines_with_token(read_file_records(spark, root), token)
    lines.write.mode("overwrite").parquet(destination)
    return spark.read.parquet(destination).select("path", "line_number", "line")


def read_cursor(spark: SparkSession, cursor_path: str) -> int | None:
    """The saved cursor (epoch milliseconds), or None before the first run."""
    if not path_exists(spark, cursor_path):
        return None
    row = spark.read.text(cursor_path).first()
    return int(row[0]) if row else None


def ingest_incremental(spark: SparkSession, tables_dir: str, folder: str = INCREMENTAL_FOLDER,
                       cursor: int | None = None, now: int | None = None,
                       destination: str | None = None, cursor_path: str | None = None) -> DataFrame:
    """Load the lines of files of the landing listing modified after the
    cursor and before ``now``; see :func:`ingest_modified`."""
    return ingest_modified(read_landing(spark, tables_dir), folder, cursor, now, destination, cursor_path)


def ingest_incremental_folder(spark: SparkSession, folder: str, cursor: int | None = None,
                              now: int | None = None, destination: str | None = None,
                              cursor_path: str | None = None) -> DataFrame:
    """The same load over a real folder: the listing is read with the time
    bounds applied by the file source, so older files are not read at all."""
    dest = destination or work_dir(spark, "ingest_incremental")
    cur_path = cursor_path or f"{dest}_cursor"
    if cursor is None:
        cursor = read_cursor(spark, cur_path) or 0
    if now is None:
        now = int(time.time() * 1000)
    # The listing bounds are whole seconds, widened to cover the exact
    # millisecond bounds, which are then applied to each file.
    fmt = "%Y-%m-%dT%H:%M:%S"
    after = dt.datetime.fromtimestamp(cursor // 1000, dt.timezone.utc).strftime(fmt)
    before = dt.datetime.fromtimestamp(-(-now // 1000), dt.timezone.utc).strftime(fmt)
    files = read_file_records(spark, folder, recursive=False, modified_after=after, modified_before=before,
                              time_zone="UTC")
    return ingest_modified(files, None, cursor, now, dest, cur_path)


def ingest_modified(files: DataFrame, folder: str | None, cursor: int | None = None, now: int | None = None,
                    destination: str | None = None, cursor_path: str | None = None,
                    empty_files: bool = False) -> DataFrame:
    """Load the lines of data files directly in ``folder`` (every file of
    ``files`` when None) modified strictly after the cursor and before
    ``now`` (epoch milliseconds).

    The destination is partitioned by source file and written with dynamic
    overwrite, so a changed file replaces its earlier rows and other files
    stay. A file without lines leaves one row without a line number, which
    :func:`read_loaded` skips. ``empty_files`` takes files of length 0 too.
    The cursor advances to the latest modification time taken; a run that
    takes nothing leaves cursor and destination unchanged. Returns the lines
    taken by this run.
    """
    spark = files.sparkSession
    dest = destination or work_dir(spark, "ingest_incremental")
    cur_path = cursor_path or f"{dest}_cursor"
    if cursor is None:
        cursor = read_cursor(spark, cur_path) or 0
    if now is None:
        now = int(time.time() * 1000)
    taken = FO.modified_between(files, folder, cursor, now, empty_files)
    latest = taken.agg(F.max(FO.epoch_millis(F.col("modification_time")))).first()[0]
    lines = file_lines(taken, keep=["modification_time"], files_without_lines=True).select(LOADED_COLUMNS)
    if latest is not None:
        (lines.withColumn("source_file", F.col("path")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(dest))
        spark.createDataFrame([(str(latest),)], "value string").write.mode("overwrite").text(cur_path)
    return lines.where("line_number IS NOT NULL")


def read_loaded(spark: SparkSession, destination: str) -> DataFrame:
    """All lines that incremental loads hold in ``destination``."""
    if not path_exists(spark, destination):
        return spark.createDataFrame([], LOADED_SCHEMA)
    return (spark.read.schema(LOADED_SCHEMA).parquet(destination).select(LOADED_COLUMNS)
            .where("line_number IS NOT NULL"))


def ingest_incremental_runs(spark: SparkSession, tables_dir: str, folder: str = INCREMENTAL_FOLDER, cursor: int = 0,
                            destination: str | None = None) -> DataFrame:
    """Load a landing folder once per stored listing, in time order, and
    return what the destination holds after the last run.

    Each run loads the files modified after the cursor that the run before it
    saved. Changed files replace their lines, even if nothing is left of them;
    files that vanish keep theirs. ``cursor`` is that of the first run.
    """
    listings = read_table(spark, tables_dir, "landing_listings")
    dest = destination or work_dir(spark, "ingest_incremental_runs")
    nights = listings.select("listed_at", FO.epoch_millis(F.col("listed_at")).alias("ms")).distinct()
    for night in nights.where("listed_at IS NOT NULL").orderBy("listed_at").collect():
        # an entry listed twice is the same in all columns
        files = listings.where(F.col("listed_at") == F.lit(night.listed_at)).dropDuplicates(["path", "modification_time"])
        saved = read_cursor(spark, f"{dest}_cursor")
        ingest_modified(files, folder, cursor if saved is None else saved, night.ms, dest, f"{dest}_cursor",
                        empty_files=True)
    return read_loaded(spark, dest)


def _write_files(out_dir: str):
    """mapInPandas function: write each row's content to out_dir/written_name."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(out_dir)
        filesystem.create_dir(base, recursive=True)
        for b in batches:
            for name, content in zip(b["written_name"], b["content"]):
                with filesystem.open_output_stream(f"{base}/{name}") as f:
                    f.write((content or "").encode("utf-8"))
            yield b[["source_path", "target_name", "length", "written_name"]]
    return write


def consolidate_files(spark: SparkSession, tables_dir: str, root: str = "/landing", prefix: str = "",
                      output_dir: str | None = None) -> DataFrame:
    """Flatten the tree under ``root`` into one folder, names prefixed and
    '-' turned into '_', success markers skipped; inputs stay in place.

    Each file is written by the task that holds it; sources sharing a
    target name get distinct file names. Returns one row per source.
    """
    return _flatten(FO.flat_names(read_landing(spark, tables_dir), root, prefix),
                    output_dir or work_dir(spark, "consolidated"))


def consolidate_folder(spark: SparkSession, root: str, output_dir: str, prefix: str = "") -> DataFrame:
    """Flatten a real folder tree into ``output_dir``; see :func:`consolidate_files`."""
    return _flatten(FO.flat_names(read_file_records(spark, root), None, prefix), output_dir)


def _flatten(plan: DataFrame, out: str) -> DataFrame:
    spark = plan.sparkSession
    schema = "source_path string, target_name string, length bigint, written_name string"
    shared_dir(spark)
    # The eager checkpoint runs the writes once and keeps only the small
    # result rows, so returning them never writes the files again.
    written = plan.mapInPandas(_write_files(out), schema).checkpoint(eager=True)
    return written.select("source_path", "target_name", "length")


COURSE_TEXT_TABLE = "/landing/courses"


def write_compacted(spark: SparkSession, tables_dir: str, root: str = COURSE_TEXT_TABLE, target_bytes: int = 134_217_728,
                    output_dir: str | None = None) -> DataFrame:
    """Rewrite the many small files of a daily text table into few large ones with the same lines.

    Each ``in_time=`` folder gets as many files as its measured size needs at ``target_bytes`` each. Returns the
    lines read back, with the new file that holds them.
    """
    folder = f"^{root.rstrip('/')}/in_time=([^/]+)/[^/]+\\z"
    files = read_landing(spark, tables_dir).where(F.col("path").rlike(folder) & visible(F.col("path"))).select(
        F.regexp_extract("path", folder, 1).alias("in_time"), "path", "content")
    return compact_text(files, target_bytes, output_dir or work_dir(spark, "compacted"))


def compact_text(files: DataFrame, target_bytes: int, output_dir: str) -> DataFrame:
    """Write the lines of ``files`` (in_time, path, content) under ``output_dir``, each new file by one task."""
    spark = files.sparkSession
    lines = FO.lines_in_files(files, target_bytes)
    counts = lines.groupBy("in_time").agg((F.max("number") + 1).alias("files"))
    tasks, firsts = 0, []
    for day, n in counts.orderBy("in_time").collect():  # a row for each folder
        firsts.append((day, tasks))
        tasks += n
    first = F.broadcast(spark.createDataFrame(firsts, "in_time string, first long"))
    dealt = lines.join(first, "in_time").repartitionById(max(1, tasks), (F.col("first") + F.col("number")).cast("int"))
    dealt.select("in_time", F.col("line").alias("value")).write.mode("overwrite").partitionBy("in_time").text(output_dir)
    table = spark.read.schema("value string, in_time string").option("lineSep", "\n").text(output_dir)
    return table.select("in_time", F.col("value").alias("line"), F.col("_metadata.file_name").alias("file"))


# Expected results, stated as DuckDB SQL over the same tables; the tests compare the jobs with them.

_NAME = "regexp_extract(path, '[^/]*$')"
_DATA = f"length > 0 AND NOT starts_with({_NAME}, '_') AND NOT starts_with({_NAME}, '.')"

FILE_INVENTORY_SQL = f"""
SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, COUNT(*) AS file_count,
       CAST(SUM(length) AS BIGINT) AS total_bytes, MAX(modification_time) AS latest_modification
FROM landing_files WHERE {_DATA} GROUP BY 1
"""


def _lines_sql(where: str, extra: str = "") -> str:
    return f"""
WITH f AS (SELECT path, {extra} rtrim(content, chr(10)) AS body FROM landing_files WHERE {_DATA} AND {where}),
s AS (SELECT path, {extra} string_split(body, chr(10)) AS l FROM f WHERE body <> '')
SELECT path, {extra} CAST(unnest(range(1, len(l) + 1)) AS INTEGER) AS line_number, unnest(l) AS line FROM s
"""


INGEST_BY_PATH_TOKEN_SQL = _lines_sql("contains(path, 'in_time=2017-01-02')")

INGEST_INCREMENTAL_SQL = _lines_sql(
    "regexp_extract(path, '^(.*)/[^/]*$', 1) = '/landing/export/courses-pipe'", "modification_time,")

CONSOLIDATE_FILES_SQL = f"""
SELECT path AS source_path, replace({_NAME}, '-', '_') AS target_name, length
FROM landing_files
WHERE starts_with(path, '/landing/') AND NOT contains({_NAME}, 'SUCCESS') AND length > 0
"""
