"""Word-count jobs over the ``text_lines`` stream records (seq, ts, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tally.operators import words as W
from tally.session import work_dir
from tally.sources.tables import read_table
from tally.streaming import store as S
from tally.streaming import words as SW
from tally.streaming.sources import socket_lines_stream, stamped, text_lines_stream


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines").select("seq", "ts", "value")


def stream_lines(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return text_lines_stream(spark, tables_dir, "text_lines.parquet", max_files_per_trigger)


def stream_word_count_running(spark: SparkSession, tables_dir: str,
                              batch_interval: str | None = "5 seconds") -> DataFrame:
    """All-time counts of space-separated tokens, every key written each
    batch. Batches run every ``batch_interval`` until the available input is
    processed; None consumes it at once."""
    store = work_dir(spark, "word_counts_running")
    q = SW.start_running(stream_lines(spark, tables_dir), "space", store,
                         work_dir(spark, "word_counts_running_checkpoint"), complete=True,
                         available_now=batch_interval is None, processing_time=batch_interval)
    if batch_interval is None:
        S.run_to_completion(q)
    else:
        S.run_until_caught_up(q)
    return SW.read_counts(spark, store)


def stream_word_count_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of lower-cased space-separated tokens; changed keys per batch."""
    store = work_dir(spark, "word_counts_updates")
    S.run_to_completion(SW.start_running(stream_lines(spark, tables_dir), "lower_space", store,
                                         work_dir(spark, "word_counts_updates_checkpoint")))
    return SW.read_counts(spark, store)


def stream_word_count_changelog(spark: SparkSession, tables_dir: str,
                                bucket_lines: int = W.DEFAULT_BUCKET_LINES) -> DataFrame:
    """One record per token occurrence with the word's running count."""
    out = work_dir(spark, "word_changelog")
    S.run_to_completion(SW.start_occurrences(stream_lines(spark, tables_dir), f"{out}/occurrences",
                                             work_dir(spark, "word_changelog_checkpoint")))
    return SW.write_changelog(spark, f"{out}/occurrences", f"{out}/changelog", bucket_lines)


def stream_window_count(spark: SparkSession, tables_dir: str, seconds: int = 5) -> DataFrame:
    """ASCII word counts per 5-second tumbling window of arrival time, late
    lines included."""
    store = work_dir(spark, "word_windows")
    S.run_to_completion(SW.start_windows(stream_lines(spark, tables_dir), store,
                                         work_dir(spark, "word_windows_checkpoint"), seconds))
    return SW.read_windows(spark, store)


def stream_window_fold(spark: SparkSession, tables_dir: str, seconds: int = 5) -> DataFrame:
    """Per window and word, 'start' plus one '-(word,1)' per occurrence."""
    return W.fold_counts(stream_window_count(spark, tables_dir, seconds))


def word_count_ascii_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time counts of lower-cased ASCII words."""
    return W.word_counts(W.occurrences(W.distinct_lines(read_lines(spark, tables_dir)), "ascii_words"))


def stream_topic_sink(spark: SparkSession, tables_dir: str, topic_dir: str | None = None) -> DataFrame:
    """Running counts published as (word, 8-byte count) records; returns
    the compacted topic (latest record per key)."""
    topic = topic_dir or work_dir(spark, "word_counts_topic")
    S.run_to_completion(S.store_to_keyed_dir(SW.topic_stream(stream_lines(spark, tables_dir)), topic,
                                             work_dir(spark, "word_counts_topic_checkpoint")))
    return S.read_latest(spark, topic, ["key"], ["value"], "key string, value binary")


def stream_socket_word_count(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Count the words of lines that carry neither a number nor a time, here those of
    ``text_lines`` in place of a socket. The counts per 5-second window of arrival are in ``store_dir`` too."""
    store = store_dir or work_dir(spark, "received_words")
    lines = stamped(stream_lines(spark, tables_dir).select("value"))
    S.run_to_completion(SW.start_received(lines, store, work_dir(spark, "received_words_checkpoint")))
    return SW.read_word_totals(spark, store)


def start_socket_word_count(spark: SparkSession, host: str, port: int, store_dir: str, checkpoint_dir: str,
                            batch_interval: str = "5 seconds") -> StreamingQuery:
    """Count the words that arrive at a socket until the query is stopped."""
    return SW.start_received(socket_lines_stream(spark, host, port), store_dir, checkpoint_dir, available_now=False,
                             processing_time=batch_interval)


# Expected results, stated as DuckDB SQL over the same tables; the tests compare the jobs with them.

_LINES = """
WITH lines AS (SELECT * FROM text_lines QUALIFY row_number() OVER (PARTITION BY seq) = 1)
"""


def _space_split(expr: str) -> str:
    return (f"CASE WHEN {expr} = '' THEN [''] WHEN rtrim({expr}, ' ') = '' THEN CAST([] AS VARCHAR[]) "
            f"ELSE string_split(rtrim({expr}, ' '), ' ') END")


STREAM_WORD_COUNT_RUNNING_SQL = _LINES + f"""
SELECT word, COUNT(*) AS count
FROM (SELECT unnest({_space_split('value')}) AS word FROM lines WHERE value IS NOT NULL) GROUP BY word
"""

STREAM_WORD_COUNT_UPDATES_SQL = _LINES + f"""
SELECT word, COUNT(*) AS count
FROM (SELECT unnest({_space_split('lower(value)')}) AS word FROM lines WHERE value IS NOT NULL) GROUP BY word
"""

STREAM_WORD_COUNT_CHANGELOG_SQL = _LINES + f"""
, toks AS (SELECT seq, {_space_split('lower(value)')} AS t FROM lines WHERE value IS NOT NULL),
occ AS (SELECT seq, CAST(unnest(range(1, len(t) + 1)) AS INTEGER) AS position, unnest(t) AS word FROM toks)
SELECT seq, position, word, row_number() OVER (PARTITION BY word ORDER BY seq, position) AS count FROM occ
"""

_ASCII = _LINES + """
, occ AS (SELECT ts, unnest(regexp_extract_all(lower(value), '[a-z0-9_]+')) AS word
          FROM lines WHERE value IS NOT NULL)
"""

STREAM_SOCKET_WORD_COUNT_SQL = """
SELECT word, COUNT(*) AS count FROM (SELECT unnest(regexp_extract_all(lower(value), '[a-z0-9_]+')) AS word FROM text_lines)
GROUP BY word
"""

WORD_COUNT_ASCII_WORDS_SQL = _ASCII + "SELECT word, COUNT(*) AS count FROM occ GROUP BY word"

_WINDOW = "make_timestamp(CAST(floor(epoch_us(ts) / 5000000) * 5000000 AS BIGINT))"

STREAM_WINDOW_COUNT_SQL = _ASCII + f"""
SELECT {_WINDOW} AS window_start, {_WINDOW} + INTERVAL 5 SECOND AS window_end, word, COUNT(*) AS count
FROM occ GROUP BY 1, 2, 3
"""

STREAM_WINDOW_FOLD_SQL = _ASCII + f"""
SELECT {_WINDOW} AS window_start, {_WINDOW} + INTERVAL 5 SECOND AS window_end, word,
       'start' || repeat('-(' || word || ',1)', CAST(COUNT(*) AS INTEGER)) AS folded
FROM occ GROUP BY 1, 2, 3
"""

STREAM_TOPIC_SINK_SQL = _LINES + f"""
SELECT word AS key, unhex(lpad(hex(COUNT(*)), 16, '0')) AS value
FROM (SELECT unnest({_space_split('lower(value)')}) AS word FROM lines WHERE value IS NOT NULL) GROUP BY word
"""
