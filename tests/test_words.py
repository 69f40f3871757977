"""Word-count streams over two batches with a restart, and the running
count against a brute-force count."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from tally.operators import words as W
from tally.streaming import store as S
from tally.streaming import words as SW
from tally.streaming.sources import TEXT_LINE_SCHEMA, text_lines_stream
from tests.conftest import assert_same_rows

# Text lines below are made up for the tests.
T0 = dt.datetime(2024, 3, 1, 10, 0, 0)


def _append(spark, folder, rows):
    spark.createDataFrame(rows, TEXT_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _run(spark, src, fn):
    S.run_to_completion(fn(text_lines_stream(spark, src, max_files_per_trigger=1)))


def test_running_updates_and_changelog_over_two_batches(spark):
    base = tempfile.mkdtemp(prefix="tally-test-")
    src = f"{base}/src"

    def running(s):
        return SW.start_running(s, "space", f"{base}/run", f"{base}/ck_run", complete=True)

    def updates(s):
        return SW.start_running(s, "lower_space", f"{base}/upd", f"{base}/ck_upd")

    def changelog(s):
        return SW.start_occurrences(s, f"{base}/occ", f"{base}/ck_log")

    _append(spark, src, [(1, T0, "a b a")])
    for fn in (running, updates, changelog):
        _run(spark, src, fn)
    _append(spark, src, [(2, T0, "a C"), (1, T0, "a b a")])
    for fn in (running, updates, changelog):
        _run(spark, src, fn)
    run = S.read_batches(spark, f"{base}/run", SW.COUNTS_SCHEMA)
    assert {(r.word, r["count"]) for r in run.where("batch_id = 1").collect()} == {("a", 3), ("b", 1), ("C", 1)}
    upd = S.read_batches(spark, f"{base}/upd", SW.COUNTS_SCHEMA)
    assert {(r.word, r["count"]) for r in upd.where("batch_id = 1").collect()} == {("a", 3), ("c", 1)}
    log = SW.write_changelog(spark, f"{base}/occ", f"{base}/log")
    got = sorted((r.word, r.seq, r.position, r["count"]) for r in log.collect())
    assert got == [("a", 1, 1, 1), ("a", 1, 3, 2), ("a", 2, 1, 3), ("b", 1, 2, 1), ("c", 2, 2, 1)]


def test_running_counts_match_brute_force_with_a_hot_word(spark):
    rng = random.Random(7)
    rows, seq = [], 0
    for _ in range(300):
        seq += rng.randint(1, 3)
        toks = ["hot"] * rng.randint(0, 3) + [rng.choice(["x", "y", "z", ""]) for _ in range(rng.randint(0, 3))]
        rng.shuffle(toks)
        rows.append((seq, T0, " ".join(toks)))
    lines = spark.createDataFrame(rows, TEXT_LINE_SCHEMA)
    occ = W.occurrences(lines, "space")
    got = {(r.seq, r.position): (r.word, r["count"])
           for r in W.running_counts(occ, bucket_lines=7, ranges_per_group=3).collect()}
    seen, expected = {}, {}
    for s, _, v in rows:
        toks = v.rstrip(" ").split(" ") if v.strip(" ") or v == "" else []
        for p, w in enumerate(toks, 1):
            seen[w] = seen.get(w, 0) + 1
            expected[(s, p)] = (w, seen[w])
    assert got == expected


def test_window_folds(spark):
    lines = spark.createDataFrame([(1, T0, "aa aa"), (2, T0 + dt.timedelta(seconds=7), "Bb")], TEXT_LINE_SCHEMA)
    folds = {(r.word, r.folded) for r in W.window_folds(W.occurrences(lines, "ascii_words")).collect()}
    assert folds == {("aa", "start-(aa,1)-(aa,1)"), ("bb", "start-(bb,1)")}


def test_big_endian_counts(spark):
    df = spark.createDataFrame([(0,), (1,), (258,)], "n bigint")
    got = [bytes(r.b) for r in df.select(W.big_endian_long(F.col("n")).alias("b")).collect()]
    assert got == [b"\x00" * 8, b"\x00" * 7 + b"\x01", b"\x00" * 6 + b"\x01\x02"]


def test_lines_in_any_order_over_several_batches(spark):
    rng = random.Random(3)
    rows = [(n, T0 + dt.timedelta(seconds=n), " ".join(rng.choices(["hot", "Hot", "x", "y"], k=4))) for n in range(60)]
    base = tempfile.mkdtemp(prefix="tally-test-")
    arrival = rows + rows[:5]
    rng.shuffle(arrival)
    for start in range(0, len(arrival), 20):
        _append(spark, f"{base}/src", arrival[start:start + 20])
    _run(spark, f"{base}/src", lambda s: SW.start_windows(s, f"{base}/windows", f"{base}/ck_windows"))
    _run(spark, f"{base}/src", lambda s: SW.start_occurrences(s, f"{base}/occ", f"{base}/ck_occ"))
    assert len(os.listdir(f"{base}/ck_windows/commits")) > 2

    occ = W.occurrences(spark.createDataFrame(rows, TEXT_LINE_SCHEMA), "ascii_words")
    assert_same_rows(SW.read_windows(spark, f"{base}/windows"), W.window_counts(occ).collect())
    seen, expected = {}, []
    for seq, _, value in rows:
        for position, word in enumerate(value.lower().split(" "), 1):
            seen[word] = seen.get(word, 0) + 1
            expected.append((seq, position, word, seen[word]))
    assert_same_rows(SW.write_changelog(spark, f"{base}/occ", f"{base}/log", bucket_lines=7), expected)


def test_running_counts_on_a_processing_time_trigger(spark, tables_dir):
    from tally.plans import words as PW

    timed = {(r.word, r["count"]) for r in PW.stream_word_count_running(spark, tables_dir, "1 second").collect()}
    at_once = {(r.word, r["count"]) for r in PW.stream_word_count_running(spark, tables_dir, None).collect()}
    assert timed == at_once and len(timed) > 0


def _stored_windows(spark, folder, batch, words):
    """Store the window counts of ``words`` (second, word) as a batch."""
    rows = [(k, dt.datetime(2024, 3, 1, 0, 0, second), word) for k, (second, word) in enumerate(words)]
    SW.window_writer(folder, 5)(spark.createDataFrame(rows, "seq long, ts timestamp_ntz, value string"), batch)


def test_window_counts_of_one_batch_are_read_without_a_shuffle(spark, tmp_path):
    one, two = f"{tmp_path}/one", f"{tmp_path}/two"
    first, more = [(1, "a b a"), (4, "A"), (5, "a"), (7, None)], [(2, "a"), (11, "b")]
    _stored_windows(spark, one, 3, first)
    _stored_windows(spark, two, 0, first)
    _stored_windows(spark, two, 1, more)

    def found(df):
        return sorted((r.window_start.second, r.window_end.second, r.word, r["count"]) for r in df.collect())

    assert "Exchange" not in SW.read_windows(spark, one)._jdf.queryExecution().executedPlan().toString()
    assert found(SW.read_windows(spark, one)) == [(0, 5, "a", 3), (0, 5, "b", 1), (5, 10, "a", 1)]
    assert found(SW.read_windows(spark, two)) == [(0, 5, "a", 4), (0, 5, "b", 1), (5, 10, "a", 1), (10, 15, "b", 1)]
    assert SW.read_windows(spark, one).schema == SW.read_windows(spark, two).schema


def test_only_the_start_of_a_window_is_shuffled(spark):
    occ = spark.createDataFrame([(dt.datetime(1969, 12, 31, 23, 59, 59), "a"), (None, "a")], "ts timestamp_ntz, word string")
    counts = W.window_counts(occ, 5)
    assert "named_struct" not in counts._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in counts.collect()] == [(dt.datetime(1969, 12, 31, 23, 59, 55), dt.datetime(1970, 1, 1), "a", 1)]
