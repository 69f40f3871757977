"""Landing-folder jobs: real folder listings, the incremental cursor and
flattening without overwrites."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tally.operators import files as FO
from tally.plans import files as PF
from tally.sources.files import file_lines, read_file_records
from tests.conftest import assert_same_rows

# File listings and contents below are made up for the tests.
SCHEMA = "path string, modification_time timestamp_ntz, length bigint, content string"


def _listing(spark, rows):
    return spark.createDataFrame([(p, t, len(c.encode()), c) for p, t, c in rows], SCHEMA)


def test_read_file_records_and_lines(spark):
    root = tempfile.mkdtemp(prefix="tally-test-")
    os.makedirs(f"{root}/a/b")
    with open(f"{root}/a/b/part-1.txt", "w") as f:
        f.write("x,y\n\nz\r\n\n\n")
    with open(f"{root}/a/_SUCCESS", "w") as f:
        f.write("")
    recs = read_file_records(spark, root)
    rows = {r.path.split("/")[-1]: r for r in recs.collect()}
    assert set(rows) == {"part-1.txt"}
    lines = sorted((r.line_number, r.line) for r in file_lines(recs).collect())
    assert lines == [(1, "x,y"), (2, ""), (3, "z\r")]


def test_inventory_counts_data_files_per_folder(spark):
    t = dt.datetime(2024, 3, 1)
    files = _listing(spark, [("/l/a/f1", t, "abc"), ("/l/a/_SUCCESS", t, ""), ("/l/a/.hidden", t, "x"),
                             ("/l/a/empty", t, ""), ("/l/a/b/f2", t + dt.timedelta(1), "de")])
    got = {r.folder: (r.file_count, r.total_bytes) for r in FO.inventory(files).collect()}
    assert got == {"/l/a": (1, 3), "/l/a/b": (1, 2)}


def _patch_listing(monkeypatch, spark, rows):
    monkeypatch.setattr(PF, "read_landing", lambda s, d: _listing(spark, rows))


def test_incremental_cursor_and_changed_files(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="tally-test-")
    dest, cur = f"{base}/dest", f"{base}/cursor"
    t1, t2 = dt.datetime(2024, 3, 1, 0, 0, 0), dt.datetime(2024, 3, 2, 0, 0, 0)

    def ms(t):
        return int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)

    now = ms(dt.datetime(2024, 4, 1))
    rows = [("/in/f1", t1, "a\nb\n"), ("/in/f2", t2, "c"), ("/in/sub/f3", t2, "deep"), ("/in/_f4", t2, "x")]
    _patch_listing(monkeypatch, spark, rows)
    got = PF.ingest_incremental(spark, "unused", "/in", now=now, destination=dest, cursor_path=cur)
    assert sorted((r.path, r.line_number, r.line) for r in got.collect()) == [
        ("/in/f1", 1, "a"), ("/in/f1", 2, "b"), ("/in/f2", 1, "c")]
    assert PF.read_cursor(spark, cur) == ms(t2)
    # Nothing new: cursor and destination stay.
    assert PF.ingest_incremental(spark, "unused", "/in", now=now, destination=dest, cursor_path=cur).count() == 0
    assert PF.read_cursor(spark, cur) == ms(t2)
    # f1 changes: its rows are replaced, f2 keeps its rows.
    t3 = dt.datetime(2024, 3, 3)
    _patch_listing(monkeypatch, spark, [("/in/f1", t3, "new"), ("/in/f2", t2, "c")])
    PF.ingest_incremental(spark, "unused", "/in", now=now, destination=dest, cursor_path=cur)
    stored = sorted((r.path, r.line) for r in spark.read.parquet(dest).collect())
    assert stored == [("/in/f1", "new"), ("/in/f2", "c")]
    assert PF.read_cursor(spark, cur) == ms(t3)


def test_consolidate_keeps_both_sources_of_one_name(spark, monkeypatch):
    t = dt.datetime(2024, 3, 1)
    _patch_listing(monkeypatch, spark, [("/landing/x/part-1", t, "one"), ("/landing/y/part-1", t, "two"),
                                        ("/landing/y/_SUCCESS-3", t, "m"), ("/other/z", t, "no")])
    out = tempfile.mkdtemp(prefix="tally-test-") + "/flat"
    got = sorted((r.source_path, r.target_name) for r in
                 PF.consolidate_files(spark, "unused", prefix="p_", output_dir=out).collect())
    assert got == [("/landing/x/part-1", "p_part_1"), ("/landing/y/part-1", "p_part_1")]
    written = sorted(os.listdir(out))
    assert len(written) == 2 and "p_part_1" in written
    contents = sorted(open(f"{out}/{n}").read() for n in written)
    assert contents == ["one", "two"]


def test_incremental_load_of_a_real_folder(spark):
    root = tempfile.mkdtemp(prefix="tally-test-")
    os.makedirs(f"{root}/in/sub")
    for name, body, when in [("old.txt", "o\n", 1_600_000_000), ("new.txt", "n1\nn2", 1_700_000_000),
                             ("sub/deep.txt", "d", 1_700_000_000)]:
        with open(f"{root}/in/{name}", "w") as f:
            f.write(body)
        os.utime(f"{root}/in/{name}", (when, when))
    dest, cur = f"{root}/dest", f"{root}/cursor"
    got = PF.ingest_incremental_folder(spark, f"{root}/in", cursor=1_650_000_000_000,
                                       now=1_800_000_000_000, destination=dest, cursor_path=cur)
    assert sorted((r.path.split("/")[-1], r.line_number, r.line) for r in got.collect()) == [
        ("new.txt", 1, "n1"), ("new.txt", 2, "n2")]
    assert PF.read_cursor(spark, cur) == 1_700_000_000_000


def test_inventory_of_a_real_folder(spark):
    root = tempfile.mkdtemp(prefix="tally-test-")
    os.makedirs(f"{root}/a/b")
    for name, body in [("a/x.txt", "abc"), ("a/b/y.txt", "de"), ("a/b/z.txt", "f")]:
        with open(f"{root}/{name}", "w") as f:
            f.write(body)
    df = PF.file_inventory_folder(spark, root)
    got = {r.folder.split("/")[-1]: (r.file_count, r.total_bytes) for r in df.collect()}
    assert got == {"a": (1, 3), "b": (2, 3)}
    assert "content" not in df._jdf.queryExecution().executedPlan().toString().split("ReadSchema:")[1].split("\n")[0]


def test_consolidate_a_real_folder(spark):
    root = tempfile.mkdtemp(prefix="tally-test-")
    os.makedirs(f"{root}/x-1")
    os.makedirs(f"{root}/y")
    for name, body in [("x-1/part-a", "one"), ("y/part-a", "two"), ("y/note-b.txt", "three")]:
        with open(f"{root}/{name}", "w") as f:
            f.write(body)
    out = tempfile.mkdtemp(prefix="tally-test-") + "/flat"
    got = sorted(r.target_name for r in PF.consolidate_folder(spark, root, out).collect())
    assert got == ["note_b.txt", "part_a", "part_a"]
    assert sorted(open(f"{out}/{n}").read() for n in os.listdir(out)) == ["one", "three", "two"]
    assert os.path.exists(f"{root}/x-1/part-a")


def test_path_token_load_of_a_real_folder(spark):
    root = tempfile.mkdtemp(prefix="tally-test-")
    for day, body in [("2017-01-01", "a\n"), ("2017-01-02", "b\nc\n")]:
        os.makedirs(f"{root}/in_time={day}")
        with open(f"{root}/in_time={day}/part-0", "w") as f:
            f.write(body)
    dest = tempfile.mkdtemp(prefix="tally-test-") + "/d"
    got = PF.ingest_by_path_token_folder(spark, root, "in_time=2017-01-02", dest)
    assert sorted((r.line_number, r.line) for r in got.collect()) == [(1, "b"), (2, "c")]


def test_a_changed_file_without_lines_loses_its_earlier_ones(spark):
    base = tempfile.mkdtemp(prefix="tally-test-")
    t1, t2 = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2)
    for rows in ([("/in/f1", t1, "a"), ("/in/f2", t1, "b")], [("/in/f1", t2, "\n\n"), ("/in/f2", t1, "b")]):
        PF.ingest_modified(_listing(spark, rows), "/in", destination=f"{base}/dest")
    assert [(r.path, r.line) for r in PF.read_loaded(spark, f"{base}/dest").collect()] == [("/in/f2", "b")]


@pytest.mark.parametrize("cursor", [0, 1_709_900_000_000])
def test_loads_over_all_listings_match_a_plain_loop(spark, data_root, cursor):
    folder, tables = "/landing/export/courses-pipe", os.path.join(data_root, "sf0.001")
    rows = spark.read.parquet(f"{tables}/landing_listings.parquet").collect()
    held, last = {}, cursor

    def ms(t):
        return int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)

    for night in sorted({r.listed_at for r in rows}):
        taken = {r.path: r for r in rows if r.listed_at == night and os.path.dirname(r.path) == folder
                 and os.path.basename(r.path)[0] not in "_." and last < ms(r.modification_time) < ms(night)}
        held |= taken
        last = max([last, *(ms(r.modification_time) for r in taken.values())])
    expected = [(r.path, r.modification_time, n, line) for r in held.values() if r.content.rstrip("\n")
                for n, line in enumerate(r.content.rstrip("\n").split("\n"), 1)]
    assert expected
    assert_same_rows(PF.ingest_incremental_runs(spark, tables, folder, cursor), expected)
