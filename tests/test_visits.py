"""Visits, returning users and the refill of an external store, against plain loops. All events are made up."""

from __future__ import annotations

import datetime as dt
import json
import random
import sqlite3

import pytest

from tally.operators import clicks as C
from tally.sinks.hashes import FolderHashes, read_hashes, write_hashes

GAP = 1000


@pytest.fixture
def events(spark):
    return lambda rows: spark.createDataFrame(rows, "uid string, event_time long, click_count long")


def _records(spark, rows):
    """Topic records of (topic_partition, offset, uid, event_time, click_count)."""
    return spark.createDataFrame([(o, p, "t", None, json.dumps({"uid": u, "event_time": t, "click_count": n}), dt.datetime(2024, 3, 1))
                                  for p, o, u, t, n in rows], C.TOPIC_RECORD_SCHEMA)


def test_records_that_share_an_offset_count_once_in_runs(spark):
    records = _records(spark, [(0, 7, "a", 1, 1), (0, 7, "b", 9, 2), (1, 7, "a", 2, 1), (None, 7, "c", 3, 1), (None, 7, "c", 3, 1)])
    assert C.valid_clicks(records, in_runs=True).count() == C.valid_clicks(records).count() == 3


def _stored(folder):
    return sorted(row for file in folder.glob("*.db") for row in sqlite3.connect(file).execute("SELECT * FROM hashes"))


def test_refilled_store_keeps_counters_and_can_be_written_again(spark, tmp_path):
    totals = spark.createDataFrame([("new", 3, 2), ("both", 4, 1), ("half", 1, 1)], "uid string, click_count long, row_count long")
    state = spark.createDataFrame([("both", "0010", "5"), ("half", None, "7"), ("old", "007", None), ("gone", None, None), ("NEW", "1", "1")],
                                  "uid string, click_count string, row_count string")
    hashes, client = C.restored_hashes(totals, state), FolderHashes(str(tmp_path), 3)
    write_hashes(hashes, client, 3)
    expected = [("NEW", "clickCount", "1"), ("NEW", "rowCount", "1"), ("both", "clickCount", "14"), ("both", "rowCount", "6"),
                ("half", "clickCount", "1"), ("half", "rowCount", "8"), ("new", "clickCount", "3"), ("new", "rowCount", "2"), ("old", "clickCount", "007")]
    assert _stored(tmp_path) == expected
    write_hashes(hashes, client, 3)
    assert _stored(tmp_path) == expected
    assert sorted(map(tuple, read_hashes(hashes, client).collect())) == expected


def test_a_stored_counter_that_is_no_number_fails(spark):
    totals = spark.createDataFrame([], "uid string, click_count long, row_count long")
    state = spark.createDataFrame([("a", "1.5", "1")], "uid string, click_count string, row_count string")
    with pytest.raises(Exception, match="not a number: 1.5"):
        C.restored_hashes(totals, state).collect()


class _Failing:
    """A client that notes in a folder when connections open and close, and refuses one key."""

    def __init__(self, folder):
        self.folder = folder

    def connect(self):
        return _FailingConnection(self.folder)


class _FailingConnection:
    def __init__(self, folder):
        import uuid

        self.name = f"{folder}/{uuid.uuid4()}"
        open(f"{self.name}.open", "w").close()

    def put(self, key, fields):
        if key == "7":
            raise OSError("refused")

    def close(self):
        open(f"{self.name}.closed", "w").close()


def test_connections_are_given_back_after_errors(spark, tmp_path):
    hashes = spark.range(40).selectExpr("cast(id AS string) AS key", "map('a', 'b') AS fields")
    with pytest.raises(Exception, match="refused"):
        write_hashes(hashes, _Failing(str(tmp_path)), 4)
    assert len(list(tmp_path.glob("*.open"))) == len(list(tmp_path.glob("*.closed"))) > 0
