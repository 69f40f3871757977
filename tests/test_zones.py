"""Zone-less timestamps give the same text, epochs and windows whatever the
session time zone, including wall-clock times in a daylight-saving gap."""

from __future__ import annotations

import datetime as dt

import pytest
from tally.operators import words as W


@pytest.fixture
def gap_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_windows_in_a_gap(gap_zone):
    spark = gap_zone
    lines = spark.createDataFrame([(1, dt.datetime(2024, 3, 10, 2, 20, 47), "a")], "seq bigint, ts timestamp_ntz, value string")
    r = W.window_counts(W.occurrences(lines, "ascii_words")).first()
    assert r.window_start == dt.datetime(2024, 3, 10, 2, 20, 45)
