"""Compacted text tables, merged exports, cleaned catalogs and received words. All contents are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from tally.operators import courses as C
from tally.operators import exports as X
from tally.plans import files, words
from tally.streaming import words as SW

CATALOG_SCHEMA = ("type string, level string, title string, url string, image_path string, image_url string, "
                  "student string, introduction string, in_time timestamp_ntz")


@pytest.mark.parametrize("target", [20, 100, 10 ** 6])
def test_compacted_days_have_few_full_files(spark, tmp_path, target):
    rng = random.Random(target)
    rows = [(f"2017-01-0{d}", f"/t/in_time=2017-01-0{d}/f{i}",
             rng.choice(["", "\n", "a\r\n\nb", "".join("é" * rng.randrange(15) + "\n" for _ in range(rng.randrange(20)))])) for d in (1, 2) for i in range(25)]
    got = files.compact_text(spark.createDataFrame(rows, "in_time string, path string, content string"), target, str(tmp_path / "out")).collect()
    expected = Counter((day, line) for day, _, text in rows if text for line in text.removesuffix("\n").split("\n"))
    assert Counter((r.in_time, r.line) for r in got) == expected
    sizes = defaultdict(Counter)
    for r in got:
        sizes[r.in_time][r.file] += len(r.line.encode()) + 1
    for day in sizes.values():
        assert len(day) <= math.ceil(day.total() / target) and max(day.values()) <= target + 31


def test_compacted_table_has_the_lines_of_the_landing_folder(spark, tables_dir):
    got = files.write_compacted(spark, tables_dir)
    old = (files.read_landing(spark, tables_dir).where("path RLIKE '^/landing/courses/in_time=[^/]+/[^/_.][^/]*$' AND content <> ''")
           .selectExpr("sum(size(split(regexp_replace(content, '\\\\n\\\\z', ''), '\\\\n'))) AS n").first().n)
    assert got.count() == old and got.select("in_time", "file").distinct().count() == got.select("in_time").distinct().count()


def test_words_received_in_windows_add_up(spark, tables_dir, tmp_path):
    totals = words.stream_socket_word_count(spark, tables_dir, str(tmp_path / "store"))
    windows = SW.read_windows(spark, str(tmp_path / "store"))
    assert windows.where("window_end <> window_start + INTERVAL 5 SECONDS").count() == 0
    assert windows.groupBy("word").sum("count").exceptAll(totals).count() == 0


def test_enrolments_beyond_64_bits_fail(spark):
    line = "a,b,t,u,p,i,99999999999999999999,x,2017-01-01"
    with pytest.raises(Exception, match="does not fit in 64 bits: 9999"):
        C.parse_course_lines(spark.createDataFrame([("f", line)], "path string, line string")).collect()
    split = X.split_export(spark.createDataFrame([("f", line.replace(",", "|"))], "path string, line string"))
    with pytest.raises(Exception, match="does not fit in 64 bits: 9999"):
        X.parse_export(split).collect()


def test_history_of_courses_over_the_nights(spark):
    nights = [dt.datetime(2020, 1, day) for day in (1, 2, 4, 5, 9)]
    # values shown each night; "-" is a night without the course, None a null title
    shown = {"same": "aaaaa", "changes": "aabba", "gap": "a-aa-", "null": [None, None, "a", None, None], "ends": "aa---"}
    empty = [None] * 7
    rows = [(night, *empty[:2], title, url, *empty[:4], None)
            for url, titles in shown.items() for night, title in zip(nights, titles) if title != "-"]
    schema = ("listed_at timestamp_ntz, type string, level string, title string, url string, image_path string, "
              "image_url string, student string, introduction string, in_time timestamp_ntz")
    calendar = spark.createDataFrame([(n,) for n in nights], "listed_at timestamp_ntz")
    found = X.course_versions(spark.createDataFrame(rows, schema), calendar).select("url", "title", "valid_from", "valid_to")
    n = [*nights, None]
    expected = [("same", "a", n[0], None), ("changes", "a", n[0], n[2]), ("changes", "b", n[2], n[4]), ("changes", "a", n[4], None),
                ("gap", "a", n[0], n[1]), ("gap", "a", n[2], n[4]), ("null", None, n[0], n[2]), ("null", "a", n[2], n[3]),
                ("null", None, n[3], None), ("ends", "a", n[0], n[2])]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
