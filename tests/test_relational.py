"""General relational helpers."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tally.operators import relational as R


def test_sql_over_view_with_parameters(spark):
    df = spark.createDataFrame([(1, 1), (2, 3), (3, 1)], "date int, quarter int")
    got = R.sql_over_view(spark, df, "dims", "SELECT date FROM dims WHERE quarter = :q", {"q": 1})
    assert sorted(r.date for r in got.collect()) == [1, 3]


def test_self_join_using_one_key(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "date int, v string")
    j = R.join_using(df, df, "date")
    assert j.columns == ["date", "v", "v"]
    assert sorted((r[0], r[1], r[2]) for r in j.select("date", "a.v", "b.v").collect()) == [(1, "a", "a"), (2, "b", "b")]


def test_count_preview_and_compacted_write(spark):
    df = spark.range(100).repartition(7)
    assert R.count_rows(df).first()["count"] == 100
    assert [r.id for r in R.preview(df, 3, [F.col("id").desc()]).collect()] == [99, 98, 97]
    path = tempfile.mkdtemp(prefix="tally-test-") + "/out"
    R.write_compacted(df, path, 2)
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) <= 2
    assert spark.read.parquet(path).count() == 100


def test_counter_map_round_trip(spark):
    df = spark.createDataFrame([(3, 5)], "c bigint, r bigint")
    m = df.select(R.counters_as_map(["clickCount", "rowCount"], [F.col("c"), F.col("r")]).alias("m"))
    r = m.select(R.counter_from_map(F.col("m"), "clickCount").alias("c"),
                 R.counter_from_map(F.col("m"), "missing").alias("x")).first()
    assert (r.c, r.x) == (3, 0)


def test_timestamp_text_parsing_rejects_impossible_dates(spark):
    df = spark.createDataFrame([("2015-01-01 23:23:23",), ("2016-02-30 00:00:00",)], "s string")
    got = [r.t for r in df.select(R.parse_timestamp_text(F.col("s"), strict=False).alias("t")).collect()]
    assert got == [dt.datetime(2015, 1, 1, 23, 23, 23), None]
    with pytest.raises(Exception):
        df.select(R.parse_timestamp_text(F.col("s"))).collect()


def test_create_table_as_select_refuses_an_existing_table(spark):
    from tally.session import unique_name, work_dir
    from tally.sinks.tables import create_table_as_select

    name = unique_name("ctas")
    create_table_as_select(spark.range(3), name, work_dir(spark, name))
    assert spark.table(name).count() == 3
    with pytest.raises(Exception):
        create_table_as_select(spark.range(3), name, work_dir(spark, name))
