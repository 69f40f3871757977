"""Catalog expansion, CSV round trip and course report hand cases."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from tally.operators import courses as C

CATALOG_SCHEMA = ("type string, level string, title string, url string, image_path string, image_url string, "
                  "student string, introduction string, in_time timestamp_ntz")


def test_course_report_hand_case(spark):
    rows = [("java", "basic", 10), ("java", "basic", 5), ("java", "advanced", 7), ("web", "basic", 3)]
    good = spark.createDataFrame(rows, "type string, level string, student bigint")
    groups = C.course_groups(good)
    ordered = [tuple(r) for r in C.top_groups(groups, 20).collect()]
    assert ordered == [(1, "web", "basic", 3, 1), (2, "java", "basic", 15, 2), (3, "java", "advanced", 7, 1)]
    totals = C.level_totals(groups)
    report = {tuple(r) for r in C.report(groups, totals).collect()}
    assert ("web", "basic", 3, 1, 18, 3) in report and ("java", "advanced", 7, 1, 7, 1) in report
    right = C.right_join_totals(groups, C.with_unknown_levels(totals))
    misses = sorted((r.level, r.left_text) for r in right.where(F.col("type").isNull()).collect())
    assert misses == [("未知", "No this Skill"), ("未知1", "No this Skill")]
    lookup = totals.where(F.col("level") != "advanced").select(
        "level", F.lit("x").alias("payload"), F.lit(0).alias("_order"))
    dup = lookup.unionByName(lookup.select("level", F.lit("y").alias("payload"), F.lit(1).alias("_order")))
    got = {(r.type, r.level): r.level_info for r in C.lookup_totals(groups, dup).collect()}
    assert got == {("web", "basic"): "y", ("java", "basic"): "y", ("java", "advanced"): "No match"}


def test_course_report_from_a_real_folder(spark):
    import os

    from tally.plans import courses

    root = tempfile.mkdtemp(prefix="tally-test-")
    os.makedirs(f"{root}/in_time=2017-01-01")
    # Course lines made up for the test, with a CRLF ending, a bad line and a marker file.
    with open(f"{root}/in_time=2017-01-01/part-0", "w", newline="") as f:
        f.write("java,basic,t,u,p,i,10,x,2017-01-01\r\njava,basic,t,u,p,i,5\n\nbad,line\nweb,basic,t,u,p,i,3\n")
    with open(f"{root}/in_time=2017-01-01/_SUCCESS", "w") as f:
        f.write("java,basic,t,u,p,i,1000\n")
    out = tempfile.mkdtemp(prefix="tally-test-")
    got = {tuple(r) for r in courses.course_report_from_folder(spark, root, f"{out}/r", f"{out}/q").collect()}
    assert got == {("java", "basic", 15, 2, 18, 3), ("web", "basic", 3, 1, 18, 3)}
    assert [r.line for r in spark.read.parquet(f"{out}/q").collect()] == ["bad,line"]
    assert sorted(r.value for r in spark.read.text(f"{out}/r").collect()) == ["java,basic,15,2,18,3", "web,basic,3,1,18,3"]
