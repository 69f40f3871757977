"""Strict modes fail the job on the first bad input; lenient modes set it
aside."""

from __future__ import annotations

import pytest

from tally.plans import calendar, clicks


def test_typed_text_strict_mode_fails_on_dirty_lines(spark, tables_dir):
    lenient = calendar.scan_text_typed(spark, tables_dir)
    assert lenient.where("NOT ok").count() > 0
    with pytest.raises(Exception, match="bad date line"):
        calendar.scan_text_typed(spark, tables_dir, strict=True).collect()


def test_partitioned_load_strict_mode_fails(spark, tables_dir):
    with pytest.raises(Exception, match="bad date line"):
        calendar.csv_to_partitioned_parquet(spark, tables_dir, strict=True)


def test_click_parsing_strict_mode_fails(spark, tables_dir):
    with pytest.raises(Exception, match="invalid click message"):
        clicks.parse_json_events(spark, tables_dir, strict=True)


def test_quarantine_holds_every_rejected_line(spark, tables_dir):
    import tempfile

    base = tempfile.mkdtemp(prefix="tally-test-")
    good = calendar.csv_to_partitioned_parquet(spark, tables_dir, output_dir=f"{base}/out",
                                               quarantine_dir=f"{base}/bad")
    total = spark.read.parquet(f"{tables_dir}/date_lines.parquet").count()
    assert good.count() + spark.read.parquet(f"{base}/bad").count() == total
