"""Splitting and tokenizing keep the documented edge cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from tally.functions.text import (ascii_words, drop_final_cr, is_digits, lower_space_tokens,
                                  render_delimited, space_tokens, split_trailing_dropped, strict_int)
from tally.sources.text import csv_fields


def _one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("s")).alias("r")).first()["r"]


def test_split_drops_only_trailing_empty_pieces(spark):
    def split(c):
        return split_trailing_dropped(c, ",")

    assert _one(spark, split, "a,,b,,") == ["a", "", "b"]
    assert _one(spark, split, ",,") == []
    assert _one(spark, split, "") == [""]
    assert _one(spark, split, ",a") == ["", "a"]
    assert _one(spark, split, None) is None


def test_space_tokens_keep_inner_and_leading_empties(spark):
    assert _one(spark, space_tokens, " a  b ") == ["", "a", "", "b"]
    assert _one(spark, space_tokens, "   ") == []
    assert _one(spark, space_tokens, "") == [""]
    assert _one(spark, space_tokens, "A\tb\r") == ["A\tb\r"]


def test_lower_tokens_and_ascii_words(spark):
    assert _one(spark, lower_space_tokens, "Ab CD") == ["ab", "cd"]
    assert _one(spark, ascii_words, "Café a_b 中文 X1") == ["caf", "a_b", "x1"]
    assert _one(spark, ascii_words, "") == []


def test_final_cr_and_digit_checks(spark):
    assert _one(spark, drop_final_cr, "a\r") == "a"
    assert _one(spark, drop_final_cr, "a\rb") == "a\rb"
    assert _one(spark, is_digits, "42") is True
    assert _one(spark, is_digits, "42\n") is False
    assert _one(spark, is_digits, " 42") is False
    assert _one(spark, lambda c: strict_int(c), "-7") == -7
    assert _one(spark, lambda c: strict_int(c), "99999999999") is None
    assert _one(spark, lambda c: strict_int(c), " 7") is None


def test_render_delimited_writes_null_text(spark):
    df = spark.createDataFrame([("a", None, 3)], "x string, y string, z int")
    line = df.select(render_delimited([F.col("x"), F.col("y"), F.col("z")], "|").alias("l")).first()["l"]
    assert line == "a|null|3"


def test_csv_fields_may_hold_commas_in_quotes(spark):
    # made up for the test
    lines = ['"a,b",1', '"say ""x, y""",2', '5" pipe,3', ',4', 'c,5,', '"a,b,6']
    rows = csv_fields(spark.createDataFrame([(x,) for x in lines], "line string"), ["name", "n"], ["n"]).collect()
    assert [(r.name, r.n) for r in rows if r.reason is None] == [
        ("a,b", 1), ('say "x, y"', 2), ('5" pipe', 3), (None, 4), ("c", 5)]
    assert [r.line for r in rows if r.reason] == ['"a,b,6']
