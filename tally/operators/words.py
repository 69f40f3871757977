"""Word counts over text lines (seq, ts, value).

A line delivered twice has the same seq and counts once; a null value gives
no tokens. Three tokenizers are in use: single-space tokens keeping case,
the same after lower-casing, and lower-cased ASCII words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.text import ascii_words, lower_space_tokens, space_tokens

TOKENIZERS: dict[str, Callable[[Column], Column]] = {
    "space": space_tokens,
    "lower_space": lower_space_tokens,
    "ascii_words": ascii_words,
}

# Lines per seq range when spreading one word's running count over tasks,
# and ranges per group of ranges for the counts carried between ranges.
DEFAULT_BUCKET_LINES = 1 << 16
RANGES_PER_GROUP = 1 << 12


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per seq (copies of a line are identical)."""
    return lines.dropDuplicates(["seq"])


def occurrences(lines: DataFrame, tokenizer: str = "space") -> DataFrame:
    """One row per token occurrence: seq, ts, position (1-based), word."""
    tok = TOKENIZERS[tokenizer]
    exploded = lines.select("seq", "ts", F.posexplode(tok(F.col("value"))).alias("pos", "word"))
    return exploded.select("seq", "ts", (F.col("pos") + 1).cast("int").alias("position"), "word")


def word_counts(occ: DataFrame) -> DataFrame:
    """Occurrences per word; counted per task before the shuffle, so a
    word present in most lines costs one row per task."""
    return occ.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def window_counts(occ: DataFrame, seconds: int = 5) -> DataFrame:
    """Occurrences per word in tumbling windows of ``seconds`` on ts,
    aligned to the epoch. Only the start of a window is shuffled; its end follows from it."""
    start = F.window("ts", f"{seconds} seconds").start
    g = occ.groupBy(start.alias("window_start"), "word").agg(F.count(F.lit(1)).alias("count"))
    end = F.col("window_start") + F.make_dt_interval(secs=F.lit(seconds))
    return g.select("window_start", end.alias("window_end"), "word", "count")


def fold_text(word: Column, count: Column) -> Column:
    """'start' followed by one '-(word,1)' per occurrence."""
    return F.concat(F.lit("start"), F.repeat(F.concat(F.lit("-("), word, F.lit(",1)")), count))


def window_folds(occ: DataFrame, seconds: int = 5) -> DataFrame:
    return fold_counts(window_counts(occ, seconds))


def fold_counts(counts: DataFrame) -> DataFrame:
    """Counts per window and word as folded text."""
    return counts.select("window_start", "window_end", "word",
                         fold_text(F.col("word"), F.col("count")).alias("folded"))


def running_counts(occ: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES,
                   ranges_per_group: int = RANGES_PER_GROUP) -> DataFrame:
    """For each occurrence, the count of its word so far, ordering
    occurrences by seq then position.

    A word found in most lines would put most rows into one task under a
    plain ``row_number`` over the word. Instead the lines are cut into seq
    ranges of ``bucket_lines``: occurrences are numbered within each
    (word, range), and the counts of the word's earlier ranges are added on
    top. Those carried counts come in two levels, within a group of
    ``ranges_per_group`` ranges and across groups, so no window holds more
    than ``ranges_per_group`` ranges or one row per group of a word.
    """
    b = occ.select("seq", "position", "word",
                   F.floor(F.col("seq") / F.lit(bucket_lines)).alias("_bucket"))
    per_bucket = (b.groupBy("word", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
                  .withColumn("_group", F.floor(F.col("_bucket") / F.lit(ranges_per_group))))
    per_group = per_bucket.groupBy("word", "_group").agg(F.sum("_n").alias("_gn"))
    group_before = per_group.select(
        "word", "_group",
        F.coalesce(F.sum("_gn").over(Window.partitionBy("word").orderBy("_group").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_gbefore"))
    within = per_bucket.select(
        "word", "_group", "_bucket",
        F.coalesce(F.sum("_n").over(Window.partitionBy("word", "_group").orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_wbefore"))
    before = within.join(group_before, ["word", "_group"]).select(
        "word", "_bucket", (F.col("_gbefore") + F.col("_wbefore")).alias("_before"))
    numbered = b.withColumn("_rn", F.row_number().over(
        Window.partitionBy("word", "_bucket").orderBy("seq", "position")))
    out = numbered.join(before, ["word", "_bucket"])
    count = F.col("_before") + F.col("_rn")
    return out.select("seq", "position", "word", count.cast("bigint").alias("count"))


def big_endian_long(n: Column) -> Column:
    """A non-negative count as 8 bytes, big-endian two's complement."""
    return F.unhex(F.lpad(F.hex(n), 16, "0"))
