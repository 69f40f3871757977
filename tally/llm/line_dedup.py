"""Removing lines that occur earlier in the corpus, equal or with one word
changed, added or left out.

Two such lines become equal when the differing words are taken out of both. So
each line is known by the hashes of its variants, and equal variants are joined.
This is done twice: first with variants that leave out one or two neighbouring
phrases, which are few, then, for lines that meet another one so, with variants
that leave out one word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.hashing import mixed, text_bytes, word_hashes
from tally.llm.staging import free_name, freed_shuffles, keep, only_keys

#: A phrase ends after a word whose hash is divisible by this.
PHRASE_WORDS = 8
#: Documents that are hashed at once.
BLOCK_ROWS = 256
IN_WORD = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

_U = np.uint64
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)


def _power(base: int, n: int) -> np.ndarray:
    powers = np.full(n + 1, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class _Lines:
    """The words of many lines, from which hashes of lines without some of
    their words follow by a few sums."""

    def __init__(self, hashes: np.ndarray, first: np.ndarray):
        self.hashes, self.first = hashes, first
        self.counts = np.diff(first)
        self.line = np.repeat(np.arange(len(self.counts)), self.counts)
        self.longest = int(self.counts.max(initial=0))
        place = np.arange(len(hashes)) - first[self.line]
        self.sums = np.concatenate([[_U(0)], np.cumsum(mixed(hashes) * _power(_BASE, self.longest)[place])])

    def without(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Hashes of the lines of words ``a`` without the words from a up to b."""
        line = self.line[a]
        start, end = self.first[line], self.first[line + 1]
        tail = (self.sums[end] - self.sums[b]) * _power(_INVERSE, self.longest)[b - a]
        return mixed(self.sums[a] - self.sums[start] + tail + (self.counts[line] - (b - a)).astype(np.uint64))

    def whole(self) -> np.ndarray:
        return mixed(self.sums[self.first[1:]] - self.sums[self.first[:-1]] + self.counts.astype(np.uint64))

    def second(self) -> np.ndarray:
        """Another hash of each line; lines that agree in both are equal."""
        place = np.arange(len(self.hashes)) - self.first[self.line]
        sums = np.concatenate([[_U(0)], np.cumsum(mixed(self.hashes + mixed(place.astype(np.uint64))))])
        return sums[self.first[1:]] - sums[self.first[:-1]]


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64), pa.int64())


def _lines_of(texts: pa.Array) -> tuple[_Lines, np.ndarray, np.ndarray]:
    """All lines of the texts, the text that each is from, and its number there."""
    data, offsets = text_bytes(texts)
    breaks = np.flatnonzero(data == 0x0A) + 1
    text = np.concatenate([np.arange(len(texts)), np.searchsorted(offsets, breaks - 1, "right") - 1])
    order = np.lexsort((np.concatenate([offsets[:-1], breaks]), text))
    starts, text = np.concatenate([offsets[:-1], breaks])[order], text[order]
    number = np.arange(len(text)) - np.searchsorted(text, np.arange(len(texts)))[text]
    return _Lines(*word_hashes(data, np.append(starts, len(data)), IN_WORD)), text, number


def _phrase_variants(lines: _Lines, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For lines of at least ``least`` words: line numbers and hashes of the
    line and of what is left without a phrase or two neighbouring ones. Of lines of
    one or two phrases nothing may be left; then there is no variant, and the third array marks them."""
    if not len(lines.hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(len(lines.counts), bool)
    last = np.zeros(len(lines.hashes), bool)
    last[lines.first[1:][lines.counts > 0] - 1] = True
    b = np.flatnonzero(last | (lines.hashes % _U(PHRASE_WORDS) == 0)) + 1
    a = np.concatenate([[0], b[:-1]])
    two = np.flatnonzero(lines.line[a[:-1]] == lines.line[a[1:]])
    line = np.concatenate([np.arange(len(lines.counts)), lines.line[a], lines.line[a[two]]])
    keys = np.concatenate([lines.whole(), lines.without(a, b), lines.without(a[two], b[two + 1])])
    left_out = np.concatenate([np.zeros(len(lines.counts), np.int64), b - a, b[two + 1] - a[two]])
    wanted = (lines.counts[line] >= least) & (lines.counts[line] > left_out)
    few = (np.bincount(lines.line[a], minlength=len(lines.counts)) <= 2) & (lines.counts >= least)
    return line[wanted], keys[wanted], few


def _read_lines(docs: DataFrame, min_words: int, near_words: int) -> DataFrame:
    """A row for each line of at least ``min_words`` words."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(start, BLOCK_ROWS)
                lines, text, number = _lines_of(batch.column(2))
                # a line may differ by one word from one that is shorter by it
                owner, keys, few = _phrase_variants(lines, near_words - 1)
                order = np.argsort(owner, kind="stable")
                ends = np.searchsorted(owner[order], np.arange(len(lines.counts) + 1))
                chosen = pa.array(np.flatnonzero(lines.counts >= min_words))
                variants = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), _long(keys[order]))
                columns = [batch.column(0).take(pa.array(text)), batch.column(1).take(pa.array(text)),
                           pa.array(number, pa.int32()), _long(lines.whole()),
                           _long(lines.second()), variants, pa.array(few)]
                yield pa.RecordBatch.from_arrays([c.take(chosen) for c in columns],
                                                 names=["doc_id", "version", "line", "low", "high", "variants", "few"])

    return docs.select("doc_id", "version", "text").mapInArrow(
        run, f"doc_id {id_type}, version long, line int, low long, high long, variants array<long>, few boolean")


def one_edit_apart(a: list, b: list) -> bool:
    """Whether one word changed, added or left out makes ``a`` into ``b``, or
    none."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def _words(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").lower().split()


def _word_variants(lines: DataFrame) -> DataFrame:
    """Keys of each line (``doc_id, line, text``) by which it meets every line
    that is one edit apart. The key's ``role`` is 0 for the line as it is and 1
    for it without a word, which match each other only; and 2 for the line
    without a word and with that word's place, which matches its like."""
    id_type = lines.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(start, BLOCK_ROWS)
                own = _Lines(*word_hashes(*text_bytes(batch.column(2)), IN_WORD))
                a = np.arange(len(own.hashes))
                rest = own.without(a, a + 1)
                place = (a - own.first[own.line]).astype(np.uint64)
                owner = pa.array(np.concatenate([np.arange(batch.num_rows), own.line, own.line]))
                roles = np.repeat(np.array([0, 1, 2], np.int32), [batch.num_rows, len(a), len(a)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(owner), batch.column(1).take(owner), pa.array(roles),
                     _long(np.concatenate([own.whole(), rest, mixed(rest + mixed(place + _U(1)))]))],
                    names=["doc_id", "line", "role", "key"])

    return lines.select("doc_id", "line", "text").mapInArrow(run, f"doc_id {id_type}, line int, role int, key long")


def _near_lines(docs: DataFrame, lines: DataFrame, near_words: int) -> DataFrame:
    """Lines ``doc_id, line, version`` that are one edit apart from an earlier
    line and have ``near_words`` words at least; of equal lines only the first is looked at.
    Lines of one or two phrases all go to the second comparison, whose keys are spread evenly."""
    at, by_key = F.struct("doc_id", "line"), Window.partitionBy("key")
    first = (lines.where(F.size("variants") > 0).groupBy("low", "high")
             .agg(F.min(at).alias("at"), F.first("variants").alias("variants"), F.first("few").alias("few")))
    met = keep(first.where("few").select("at.doc_id", "at.line").unionByName(
               first.select("at.doc_id", "at.line", F.explode("variants").alias("key"))
               .withColumn("a", F.min(at).over(by_key)).withColumn("b", F.max(at).over(by_key))
               .where("a < b").select("doc_id", "line")).distinct(), "met")

    texts = keep(only_keys(docs, met.select("doc_id").distinct(), "doc_id")
                 .select("doc_id", "version", F.posexplode(F.split("text", "\n")).alias("line", "text"))
                 .join(met, ["doc_id", "line"]).distinct(), "lines")
    whole, shorter, replaced = (F.min(F.when(F.col("role") == r, at)).over(by_key) for r in (0, 1, 2))
    found = (_word_variants(texts)
             .withColumn("before", F.when(F.col("role") == 0, shorter).when(F.col("role") == 1, whole).otherwise(replaced))
             .where(F.col("before") < at).groupBy("doc_id", "line").agg(F.min("before").alias("before")))

    @F.pandas_udf("boolean")
    def near(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([len(x) >= near_words and one_edit_apart(x, y) for x, y in zip(a.map(_words), b.map(_words))], dtype=bool)

    other = texts.select(at.alias("before"), F.col("text").alias("before_text"))
    return (found.join(texts, ["doc_id", "line"]).join(other, "before").where(near("text", "before_text"))
            .select("doc_id", "version", "line"))


def remove_repeated_lines(docs: DataFrame, min_words: int = 4, near_words: int = 8) -> DataFrame:
    """``docs`` without the lines that an earlier document, or an earlier line
    of the same one, has already.

    Lines end at line feeds and are compared by their words, A-Z as a-z. A line
    of at least ``min_words`` words goes if an earlier line is equal; one of at
    least ``near_words`` words also if one edit of a word separates them.
    Earlier means a smaller ``doc_id``, then a smaller line number. Lines are
    judged on the input, not on what is left of it. Shorter lines stay.

    All rows and columns are kept; ``text`` and ``n_chars`` are set anew, and
    ``n_removed`` counts the lines that went. Null texts, rows without an id
    and repeated rows of one document (which count as one) lose no line to
    themselves.
    """
    version, gone_lines = free_name(docs, "version"), free_name(docs, "gone")
    docs = docs.withColumn(version, F.xxhash64("text"))
    with freed_shuffles(docs.sparkSession):
        known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
            "doc_id", F.col(version).alias("version"), "text")
        lines = keep(_read_lines(known, min_words, near_words), "lines")
        at = F.struct("doc_id", "line")
        first = lines.groupBy("low", "high").agg(F.min(at).alias("first"), F.count("*").alias("n")).where("n > 1")
        equal = (lines.select("low", "high", "doc_id", "version", "line").join(first, ["low", "high"])
                 .where(F.col("first") < at).select("doc_id", "version", "line"))
        gone = keep(equal.unionByName(_near_lines(known, lines, near_words)).distinct()
                    .groupBy("doc_id", F.col("version").alias(version)).agg(F.collect_list("line").alias(gone_lines)), "gone")

    @F.pandas_udf("string")
    def without_lines(text: pd.Series, lines: pd.Series) -> pd.Series:
        """Texts without the numbered lines; null where there are none."""
        out = []
        for own, numbers in zip(text, lines):
            if own is not None:
                dropped = set(numbers)
                own = "\n".join(line for i, line in enumerate(own.split("\n")) if i not in dropped)
            out.append(own)
        return pd.Series(out, dtype=object)

    found = F.col(gone_lines)
    text = F.coalesce(without_lines(F.when(found.isNotNull(), F.col("text")), found), F.col("text"))
    return (docs.join(gone, ["doc_id", version], "left").withColumn("text", text)
            .withColumn("n_chars", F.length("text").cast("long"))
            .withColumn("n_removed", F.when(found.isNull(), 0).otherwise(F.size(found)))
            .drop(version, gone_lines))
