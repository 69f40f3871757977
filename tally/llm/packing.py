"""Packing documents into training sequences of a fixed number of tokens."""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tally.llm.staging import keep

#: Words whose ids a worker remembers.
REMEMBERED_WORDS = 300_000
#: Groups among which the pieces of one length are numbered.
NUMBERING_GROUPS = 64


def _byte_letters() -> dict[int, str]:
    """The character by which byte-level vocabularies write each byte: visible
    Latin-1 characters stand for themselves, the others follow from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordIds(dict):
    """Token ids (little-endian 32-bit) of what stands between two spaces.

    A tokenizer that splits texts at white space and between letters and
    punctuation gives a word the same ids in every text, so each word is
    encoded once. Lower-case words of letters go straight to the tokenizer's
    model; everything else goes through the whole tokenizer.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = _byte_letters()

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(".,;:!?")
        if core != word and core.lower().isalpha() and core.isalpha() and unicodedata.is_normalized("NFC", word):
            ids = self[core] + self[word[len(core):]]
        elif word.isascii() and word.isalpha() and word != word.lower():
            ids = self[word.lower()]
        elif word.isalpha() and word.islower() and unicodedata.is_normalized("NFC", word):
            written = word if word.isascii() else "".join(map(self.letters.get, word.encode()))
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(written)], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) < REMEMBERED_WORDS:
            self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0,
                  with_ids: bool = False) -> DataFrame:
    """The pieces of each document: ``doc_id, piece, start, length, ids_crc32``
    and, if asked for, ``ids`` (the piece's token ids). ``end_id`` closes each
    document; documents of more than ``capacity`` ids are cut."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = word_ids(tokenizer_path), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            at, piece, start, length, crc, ids = [], [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                whole = known.of_text(text.as_py() or "") + end
                for k, first in enumerate(range(0, len(whole), 4 * capacity)):
                    own = whole[first:first + 4 * capacity]
                    at.append(i)
                    piece.append(k)
                    start.append(first // 4)
                    length.append(len(own) // 4)
                    crc.append(zlib.crc32(own))
                    if with_ids:
                        ids.append(np.frombuffer(own, "<u4").astype(np.int32))
            columns = [batch.column(0).take(pa.array(at, pa.int64())), pa.array(piece, pa.int32()),
                       pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
        + ", ids array<int>" * with_ids)


def _exact_fill(left: np.ndarray, gap: int) -> list[int]:
    """One, two or three available lengths that add up to ``gap``, the longest
    first; empty if there are none. ``left`` counts the pieces of each length."""
    if left[gap]:
        return [gap]
    there = left[:gap + 1] > 0

    def pair(total: int, most: int) -> list[int]:
        a = np.arange((total + 1) // 2, min(total - 1, most) + 1)
        ok = a[there[a] & there[total - a] & ((2 * a != total) | (left[a] > 1))]
        return [int(ok[-1]), total - int(ok[-1])] if len(ok) else []

    if found := pair(gap, gap - 1):
        return found
    for a in np.flatnonzero(there)[::-1]:
        a = int(a)
        if 3 * a < gap:
            break
        left[a] -= 1
        there[a] = left[a] > 0
        rest = pair(gap - a, a)
        left[a] += 1
        there[a] = True
        if rest:
            return [a, *rest]
    return []


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """How to fill sequences from ``counts`` pieces of each length: pairs of
    {length: pieces of it in one sequence} and the number of such sequences.

    The longest pieces come first. Each gap is filled exactly by one, two or
    three pieces if there are such, else by the longest piece that fits, after
    which the rest of the gap is tried again. Where few lengths are left to
    choose from, exact fills can use up short pieces that are needed later; so
    the longest pieces that fit are also tried throughout, and the plan of
    fewer sequences is taken. As one decision serves as many
    sequences as the counts allow, the work depends on the number of lengths
    only, never on the number of pieces.
    """
    plans = [_fill(counts, capacity, exact) for exact in (True, False)]
    return min(plans, key=lambda plan: sum(n for _, n in plan))


def _fill(counts: dict[int, int], capacity: int, exact: bool) -> list[tuple[dict[int, int], int]]:
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            bin_, gap = {longest: 1}, capacity - longest
            left[longest] -= 1
            while gap:
                fill = _exact_fill(left, gap) if exact else []
                if not fill:
                    fits = np.flatnonzero(left[:gap + 1])
                    if not len(fits):
                        break
                    fill = [int(fits[-1])]
                for length in fill:
                    bin_[length] = bin_.get(length, 0) + 1
                    left[length] -= 1
                    gap -= length
            more = min(int(left[length]) // n for length, n in bin_.items())
            for length, n in bin_.items():
                left[length] -= more * n
            plan.append((bin_, more + 1))
    return plan


def _number_table(spark: SparkSession, names: list[str], rows: list[tuple[int, ...]]) -> DataFrame:
    """A table of integers. As an Arrow table it needs no Python processes on the
    executors, which a list of rows does."""
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return spark.createDataFrame(pa.table([pa.array(c) for c in columns], names=names))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                   with_ids: bool = False) -> DataFrame:
    """Place all documents (``doc_id, text``) in sequences of at most
    ``capacity`` token ids.

    Returns the pieces of ``cut_documents`` with ``sequence_id`` (numbers from
    0) and ``offset``, the piece's place in its sequence; pieces follow each
    other without gaps. A null or empty text is a document of the closing id
    alone. Repeated rows are packed each. Other columns of ``docs`` are
    ignored. An empty table gives no rows.

    Only the number of pieces of each length reaches the driver, which is at
    most ``capacity`` numbers. Pieces of one length are interchangeable, so
    they are numbered within their length, in groups of which none holds all
    pieces of a frequent length, and the number decides the sequence.
    """
    spark = docs.sparkSession
    pieces = keep(cut_documents(docs, tokenizer_path, capacity, end_id, with_ids), "pieces").withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(NUMBERING_GROUPS)))
    sizes = pieces.groupBy("length", "part").count().orderBy("length", "part").collect()
    counts: dict[int, int] = {}
    firsts = []
    for length, part, n in sizes:
        firsts.append((length, part, counts.get(length, 0)))
        counts[length] = counts.get(length, 0) + n

    places, sequence, used = [], 0, dict.fromkeys(counts, 0)
    for bin_, n in plan_sequences(counts, capacity):
        offset = 0
        for length, times in bin_.items():
            places.append((length, used[length], used[length] + n * times, times, sequence, offset))
            used[length] += n * times
            offset += length * times
        sequence += n

    first = _number_table(spark, ["length", "part", "first"], firsts)
    place = _number_table(spark, ["at_length", "low", "high", "times", "base", "shift"], places)
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    k = F.col("number") - F.col("low")
    return (pieces.withColumn("nth", F.row_number().over(within) - 1)
            .join(F.broadcast(first), ["length", "part"])
            .withColumn("number", F.col("first") + F.col("nth"))
            .join(F.broadcast(place), (F.col("length") == F.col("at_length")) & (F.col("number") >= F.col("low"))
                  & (F.col("number") < F.col("high")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids,
                    (F.col("base") + F.floor(k / F.col("times"))).alias("sequence_id"),
                    (F.col("shift") + k % F.col("times") * F.col("length")).alias("offset")))
