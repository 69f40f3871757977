"""Reordering documents so that a model learns to fill a gap in the middle.

A text is cut at two units (lines, for instance) in prefix, middle and suffix, and
written with a marker before each part and the middle last. Where it is cut
depends on the document's id only, so that a repeated run gives the same output.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.hashing import text_bytes

#: Bytes of a text whose units and characters are counted together.
BLOCK_BYTES = 4096
#: Bytes of output that are handed on at once, but for longer texts.
OUTPUT_BYTES = 16 << 20


@dataclass(frozen=True)
class Markers:
    """What stands before prefix, suffix and middle."""
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        own = list(enumerate([self.prefix, self.suffix, self.middle]))
        overlap = any(a[-k:] == b[:k] for i, a in own for j, b in own for k in range(1, min(len(a), len(b)) + (i != j)))
        if overlap or any(i != j and a in b for i, a in own for j, b in own):
            raise ValueError("markers must not be empty, equal or overlap each other")


class CountTree:
    """Running totals over the blocks of a text: a Fenwick tree of how many lines
    end in a block and how many characters begin there."""

    def __init__(self, data: np.ndarray):
        self.data = data
        starts = np.arange(0, max(len(data), 1), BLOCK_BYTES)
        ends = (data == 0x0A) if len(data) else np.zeros(1, bool)
        begins = (data & 0xC0) != 0x80 if len(data) else np.zeros(1, bool)
        totals = np.cumsum([np.add.reduceat(x, starts, dtype=np.int64) for x in (ends, begins)], axis=1)
        totals = np.concatenate([np.zeros((2, 1), np.int64), totals], axis=1)
        place = np.arange(1, totals.shape[1])
        # a node holds the sum of as many blocks as its lowest set bit says
        self.nodes = np.concatenate([np.zeros((2, 1), np.int64), totals[:, 1:] - totals[:, place - (place & -place)]], axis=1)
        self.lines, self.characters = totals[:, -1].tolist()
        self.units = self.lines + int(len(data) > 0 and data[-1] != 0x0A)

    def cut(self, unit: int) -> tuple[int, int]:
        """Bytes and characters of the first ``unit`` units."""
        if unit <= 0:
            return 0, 0
        if unit > self.lines:
            return len(self.data), self.characters
        block, left, characters = 0, unit, 0
        step = 1 << (self.nodes.shape[1] - 1).bit_length()
        while step:  # the last block before which fewer lines end
            there = block + step
            if there < self.nodes.shape[1] and self.nodes[0, there] < left:
                block = there
                left -= int(self.nodes[0, there])
                characters += int(self.nodes[1, there])
            step >>= 1
        own = self.data[block * BLOCK_BYTES:(block + 1) * BLOCK_BYTES]
        end = int(np.flatnonzero(own == 0x0A)[left - 1]) + 1
        return block * BLOCK_BYTES + end, characters + int(((own[:end] & 0xC0) != 0x80).sum())


def choices(doc_id: int | None, seed: int) -> tuple[int, int, int, int]:
    """Four numbers that decide about a document."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[k:k + 4], "big") for k in range(0, 16, 4))


def reorder(doc_id: int | None, data: np.ndarray, seed: int, percent: int, suffix_first: int,
            markers: tuple[bytes, bytes, bytes]) -> tuple[int, str, int | None, int | None, list[bytes]]:
    """Number of units, form, characters of prefix and middle, and the output in parts."""
    tree, raw = CountTree(data), data.tobytes()
    h1, h2, h3, h4 = choices(doc_id, seed)
    if not raw or h3 % 100 >= percent or any(m in raw for m in markers):
        return tree.units, "plain", None, None, [raw]
    low, high = sorted((h1 % (tree.units + 1), h2 % (tree.units + 1)))
    (a, before), (b, until) = tree.cut(low), tree.cut(high)
    prefix, suffix, middle = markers
    if h4 % 100 < suffix_first:
        form, parts = "spm", [suffix, raw[b:], prefix, raw[:a], middle, raw[a:b]]
    else:
        form, parts = "psm", [prefix, raw[:a], suffix, raw[b:], middle, raw[a:b]]
    return tree.units, form, before, until - before, parts


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50,
                   markers: Markers = Markers()) -> DataFrame:
    """Reorder ``percent`` of the ``docs`` (``doc_id, text``) by lines.

    Returns for each row ``doc_id``, ``n`` (lines), ``form`` ('psm': prefix,
    suffix, middle; 'spm': suffix, prefix, middle, for ``suffix_first`` percent;
    'plain': as it was), ``prefix_chars`` and ``middle_chars`` (code points; null
    if plain) and ``output``. Empty and null texts and texts that hold a marker
    stay plain; a null text gives an empty output. Rows that share an
    id are cut by the same numbers, each in its own text; rows without an id are treated like
    one id. Other columns are ignored. An empty table gives no rows.

    Whole texts are cut, however long. Any task may be repeated.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    marks = tuple(m.encode() for m in (markers.prefix, markers.suffix, markers.middle))

    def output(ids: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
        n, form, prefix, middle, parts = zip(*rows)
        ends = np.cumsum([0, *(sum(map(len, p)) for p in parts)])
        text = pa.LargeStringArray.from_buffers(len(rows), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(b"".join(x for p in parts for x in p)))
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
             text if ends[-1] >= 1 << 31 else text.cast(pa.string())],
            names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_bytes(batch.column(1))
            ids, rows, size, first = batch.column(0).to_pylist(), [], 0, 0
            for i in range(batch.num_rows):
                rows.append(reorder(ids[i], data[at[i]:at[i + 1]], seed, percent, suffix_first, marks))
                size += int(at[i + 1] - at[i])
                if size >= OUTPUT_BYTES or i == batch.num_rows - 1:
                    yield output(batch.column(0).slice(first, len(rows)), rows)
                    rows, size, first = [], 0, i + 1

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text from which ``output`` was made."""
    any_marker = "|".join(f"\\Q{m}\\E" for m in (markers.prefix, markers.suffix, markers.middle))
    # what stands before the first marker is empty
    part = F.split(output, any_marker, 4)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))
