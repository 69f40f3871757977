"""Sets of word n-grams of many texts, as sorted hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tally.llm.hashing import mixed, text_bytes, word_hashes

#: Rows that are hashed at once.
BLOCK_ROWS = 256
#: Bytes other than white space.
IN_WORD = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

_U = np.uint64


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """For each text the sorted hashes of its different runs of ``size`` words.
    A text of fewer words has one, of all its words."""
    hashes, first = word_hashes(*text_bytes(texts), IN_WORD)
    place = mixed(np.arange(1, size + 1, dtype=np.uint64))
    n = max(0, len(hashes) - size + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(size):
        runs += mixed(hashes[k:k + n] + place[k])
    runs = mixed(runs)
    found = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= size:
            found.append(np.unique(runs[a:b - size + 1]))
        elif b > a:
            found.append(mixed(mixed(hashes[a:b] + place[:b - a]).sum(keepdims=True) + _U(b - a)))
        else:
            found.append(np.zeros(0, np.uint64))
    return found


def from_sets(docs: DataFrame, schema: str, make: Callable, size: int) -> DataFrame:
    """A row or more for each document, made from its set of runs of ``size``
    words. ``make(sets)`` gives for a block of documents the number of the
    document of each row (None: a row each) and the columns ``schema`` after the id."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                rows, columns = make(shingle_sets(part.column(1), size))
                names = ["doc_id", *(c.split()[0] for c in schema.split(", "))]
                ids = part.column(0) if rows is None else part.column(0).take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, *columns], names=names)

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, {schema}")


def longs(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit numbers as Spark's signed ones."""
    return pa.array(np.ascontiguousarray(values, np.uint64).view(np.int64), pa.int64())


def lists(sets: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, sets)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), longs(np.concatenate(sets)))


def set_digests(sets: list[np.ndarray]) -> list[pa.Array]:
    """Size of each set and two sums that only equal sets have in common."""
    sums = [[mixed(s + _U(salt)).sum(dtype=np.uint64) if len(s) else 0 for s in sets] for salt in (0, 5)]
    return [pa.array([len(s) for s in sets], pa.int64()), *(longs(np.array(x, np.uint64)) for x in sums)]
