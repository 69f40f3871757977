"""Finding similar sets within groups of candidates, without a row for every pair.

Each document takes a sketch of fixed size to its groups: for each of some
thousand classes of n-grams, whether it has an odd number of them. Two sketches
differ in no more classes than their sets in n-grams, and in hardly fewer where
the sets are small beside the number of classes; of larger sets a sample is
sketched. So a task can tell which documents of a group are surely similar,
perhaps, or not. It joins the surely similar ones and returns one link for each
two that it joins. Pairs that are perhaps similar are returned only if their
documents have not been joined by other links. In the end whole sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.hashing import mixed
from tally.llm.shingles import from_sets, lists
from tally.llm.staging import keep

#: Classes of n-grams in a sketch; each document has two sketches.
SKETCH_BITS = 4096
#: N-grams from which on only each second one is sketched, from twice as many each fourth, and so on.
SAMPLED_FROM = 4096
#: Standard deviations by which sampled sets may seem less similar than they are.
DEVIATIONS = 7

_U = np.uint64


def _odd_classes(tokens: np.ndarray) -> np.ndarray:
    odd = np.bincount((tokens % _U(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8))


def _level(n):
    """How often the n-grams of a set of ``n`` are halved before they are sketched."""
    return np.maximum(np.log2(np.maximum(n, 1) * 2.0 / SAMPLED_FROM).astype(np.int64), 0)


def set_sketch(tokens: np.ndarray) -> bytes:
    """Two sketches of a set. The second one is of half the sample of the first, so
    that sets of different samples can be compared; small sets, which need
    none, have a second one of the whole set with other classes."""
    level = int(_level(len(tokens)))
    order = mixed(tokens + _U(77))
    if 2 * len(tokens) < SAMPLED_FROM:
        parts = [tokens, order]
    else:
        parts = [tokens[order < _U((1 << 64 - k) - 1)] for k in (level, level + 1)]
    return b"".join(_odd_classes(p).tobytes() for p in parts)


def _compared(n: np.ndarray, sketch: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether rows ``a`` and ``b`` may be similar, and whether they surely are."""
    bits, levels = SKETCH_BITS, _level(n)
    level = np.maximum(levels[a], levels[b])
    small = 2 * np.maximum(n[a], n[b]) < SAMPLED_FROM
    differ = np.bitwise_count(sketch[a, (levels[b] > levels[a]).astype(int)]
                              ^ sketch[b, (levels[a] > levels[b]).astype(int)]).sum(axis=1, dtype=np.int64)
    if small.any():
        other = np.bitwise_count(sketch[a[small], 1] ^ sketch[b[small], 1]).sum(axis=1, dtype=np.int64)
        differ[small] = np.maximum(differ[small], other)
    most = (n[a] + n[b]) * (100 - percent) // (100 + percent)

    # n-grams of the difference that fall in one class hide each other in pairs
    hidden = differ * differ / (2.0 * bits)
    root = np.sqrt(hidden)
    by_chance = np.where(small, np.where(hidden < 0.001, 1, np.where(hidden < 0.045, 2, hidden + 3.3 * root + 1)), hidden + 5 * root + 2)
    maybe = differ <= most
    surely = (most - differ) // 2 + 1 >= by_chance

    # with samples, the number of n-grams in the difference is only known roughly
    if (sampled := level > 0).any():
        mean = most[sampled] / 2.0 ** level[sampled]
        spread = DEVIATIONS * np.sqrt(mean)

        def odd(m):
            rest = np.exp(-2 * m / bits)
            return bits / 2 * (1 - rest), DEVIATIONS * np.sqrt(np.maximum(bits / 4 * (1 - rest ** 2) - m * rest ** 2, 0)) + 1

        middle, more = odd(mean + spread)
        maybe[sampled] = differ[sampled] <= middle + more
        middle, more = odd(np.maximum(mean - spread, 0))
        surely[sampled] = differ[sampled] <= middle - more
    return maybe & (np.minimum(n[a], n[b]) * 100 >= np.maximum(n[a], n[b]) * percent), surely


def group_links(group: np.ndarray, doc: np.ndarray, component: np.ndarray, n: np.ndarray, sketch: np.ndarray,
                percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within the groups of adjoining rows. Documents of one
    component are linked already. In all groups at once, the first document is
    compared with the others, then the second one, and so on."""
    order = np.lexsort((doc, group))
    group, doc, component, n, sketch = group[order], doc[order], component[order], n[order], sketch[order]
    first = np.searchsorted(group, group)
    # a component has a label in each group
    label = np.unique(np.stack([first, component], axis=1), axis=0, return_inverse=True)[1].ravel()
    rows, step = np.arange(len(doc)), 0
    sure, perhaps = [], []
    while len(rows := rows[rows > first[rows] + step]):
        pivot = first[rows] + step
        apart = label[rows] != label[pivot]
        a, b = pivot[apart], rows[apart]
        if len(a):
            maybe, surely = _compared(n, sketch, a, b, percent)
            perhaps.append(np.stack([a, b])[:, maybe & ~surely])
            a, b = a[maybe & surely], b[maybe & surely]
            old, one = np.unique(label[b], return_index=True)
            if len(one):
                sure.append(np.stack([a[one], b[one]]))
                now = np.arange(label.max() + 1)
                now[old] = label[a[one]]
                label = now[label]
        step += 1
    open_ = np.concatenate([np.zeros((2, 0), np.int64), *perhaps], axis=1)
    pairs = np.concatenate([open_[:, label[open_[0]] != label[open_[1]]], *sure], axis=1)
    pairs = np.unique(np.sort(doc[pairs], axis=0), axis=1)
    return pairs[0], pairs[1]


def set_table(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n, tokens, sketch`` of all ``docs``, kept."""
    return keep(from_sets(docs, "n long, tokens array<long>, sketch binary", lambda sets: (
        None, [pa.array([len(s) for s in sets], pa.int64()), lists(sets), pa.array([set_sketch(s) for s in sets], pa.binary())]),
        size), "tokens")


def links_in_groups(members: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b``, to be confirmed, that connect the similar documents of each
    group. ``members`` has ``group, doc_id, component, n, sketch``; a
    group has a few thousand rows at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in _and_end(batches):
            if batch is not None:
                held.append(batch)
            table = pa.Table.from_batches(held) if held else None
            if table is None or not len(table):
                continue
            group = table["group"].to_numpy()
            # the last group may go on in the next batch
            cut = len(table) if batch is None else int(np.searchsorted(group, group[-1]))
            held = table.slice(cut).to_batches()
            if cut:
                now = table.slice(0, cut)
                sketch = np.frombuffer(b"".join(now["sketch"].to_pylist()), np.uint64).reshape(cut, 2, -1)
                a, b = group_links(*(now[c].to_numpy() for c in ("group", "doc_id", "component", "n")), sketch, percent)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return (members.select("group", "doc_id", "component", "n", "sketch").repartition("group").sortWithinPartitions("group")
            .mapInArrow(run, "a long, b long").distinct())


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose whole sets have the similarity. Sets travel only
    for pairs that their sketches leave."""
    @F.pandas_udf("boolean")
    def may_be(na: pd.Series, nb: pd.Series, x: pd.Series, y: pd.Series) -> pd.Series:
        both = np.frombuffer(b"".join([*x, *y]), np.uint64).reshape(2 * len(x), 2, -1)
        at = np.arange(len(x))
        return pd.Series(_compared(np.concatenate([na, nb]), both, at, at + len(x), percent)[0])

    def side(name: str, column: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(name), F.col("n").alias(f"n{name}"), F.col(column).alias(f"{column}_{name}"))

    close = (pairs.join(side("a", "sketch"), "a").join(side("b", "sketch"), "b")
             .where(may_be("na", "nb", "sketch_a", "sketch_b")).select("a", "b"))
    both = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return (close.join(side("a", "tokens"), "a").join(side("b", "tokens"), "b")
            .where(both * 100 >= (F.col("na") + F.col("nb") - both) * percent).select("a", "b"))
