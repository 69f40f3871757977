"""Near copies among documents by a forest of sorted MinHash signatures.

Each document has a few signatures of several values. Of two documents, a value
agrees as often as their sets of word n-grams overlap, so near copies begin
with the same values in some of the signatures. Each signature gives an order of
all documents in which those with a long common prefix are neighbours.

A run of documents with the same first values is a region, in which all are
compared with each other. A region with too many documents for that is crowded. It is
divided by the next value, and so on; the first documents of the parts are compared
with each other in its place. So the depth follows the density of the documents.
Documents that agree in all values are compared in pieces that overlap. Spark sorts the
crowded regions by range, which splits them evenly however many documents are alike;
where a region goes on in the next partition, the documents around the border form one more.

What is divided loses links. So the documents of crowded regions are also joined with
each other by their whole sets (:func:`tally.llm.jaccard_join.exact_links`), which finds all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.components import connected_components
from tally.llm.hashing import mixed
from tally.llm.jaccard_join import exact_links
from tally.llm.set_links import confirmed, links_in_groups, set_table
from tally.llm.shingles import from_sets, set_digests
from tally.llm.staging import freed_shuffles, keep, only_keys

#: Orders of the documents, and values of the signature that each order sorts by. Two documents
#: with a similarity of s miss each other in all regions with a probability of (1 - s^3)^16.
ORDERS, VALUES = 16, 6
#: Values in which the documents of a region agree at least.
LEAST_DEPTH = 3
#: Documents of a region that are compared with each other; with more, it is crowded.
REGION_DOCUMENTS = 512

_U = np.uint64


def signatures(sets: list[np.ndarray], orders: int = ORDERS, values: int = VALUES) -> np.ndarray:
    """A row of ``orders * values`` 16-bit numbers for each set (zeros if it is
    empty): hashes of its smallest members under so many rankings."""
    found = np.zeros((len(sets), orders * values), ">u2")
    full = np.flatnonzero([len(s) > 0 for s in sets])
    if len(full):
        tokens = np.concatenate([sets[i] for i in full])
        starts = np.cumsum([0, *(len(sets[i]) for i in full[:-1])])
        factors = mixed(np.arange(1, 2 * orders * values + 1, dtype=np.uint64)).reshape(2, -1)
        for k, (factor, salt) in enumerate(factors.T):
            least = np.minimum.reduceat((tokens ^ salt) * (factor | _U(1)), starts)
            found[full, k] = mixed(least + salt) >> _U(48)
    return found


def regions(common: np.ndarray, least: int, deepest: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Divide sorted rows in regions of ``most`` rows, and one more at most.

    ``common`` says in how many leading values each row agrees with the one before.
    Returns row numbers and, for each, the number of a region; a row may be in several.
    """
    rows, regions_ = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    total = 0

    def add(own: np.ndarray, new: np.ndarray) -> None:
        """Rows that form one region from each ``new`` one on, in pieces if it is long."""
        nonlocal total
        if not len(own):
            return
        start = np.maximum.accumulate(np.where(new, np.arange(len(own)), 0))
        place = np.arange(len(own)) - start
        piece = total + np.cumsum(new | (place % most == 0)) - 1
        # the first row of a further piece also ends the piece before
        both = (place > 0) & (place % most == 0)
        rows.extend([own, own[both]])
        regions_.extend([piece, piece[both] - 1])
        total = int(piece[-1]) + 1

    left = np.arange(len(common))
    for depth in range(least, deepest + 1):
        if not len(left):
            break
        new = common[left] < depth
        new[0] = True
        sizes = np.diff(np.append(np.flatnonzero(new), len(left)))[np.cumsum(new) - 1]
        large = (sizes > most) & (depth < deepest)
        own = (sizes > 1) & ~large
        add(left[own], new[own])
        first = large & (new | (common[left] < depth + 1))
        add(left[first], new[first])
        left = left[large]
    return np.concatenate(rows), np.concatenate(regions_)


def _places(signed: DataFrame, orders: int, values: int) -> DataFrame:
    """``key, region, doc_id`` from ``doc_id, signature``: where each document stands in each order."""
    width = 2 * values
    order = F.explode(F.sequence(F.lit(0), F.lit(orders - 1)))
    key = F.expr(f"concat(unhex(lpad(hex(order), 4, '0')), substring(signature, order * {width} + 1, {width}))")
    return (signed.withColumn("order", order).select(key.alias("key"), "doc_id")
            .select("key", F.xxhash64(F.substring("key", 1, 2 + 2 * LEAST_DEPTH)).alias("region"), "doc_id"))


def _in_parts(places: DataFrame, values: int) -> DataFrame:
    """``group, doc_id`` from ``key, doc_id``: the members of the parts of crowded regions."""
    least = LEAST_DEPTH + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        held, size, made, begun = [], 0, 0, False

        def rows(group, doc) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(group, pa.int64()), pa.array(doc, pa.int64())], names=["group", "doc_id"])

        def solve(table: pa.Table, last: bool) -> tuple[int, list[pa.RecordBatch]]:
            nonlocal made, begun
            key = np.frombuffer(b"".join(table["key"].to_pylist()), ">u2").reshape(len(table), -1)
            doc = table["doc_id"].to_numpy()
            common = np.concatenate([[0], np.logical_and.accumulate(key[1:] == key[:-1], axis=1).sum(axis=1)])
            starts = np.flatnonzero(common < least)
            cut = len(doc) if last else int(starts[-1])
            if not cut:
                return 0, []
            at, region = regions(common[:cut], least, values + 1, REGION_DOCUMENTS)
            found = [rows((part << 32) + made + region, doc[at])]
            made += int(region.max()) + 1 if len(region) else 0
            if not begun:  # the region at the border to the partition before
                end = starts[1] if len(starts) > 1 else cut
                found.append(rows(np.full(min(end, REGION_DOCUMENTS), -part - 1), doc[:min(end, REGION_DOCUMENTS)]))
            begun = True
            if last:
                own = doc[max(starts[-1], cut - REGION_DOCUMENTS):cut]
                found.append(rows(np.full(len(own), -part - 2), own))
            return cut, found

        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= 100_000:
                table = pa.Table.from_batches(held)
                cut, found = solve(table, False)
                yield from found
                held = table.slice(cut).to_batches()
                size = 0
        if held and len(table := pa.Table.from_batches(held)):
            yield from solve(table, True)[1]

    parts = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (places.select("key", "doc_id").repartitionByRange(parts, "key", "doc_id").sortWithinPartitions("key", "doc_id")
            .mapInArrow(run, "group long, doc_id long"))


def near_copies(docs: DataFrame, size: int = 3, percent: int = 85, orders: int = ORDERS, values: int = VALUES) -> DataFrame:
    """Group all rows of ``docs`` (``doc_id`` long, ``text``) whose sets of runs of
    ``size`` words have a Jaccard similarity of ``percent`` or more.

    Returns for each row ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (the smallest id that it reaches over such links) and
    ``kept``, which is true for one id of each group. Words are what stands
    between ASCII white space; A-Z count as a-z. Null and empty texts have no
    n-grams and no links. Rows that share an id are one document when links
    are followed; rows without an id have no component and are kept. Other
    columns are ignored. An empty table gives no rows.

    All links are confirmed on the whole sets. Documents with equal sets are
    grouped first, and only one of them is compared with others.
    """
    docs = docs.select("doc_id", "text")
    with freed_shuffles(docs.sparkSession):
        signed = keep(from_sets(docs, "n_shingles long, low long, high long, signature binary", lambda sets: (
            None, [*set_digests(sets), pa.array([s.tobytes() for s in signatures(sets, orders, values)], pa.binary())]), size), "signatures")
        full = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
        first = full.groupBy("n_shingles", "low", "high").agg(F.min("doc_id").alias("first"))
        copies = keep(full.join(first, ["n_shingles", "low", "high"]).where("doc_id <> first")
                      .select(F.col("doc_id").alias("a"), F.col("first").alias("b")), "copies")
        spare = copies.select(F.col("a").alias("doc_id")).distinct().join(
            copies.select(F.col("b").alias("doc_id")), "doc_id", "left_anti")
        singles = only_keys(full, spare, "doc_id", without=True)

        places = _places(singles.select("doc_id", "signature"), orders, values)
        sizes = places.groupBy("region").agg(F.count("*").alias("n")).where("n > 1")
        shared = keep(places.join(sizes, "region"), "places")
        members = shared.where(F.col("n") <= REGION_DOCUMENTS).select(F.col("region").alias("group"), "doc_id")
        crowded = shared.where(F.col("n") > REGION_DOCUMENTS)
        links = copies
        if not crowded.isEmpty():
            members = keep(members.unionByName(_in_parts(crowded, values)), "regions")
            links = links.unionByName(exact_links(only_keys(docs, crowded.select("doc_id").distinct(), "doc_id"), size, percent))
        sets = set_table(only_keys(docs, members.select("doc_id").distinct(), "doc_id"), size)
        pairs = keep(links_in_groups(members.join(sets.select("doc_id", "n", "sketch"), "doc_id")
                                     .withColumn("component", F.col("doc_id")), percent), "pairs")
        found = connected_components(links.unionByName(confirmed(pairs, sets, percent)))
    component = F.coalesce("component", "doc_id")
    return (signed.join(found, signed["doc_id"] == found["node"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))
