"""Documents whose sets of word n-grams overlap: an exact Jaccard self-join.

The n-grams of a size band are dealt over segments by their hash. Two sets with
a Jaccard similarity of at least t differ in at most (1 - t) / t n-grams per
n-gram of the smaller one. If a set fills more segments than that, the two have
a filled segment in common, so equal segments find every pair of similar sets.

Each set needs as many segments as the difference may spoil and one more. It
takes the cheapest ones: those with the most n-grams that are rare in the whole
table, as these are shared least by chance. Because two sets rank their common
segments alike, the choice loses no pair, whichever n-grams count as rare. Small sets use half as many, larger segments, and besides each segment
the segment without each one of its n-grams; these equal each other where one
n-gram was added, removed or replaced, so that a segment is spoiled by two
differences, not by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.components import connected_components
from tally.llm.hashing import mixed
from tally.llm.set_links import confirmed, links_in_groups, set_table
from tally.llm.shingles import from_sets, longs, set_digests
from tally.llm.staging import freed_shuffles, keep, only_keys

#: Sets of a band with at most so many n-grams use segments with neighbourhoods.
SMALL_SETS = 32
#: Share of all documents from which on an n-gram counts as frequent. Their number is at most the mean size of a
#: document's set divided by this share, however many documents there are.
FREQUENT_SHARE = 0.004
#: Documents of a block in which an n-gram must be to be counted at all.
FREQUENT_IN_BLOCK = 3
#: Documents of a key that are compared with as many others at once.
BLOCK_MEMBERS = 2000

_U = np.uint64


def _allowed(smaller: int, percent: int) -> int:
    """In how many n-grams two sets may differ, of which the smaller one has
    ``smaller``, if their similarity is ``percent`` at least."""
    return smaller * (100 - percent) // percent


def _band_keys(tokens: np.ndarray, rare: np.ndarray, band: int, percent: int) -> np.ndarray:
    """Keys of one set, some of whose n-grams are marked as ``rare``, for the band of pairs whose smaller set has 2^band to
    2^(band+1) - 1 n-grams. Two such sets share a key if they are similar."""
    top = (2 << band) - 1
    differ = _allowed(min(len(tokens), top), percent)
    largest = top * 100 // percent
    small = largest <= SMALL_SETS
    spoiled = _allowed(top, percent)
    # enough segments to fill more than a difference may spoil, at about 2.4 or 4 n-grams in each
    segments = max(1, -(-largest // 4)) if small else spoiled + spoiled // 4 + 4
    keys = []
    for attempt in range(1000):
        own = mixed(tokens + _U(attempt + 1))
        order = np.argsort(own)
        own = own[order]
        segment = (own >> _U(32)) * _U(segments) >> _U(32)
        starts = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
        counts = np.diff(np.append(starts, len(own)))
        value = mixed(own)
        sums = np.add.reduceat(value, starts)
        name = mixed(segment[starts] + _U(segments * (attempt * 64 + band + 1) << 12))
        key = mixed(sums + name)
        if small:
            part = np.repeat(np.arange(len(starts)), counts)
            without = mixed((sums + name)[part] - value)[counts[part] > 1]
            keys.append(np.concatenate([key, without]))
            enough = np.minimum(counts, 2).sum() > differ
        else:
            weight = np.add.reduceat(rare[order].astype(np.int64), starts)
            keys.append(key[np.lexsort((key, -counts, -weight))[:differ + 1]])
            enough = len(starts) > differ
        # a set that is spread badly over the segments is dealt anew, until its differences can't spoil all
        if enough:
            break
    return np.unique(np.concatenate(keys))


def set_keys(tokens: np.ndarray, percent: int, frequent: np.ndarray = np.zeros(0, np.uint64)) -> np.ndarray:
    """Keys that two sets have in common if their similarity is ``percent`` or
    more. A set belongs to the band of its own size, and to the one below if
    a similar smaller set may be there. ``frequent`` (sorted) must be the same for
    all sets; it only decides how often dissimilar sets share a key."""
    if not len(tokens):
        return tokens
    at = np.searchsorted(frequent, tokens)
    rare = np.append(frequent, _U(0))[at] != tokens if len(frequent) else np.ones(len(tokens), bool)
    smallest = -(-len(tokens) * percent // 100)
    bands = range(smallest.bit_length() - 1, len(tokens).bit_length())
    return np.concatenate([_band_keys(tokens, rare, band, percent) for band in bands])


def _digests(sets):
    tokens, counts = np.unique(np.concatenate(sets), return_counts=True)
    often = counts >= FREQUENT_IN_BLOCK
    # what is frequent in a block of documents goes with its first row
    common = [[{"token": int(t), "n": int(n)} for t, n in zip(tokens[often].view(np.int64), counts[often])]]
    return None, [*set_digests(sets), pa.array(common + [None] * (len(sets) - 1), pa.list_(pa.struct([("token", pa.int64()), ("n", pa.int64())])))]


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Join all rows of ``docs`` (``doc_id`` long, ``text``) whose sets of runs
    of ``size`` words have a Jaccard similarity of ``percent`` or more.

    Returns for each row ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id that it reaches over such links. Words
    are what stands between ASCII white space; A-Z count as a-z. Null and
    empty texts have no n-grams and no links. Rows that share an id are one
    document when links are followed; rows without an id have no component.
    Other columns are ignored.

    Equal sets are grouped first. The different ones are linked by shared
    keys: within a key, each document is compared with the first one, and what
    is then in one component needs no more comparisons. Documents of a key
    that are still apart are compared by sketches, in blocks of bounded size;
    only links that join them become rows, and are confirmed on whole sets.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    with freed_shuffles(spark):
        sized = _sized(docs, size)
        full = sized.where("n_shingles > 0 AND doc_id IS NOT NULL")
        first = full.groupBy("n_shingles", "low", "high").agg(F.min("doc_id").alias("first"))
        copies = keep(full.join(first, ["n_shingles", "low", "high"]).where("doc_id <> first")
                      .select(F.col("doc_id").alias("a"), F.col("first").alias("b")), "copies")
        links = copies.unionByName(_links(docs, copies, _frequent(sized), size, percent))
        found = connected_components(links)
    return (sized.join(found, sized["doc_id"] == found["node"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def _sized(docs: DataFrame, size: int) -> DataFrame:
    return keep(from_sets(docs, "n_shingles long, low long, high long, common array<struct<token:long,n:long>>",
                          _digests, size), "sets")


def exact_links(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a, b`` that connect all similar ones of ``docs``, which have ids and few equal sets."""
    return _links_of(docs, docs, _frequent(_sized(docs, size)), size, percent)


def _frequent(sized: DataFrame) -> np.ndarray:
    """Sorted hashes of the n-grams that are in at least ``FREQUENT_SHARE`` of
    the documents, by the counts of all blocks."""
    least = max(FREQUENT_IN_BLOCK, sized.count() * FREQUENT_SHARE)
    rows = (sized.select(F.explode("common").alias("c")).groupBy("c.token").agg(F.sum("c.n").alias("n"))
            .where(F.col("n") >= least).select("token").toPandas())
    return np.sort(rows["token"].to_numpy(np.int64).view(np.uint64))


def _links(docs: DataFrame, copies: DataFrame, frequent: np.ndarray, size: int, percent: int) -> DataFrame:
    """Links ``a, b`` that connect all similar documents with different sets."""
    spare = copies.select(F.col("a").alias("doc_id")).distinct().join(
        copies.select(F.col("b").alias("doc_id")), "doc_id", "left_anti")
    singles = only_keys(docs.where("doc_id IS NOT NULL"), spare, "doc_id", without=True)
    return _links_of(singles, docs, frequent, size, percent)


def _links_of(singles: DataFrame, docs: DataFrame, frequent: np.ndarray, size: int, percent: int) -> DataFrame:
    """Links between the ``singles`` among ``docs``."""
    common = docs.sparkSession.sparkContext.broadcast(frequent)

    def keys(sets):
        own = [set_keys(s, percent, common.value) for s in sets]
        return np.repeat(np.arange(len(own)), [len(k) for k in own]), [longs(np.concatenate(own))]

    by_key = Window.partitionBy("key")
    shared = keep(from_sets(singles, "key long", keys, size)
                  .withColumn("first", F.min("doc_id").over(by_key)).withColumn("last", F.max("doc_id").over(by_key))
                  .where("first < last").select("key", "doc_id", "first"), "keys")
    shared = keep(_without_repeats(shared), "groups")

    sets = set_table(only_keys(docs, shared.select("doc_id").distinct(), "doc_id"), size)
    near = keep(confirmed(shared.where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
                          .distinct(), sets, percent), "near")

    # what the first comparison left apart; two documents alone have been compared
    component = connected_components(near)
    label = sets.join(component, sets["doc_id"] == component["node"], "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("component"), "n", "sketch")
    rest = shared.select("key", "doc_id").join(label.select("doc_id", "component"), "doc_id")
    split = (rest.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("members"))
             .where("x < y AND members > 2").select("key", F.ceil(F.col("members") / BLOCK_MEMBERS).cast("int").alias("blocks")))
    members = _in_blocks(shared.select("key", "doc_id").join(split, "key")).join(label, "doc_id")
    return near.unionByName(confirmed(keep(links_in_groups(members, percent), "pairs"), sets, percent))


def _without_repeats(shared: DataFrame) -> DataFrame:
    """Rows ``key, doc_id, first`` of one key for each set of documents. Documents
    that have a passage in common share many keys, which all lead to the same pairs."""
    def total(salt: int):
        return F.sum(F.shiftright(F.xxhash64("doc_id", F.lit(salt)), 32)).alias(f"sum{salt}")

    members = ["first", "last", "n", "sum1", "sum2"]
    one = (shared.groupBy("key").agg(F.first("first").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"), total(1), total(2))
           .groupBy(members).agg(F.min("key").alias("key")).select("key"))
    return only_keys(shared, keep(one, "one_key"), "key")


def _in_blocks(members: DataFrame) -> DataFrame:
    """``group, doc_id`` from ``key, blocks, doc_id``. The documents of a key are
    dealt over its blocks, and each two blocks meet in one group, so no group
    has more than about 2 * ``BLOCK_MEMBERS`` rows."""
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    return (members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "doc_id"))
