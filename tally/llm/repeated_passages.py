"""Removing passages that occur in an earlier document, to the byte.

Passages are found in groups that can be searched apart from each other. Every
string of the minimum length goes to the group of the smallest hash of the short
runs of bytes in it, so equal strings meet in one group wherever they stand.
Neighbouring strings mostly have the same smallest hash and travel as one
snippet. Hashes that only one document has are dropped first; equal snippets
are then counted as one.

Within a group the snippets that have a string in common with others, by its hash,
are joined and their suffixes sorted. The common
prefixes of neighbouring suffixes follow from the Burrows-Wheeler transform, in
increasing order: intervals of suffixes that share a prefix are extended by the
byte before it, one byte a step, and the search ends at the minimum length.
What is then still in one interval starts with the same string.

A line that many documents have, each between other lines, makes a group of very
many different snippets. Every group that is too large for one task is divided
again in the same way, by the hashes of longer runs. These reach further into the
surroundings, so most parts are found in one document only and are dropped; the
others are sorted or divided once more. The last runs are whole strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.hashing import run_hashes
from tally.llm.staging import freed_shuffles, keep, only_keys

#: Bytes of the runs whose hashes choose the group.
RUN_BYTES = 20
#: Strings that one snippet holds at most.
SNIPPET_STRINGS = 64
#: Bytes of a text that are hashed at once, and of snippets from which sorting starts.
BLOCK_BYTES = 1 << 20
#: Different snippets from which on a group is divided.
GROUP_SNIPPETS = 2048
#: Ends a snippet; UTF-8 has no such byte.
END = 0xFF


def string_groups(data: np.ndarray, least: int, run: int = RUN_BYTES) -> np.ndarray:
    """For each string of ``least`` bytes in ``data`` the smallest hash of the
    runs of ``run`` bytes in it."""
    found = []
    for start in range(0, max(0, len(data) - least + 1), BLOCK_BYTES):
        low = run_hashes(data[start:start + BLOCK_BYTES + least - 1], min(run, least))
        width, wanted = 1, least - min(run, least) + 1
        while width < wanted:
            step = min(width, wanted - width)
            low = np.minimum(low[:-step], low[step:])
            width += step
        found.append(low)
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def snippets(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last string (inclusive) of each snippet of a text."""
    if not len(groups):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    change = np.concatenate([[0], np.flatnonzero(groups[1:] != groups[:-1]) + 1])
    ends = np.append(change[1:], len(groups))
    parts = -(-(ends - change) // SNIPPET_STRINGS)
    first = np.repeat(change, parts) + SNIPPET_STRINGS * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    return first, np.append(first[1:], len(groups)) - 1


def sorted_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes, sorted by their first ``depth`` bytes or more,
    and whether the first 8 bytes of each differ from those of the one before
    it. Suffixes that agree in ``depth`` bytes are in any order."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    # the first 8 bytes as one number, the first byte highest
    start = np.lib.stride_tricks.sliding_window_view(padded, 8)[:n].copy().view(">u8").ravel().astype(np.uint64)
    key, known = start, 8
    while True:
        order = np.argsort(key)
        ranked = key[order]
        new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
        if known >= depth or new.all():
            ranked = start[order]
            return order, np.concatenate([[True], ranked[1:] != ranked[:-1]])
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        key = rank * (n + 1)
        key[:-known] += rank[known:]
        known *= 2


def prefix_borders(text: np.ndarray, order: np.ndarray, parted: np.ndarray, known: int, least: int) -> np.ndarray:
    """Whether each sorted suffix shares fewer than ``least`` bytes with the one
    before it, if ``parted`` says whether it shares fewer than ``known``.

    ``before`` holds the Burrows-Wheeler transform. Its k-th occurrence of a
    byte belongs to the k-th suffix that starts with this byte; so two
    neighbours among these are one byte longer than the interval from which
    they were extended. In each step, neighbours are parted whose origins were
    parted before.
    """
    before = text[order - 1]
    origin = np.argsort(before, kind="stable").astype(np.int32)
    parted = parted.copy()
    open_ = np.flatnonzero(~parted).astype(np.int32)
    low, high = origin[open_ - 1], origin[open_]
    for _ in range(least - known):
        interval = np.cumsum(parted, dtype=np.int32)
        together = interval[low] == interval[high]
        if together.all():
            break
        parted[open_[~together]] = True
        open_, low, high = open_[together], low[together], high[together]
    return parted


def first_documents(texts: list[bytes], docs: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """For each string of ``least`` bytes in each text, the smallest of the
    ``docs`` of the texts that hold it. Returned as runs of neighbouring strings
    with the same one: number of the text, first string, end, document."""
    text = np.frombuffer(b"".join(t + bytes([END]) for t in texts), np.uint8)
    lengths = np.array([len(t) + 1 for t in texts])
    order, parted = sorted_suffixes(text, least)
    starts = np.flatnonzero(prefix_borders(text, order, parted, 8, least))
    number = np.repeat(np.arange(len(texts)), lengths)
    lowest = np.empty(len(text), np.int64)
    lowest[order] = np.repeat(np.minimum.reduceat(docs[number][order], starts), np.diff(np.append(starts, len(text))))

    place = np.arange(len(text)) - (np.cumsum(lengths) - lengths)[number]
    whole = place < (lengths - least)[number]
    number, place, lowest = number[whole], place[whole], lowest[whole]
    first = np.flatnonzero(np.concatenate([[True], (number[1:] != number[:-1]) | (lowest[1:] != lowest[:-1])]))
    last = np.append(first[1:], len(place)) - 1
    return number[first], place[first], place[last] + 1, lowest[first]


def with_repeats(texts: list[bytes], least: int) -> np.ndarray:
    """Numbers of the texts that have a string of ``least`` bytes which stands
    somewhere else too. Hashes tell: a text too many may be among them, but none is missing."""
    lengths = np.array([len(t) + 1 for t in texts])
    hashes = run_hashes(np.frombuffer(b"".join(t + bytes([END]) for t in texts), np.uint8), least)
    order = np.argsort(hashes)
    ranked = hashes[order]
    again = np.flatnonzero(ranked[1:] == ranked[:-1])
    # strings that reach over the end of a text have the byte END, and don't count
    found, ends = np.concatenate([order[again], order[again + 1]]), np.cumsum(lengths)
    number = np.searchsorted(ends, found, "right")
    return np.unique(number[found + least < ends[number]])


def _bytes(value) -> np.ndarray:
    return np.frombuffer((value.as_py() or "").encode("utf-8", "surrogatepass"), np.uint8)


def _groups_of(docs: DataFrame, least: int) -> DataFrame:
    """``doc_id, key``: the different groups of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                groups = [string_groups(_bytes(t), least) for t in part.column(1)]
                keys = [np.unique(g[snippets(g)[0]]) for g in groups]
                rows = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows)), pa.array(np.concatenate(keys).view(np.int64))], names=["doc_id", "key"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, key long")


def _of_several(keys: DataFrame) -> DataFrame:
    """The rows ``doc_id, key`` whose key has more than one row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, matched = None, False  # the last row may match the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
            key = rows.column(1).to_numpy()
            same = np.concatenate([[matched], key[1:] == key[:-1]])
            yield rows.slice(0, len(key) - 1).filter(pa.array(same[:-1] | same[1:]))
            held, matched = rows.slice(len(key) - 1), bool(same[-1])
        if matched:
            yield held

    return keys.repartition("key").sortWithinPartitions("key").mapInArrow(run, keys.schema)


def _snippets_of(docs: DataFrame, least: int) -> DataFrame:
    """Snippets of ``docs`` (``doc_id, version, text, keys``) in the groups ``keys``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows, key, at, snippet = [], [], [], []
                for i, (text, keys) in enumerate(zip(part.column(2), part.column(3))):
                    data = _bytes(text)
                    groups = string_groups(data, least)
                    first, last = snippets(groups)
                    wanted = np.isin(groups[first], keys.values.to_numpy().view(np.uint64))
                    raw = data.tobytes()
                    rows.append(np.full(int(wanted.sum()), i))
                    key.append(groups[first[wanted]])
                    at.append(first[wanted])
                    snippet += [raw[a:b + least] for a, b in zip(first[wanted].tolist(), last[wanted].tolist())]
                rows = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(rows), part.column(1).take(rows), pa.array(np.concatenate(key).view(np.int64)),
                     pa.array(np.concatenate(at).astype(np.int64)), pa.array(snippet, pa.binary())],
                    names=["doc_id", "version", "key", "at", "snippet"])

    return docs.select("doc_id", "version", "text", "keys").mapInArrow(
        run, "doc_id long, version long, key long, at long, snippet binary")


def _first_by_string(different: DataFrame, least: int) -> DataFrame:
    """For snippets ``key, snippet, first`` of groups that have several: the
    strings that a document before ``first`` has too, as runs ``[a, b)``, with the
    smallest such document. Only snippets with a repeated string are sorted."""
    def solve(table: pa.Table) -> pa.RecordBatch:
        table = table.take(pa.array(with_repeats(table["snippet"].to_pylist(), least)))
        if not len(table):
            return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 5, names=["key", "name", "a", "b", "first"])
        own = table["first"].to_numpy()
        row, a, b, first = first_documents(table["snippet"].to_pylist(), own, least)
        earlier = first < own[row]
        row, a, b, first = pa.array(row[earlier]), a[earlier], b[earlier], first[earlier]
        return pa.RecordBatch.from_arrays(
            [table["key"].combine_chunks().take(row), table["name"].combine_chunks().take(row), pa.array(a), pa.array(b), pa.array(first)],
            names=["key", "name", "a", "b", "first"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.column(1).nbytes
            if size < BLOCK_BYTES:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            keys = table["key"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))  # the last group may go on
            if cut:
                yield solve(table.slice(0, cut))
            held = table.slice(cut).to_batches()
            size = sum(b.column(1).nbytes for b in held) if cut else 0
        if held and (table := pa.Table.from_batches(held)).num_rows:
            yield solve(table)

    return (different.select("key", "snippet", "first", "name").repartition("key").sortWithinPartitions("key")
            .mapInArrow(run, "key long, name long, a long, b long, first long"))


def _parts_of(different: DataFrame, least: int, run_bytes: int) -> DataFrame:
    """``key, name, first, at, part_key, part``: the snippets divided by the
    hashes of longer runs, and where each part starts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                block = batch.slice(start, 4096)
                texts = block.column(3).to_pylist()
                lengths = np.array([len(t) for t in texts])
                begin, strings = np.cumsum(lengths) - lengths, lengths - least + 1
                groups = string_groups(np.frombuffer(b"".join(texts), np.uint8), least, run_bytes)
                row = np.repeat(np.arange(len(texts)), strings)
                at = np.arange(len(row)) - (np.cumsum(strings) - strings)[row]
                groups = groups[begin[row] + at]
                new = np.flatnonzero(np.concatenate([[True], (groups[1:] != groups[:-1]) | (row[1:] != row[:-1])]))
                last = np.append(new[1:], len(row)) - 1
                parts = [texts[i][a:b + least] for i, a, b in zip(row[new].tolist(), at[new].tolist(), at[last].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [*(block.column(i).take(pa.array(row[new])) for i in range(3)), pa.array(at[new]), pa.array(groups[new].view(np.int64)),
                     pa.array(parts, pa.binary())], names=["key", "name", "first", "at", "part_key", "part"])

    return different.select("key", "name", "first", "snippet").mapInArrow(
        run, "key long, name long, first long, at long, part_key long, part binary")


def _earlier(different: DataFrame, least: int, run: int) -> DataFrame:
    """For different snippets ``key, name, first, snippet`` the runs ``[a, b)`` of strings
    that a document before ``first`` has too, with the smallest such document. ``run`` is
    the length of the runs by which the snippets have been grouped."""
    sizes = different.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    different = keep(different.join(sizes, "key"), "different")
    # when the runs are whole strings, a group has one string, or a few that repeat one byte
    large = F.col("n") > GROUP_SNIPPETS if run < least else F.lit(False)
    runs = _first_by_string(different.where(~large), least)
    large = different.where(large)
    if large.isEmpty():
        return runs
    longer = run + (least - run + 1) // 2 if least - run >= 8 else least
    parts = keep(_parts_of(large, least, longer).withColumn("part_name", F.xxhash64("part")), "parts")
    shared = parts.groupBy("part_key").agg(F.min("first").alias("x"), F.max("first").alias("y")).where("x < y").select("part_key")
    parts = parts.join(shared, "part_key")
    again = keep(parts.groupBy(F.col("part_key").alias("key"), F.col("part_name").alias("name"))
                 .agg(F.min("first").alias("first"), F.first("part").alias("snippet")), "again")
    whole = again.select("key", "name", F.lit(0).cast("long").alias("a"), (F.octet_length("snippet") - least + 1).cast("long").alias("b"), "first")
    found = whole.unionByName(_earlier(again, least, longer)).select(
        F.col("key").alias("part_key"), F.col("name").alias("part_name"), "a", "b", F.col("first").alias("lowest"))
    return runs.unionByName(parts.join(found, ["part_key", "part_name"]).where("lowest < first").select(
        "key", "name", (F.col("at") + F.col("a")).alias("a"), (F.col("at") + F.col("b")).alias("b"), F.col("lowest").alias("first")))


def remove_repeated(docs: DataFrame, least: int = 50) -> DataFrame:
    """Cut from each document (``doc_id`` long, ``text``) every byte that stands
    in a string of ``least`` bytes that also starts in a document with a
    smaller id. ``least`` is 8 or more.

    Returns for each row ``doc_id, n_bytes, n_removed, n_spans`` (removed runs),
    ``spans`` (their places [a, b) in bytes) and ``kept``, the remaining UTF-8
    bytes. Strings are judged on the input, not on what is left of it; they
    never cross documents. A null text is empty. Rows that share an id never
    count as earlier than each other; rows without an id stay whole and don't
    count as earlier. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text")
    known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    with freed_shuffles(docs.sparkSession):
        spans = keep(_spans(known, least), "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, places, kept = [], [], [], []
            for text, own in zip(batch.column(1), batch.column(2).to_pylist()):
                raw = (text.as_py() or "").encode("utf-8", "surrogatepass")
                merged: list[list[int]] = []
                for a, b in sorted((s["a"], s["b"]) for s in own or []):
                    if merged and a <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], b)
                    else:
                        merged.append([a, b])
                edges = [0, *(x for s in merged for x in s), len(raw)]
                rest = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
                sizes.append(len(raw))
                removed.append(len(raw) - len(rest))
                places.append(merged)
                kept.append(rest)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array([len(m) for m in places], pa.int64()), pa.array(places, pa.list_(pa.list_(pa.int64()))),
                 pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "spans", "kept"])

    return docs.join(spans, ["doc_id", "version"], "left").select("doc_id", "text", "spans").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, spans array<array<long>>, kept binary")


def _spans(docs: DataFrame, least: int) -> DataFrame:
    """``doc_id, version, spans``: what to cut, in any order and overlapping."""
    size = F.octet_length("text").cast("long")
    named = docs.select("doc_id", "version", F.md5(F.encode("text", "utf-8")).alias("name"), size.alias("b"))
    first = named.groupBy("name").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = keep(named.join(first, "name").where("doc_id > first")
                  .select("doc_id", "version", F.lit(0).cast("long").alias("a"), "b").distinct(), "copies")
    singles = only_keys(docs, copies.select("doc_id", "version"), ["doc_id", "version"], without=True)

    wanted = keep(_of_several(_groups_of(singles, least)).groupBy("doc_id").agg(F.collect_list("key").alias("keys")), "groups")
    found = keep(_snippets_of(singles.join(wanted, "doc_id"), least).withColumn("name", F.xxhash64("snippet")), "snippets")

    different = keep(found.groupBy("key", "name").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.first("snippet").alias("snippet")), "snippet_groups")
    whole = different.where("first < last").select("key", "name", F.lit(0).cast("long").alias("a"), (F.octet_length("snippet") - least + 1).cast("long").alias("b"), "first")
    runs = (whole.unionByName(_earlier(different.drop("last"), least, min(RUN_BYTES, least)))
            .select("key", "name", F.col("a").alias("from"), F.col("b").alias("to"), "first"))
    cut = (found.select("key", "name", "doc_id", "version", "at").join(runs, ["key", "name"]).where("first < doc_id")
           .select("doc_id", "version", (F.col("at") + F.col("from")).alias("a"), (F.col("at") + F.col("to") + least - 1).alias("b")))
    return (cut.unionByName(copies.where(F.col("b") >= least)).groupBy("doc_id", "version")
            .agg(F.collect_list(F.struct("a", "b")).alias("spans")))
