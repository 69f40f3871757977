"""Finding passages of benchmark items in documents."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

#: Separators become spaces and A-Z lower case. What words are made of is
#: digits, letters and all bytes of characters beyond ASCII.
NORMAL = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 32
               for b in range(256))
#: UTF-8 bytes of items that one automaton holds at most; more items are
#: searched for by further automata over the same text.
AUTOMATON_BYTES = 16 << 20


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(NORMAL).split()


def item_windows(words: list[bytes], size: int) -> list[bytes]:
    """Every run of ``size`` words, or all words if they are fewer."""
    return [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []


def _automata(items: list[tuple[str, str]], size: int) -> Iterator[ahocorasick.Automaton]:
    """Automata over the items' windows, each between two spaces. A window's
    value is its number of words and the ids of all items that hold it."""
    block: dict[bytes, set[str]] = {}
    room = AUTOMATON_BYTES
    for i, (item, text) in enumerate(items):
        for window in item_windows(normal_words(text), size):
            block.setdefault(window, set()).add(item)
            room -= len(window)
        if block and (room <= 0 or i == len(items) - 1):
            found = ahocorasick.Automaton()
            for window, own in block.items():
                found.add_word(f" {window.decode('latin-1')} ", (window.count(b" ") + 1, len(window) + 2, tuple(own)))
            found.make_automaton()
            yield found
            block, room = {}, AUTOMATON_BYTES


def hit_words(words: list[bytes], automata: list[ahocorasick.Automaton]) -> tuple[np.ndarray, set[str]]:
    """Which words stand inside a window of some item, and those items' ids."""
    text = f" {b' '.join(words).decode('latin-1')} "
    edge, items = None, set()
    for automaton in automata:
        for end, (n, length, own) in automaton.iter(text):
            if edge is None:
                starts = np.cumsum([0, *(len(w) + 1 for w in words)])
                edge = np.zeros(len(words) + 1, np.int64)
            first = int(np.searchsorted(starts, end - length + 1))
            edge[first] += 1
            edge[first + n] -= 1
            items.update(own)
    if edge is None:
        return np.zeros(len(words), bool), items
    return np.cumsum(edge[:-1]) > 0, items


def _shared_items(docs: DataFrame, benchmark: DataFrame) -> Broadcast:
    rows = benchmark.select("item_id", "text").dropDuplicates().collect()
    return docs.sparkSession.sparkContext.broadcast(
        [(str(r.item_id), r.text) for r in rows if r.item_id is not None and normal_words(r.text)])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Words of ``docs`` (``doc_id, text``) that stand in a run of ``window``
    words of some benchmark item (``item_id, text``).

    Returns for each row of ``docs``: ``doc_id, n_words, n_hit``, ``item_ids``
    (sorted as strings) and ``spans``: character ranges [start, end) of the
    original text from the first to the last word of each run of hit words.
    Case of A-Z and everything but digits, letters and characters beyond ASCII
    are ignored. An item of fewer words is one window. Null or empty texts
    have no words; null or empty items match nothing. Repeated rows stay.

    The items are held by the driver and each worker; a benchmark is a fixed
    set that doesn't grow with the corpus. Beyond ``AUTOMATON_BYTES`` they are
    spread over several automata.
    """
    shared = _shared_items(docs, benchmark)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = list(_automata(shared.value, window))
        for batch in batches:
            total, hits, found, spans = [], [], [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                words = normal_words(text)
                hit, own = hit_words(words, automata)
                total.append(len(words))
                hits.append(int(hit.sum()))
                found.append(sorted(own))
                spans.append(_spans(text, hit) if own else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(hits, pa.int64()),
                 pa.array(found, pa.list_(pa.string())), pa.array(spans, pa.list_(pa.list_(pa.int64())))],
                names=["doc_id", "n_words", "n_hit", "item_ids", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_words long, n_hit long, item_ids array<string>, spans array<array<long>>")


def _spans(text: str, hit: np.ndarray) -> list[list[int]]:
    """Character ranges of the runs of hit words in the original text."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    inside = np.concatenate([[False], np.frombuffer(NORMAL, np.uint8)[raw] != 32, [False]])
    first, last = np.flatnonzero(~inside[:-1] & inside[1:]), np.flatnonzero(inside[:-1] & ~inside[1:])
    character = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    run = np.concatenate([[False], hit, [False]])
    return [[int(character[first[a]]), int(character[last[b - 1]])]
            for a, b in zip(np.flatnonzero(~run[:-1] & run[1:]), np.flatnonzero(run[:-1] & ~run[1:]))]
