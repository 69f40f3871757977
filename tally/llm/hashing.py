"""Hashes of the words of many texts at once, on arrays instead of strings."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes over which word hashes are computed at once, but for longer words.
BLOCK_BYTES = 1 << 20

_U = np.uint64


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over all 64 bits (the finalizer of splitmix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64) * _U(2) + _U(1)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number modulo 2^64, and their inverses."""
    base = 0x9E3779B97F4A7C15
    rows = []
    for x in (base, pow(base, -1, 1 << 64)):
        powers = np.full(n, x, np.uint64)
        powers[0] = 1
        rows.append(np.multiply.accumulate(powers))
    return rows[0], rows[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts
    (with the end at last). Nulls are empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    _, at, data = texts.buffers()
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(at, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_places(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of all texts start and end. ``in_word`` says for each
    byte value whether it belongs to words; none goes on in the next text."""
    n = len(data)
    edge = np.zeros(n + 2, bool)
    edge[offsets] = True
    edge[[0, n]] = True
    inside = in_word[data]
    before = np.concatenate([[False], inside[:-1]]) if n else inside
    after = np.concatenate([inside[1:], [False]]) if n else inside
    starts = np.flatnonzero(inside & (edge[:n] | ~before))
    ends = np.flatnonzero(inside & (edge[1:n + 1] | ~after)) + 1
    return starts, ends


def word_hashes(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray,
                lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word, and where each text's words start.

    ``in_word`` says for each byte value whether it belongs to words; with
    ``lower``, A-Z count as a-z. A word's hash depends on its bytes only: it
    is a difference of running sums, scaled back to the start of the text.
    """
    starts, ends = word_places(data, offsets, in_word)
    return place_hashes(data, starts, ends, lower), np.searchsorted(starts, offsets)


def place_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """The hashes of words whose places are known, in the order of the text."""
    hashes = np.zeros(len(starts), np.uint64)
    values = _byte_values()
    if lower:
        values = values.copy()
        values[0x41:0x5B] = values[0x61:0x7B]
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + BLOCK_BYTES, "right")))
        begin, end = int(starts[first]), int(ends[last - 1])
        power, inverse = _powers(max(BLOCK_BYTES, end - begin))
        sums = np.zeros(end - begin + 1, np.uint64)
        np.cumsum(values[data[begin:end]] * power[:end - begin], out=sums[1:])
        s, e = starts[first:last] - begin, ends[first:last] - begin
        hashes[first:last] = mixed((sums[e] - sums[s]) * inverse[s])
        first = last
    return hashes


def run_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` bytes; ``data`` has a few million
    bytes at most."""
    n = len(data)
    if n < size:
        return np.zeros(0, np.uint64)
    power, inverse = _powers(max(BLOCK_BYTES, n))
    sums = np.zeros(n + 1, np.uint64)
    np.multiply(_byte_values()[data], power[:n], out=sums[1:])
    np.cumsum(sums, out=sums)
    runs = sums[size:] - sums[:-size]
    runs *= inverse[:len(runs)]
    # the low bits depend on few of the bytes' bits; this step mixes them with the others
    runs ^= runs >> _U(32)
    runs *= _U(0x94D049BB133111EB)
    return runs
