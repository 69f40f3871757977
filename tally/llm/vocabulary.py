"""Vocabularies as minimal acyclic transducers, which give each term its place in
lexicographic order.

Terms that begin alike share states, and so do terms that end alike. Each
transition knows how many terms come before the ones behind it; the sum of these
numbers along a term's path is its place, or ordinal.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tally.llm.hashing import mixed

_U = np.uint64


@dataclass(frozen=True)
class Transducer:
    """``keys`` holds state * 256 + byte of all transitions, sorted; ``following``
    and ``before`` the next state and the terms to add. State ``start`` is the first one."""
    keys: np.ndarray
    following: np.ndarray
    before: np.ndarray
    final: np.ndarray
    start: int
    size: int

    @classmethod
    def of_terms(cls, terms: list[bytes]) -> Transducer:
        """From different terms of one byte or more, sorted by their bytes."""
        lengths = np.array([len(t) for t in terms], np.int64)
        data = np.frombuffer(b"".join(terms), np.uint8)
        at = np.cumsum(lengths) - lengths
        common = _common_prefixes(data, at, lengths)

        # Prefixes of equal length, the longest first. A prefix is known by the first term that has it; what may
        # follow it is summed up in a hash, so prefixes with the same continuations become one state.
        child = np.zeros(0, np.int64)
        child_hash, child_count = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        hashes, finals, edges = [], [], []
        for depth in range(int(lengths.max(initial=0)), -1, -1):
            node = np.flatnonzero((common < depth) & (lengths >= depth)) if depth else np.zeros(1, np.int64)
            final = lengths[node] == depth if len(terms) else np.zeros(1, bool)
            parent = np.searchsorted(node, child, "right") - 1
            byte = data[at[child] + depth].astype(np.uint64)
            own = final.astype(np.uint64)
            np.add.at(own, parent, mixed(child_hash + (byte + _U(1)) * _U(0x9E3779B97F4A7C15)))
            own = mixed(own + _U(3))
            # terms before a transition: those of its elder siblings, and the prefix itself
            sums = np.cumsum(child_count) - child_count
            first = np.searchsorted(parent, parent)
            before = sums - sums[first] + final[parent] if len(child) else child_count
            edges.append((own[parent], byte, child_hash, before))
            count = final.astype(np.int64)
            np.add.at(count, parent, child_count)
            hashes.append(own)
            finals.append(final)
            child, child_hash, child_count = node, own, count

        states, place = np.unique(np.concatenate(hashes), return_index=True)
        source, byte, target, before = (np.concatenate(x) for x in zip(*edges))
        keys, one = np.unique(np.searchsorted(states, source) * 256 + byte.astype(np.int64), return_index=True)
        return cls(keys, np.searchsorted(states, target[one]).astype(np.int32), before[one],
                   np.concatenate(finals)[place], int(np.searchsorted(states, child_hash[0])), len(terms))

    @property
    def nbytes(self) -> int:
        return sum(x.nbytes for x in (self.keys, self.following, self.before, self.final))

    def ordinals(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The ordinal of each word ``data[start:end]``, -1 for words that are no
        terms. All words take their next step together."""
        found = np.full(len(starts), -1, np.int64)
        if not len(self.keys):
            return found
        word, at = np.arange(len(starts)), starts.copy()
        state, total = np.full(len(starts), self.start, np.int64), np.zeros(len(starts), np.int64)
        while len(word):
            wanted = state * 256 + data[at]
            edge = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            known = self.keys[edge] == wanted
            word, at, edge, total = word[known], at[known] + 1, edge[known], total[known]
            state, total = self.following[edge].astype(np.int64), total + self.before[edge]
            over = at == ends[word]
            done = over & self.final[state]
            found[word[done]] = total[done]
            word, at, state, total = (x[~over] for x in (word, at, state, total))
        return found

    def term(self, ordinal: int) -> bytes:
        """The term with this ordinal."""
        state, out = self.start, bytearray()
        while not (ordinal == 0 and self.final[state]):
            low, high = np.searchsorted(self.keys, [state * 256, state * 256 + 256])
            edge = low + int(np.searchsorted(self.before[low:high], ordinal, "right")) - 1
            out.append(int(self.keys[edge]) & 255)
            ordinal -= int(self.before[edge])
            state = int(self.following[edge])
        return bytes(out)


def _common_prefixes(data: np.ndarray, at: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many bytes each term has in common with the one before; -1 for the first."""
    common = np.zeros(len(at), np.int64)
    common[:1] = -1
    open_ = np.arange(1, len(at))
    depth = 0
    while len(open_ := open_[(lengths[open_] > depth) & (lengths[open_ - 1] > depth)]):
        open_ = open_[data[at[open_] + depth] == data[at[open_ - 1] + depth]]
        depth += 1
        common[open_] = depth
    return common
