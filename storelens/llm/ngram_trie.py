"""Compact trie of word sequences with smoothed probabilities.

A sequence is stored last word first: the first level holds words, the next the word
before each of them, and so on. With ``c`` for counts, ``M`` for all tokens plus half a
count for each word and for unseen ones, and ``w`` after the context ``v``:

    P(w | v) = (c(v w) + mu * (c(w) + 0.5) / M) / (c(v) + mu)

Longer contexts add their counts to ``beta`` times the numerator and the denominator of the
shorter one. Numerators belong to the node of the word, denominators to the node of the
context, so each is found by going down from one word.

Each level is a few flat arrays in one buffer, which is read in place and may be a
memory-mapped file:

* pointers to each node's first child, which never fall, in Elias-Fano code;
* 32-bit codes of the words, sorted within the children of a node. A word is sought as the
  successor of its code in its context's range;
* logarithms of numerator and denominator in steps of 0.0005.
"""

from __future__ import annotations

import numpy as np

STEP, LOWEST = 0.0005, -16.0


def _quantise(values: np.ndarray) -> np.ndarray:
    return np.rint((np.log10(values) - LOWEST) / STEP).astype(np.uint16)


def _value(codes: np.ndarray) -> np.ndarray:
    return codes * STEP + LOWEST


class Pointers:
    """A sequence that never falls: high parts in unary, low parts in ``width`` bits each."""

    def __init__(self, size: int, high: np.ndarray, before: np.ndarray, low: np.ndarray) -> None:
        self.width, self.high, self.before = size, high, before
        # A view of eight bytes from every byte on.
        self.low = np.ndarray((len(low) - 7,), "<u8", low, strides=(1,))

    @staticmethod
    def encode(values: np.ndarray) -> tuple[np.ndarray, ...]:
        width = max(0, int(values[-1] // len(values)).bit_length() - 1)
        ones = np.zeros(-(-(int(values[-1] >> width) + len(values)) // 64) * 64, dtype=bool)
        ones[(values >> width) + np.arange(len(values))] = True
        high = np.packbits(ones, bitorder="little").view(np.uint64)
        before = np.cumsum(np.bitwise_count(high), dtype=np.int64) - np.bitwise_count(high)
        low = np.packbits((values[:, None] >> np.arange(width) & 1).astype(bool), bitorder="little")
        return np.array([width]), high, before, np.concatenate((low, np.zeros(8, np.uint8)))

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, at, side="right") - 1
        bits, rest, place = self.high[word], at - self.before[word], word * 64
        for half in (32, 16, 8, 4, 2, 1):
            lower = bits & np.uint64((1 << half) - 1)
            ones = np.bitwise_count(lower)
            above = rest >= ones
            rest = rest - ones * above
            place = place + half * above
            bits = np.where(above, bits >> np.uint64(half), lower)
        bit = at * self.width
        low = self.low[bit >> 3] >> (bit & 7).astype(np.uint64) & np.uint64((1 << self.width) - 1)
        return (place - at << self.width) + low.astype(np.int64)


def _flat(arrays: list[np.ndarray]) -> bytes:
    """The arrays' bytes in one piece, each after its length and filled up to eight bytes."""
    return b"".join(part for a in arrays for part in (np.int64(a.nbytes).tobytes(), a.tobytes(), bytes(-a.nbytes % 8)))


def _views(buffer, kinds: list[type]) -> list[np.ndarray]:
    data, at, out = np.frombuffer(buffer, dtype=np.uint8), 0, []
    for kind in kinds:
        size = int(data[at:at + 8].view(np.int64)[0])
        out.append(data[at + 8:at + 8 + size].view(kind))
        at += 8 + size + -size % 8
    return out


def _new(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before."""
    out = np.ones(len(columns[0]), dtype=bool)
    out[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return out


def build(words: np.ndarray, contexts: np.ndarray, counts: np.ndarray, scale: float, mu: float, beta: float,
          totals: tuple[np.ndarray, np.ndarray] | None = None) -> bytes:
    """The trie of sequences: 64-bit ``words``, one row of 32-bit ``contexts`` for each distance,
    nearest first, and ``counts``. Sequences may repeat. ``scale`` is ``mu / M``. ``totals`` gives
    the counts of words (sorted) that have further sequences elsewhere."""
    order = np.lexsort((*contexts[::-1], words))
    words, contexts, counts = words[order], contexts[:, order], counts[order]
    start = np.flatnonzero(_new(words))
    known, total = words[start], np.add.reduceat(counts, start) if len(start) else counts
    if totals is not None and len(totals[0]) and len(known):
        at = np.minimum(np.searchsorted(totals[0], known), len(totals[0]) - 1)
        total = np.where(totals[0][at] == known, totals[1][at], total)
    arrays = [known, total]
    numerator, denominator = scale * (total + 0.5), total + mu
    for depth in range(len(contexts)):
        below = np.flatnonzero(_new(words, *contexts[:depth + 1]))
        # Each node's first child, and the end of the last one's children.
        first = np.append(np.searchsorted(below, start), len(below))
        parent = np.repeat(np.arange(len(start)), np.diff(first))
        number = np.add.reduceat(counts, below) if len(below) else counts
        share = beta if depth else 1.0
        numerator = number + share * numerator[parent]
        denominator = number + beta * denominator[parent]
        arrays += [*Pointers.encode(first), contexts[depth][below], _quantise(numerator), _quantise(denominator)]
        start = below
    return _flat(arrays)


class Trie:
    """A trie in ``buffer``, as :func:`build` makes it, for contexts of ``depth`` words."""

    def __init__(self, buffer, depth: int, scale: float, mu: float, beta: float) -> None:
        level = [np.int64, np.uint64, np.int64, np.uint8, np.uint32, np.uint16, np.uint16]
        self.words, self.counts, *rest = _views(buffer, [np.uint64, np.int64, *level * depth])
        self.levels = [(Pointers(int(rest[i][0]), *rest[i + 1:i + 4]), *rest[i + 4:i + 7]) for i in range(0, len(rest), 7)]
        self.scale, self.mu, self.beta = scale, mu, beta

    def _child(self, pointers: Pointers, codes: np.ndarray, node: np.ndarray, code: np.ndarray) -> np.ndarray:
        """The child of each node with the given code, or -1."""
        low, end = pointers[node], pointers[node + 1]
        high, left = end.copy(), np.flatnonzero(low < end)
        while len(left):
            middle = low[left] + high[left] >> 1
            less = codes[middle] < code[left]
            low[left[less]] = middle[less] + 1
            high[left[~less]] = middle[~less]
            left = left[low[left] < high[left]]
        found = low < end
        found[found] = codes[low[found]] == code[found]
        return np.where(found, low, -1)

    def look_up(self, words: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word after its context: the word's count, the log10 of its numerator, and that
        of the denominator for the context that ends with the word."""
        # Neighbours are mostly the same word.
        start = np.flatnonzero(_new(words))
        run = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(words))))
        node = np.searchsorted(self.words, words[start])
        known = node < len(self.words)
        known[known] = self.words[node[known]] == words[start][known]
        count = np.zeros(len(start), dtype=np.int64)
        count[known] = self.counts[node[known]]
        numerator, denominator = np.log10(self.scale * (count + 0.5))[run], np.log10(count + self.mu)[run]
        node, count = np.where(known, node, -1)[run], count[run]
        for depth, (pointers, codes, above, below) in enumerate(self.levels):
            numerator += np.log10(self.beta) if depth else 0.0
            at = np.flatnonzero(node >= 0)
            node[at] = self._child(pointers, codes, node[at], contexts[depth][at])
            at = at[node[at] >= 0]
            numerator[at] = _value(above[node[at]])
            if depth + 1 < len(self.levels):
                denominator += np.log10(self.beta)
                denominator[at] = _value(below[node[at]])
        return count, numerator, denominator
