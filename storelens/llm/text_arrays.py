"""Words, word hashes and word windows of many texts at once, in numpy.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``, so words
are the same whether a text is seen as characters or as UTF-8. Texts are taken
straight from an Arrow column; nothing is looped over word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SEPARATOR_PATTERN = r"[\x20\x09-\x0D]+"
CHUNK_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_IS_SEPARATOR = np.zeros(256, dtype=bool)
_IS_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (splitmix64)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


@dataclass
class Words:
    """The words of several texts, in order.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``start`` and ``end``
    are byte offsets into ``data``.
    """

    data: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def without_tail(self, is_tail: np.ndarray, most: int = 3) -> Words:
        """The same words less up to ``most`` closing bytes for which ``is_tail`` (a
        table of 256) holds; one byte stays."""
        end = self.end.copy()
        for _ in range(most):
            end -= (end - self.start > 1) & is_tail[self.data[end - 1]]
        return Words(self.data, self.first, self.start, end)

    def _sums(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(data)
        powers = np.full(n + 1, _BASE, dtype=np.uint64)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODE[data] * powers[:-1], out=sums[1:])
        inverse = np.full(n + 1, _INVERSE, dtype=np.uint64)
        inverse[0] = 1
        np.cumprod(inverse, out=inverse)
        return sums, inverse

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        sums, inverse = self._sums(self.data)
        return mix((sums[self.end] - sums[self.start]) * inverse[self.start])

    def prefix_hashes(self, data: np.ndarray, lengths: list[int]) -> np.ndarray:
        """One row for each length, then one for the whole word; 0 where the
        word has no more bytes than that. ``data`` replaces the bytes (for example
        folded case)."""
        sums, inverse = self._sums(data)
        rows = []
        for length in lengths:
            stop = np.minimum(self.start + length, self.end)
            code = mix((sums[stop] - sums[self.start]) * inverse[self.start] + np.uint64(length))
            rows.append(np.where(self.end - self.start > length, code, np.uint64(0)))
        rows.append(mix((sums[self.end] - sums[self.start]) * inverse[self.start]))
        return np.stack(rows)


def utf8_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and each text's offsets in them; null texts are empty."""
    texts = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    low, high = (int(offsets[0]), int(offsets[-1])) if len(offsets) else (0, 0)
    return data[low:high], offsets - low


def words_of(column: pa.Array) -> Words:
    """The words of each text of an Arrow string column."""
    data, offsets = utf8_texts(column)
    inside = np.concatenate(([False], ~_IS_SEPARATOR[data], [False]))
    at_edge = np.zeros(len(data) + 1, dtype=bool)
    at_edge[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | at_edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | at_edge))
    return Words(data, np.searchsorted(start, offsets), start, end)


def chunks(batch: pa.RecordBatch, text: str, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``max_bytes`` of text each (one row at least)."""
    sizes = np.asarray(pa.compute.binary_length(batch.column(text)).fill_null(0), dtype=np.int64)
    ends, low = np.cumsum(sizes), 0
    while low < len(sizes):
        before = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(low, high - low)
        low = high


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive word hashes, over text borders too."""
    count = max(0, len(hashes) - size + 1)
    out = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        out = out * _BASE + hashes[i:i + count]
    return mix(out)


def windows_inside(first: np.ndarray, size: int) -> np.ndarray:
    """Starts (word indexes) of the windows of ``size`` words that lie in one text."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    offsets = np.concatenate(([0], np.cumsum(counts)))
    return np.arange(offsets[-1]) + np.repeat(first[:-1] - offsets[:-1], counts)
