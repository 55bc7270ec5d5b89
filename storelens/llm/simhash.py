"""Near-duplicate documents by SimHash, with vantage-point trees for the search.

A fingerprint is compared with others by the number of differing bits. All pairs
within ``max_bits`` are found without comparing everything with everything:

* Two fingerprints that differ in at most ``max_bits`` bits differ in at most
  half as many (rounded down) in one of their two 32-bit halves. There is one
  tree for each half, so its search radius is that much smaller.
* A tree node holds a vantage point and a distance. By the triangle inequality,
  two fingerprints within the radius have distances to the vantage point that
  differ by no more than the radius. Nearer ones go to the left branch, the others
  to the right, together with the left ones that lie within the radius of the
  border. So each close pair meets in some leaf.
* Fingerprints that a half can't part well, as they hardly differ in it, are parted by
  their distance in all 64 bits, with the full radius.
* Leaves are shards: each is searched exactly, by full distance, in one task, and
  returns one link for each linked fingerprint instead of all pairs.

The trees are built from a bounded sample; every fingerprint passes through them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm import text_arrays
from storelens.llm.components import smallest_reachable
from storelens.operators.storage import new_output_dir, write_table

HALVES = (0x00000000FFFFFFFF, 0xFFFFFFFF00000000)
LEAF_ROWS = 4096
SAMPLE_PER_LEAF = 32
MAX_SAMPLE = 1 << 20

_FOLD_CASE = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _shingle_hashes(text: bytes, size: int) -> list[int]:
    """XXH64 (seed 42) of each run of ``size`` words, or of all if there are fewer."""
    words = text.translate(_FOLD_CASE).split()
    line = b" ".join(words)
    if len(words) <= size:
        return [xxhash.xxh64_intdigest(line, 42)] if words else []
    length = np.fromiter(map(len, words), np.int64, len(words))
    end = np.cumsum(length + 1) - 1
    start = end - length
    return [xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(start[:1 - size].tolist(), end[size - 1:].tolist())]


def _fingerprint_rows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_arrays.chunks(whole, "text"):
                data, offsets = text_arrays.utf8_texts(batch.column("text"))
                body, prints = data.tobytes(), np.zeros(len(batch), dtype=np.uint64)
                for i in range(len(batch)):
                    hashes = np.array(_shingle_hashes(body[offsets[i]:offsets[i + 1]], size), dtype="<u8")
                    if len(hashes):
                        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                        set_in = bits.sum(axis=0, dtype=np.int64)
                        prints[i] = np.packbits(set_in * 2 > len(hashes), bitorder="little").view("<u8")[0]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "bits"])
    return run


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and the 64-bit SimHash (``bits``) of each row's whole text.

    Only A-Z are lower-cased. A text without words, or NULL, has fingerprint 0.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_fingerprint_rows(shingle_words), "doc_id long, bits long")


_NODE = np.dtype([("vantage", "u8"), ("mask", "u8"), ("radius", "i8"), ("split", "i8"), ("left", "i8"), ("right", "i8")])


def _distance(points: np.ndarray, vantage: np.ndarray | np.uint64, mask: np.ndarray | np.uint64) -> np.ndarray:
    return np.bitwise_count((points ^ vantage) & mask).astype(np.int64)


class VantageTree:
    """Routes fingerprints to leaves.

    ``nodes`` holds each node's vantage point, the bits that count and the search radius in
    them, the distance at which it parts, and its children; a child below 0 is leaf
    ``-child - 1``. ``sample`` shapes the tree, with leaves of about ``leaf_sample`` of it.
    """

    def __init__(self, mask: int, max_bits: int, sample: np.ndarray, leaf_sample: int, rng: np.random.Generator):
        self.leaves = 0
        self._leaf_sample, self._rng = leaf_sample, rng
        self._measures = [(np.uint64(mask), max_bits // 2), (np.uint64(HALVES[0] | HALVES[1]), max_bits)]
        rows: list[tuple] = []
        self.root = self._grow(sample, rows)
        self.nodes = np.array(rows, dtype=_NODE)

    def _best_split(self, sample: np.ndarray, mask: np.uint64, radius: int) -> tuple[int, np.uint64, int]:
        """The size of the larger branch, vantage point and distance, for the smallest such branch."""
        best = (len(sample) + 1, sample[0], 0)
        for vantage in self._rng.choice(sample, size=8):
            below = np.cumsum(np.bincount(_distance(sample, vantage, mask), minlength=65))[:64]
            right = len(sample) - np.concatenate((np.zeros(radius, dtype=np.int64), below))[:64]
            larger = np.maximum(below, right)
            split = int(np.argmin(larger))
            if larger[split] < best[0]:
                best = (int(larger[split]), vantage, split + 1)
        return best

    def _grow(self, sample: np.ndarray, rows: list[tuple]) -> int:
        """Build the branch for ``sample`` and return its number."""
        for mask, radius in self._measures if len(sample) > self._leaf_sample else ():
            larger, vantage, split = self._best_split(sample, mask, radius)
            if larger <= 0.85 * len(sample):
                far, place = _distance(sample, vantage, mask), len(rows)
                rows.append(())
                left = self._grow(sample[far < split], rows)
                right = self._grow(sample[far >= split - radius], rows)
                rows[place] = (vantage, mask, radius, split, left, right)
                return place
        self.leaves += 1
        return -self.leaves

    def route(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each leaf that a point belongs to, with the point's index.

        All points go down one level at a time, so the work follows the leaves they reach.
        """
        index = np.arange(len(points))
        place = np.full(len(points), self.root)
        found = [(place[:0], index[:0])]
        while len(index):
            ended = place < 0
            found.append((-place[ended] - 1, index[ended]))
            index, node = index[~ended], self.nodes[place[~ended]]
            far = _distance(points[index], node["vantage"], node["mask"])
            left, right = far < node["split"], far >= node["split"] - node["radius"]
            place = np.concatenate((node["left"][left], node["right"][right]))
            index = np.concatenate((index[left], index[right]))
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _to_leaves(trees: list[VantageTree]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column("bits").to_numpy(zero_copy_only=False).view(np.uint64)
            for number, tree in enumerate(trees):
                leaf, index = tree.route(points)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaf * len(trees) + number),
                     *(c.take(pa.array(index)) for c in (batch.column("bits"), batch.column("node")))],
                    ["leaf", "bits", "node"])
    return run


def _link_leaf(max_bits: int):
    """Search one leaf exactly: spread from each fingerprint to those in reach."""
    def run(leaf: pd.DataFrame) -> pd.DataFrame:
        points, nodes = leaf["bits"].to_numpy().view(np.uint64), leaf["node"].to_numpy()
        order = np.argsort(nodes)
        points, nodes = points[order], nodes[order]
        found: list[tuple[np.ndarray, int]] = []
        while len(points):
            root, wave, points, nodes = nodes[0], points[:1], points[1:], nodes[1:]
            while len(wave) and len(points):
                near = np.bitwise_count(points ^ wave[0]) <= max_bits
                wave = wave[1:]
                if near.any():
                    found.append((nodes[near], root))
                    wave = np.concatenate((wave, points[near]))
                    points, nodes = points[~near], nodes[~near]
        return pd.DataFrame({"a": np.concatenate([n for n, _ in found] or [np.zeros(0, np.int64)]),
                             "b": np.repeat([r for _, r in found], [len(n) for n, _ in found]).astype(np.int64)})
    return run


def link_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, leaf_rows: int = LEAF_ROWS
                         ) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_bits`` bits.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``bits`` (the fingerprint)
    and ``component_id``, the smallest ``doc_id`` reachable over such links, for
    each input row. Exact for any ``leaf_rows``, which is the number of distinct
    fingerprints a search shard aims at.

    Texts without words share fingerprint 0 and link like any other. Rows without
    ``doc_id`` take part; a group that has only such rows has no ``component_id``.
    """
    spark = docs.sparkSession
    folder = new_output_dir(spark, "simhash")
    prints = write_table(fingerprints(docs, shingle_words), f"{folder}/prints")
    nodes = write_table(prints.where("doc_id IS NOT NULL").groupBy("bits").agg(F.min("doc_id").alias("node")),
                        f"{folder}/nodes")
    total = nodes.count()
    every = max(1, min(leaf_rows // SAMPLE_PER_LEAF, total), -(-total // MAX_SAMPLE))
    sample = nodes.where(F.pmod(F.xxhash64("bits"), F.lit(every)) == 0).select("bits").toArrow().column("bits")
    sample = np.sort(sample.to_numpy().astype(np.int64).view(np.uint64))
    trees = [VantageTree(mask, max_bits, sample, max(1, leaf_rows // every), np.random.default_rng(7)) for mask in HALVES]
    linked = (nodes.mapInArrow(_to_leaves(trees), "leaf long, bits long, node long")
              .groupBy("leaf").applyInPandas(_link_leaf(max_bits), "a long, b long"))
    roots = smallest_reachable(linked)
    groups = nodes.join(roots, "node", "left").select("bits", F.coalesce("root", "node").alias("component_id"))
    return prints.join(groups, "bits", "left").select("doc_id", "bits", "component_id")
