"""Groups the spelling variants of a corpus's words: words one letter apart, where one is
far more frequent.

Words that differ by one letter agree in their first or in their last half. The
vocabulary is therefore dealt by its halves into shards of a few thousand words, and
within a shard a bit-sliced index answers many words at once:

* For each position and letter, a bit set holds the words with that letter there.
* A word is looked up letter by letter. Three sets are kept: the words that agree so far,
  those with one letter replaced, and those with one letter more, whose letters are
  read one position further on. Each step is one AND and one OR on whole sets.

A half that very many words share is split: its words are indexed in parts, and each of
them is looked up in all parts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm import text_arrays
from storelens.operators.storage import new_output_dir, write_table

LETTERS = r"A-Za-zÀ-ÿ"
SHARD_WORDS = 4096
_INDEX_LETTERS = 1 << 20


def count_words(docs: DataFrame, min_letters: int = 6) -> DataFrame:
    """``word`` and its number ``n`` over all texts: whole runs of letters (A-Z lower-cased) of at
    least ``min_letters``. Words are counted in each task before they are shuffled."""
    whole = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_arrays.chunks(batch, "text", 8 << 20):
                # Lower-casing bytes leaves all but A-Z as they are; a blank keeps texts apart.
                text = " ".join(t for t in part.column("text").to_pylist() if t).encode().lower().decode()
                words = Counter(whole.findall(text))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

    return docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long").groupBy(
        "word").agg(F.sum("n").alias("n"))


class LetterIndex:
    """Bit sets of words by position and letter. All words have ``length`` letters or one more."""

    def __init__(self, words: list[str], length: int) -> None:
        sizes = np.array([len(w) for w in words])
        letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(words)), sizes)
        position = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.keys, row = np.unique(position << 32 | letters, return_inverse=True)
        width = -(-len(words) // 64)
        # The last set is empty: no word has the letter there.
        self.sets = np.zeros((len(self.keys) + 1, width), dtype=np.uint64)
        np.bitwise_or.at(self.sets, (row, word >> 6), np.uint64(1) << (word & 63).astype(np.uint64))
        everything = np.arange(width * 64)
        padded = np.concatenate((sizes, np.zeros(len(everything) - len(sizes), dtype=sizes.dtype)))
        self.same, self.longer = (self._pack(padded == n) for n in (length, length + 1))

    @staticmethod
    def _pack(members: np.ndarray) -> np.ndarray:
        return np.packbits(members, bitorder="little").view(np.uint64)

    def _with(self, position: int, letters: np.ndarray) -> np.ndarray:
        key = position << 32 | letters
        row = np.searchsorted(self.keys, key)
        known = row < len(self.keys)
        known[known] = self.keys[row[known]] == key[known]
        return self.sets[np.where(known, row, len(self.keys))]

    def near(self, letters: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (looked-up word, indexed word) with one letter replaced or one more in the
        indexed word. ``letters`` has one row for each looked-up word; ``own`` is its own number in the
        index, or -1."""
        asked = np.arange(len(letters))
        agree = np.repeat((self.same | self.longer)[None], len(letters), axis=0)
        inside = np.flatnonzero(own >= 0)
        agree[inside, own[inside] >> 6] &= ~(np.uint64(1) << (own[inside] & 63).astype(np.uint64))
        replaced, more = np.zeros_like(agree), agree.copy()
        for i in range(letters.shape[1]):
            here = self._with(i, letters[asked, i])
            replaced = replaced & here | agree
            agree = agree & here
            more = more & self._with(i + 1, letters[asked, i]) | agree
            if i % 4 == 3:
                alive = (replaced | more).any(axis=1)
                asked, agree, replaced, more = asked[alive], agree[alive], replaced[alive], more[alive]
        found = replaced & self.same | more & self.longer
        some = np.flatnonzero(found.any(axis=1))
        at, word = np.nonzero(np.unpackbits(found[some].view(np.uint8), axis=1, bitorder="little"))
        return asked[some[at]], word


def _near_in_shard(shard: pa.Table) -> pa.Table:
    """Near pairs among a shard's words, in both directions. Words of one ``length`` are
    looked up among the indexed ones of that length and one more."""
    out = []
    lengths = shard.column("length").to_numpy()
    for length in np.unique(lengths):
        rows = shard.filter(pa.array(lengths == length))
        # Both halves of a word can lead to one shard.
        rows = rows.take(list({word: i for i, word in enumerate(rows.column("word").to_pylist())}.values()))
        words, counts = rows.column("word").to_pylist(), rows.column("n").to_numpy()
        sizes = np.array([len(w) for w in words])
        indexed = np.flatnonzero(rows.column("indexed").to_numpy(zero_copy_only=False))
        asked = np.flatnonzero(sizes == length)
        if not len(indexed) or not len(asked):
            continue
        block = np.cumsum(sizes[indexed]) // _INDEX_LETTERS
        step = max(1, min(SHARD_WORDS, _INDEX_LETTERS // int(length)))
        for members in np.split(indexed, np.flatnonzero(np.diff(block)) + 1):
            index = LetterIndex([words[i] for i in members], int(length))
            number = np.full(len(words), -1)
            number[members] = np.arange(len(members))
            for low in range(0, len(asked), step):
                some = asked[low:low + step]
                letters = np.frombuffer("".join(words[i] for i in some).encode("utf-32-le"), dtype=np.uint32)
                a, b = index.near(letters.astype(np.int64).reshape(len(some), int(length)), number[some])
                a, b = some[a], members[b]
                out.append((np.concatenate((a, b)), np.concatenate((b, a)), words, counts))
    texts = lambda side: pa.array([words[i] for *pair, words, _ in out for i in pair[side]], pa.string())
    near_n = np.concatenate([counts[b] for _, b, _, counts in out]) if out else np.zeros(0, np.int64)
    return pa.table({"word": texts(0), "near": texts(1), "near_n": pa.array(near_n, pa.int64())})


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (``word``, ``n``; each word once) that differ by exactly one inserted,
    deleted or replaced letter, in both directions: ``word``, ``near``, ``near_n``."""
    size = F.length("word")
    shards = max(1, -(-4 * words.count() // SHARD_WORDS))
    # Pairs are sought by the length of the shorter word: each word as that, and as the longer one.
    halves = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("length")).where("length > 0").select(
        "*", F.explode(F.array(F.concat(F.lit("<"), F.expr("left(word, length div 2)")),
                               F.concat(F.lit(">"), F.expr("right(word, length - length div 2)")))).alias("half"))
    halves = halves.withColumn("shard", F.pmod(F.xxhash64("length", "half"), F.lit(shards)))
    large = halves.groupBy("shard").agg(F.expr(f"int(ceil(count(1) / {4 * SHARD_WORDS}))").alias("parts")).where("parts > 1")
    dealt = halves.join(large, "shard", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    dealt = dealt.withColumn("indexed", F.pmod(F.xxhash64("word"), F.col("parts")) == F.col("part")).where(
        F.col("indexed") | (F.length("word") == F.col("length")))
    pairs = dealt.select("shard", "part", "word", "n", "length", "indexed").groupBy("shard", "part").applyInArrow(
        _near_in_shard, "word string, near string, near_n long")
    return pairs.distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """The last word reached from each ``word`` over ``form``. Each round doubles the way covered."""
    folder, step = new_output_dir(forms.sparkSession, "roots"), 0
    links = write_table(forms.select("word", F.col("form").alias("root")), f"{folder}/0")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(further, "root", "left_semi").isEmpty():
            return links
        step += 1
        links = write_table(links.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")), f"{folder}/{step}")


def spelling_variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Each word of ``min_letters`` or more that the texts hold ``min_count`` times or more, with:

    * ``n``: its number, and ``n_near``: how many words are one letter apart;
    * ``form``: the most frequent of these (the first in code-point order on a tie) if it is
      at least ``ratio`` times as frequent, else NULL, and ``form_n``: its number;
    * ``root``: the last word reached over ``form``, the word itself if it has none.

    NULL, empty and repeated texts count as they stand; without words the result is empty.
    """
    folder = new_output_dir(docs.sparkSession, "words")
    words = write_table(count_words(docs, min_letters).where(F.col("n") >= min_count), f"{folder}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.order") >= ratio * F.col("n")
    found = write_table(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.order")).alias("form_n")), f"{folder}/forms")
    return found.join(_roots(found.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
