"""Scores texts with an n-gram model of the corpus, kept as tries (see ``ngram_trie``).

Tokens are the words of a text, A-Z lower-cased, and one end. Words are 64-bit hashes,
the words before them 32-bit ones. The model grows with the corpus and is never whole in
one place:

1. Words of the training texts are counted, which gives all tokens, the vocabulary and the
   very frequent words.
2. Word sequences are dealt to segments by their last word, packed by chunks of texts:
   counts of the training texts' sequences, and the sequences to score for each text. A
   very frequent word is spread over several segments by the word before it.
3. A segment's counts come first. They give its trie, against which the sequences to score
   stream by. Each segment returns its part of the scores of a chunk of texts in one row, and
   the parts of a chunk add up.

A sequence that many texts share is one entry for each chunk in the counts, and is looked
up once for each chunk and text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm import ngram_trie, text_arrays
from storelens.operators.storage import new_output_dir, write_table

END, BEGIN = text_arrays.mix(np.array([1, 2], dtype=np.uint64))
CHUNK_BYTES = 6 << 20
_HASH_BYTES = 1 << 20
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_ROW = pa.schema([("segment", pa.int32()), ("scored", pa.bool_()), ("first_text", pa.int64()), ("words", pa.binary()),
                  ("runs", pa.binary()), ("contexts", pa.binary()), ("times", pa.binary()), ("texts", pa.binary()),
                  ("ids", pa.binary())])
_NO_ID = np.iinfo(np.int64).min


@dataclass(frozen=True)
class Model:
    """Size of the model and how its sequences are dealt.

    ``order`` is the length of a sequence. ``mu`` and ``beta`` are the smoothing weights of
    single words and of shorter contexts. A segment holds about ``segment_tokens``
    tokens. ``frequent`` are words with more than that, at most one for each segment.
    """

    order: int = 2
    mu: float = 300.0
    beta: float = 0.5
    segment_tokens: int = 2 << 20
    n_texts: int = 0
    n_tokens: int = 0
    n_words: int = 0
    segments: int = 1
    frequent: tuple[np.ndarray, np.ndarray] = (np.zeros(0, np.uint64), np.zeros(0, np.int64))

    @property
    def mass(self) -> float:
        """All tokens, and half a count for each word and for unseen ones."""
        return self.n_tokens + 0.5 * (self.n_words + 1)

    def segment(self, words: np.ndarray, before: np.ndarray) -> np.ndarray:
        """The segment of each word after the word ``before`` it."""
        own = (words >> np.uint64(32)) * np.uint64(self.segments) >> np.uint64(32)
        if len(self.frequent[0]):
            at = np.minimum(np.searchsorted(self.frequent[0], words), len(self.frequent[0]) - 1)
            often = np.flatnonzero(self.frequent[0][at] == words)
            parts = -(-self.frequent[1][at[often]] // self.segment_tokens)
            own[often] = (own[often] + before[often] % parts.astype(np.uint64)) % np.uint64(self.segments)
        return own.astype(np.int32)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, and where each text's start."""
    codes, first, total = [], [np.zeros(1, np.int64)], 0
    for part in text_arrays.chunks(pa.RecordBatch.from_arrays([texts], ["text"]), "text", _HASH_BYTES):
        words = text_arrays.words_of(part.column("text"))
        own = words.prefix_hashes(_FOLD[words.data], [])[-1]
        codes.append(np.insert(own, words.first[1:], END))
        first.append(total + words.first[1:] + np.arange(1, len(words.first)))
        total = int(first[-1][-1])
    return np.concatenate(codes), np.concatenate(first)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_arrays.chunks(batch, "text", CHUNK_BYTES):
            codes, n = np.unique(_tokens(part.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(n)], ["code", "n"])


def measure(texts: DataFrame, model: Model = Model()) -> Model:
    """``model`` with the sizes and the frequent words of the training ``texts``."""
    counts = texts.select("text").mapInArrow(_count_words, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    counts = write_table(counts, f"{new_output_dir(texts.sparkSession, 'vocabulary')}/words")
    end = F.sum(F.when(F.col("code") == int(END.view(np.int64)), F.col("n")))
    n_tokens, n_words, n_texts = counts.agg(F.sum("n"), F.count("n"), end).first()
    often = counts.where(F.col("n") > model.segment_tokens).toPandas()
    codes = often["code"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(codes)
    return Model(model.order, model.mu, model.beta, model.segment_tokens, n_texts or 0, n_tokens or 0, n_words,
                 max(1, -(-(n_tokens or 0) // model.segment_tokens)), (codes[order], often["n"].to_numpy(np.int64)[order]))


def _planes(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second ones and so on, which compresses well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unplaned(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where runs of equal rows start, and the end."""
    changed = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.concatenate(([0], np.flatnonzero(changed) + 1, [len(columns[0])]))


def _deal(model: Model):
    """Pack the word sequences of each chunk of texts by segment."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_text = TaskContext.get().partitionId() << 36
        for batch in batches:
            for part in text_arrays.chunks(batch, "text", CHUNK_BYTES):
                words, first = _tokens(part.column("text"))
                text = np.repeat(np.arange(len(part), dtype=np.uint32), np.diff(first))
                place = np.arange(len(words)) - first[text]
                contexts = np.empty((model.order - 1, len(words)), np.uint32)
                for k in range(model.order - 1):
                    before = np.where(place > k, np.roll(words, k + 1), BEGIN)
                    contexts[k] = before.astype(np.uint32)
                segment = model.segment(words, contexts[0].astype(np.uint64))
                order = np.lexsort((text, *contexts[::-1], words, segment))
                segment, words, contexts, text = segment[order], words[order], contexts[:, order], text[order]
                training = part.column("training").to_numpy(zero_copy_only=False)
                ids = part.column("doc_id").fill_null(_NO_ID).to_numpy()
                counted = training[text]
                yield from _pack(False, first_text, segment[counted], words[counted], contexts[:, counted])
                yield from _pack(True, first_text, segment, words, contexts, text, ids)
                first_text += len(part)
    return run


def _pack(scored: bool, first_text: int, segment: np.ndarray, words: np.ndarray, contexts: np.ndarray,
          text: np.ndarray | None = None, ids: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """One row for each segment, with equal sequences (of a text, if given) counted."""
    if not len(words):
        return
    start = _starts(segment, words, *contexts, *([] if text is None else [text]))
    times, start = np.diff(start).astype(np.uint32), start[:-1]
    segment, words, contexts = segment[start], words[start], contexts[:, start]
    border = _starts(segment)
    for low, high in zip(border[:-1], border[1:]):
        run = _starts(words[low:high])
        row = [int(segment[low]), scored, first_text, _planes(words[low:high][run[:-1]]), _planes(np.diff(run).astype(np.uint32)),
               _planes(np.ascontiguousarray(contexts[:, low:high]).ravel()), _planes(times[low:high]),
               None if text is None else _planes(text[start[low:high]]), None if ids is None else _planes(ids)]
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _ROW)], schema=_ROW)


def _sequences(row: dict, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = np.repeat(_unplaned(row["words"], np.uint64), _unplaned(row["runs"], np.uint32))
    return words, _unplaned(row["contexts"], np.uint32).reshape(model.order - 1, -1), _unplaned(row["times"], np.uint32)


def _score(model: Model):
    """Build each segment's trie from its counts and score the sequences that follow."""
    smoothing = model.mu / model.mass, model.mu, model.beta
    # The context of a text's first word.
    begin = model.n_texts + model.mu
    for _ in range(model.order - 2):
        begin = model.n_texts + model.beta * begin

    def open_trie(counts: list) -> ngram_trie.Trie:
        words, contexts, times = zip(*counts) if counts else ([np.zeros(0, np.uint64)], [np.zeros((model.order - 1, 0), np.uint32)],
                                                              [np.zeros(0, np.uint32)])
        buffer = ngram_trie.build(np.concatenate(words), np.concatenate(contexts, axis=1), np.concatenate(times).astype(np.int64),
                                  *smoothing, totals=model.frequent)
        return ngram_trie.Trie(buffer, model.order - 1, *smoothing)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, counts, trie = None, [], None
        # Rows are large, so they are taken from a batch one at a time.
        for row in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))):
            if row["segment"] != segment:
                segment, counts, trie = row["segment"], [], None
            words, contexts, times = _sequences(row, model)
            if not row["scored"]:
                counts.append((words, contexts, times))
                continue
            if trie is None:
                trie, counts = open_trie(counts), []
            count, numerator, denominator = trie.look_up(words, contexts)
            # A text's end is no context; in its place stands the text's beginning.
            part = times * (numerator - np.where(words == END, np.log10(begin), denominator))
            text, ids = _unplaned(row["texts"], np.uint32), _unplaned(row["ids"], np.int64)
            total = lambda values: np.bincount(text, values, len(ids))
            n = total(times)
            some = np.flatnonzero(n)
            sums = np.stack([n, total(times * (count > 0)), total(times * np.log10(count + 0.5)), total(part)])[:, some]
            columns = [[row["first_text"]], [some.astype(np.uint32).tobytes()], [sums.tobytes()], [row["ids"]]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["first_text", "texts", "sums", "ids"])
    return run


def _add_up(parts: pa.Table) -> pa.Table:
    """One row for each text of a chunk, from its segments' parts."""
    ids = _unplaned(parts.column("ids")[0].as_py(), np.int64)
    total = np.zeros((4, len(ids)))
    for text, sums in zip(parts.column("texts"), parts.column("sums")):
        # A text comes once in each part.
        total[:, np.frombuffer(text.as_py(), np.uint32)] += np.frombuffer(sums.as_py()).reshape(4, -1)
    return pa.table({"doc_id": pa.array(ids, mask=ids == _NO_ID), "n_tokens": total[0].astype(np.int64),
                     "n_known": total[1].astype(np.int64), "single": total[2], "score": total[3]})


def score_documents(docs: DataFrame, training: Column, model: Model = Model()) -> DataFrame:
    """Learn from the ``docs`` for which ``training`` holds and score all of them.

    Returns for each document ``doc_id``, ``n_tokens``, ``n_known`` (tokens that training texts
    hold), ``train_tokens`` (all tokens of these), ``base_score`` (log10 probability with each
    word on its own, half a count added) and ``score`` (that of the n-gram model).

    A NULL or blank text is one end. Repeated rows, and rows without an id, are
    documents of their own. Without training texts every word is unseen.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        F.coalesce(training, F.lit(False)).alias("training"))
    model = measure(texts.where("training"), model)
    kinds = "segment int, scored boolean, first_text long, words binary, runs binary, contexts binary, times binary, texts binary, ids binary"
    dealt = texts.mapInArrow(_deal(model), kinds).repartition(model.segments, "segment").sortWithinPartitions("segment", "scored")
    parts = dealt.mapInArrow(_score(model), "first_text long, texts binary, sums binary, ids binary")
    sums = parts.groupBy("first_text").applyInArrow(_add_up, "doc_id long, n_tokens long, n_known long, single double, score double")
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
                       (F.col("single") - F.col("n_tokens") * float(np.log10(model.mass))).alias("base_score"), "score")
