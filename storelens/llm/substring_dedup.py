"""Remove passages that repeat from an earlier document: seed and extend.

A passage repeats when ``min_words`` or more consecutive words also stand in a
document with a smaller id. The search has three steps:

1. *Seeds.* Winnowing picks an anchor of ``seed_words`` words in each window of
   ``min_words`` words. Neighbouring windows mostly share their anchor, so there
   is about one row for every five words. All windows around one anchor form its
   *run*.
2. *Join and extend.* Rows are sorted by (anchor, run, id) over range partitions,
   which spread even an anchor that a third of all documents share. A run whose
   equal stands before it in the sort is repeated on its full length, both ways
   from the anchor. Where an anchor has different runs, the passages part
   somewhere within reach. Only those runs are extended window by window: the
   smallest document id with each window settles how far the match goes.
3. *Maximal repeats.* A document's matched windows are joined where they touch or
   overlap, which gives repeats of ``min_words`` words and more.

No pairs of documents are formed. The text is shuffled once, by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm import text_arrays
from storelens.operators.storage import new_output_dir, write_table

# A run is stored as (first window * _RUN + number of windows) in one long.
_RUN = 64


def _anchor_runs(words: text_arrays.Words, hashes: np.ndarray, size: int, seed_words: int
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each run's anchor hash, content hash, text index, first window and length."""
    at = text_arrays.windows_inside(words.first, size)
    grams = text_arrays.window_hashes(hashes, seed_words)
    least, anchor = grams[at], at.copy()
    for step in range(1, size - seed_words + 1):
        other = grams[at + step]
        lower = other < least
        least = np.where(lower, other, least)
        anchor[lower] = at[lower] + step
    text = np.searchsorted(words.first, at, side="right") - 1
    new = np.ones(len(at), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    low = np.flatnonzero(new)
    high = np.append(low[1:], len(at)) - 1
    windows = text_arrays.window_hashes(hashes, size)
    count = high - low + 1
    content = text_arrays.mix(
        windows[at[low]] * np.uint64(3) + windows[at[high]] * np.uint64(5) + count.astype(np.uint64))
    return least[low], content, text[low], at[low] - words.first[text[low]], count


def _find_runs(size: int, seed_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_arrays.chunks(whole, "text"):
                words = text_arrays.words_of(batch.column("text"))
                if len(words.start) < size:
                    continue
                seed, content, text, start, count = _anchor_runs(words, words.hashes(), size, seed_words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seed.view(np.int64)), pa.array(content.view(np.int64)),
                     batch.column("doc_id").take(pa.array(text)), pa.array(start * _RUN + count)],
                    ["seed", "content", "doc_id", "run"])
    return run


def _settle_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep repeated runs, and those that need a closer look (``open``).

    Rows come sorted by seed, content and id. Within a batch a run is repeated if
    its equal with a smaller id stands before it. The first of each kind of run
    stays open if its seed has other runs or may go on in a neighbouring batch.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        seed, content, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        new_seed = np.append(True, seed[1:] != seed[:-1])
        new_kind = new_seed | np.append(True, content[1:] != content[:-1])
        kind = np.cumsum(new_kind) - 1
        group = np.cumsum(new_seed) - 1
        repeated = ids > ids[np.flatnonzero(new_kind)][kind]
        kinds = np.bincount(group, weights=new_kind)
        unsure = kinds > 1
        unsure[[0, -1]] = True
        keep = repeated | unsure[group]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").filter(pa.array(keep)), batch.column("run").filter(pa.array(keep)),
             pa.array(~repeated[keep])], ["doc_id", "run", "open"])


def _window_rows(size: int):
    """Each window of a document's open runs, with its hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            whole = whole.filter(pa.compute.is_valid(whole.column("open_runs")))
            for batch in text_arrays.chunks(whole, "text"):
                words = text_arrays.words_of(batch.column("text"))
                windows = text_arrays.window_hashes(words.hashes(), size)
                runs = batch.column("open_runs")
                value = runs.flatten().to_numpy(zero_copy_only=False)
                text = np.repeat(np.arange(len(runs)), pa.compute.list_value_length(runs).to_numpy(zero_copy_only=False))
                start, count = np.divmod(value, _RUN)
                steps = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                start, text = np.repeat(start, count) + steps, np.repeat(text, count)
                inside = start + size <= np.diff(words.first)[text]
                start, text = start[inside], text[inside]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(windows[words.first[text] + start].view(np.int64)),
                     batch.column("doc_id").take(pa.array(text)), pa.array(start * _RUN + 1)],
                    ["window", "doc_id", "run"])
    return run


def _cut_repeats(size: int):
    """Join matched windows to maximal repeats and drop their words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_arrays.chunks(whole, "text"):
                words = text_arrays.words_of(batch.column("text"))
                data = words.data.tobytes()
                kept, removed, repeats = [], [], []
                for i, runs in enumerate(zip(batch.column("runs"), batch.column("more_runs"))):
                    low, high = words.first[i], words.first[i + 1]
                    starts, ends = words.start[low:high], words.end[low:high]
                    edge = np.zeros(high - low + 1, dtype=np.int64)
                    for some in runs:
                        if some.is_valid:
                            start, count = np.divmod(some.values.to_numpy(zero_copy_only=False), _RUN)
                            np.add.at(edge, np.minimum(start, high - low), 1)
                            np.add.at(edge, np.minimum(start + count + size - 1, high - low), -1)
                    gone = np.cumsum(edge[:-1]) > 0
                    turn = np.flatnonzero(np.diff(np.concatenate(([0], gone, [0])))).reshape(-1, 2)
                    repeats.append([{"start": int(a), "end": int(b)} for a, b in turn])
                    removed.append(int(gone.sum()))
                    stay = ~gone
                    kept.append(" ".join(data[a:b].decode() for a, b in zip(starts[stay].tolist(), ends[stay].tolist())))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(np.diff(words.first), pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(repeats, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                     pa.array(kept, pa.string())],
                    ["doc_id", "n_words", "n_removed", "repeats", "kept_text"])
    return run


def remove_repeated_passages(docs: DataFrame, min_words: int = 13, seed_words: int = 5) -> DataFrame:
    """Cut every passage of ``min_words`` or more words that an earlier document has.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row for
    each input row: ``doc_id``, ``n_words``, ``n_removed``, ``repeats`` (word
    positions, end exclusive) and ``kept_text`` (the words left, joined by spaces).

    * A NULL or blank text has no words and an empty ``kept_text``.
    * Repeats within one document stay, as no smaller id has them.
    * A row without ``doc_id`` keeps all its words and makes no other row lose any.
    * Repeated rows of one document get equal results. If rows share an id but not
      the text, a position covered in one of them is covered in all.
    """
    if not 1 <= seed_words <= min_words < _RUN:
        raise ValueError(f"need 1 <= seed_words <= min_words < {_RUN}")
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = texts.where("doc_id IS NOT NULL").mapInArrow(
        _find_runs(min_words, seed_words), "seed long, content long, doc_id long, run long")
    settled = (found.repartitionByRange(n_parts, "seed", "content", "doc_id")
               .sortWithinPartitions("seed", "content", "doc_id")
               .mapInArrow(_settle_runs, "doc_id long, run long, open boolean"))
    by_doc = write_table(
        settled.groupBy("doc_id").agg(
            F.collect_list(F.when(~F.col("open"), F.col("run"))).alias("runs"),
            F.collect_list(F.when(F.col("open"), F.col("run"))).alias("open_runs")),
        new_output_dir(spark, "repeated-runs"))

    # Both joins keep all texts, so that they read one shuffle of the text.
    to_extend = by_doc.where(F.size("open_runs") > 0).select("doc_id", "open_runs")
    windows = texts.join(to_extend, "doc_id", "left").mapInArrow(
        _window_rows(min_words), "window long, doc_id long, run long")
    first = windows.groupBy("window").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    matched = (windows.join(first.where("first_id < last_id"), "window").where("doc_id > first_id")
               .groupBy("doc_id").agg(F.collect_list("run").alias("more_runs")))
    return (texts.join(by_doc.select("doc_id", "runs"), "doc_id", "left").join(matched, "doc_id", "left")
            .mapInArrow(_cut_repeats(min_words), "doc_id long, n_words long, n_removed long, "
                        "repeats array<struct<start: long, end: long>>, kept_text string"))
