"""Mix sources to target weights, block by block.

1. *Pack.* The words of a source, document after document, are cut into blocks of
   ``block_words`` words.
2. *Draw.* The mix has output shards of ``shard_blocks`` slots. A multinomial draw says
   how many slots of a shard each source fills, in proportion to what the source owes to
   its target. The slots of all shards are halved by such draws until one shard is
   left, so any task finds the draw of any shard from its number alone.
3. *Permute.* The n-th slot of a source takes the block at position n of a keyed
   pseudorandom permutation of its block indexes. After all blocks have been taken
   once, the next pass starts. As a target is at most ``max_repeats`` times the
   source, no block is taken more often than that.
4. *Join* slots and blocks by source and block index. That gives the blocks of the mix,
   each with its shard, its slot and the documents that its words come from.

Only one total for each source passes through the driver. The permutation is a
Feistel network, so any task can compute any position of it, and reruns agree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.text_arrays import SEPARATOR_PATTERN, chunks, mix, words_of
from storelens.operators.ranking import global_rank
from storelens.operators.storage import new_output_dir, write_table


@dataclass(frozen=True)
class MixPlan:
    """How far and by which weights to mix.

    ``weights`` go round the sources in code point order, a missing source last.
    ``budget`` is the size of the mix as a multiple of all words. Shards hold
    ``shard_blocks`` blocks, the last one what is left.
    """

    weights: tuple[float, ...] = (3.0, 1.0, 2.0)
    budget: float = 1.5
    max_repeats: int = 2
    block_words: int = 128
    shard_blocks: int = 4096
    seed: int = 17


def target_words(sizes: list[int], weights: list[float], budget: float, max_repeats: float) -> list[float]:
    """Share ``budget`` words by weight, none above ``max_repeats`` times its size.

    What a full source can't take is shared again among the others by weight.
    """
    target, open_, left = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s > 0], float(budget)
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total >= max_repeats * sizes[i]]
        if not full:
            for i in open_:
                target[i] = left * weights[i] / total
            break
        for i in full:
            target[i] = float(max_repeats * sizes[i])
            left -= target[i]
        open_ = [i for i in open_ if i not in set(full)]
    return target


def _draw(owed: np.ndarray, slots: int, rng: np.random.Generator) -> np.ndarray:
    """Share ``slots`` among the sources by what they owe, none above that."""
    counts = np.zeros_like(owed)
    while free := slots - int(counts.sum()):
        left = owed - counts
        counts += np.minimum(rng.multinomial(free, left / left.sum()), left)
    return counts


def draw_shard(owed: np.ndarray, shard_blocks: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The slots that each source fills in the shards before ``shard``, and in it.

    Over all shards the draws add up to ``owed``.
    """
    low, high, before = 0, -(-int(owed.sum()) // shard_blocks), np.zeros_like(owed)
    while high - low > 1:
        middle = (low + high) // 2
        first_half = _draw(owed, (middle - low) * shard_blocks, np.random.default_rng([seed, low, high]))
        if shard < middle:
            owed, high = first_half, middle
        else:
            owed, low, before = owed - first_half, middle, before + first_half
    return before, owed


def permute(position: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """The place of each ``position`` in a pseudorandom permutation of 0..size-1.

    A four-round Feistel network permutes the next power of four; positions that
    land outside go through it again until they are inside.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    mask, value = (np.uint64(1) << half) - np.uint64(1), position.astype(np.uint64)
    size, key, todo = size.astype(np.uint64), key.astype(np.uint64), np.arange(len(position))
    while len(todo):
        h, m, k, v = half[todo], mask[todo], key[todo], value[todo]
        left, right = v >> h, v & m
        for turn in range(4):
            left, right = right, left ^ (mix(right + k * np.uint64(8) + np.uint64(turn)) & m)
        value[todo] = (left << h) | right
        todo = todo[value[todo] >= size[todo]]
    return value.astype(np.int64)


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.size(F.array_remove(F.split(text, SEPARATOR_PATTERN), "")), F.lit(0)).cast("long")


def _slots(owed: np.ndarray, n_blocks: np.ndarray, plan: MixPlan):
    """Map shard numbers to their slots, each with the block that fills it."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                before, counts = draw_shard(owed, plan.shard_blocks, int(shard), plan.seed)
                source, size = np.repeat(np.arange(len(counts)), counts), int(counts.sum())
                nth = np.arange(size) + np.repeat(before - np.cumsum(counts) + counts, counts)
                blocks, place = n_blocks[source], np.arange(size)
                turn = nth // blocks
                key = mix(np.uint64(plan.seed) + source.astype(np.uint64) * np.uint64(1 << 20) + turn.astype(np.uint64))
                shard_key = mix(np.full(size, ~np.uint64(shard)))
                yield pd.DataFrame({"shard": shard, "slot": permute(place, np.full(size, size), shard_key),
                                    "source_no": source, "block": permute(nth % blocks, blocks, key), "pass": turn})
    return run


def _cut(block_words: int):
    """Cut texts where blocks of their source begin."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                words = words_of(part.column("text"))
                start, size = part.column("start").to_numpy(), np.diff(words.first)
                first_block = start // block_words
                n = np.where(size > 0, (start + size - 1) // block_words - first_block + 1, 0)
                row = np.repeat(np.arange(len(n)), n)
                block = first_block[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                low = np.maximum(block * block_words, start[row])
                high = np.minimum((block + 1) * block_words, (start + size)[row])
                word = words.first[row] - start[row]
                begin, end = words.start[word + low], words.end[word + high - 1]
                texts = pa.array([words.data[a:b].tobytes() for a, b in zip(begin, end)], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_pydict({
                    "source_no": part.column("source_no").take(pa.array(row)), "block": block,
                    "at": low - block * block_words, "place": part.column("place").take(pa.array(row)),
                    "words": high - low, "text": texts})
    return run


def _row_key(docs: DataFrame) -> list[Column]:
    """Two hashes that stand for a document's id, source and text."""
    id_, source = F.col("doc_id").cast("long"), F.col("source").cast("string")
    return [F.xxhash64(id_, source, id_.isNull(), source.isNull()).alias("row_hash"), F.xxhash64("text").alias("text_hash")]


def _with_source(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """``sizes`` with the columns of their source. The few sources are broadcast; left to the planner,
    which doesn't know their number, all documents would be."""
    return sizes.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def choose_blocks(docs: DataFrame, plan: MixPlan = MixPlan()) -> tuple[DataFrame, DataFrame]:
    """Choose the blocks of a training mix.

    Takes ``doc_id``, ``text`` and ``source``. Returns two DataFrames:

    * documents: ``doc_id``, ``source``, ``row_hash``, ``text_hash``, ``place`` (a number
      for the document), ``source_no``, ``size`` (words), ``start`` (words of its source
      before it), and the source's ``source_size`` and ``target``;
    * slots: ``shard``, ``slot`` (from 0 in each shard), and the block that fills it as
      ``source_no``, ``block`` and ``pass`` (0 the first time a block is taken).

    Texts that are NULL or blank have size 0 and are in no block. Rows without a source
    form one source. Rows equal in id, source and text are one document.
    """
    spark = docs.sparkSession
    folder = new_output_dir(spark, "mix")
    slim = write_table(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        *_row_key(docs), word_count(F.col("text")).alias("size")).distinct(), f"{folder}/sizes")
    totals = slim.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
    totals.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    sizes = [r["source_size"] for r in totals]
    weights = [plan.weights[i % len(plan.weights)] for i in range(len(totals))]
    targets = target_words(sizes, weights, plan.budget * sum(sizes), plan.max_repeats)
    n_blocks = [math.ceil(s / plan.block_words) for s in sizes]
    owed = [min(plan.max_repeats * n, round(t * n / s)) if s else 0 for n, s, t in zip(n_blocks, sizes, targets)]

    before = np.cumsum([0, *sizes]).tolist()
    sources = spark.createDataFrame(
        [(i, r["source"], r["source_size"], targets[i], before[i]) for i, r in enumerate(totals)],
        "source_no int, _source string, source_size long, target double, _before long")
    numbered = _with_source(slim, sources)
    # Documents follow each other in hash order, so a block joins unrelated ones.
    ranked = global_rank(numbered.withColumn("_order", F.xxhash64("doc_id", "text_hash")),
                         [F.col(c) for c in ("source_no", "_order", "doc_id", "text_hash")],
                         rank_col="place", running={"upto": F.col("size")})
    documents = write_table(ranked.withColumn("start", F.col("upto") - F.col("size") - F.col("_before"))
                            .drop("upto", "_before", "_order"), f"{folder}/documents")
    shards = spark.range(-(-sum(owed) // plan.shard_blocks))
    slots = shards.mapInPandas(_slots(np.array(owed, dtype=np.int64), np.array(n_blocks, dtype=np.int64), plan),
                               "shard long, slot long, source_no int, block long, pass long")
    # The planner takes the slots for as few rows as there are shards, and would broadcast them all.
    return documents, slots.hint("shuffle_hash")


def _fill_slots(docs: DataFrame, documents: DataFrame, slots: DataFrame, plan: MixPlan) -> DataFrame:
    """``slots`` with ``parts``, the pieces of documents in the block, in order."""
    placed = docs.select(*_row_key(docs), F.col("text").cast("string").alias("text")).join(
        documents.where("size > 0").select("row_hash", "text_hash", "source_no", "place", "start"), ["row_hash", "text_hash"])
    pieces = placed.select("source_no", "place", "start", "text").mapInArrow(
        _cut(plan.block_words), "source_no int, block long, at long, place long, words long, text string")
    # A set, as repeated rows bring the same pieces again.
    blocks = pieces.repartition("source_no", "block").groupBy("source_no", "block").agg(
        F.sort_array(F.collect_set(F.struct("at", "place", "words", "text"))).alias("parts"))
    return blocks.join(slots, ["source_no", "block"])


def mixed_blocks(docs: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """The mix as blocks of ``block_words`` words, ready for training.

    Returns ``shard``, ``slot``, ``source``, ``pass``, ``n_words`` and ``text``. Only the last
    block of a source is shorter. Texts keep their own white space; a new line parts
    the documents in a block.
    """
    documents, slots = choose_blocks(docs, plan)
    names = documents.select("source_no", "source").distinct()
    return _fill_slots(docs, documents, slots, plan).join(names, "source_no").select(
        "shard", "slot", "source", "pass", F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["words"]).alias("n_words"),
        F.array_join("parts.text", "\n").alias("text"))


def words_taken(docs: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """For each document ``size``, ``source_size``, ``target``, ``taken``, the words of it
    in the blocks of the mix, repeats counted, and ``shards``, how many shards hold some."""
    documents, slots = choose_blocks(docs, plan)
    parts = _fill_slots(docs, documents, slots, plan).select("shard", F.explode("parts").alias("part"))
    taken = parts.groupBy(F.col("part.place").alias("place"), "shard").agg(F.sum("part.words").alias("words")).groupBy(
        "place").agg(F.sum("words").alias("taken"), F.count(F.lit(1)).alias("shards"))
    return documents.join(taken, "place", "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
        F.coalesce("shards", F.lit(0)).alias("shards"))


def mixed_documents(docs: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """The mix as documents with the columns of ``docs``.

    A document comes once for each pass that takes some of it, with the words taken
    in that pass as its text. A text taken whole stays as it is; the words of
    other texts are joined by spaces. Documents without words aren't in the mix. If
    there is a column ``n_chars``, it is counted anew.
    """
    documents, slots = choose_blocks(docs, plan)
    size, start, end = F.lit(plan.block_words), F.col("start"), F.col("start") + F.col("size")
    blocks = documents.where("size > 0").select("place", "source_no", "start", "size", F.explode(
        F.sequence(F.floor(start / size), F.floor((end - 1) / size))).alias("block"))
    pieces = blocks.join(slots, ["source_no", "block"]).select(
        "place", "pass", F.greatest(F.col("block") * size - start, F.lit(0)).alias("low"),
        F.least((F.col("block") + 1) * size - start, F.col("size")).alias("high"))
    taken = pieces.groupBy("place", "pass").agg(
        F.sort_array(F.collect_list(F.struct("low", "high"))).alias("_parts"), F.sum(F.col("high") - F.col("low")).alias("_n"))
    chosen = documents.join(taken, "place").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("text_hash").alias("_hash"),
        (F.col("_n") == F.col("size")).alias("_whole"), "_parts")
    once = docs.dropDuplicates(["doc_id", "source", "text"]).select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "source", "text")
    words = F.array_remove(F.split("text", SEPARATOR_PATTERN), "")
    cut = F.array_join(F.flatten(F.transform("_parts", lambda part: F.slice(
        words, (part["low"] + 1).cast("int"), (part["high"] - part["low"]).cast("int")))), " ")
    rows = once.join(chosen, F.col("doc_id").cast("long").eqNullSafe(F.col("_id"))
                     & F.col("source").eqNullSafe(F.col("_source")) & (F.xxhash64("text") == F.col("_hash")))
    rows = rows.select("row", F.when(F.col("_whole"), F.col("text")).otherwise(cut).alias("text"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return rows.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
