"""Clean a text corpus and lay it out for training, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; ``docs`` has the
columns of the table ``documents``. ``run`` writes every stage's result to the shared
folder and reads it again, so that a lost executor or a restart costs one stage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import decontamination, mixing, queries, resharding, simhash, toxicity
from storelens.operators.storage import new_output_dir, write_table

SHARDS = 24


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that are more likely toxic than not."""
    scored = toxicity.score_documents(docs, queries.fit_toxicity(spark, docs, data_dir))
    return scored.where("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows are compared one by one, so repeated rows count as copies of each other. A document
    without an id stays only if its group has none with one.
    """
    rows = _with_keys(spark, docs)
    groups = simhash.link_near_duplicates(rows, shingle_words=3, max_bits=3).select("doc_id", "component_id")
    first = F.min(F.struct(F.col("own_id").isNull(), "own_id", "doc_id"))["doc_id"]
    kept = groups.join(rows.select("doc_id", "own_id"), "doc_id").groupBy("component_id").agg(first.alias("doc_id"))
    return rows.join(kept, "doc_id", "left_semi").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item, those without an id too."""
    rows = _with_keys(spark, docs)
    leaks = decontamination.find_benchmark_items(rows, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return rows.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take words from each source by weight; a document may come twice."""
    return mixing.mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write shards of near equal size and return the rows with their shard and slot."""
    return resharding.balanced_shards(docs, SHARDS, new_output_dir(spark, "shards"))


def _with_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` in the struct ``row``, with ``text``, their id as ``own_id`` and a key of each row as
    ``doc_id``: a 64-bit hash of its place in the files, which is the same whenever they are read."""
    try:
        keyed = docs.select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_key"))
    except AnalysisException:
        # Not read from files as it is.
        docs = write_table(docs, new_output_dir(spark, "documents"))
        keyed = docs.select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_key"))
    return keyed.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text",
                        F.col("doc_id").alias("own_id"), F.col("_key").alias("doc_id"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``data_dir``."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), new_output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
