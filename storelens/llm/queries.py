"""The corpus operators bound to the tables under one folder.

Each function takes ``(spark, data_dir)``, reads whole tables from
``<data_dir>/<table>.parquet`` and returns one row for each document, page or
conversation, with digests in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import (chat, decontamination, language_model, merkle, mixing, pii, resharding, simhash, substring_dedup,
                           toxicity, warc, weighted_sampling)
from storelens.operators.storage import new_output_dir


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document, words cut as repeats of 13 or more from an earlier
    document, and the SHA-256 of the text left."""
    cut = substring_dedup.remove_repeated_passages(_documents(spark, data_dir), min_words=13)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"),
                      F.size("repeats").cast("long").alias("n_repeats"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group (its smallest id) of each document."""
    groups = simhash.link_near_duplicates(_documents(spark, data_dir), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted-sampling fingerprint of each document and of an edited version, with
    the estimated similarity to that version and to the next document."""
    signed = weighted_sampling.fingerprint_with_edit(
        _documents(spark, data_dir), edited=lambda text: F.sha2(text, 256))
    return signed.select("doc_id", "n_chars", F.col("edited").alias("edited_sha256"), "fingerprint",
                         "edited_fingerprint", "near_edited", "near_next")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 150 % of the corpus takes from each document, with its
    source's size and target and the number of output shards that hold some of it."""
    return mixing.words_taken(_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shards")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document after evening out 24 shards by bytes."""
    rows = resharding.balanced_shards(_documents(spark, data_dir), 24, new_output_dir(spark, "shards"), ["doc_id"])
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))


def _held_out(doc_id: str) -> Column:
    """Whether labels of a document are kept from training: CRC-32 of its id is 2 modulo 4."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.Tagger:
    """Fit the toxicity tagger to labelled ``docs`` that aren't held out."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return toxicity.train(docs, labels.where(~_held_out("doc_id")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and toxic spans of each document."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    scored = toxicity.score_documents(docs, fit_toxicity(spark, docs, data_dir))
    return scored.select("row.doc_id", _held_out("row.doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"), "spans")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the matching words."""
    return decontamination.find_benchmark_items(
        _documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digest of conversations (``conv_id``, ``turn``, ``role``, ``text``) after they have
    been formatted and read back."""
    parts = F.array(F.struct(F.lit("text").alias("type"), F.col("text"), F.lit(None).cast("string").alias("ref"),
                             F.lit(None).cast("long").alias("units")))
    back = chat.read_back(chat.format_conversations(turns.select("conv_id", "turn", "role", parts.alias("parts"))))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
                       "formatted_chars")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each web page after a trip through WARC archives: size, digest and record type."""
    folder = new_output_dir(spark, "warc")
    archives = warc.write_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return warc.page_records(spark, archives, folder)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind and a digest of the spans that
    strict patterns find, and all spans as ``kind:start:end``."""
    found = pii.find_personal_data(_documents(spark, data_dir))
    line = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("found", lambda s: s["base"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in pii.KINDS],
        F.sha2(line(base), 256).alias("base_sha256"), line(F.col("found")).alias("spans"))


def checked_against_manifest(docs: DataFrame, text_now: Column) -> DataFrame:
    """Whether each of ``docs`` is still what their manifest covers, if its text is ``text_now``:
    its digest and proof, and the root that they give with the present text."""
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    manifest = merkle.build_manifest(
        docs, merkle.row_digest([F.col(c) for c in fields]),
        keep={"now": merkle.row_digest([*map(F.col, fields[:-1]), text_now])})
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), "")
    found = merkle.prove(manifest).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        merkle.fold(F.col("now"), F.col("proof")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document, single words and word pairs counted in four fifths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    scored = language_model.score_documents(_documents(spark, data_dir), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
