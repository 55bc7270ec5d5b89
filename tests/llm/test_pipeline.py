"""The corpus pipeline's stages on made-up rows with NULLs, repeats and clashing names."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

NAMES = "doc_id long, text string, source string, lang string, n_chars int, text_crc32 int, _id int, _parts int, size int, `a-b` int"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """A few texts with copies, a benchmark item and invented insults."""
    pick, folder = random.Random(12), f"file://{tmp_path_factory.mktemp('corpus')}"
    text = lambda n=60: " ".join(f"w{pick.randrange(2000)}" for _ in range(n))
    item, copied = text(20), text()
    rows = [(i, text(), None if i % 7 == 0 else f"s{i % 3}") for i in range(120)]
    rows += [(200 + i, " ".join([text(30), "zorgling", text(10), "zorgling"]), "s1") for i in range(40)]
    rows += [(300, copied, "s1"), (300, copied, "s1"), (None, copied, "s2"), (None, f"{text(20)} {item} {text(20)}", "s2"), (301, None, None), (302, "", "s0")]
    docs = spark.createDataFrame([(i, t, s, "en", 1, 2, 3, 4, 5, 6) for i, t, s in rows], NAMES)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, int(i >= 200)) for i, _, _ in rows if i is not None and i < 230], "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    return folder


def test_each_stage_removes_what_it_should(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, data_dir)
    assert kept.columns == docs.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert sum(200 <= (i or 0) < 240 for i in ids) <= 4 and sum((i or 999) < 120 for i in ids) >= 115
    # Three copies of one text, two of them the same row, and the two texts without a word.
    single = corpus_pipeline.drop_near_duplicates(spark, docs, data_dir)
    assert single.columns == docs.columns and single.count() == docs.count() - 3
    assert single.where("text IS NULL OR text = ''").count() == 1
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, data_dir)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 1 and clean.where("doc_id IS NULL").count() == 1
    assert corpus_pipeline.mix_sources(spark, docs, data_dir).columns == docs.columns
    sharded = corpus_pipeline.shard(spark, docs, data_dir)
    sizes = [r[1] for r in sharded.groupBy("shard").agg({"size": "sum"}).collect()]
    assert sharded.count() == docs.count() and len(sizes) == corpus_pipeline.SHARDS
    assert max(sizes) - min(sizes) < 0.5 * sum(sizes) / len(sizes)


def test_the_pipeline_runs_on_its_own_output(spark, data_dir, tmp_path):
    once = corpus_pipeline.run(spark, data_dir)
    assert once.count() > 50
    folder = f"file://{tmp_path}"
    once.write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() > 50
