"""Merkle manifests and spelling variants against plain Python versions on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from storelens.llm import merkle, spelling

FIELDS = ["doc_id", "source", "text"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def runs_up(nodes: list[str]) -> list[list[str]]:
    """All levels of a tree, from its leaves to its top."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i:i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def others(levels: list[list[str]], place: int) -> list[str]:
    out = []
    for level in levels[:-1]:
        start = place // 16 * 16
        out += [d for i, d in enumerate(level[start:start + 16], start) if i != place]
        place //= 16
    return out


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    sources = [None, "", "a", "b", "é", *[f"s{i}" for i in range(14)]]
    out = [(i, "big" if i % 3 else pick.choice(sources), None if i % 11 == 0 else f"Text {i % 40} é") for i in range(900)]
    return out + [(5000, "alone", "")]


def leaf(row) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def test_proofs_lead_to_the_root(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    changed = F.when(F.col("doc_id") % 5 == 0, F.upper("text")).otherwise(F.col("text"))
    manifest = merkle.build_manifest(docs, merkle.row_digest([F.col(c) for c in FIELDS]),
                                     keep={"now": merkle.row_digest([F.col("doc_id"), F.col("source"), changed])})
    found = merkle.prove(manifest).withColumn("is_root", merkle.fold(F.col("leaf"), F.col("proof")) == F.col("root")).withColumn(
        "verified", merkle.fold(F.col("now"), F.col("proof")) == F.col("root")).collect()

    parts = defaultdict(list)
    for row in sorted(rows):
        parts[row[1]].append(row)
    order = sorted(parts, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: runs_up([leaf(r) for r in parts[s]]) for s in order}
    top = runs_up([trees[s][-1][0] for s in order])
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    for i, source in enumerate(order):
        for place, row in enumerate(parts[source]):
            got = by_id[row[0]]
            assert (got.leaf, got.subroot, got.root) == (leaf(row), trees[source][-1][0], top[-1][0])
            want = others(trees[source], place) + others(top, i)
            assert "".join(s.left + s.right for s in got.proof) == "".join(want)
            assert got.is_root and got.verified == (row[0] % 5 != 0 or not row[2])


def test_some_leaves_and_odd_tables(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    digest = merkle.row_digest([F.col(c) for c in FIELDS])
    manifest = merkle.build_manifest(docs, digest)
    some = merkle.prove(manifest, manifest.rows.leaves.where("row.doc_id IN (7, 8, 5000)")).collect()
    assert sorted(r.doc_id for r in some) == [7, 8, 5000]
    assert merkle.prove(merkle.build_manifest(docs.limit(0), digest)).count() == 0
    # One row; then rows without id and equal rows, with a column named like an inner one.
    one = merkle.prove(merkle.build_manifest(docs.where("doc_id = 7"), digest)).first()
    assert one.leaf == one.subroot == one.root and one.proof == []
    odd = spark.createDataFrame([(None, None, None, 1)] * 20 + [(1, None, "a", 2)] * 20, "doc_id long, source string, text string, place int")
    proven = merkle.prove(merkle.build_manifest(odd, digest)).where(merkle.fold(F.col("leaf"), F.col("proof")) == F.col("root"))
    assert proven.count() == 40


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("shard_words", [spelling.SHARD_WORDS, 8])
def test_spelling_variants(spark, monkeypatch, shard_words):
    # Small shards split the halves that many words share. Only the planning side sees the change.
    monkeypatch.setattr(spelling, "SHARD_WORDS", shard_words)
    pick = random.Random(4)
    base = ["".join(pick.choice("abé") for _ in range(pick.randrange(6, 9))) for _ in range(60)] + ["x" * 3000, "prefixes", "Ärgernis"]
    texts: list[str | None] = [None, "", "short a1b2", " ".join(["x" * 2999, "x" * 3001] * 5)]
    for word in base:
        other = list(word)
        del other[pick.randrange(len(word))]
        texts.append(" ".join([word.upper() if word.isascii() else word] * pick.choice([5, 30, 200])) + "," + "-".join(["".join(other)] * 5))
    docs = spark.createDataFrame([(t,) for t in texts], "text string")

    n = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)))
    n = {w: c for w, c in n.items() if len(w) >= 6 and c >= 5}
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    form = {}
    for word, words in near.items():
        best = min(words, key=lambda v: (-n[v], v), default=None)
        form[word] = best if best and n[best] >= 5 * n[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    want = {w: (form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}
    assert sum(f is not None for f in form.values()) > 10
    got = spelling.spelling_variants(docs).collect()
    assert len(got) == len(want)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == want


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("a b c",)], "text string")
    assert spelling.spelling_variants(docs).count() == 0
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
