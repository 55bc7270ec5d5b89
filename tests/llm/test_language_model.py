"""The n-gram trie and document scores against plain Python versions on made-up texts."""

from __future__ import annotations

import mmap
import random
import re
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.llm import language_model, ngram_trie


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["</s>"]


def some_texts() -> list[str | None]:
    pick = random.Random(8)
    words = [f"W{i}" for i in range(40)] + ["é", "É"]
    texts: list[str | None] = [None, "", " \n\t", "the " * 3000, "unseen words only"]
    for _ in range(120):
        place, text = pick.randrange(40), []
        for _ in range(pick.randrange(1, 60)):
            # Most words follow from the one before.
            place = (place * 7 + pick.choice([1, 1, 1, 2])) % 42 if pick.random() < 0.8 else pick.randrange(42)
            text += [words[place]] + ["the"] * (pick.random() < 0.2)
        texts.append(" ".join(text))
    return texts + texts[10:14]


def plain_scores(texts: list, training: list[bool], model: language_model.Model) -> list[tuple]:
    grams, order = Counter(), model.order
    sequences = lambda text: [tuple((["<s>"] * (order - 1) + t)[i:i + order]) for t in [tokens(text)] for i in range(len(t))]
    for text, learn in zip(texts, training):
        for gram in sequences(text) * learn:
            for k in range(order):
                grams[gram[k:]] += 1
                grams["context", gram[k:-1]] += 1
    total = sum(n for g, n in grams.items() if g[0] != "context" and len(g) == 1)
    mass = total + 0.5 * (sum(len(g) == 1 for g in grams) + 1)

    def chance(gram: tuple) -> tuple[float, float]:
        if len(gram) == 1:
            return model.mu * (grams[gram] + 0.5) / mass, model.mu
        above, below = chance(gram[1:])
        share = 1.0 if len(gram) == 2 else model.beta
        return grams[gram] + share * above, grams["context", gram[:-1]] + share * below

    out = []
    for text in texts:
        seq = sequences(text)
        out.append((len(seq), sum(grams[g[-1:]] > 0 for g in seq), total, sum(log10((grams[g[-1:]] + 0.5) / mass) for g in seq),
                    sum(log10(a / b) for a, b in map(chance, seq))))
    return out


@pytest.mark.parametrize(("order", "segment_tokens"), [(2, 4 << 20), (2, 300), (3, 300)])
def test_scores(spark, order, segment_tokens):
    # Few tokens for a segment make several of them and spread "the".
    texts = some_texts()
    training = [i % 4 != 0 and i != 4 for i in range(len(texts))]
    rows = [(None if i == 7 else i, t, learn, "") for i, (t, learn) in enumerate(zip(texts, training))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, words string").repartition(3)
    model = language_model.Model(order=order, mu=50.0, segment_tokens=segment_tokens)
    got = {r.doc_id: r for r in language_model.score_documents(docs, F.col("learn"), model).collect()}
    assert len(got) == len(texts)
    for i, (n, known, total, base, score) in enumerate(plain_scores(texts, training, model)):
        row = got[None if i == 7 else i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (n, known, total)
        assert row.base_score == pytest.approx(base, rel=1e-9)
        assert row.score == pytest.approx(score, abs=0.0006 * n)
    held_out = [got[i] for i in range(8, len(texts), 4)]
    assert sum(r.score for r in held_out) > 0.8 * sum(r.base_score for r in held_out)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    rows = language_model.score_documents(docs, F.lit(None).cast("boolean")).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows) == [(1, 3, 0, 0, 0.0), (2, 1, 0, 0, 0.0)]
    assert language_model.score_documents(docs.limit(0), F.lit(True)).count() == 0


def test_pointers():
    rng = np.random.default_rng(2)
    for top in (1, 50, 10**6):
        values = np.sort(rng.integers(0, top, 500))
        pointers = ngram_trie.Pointers(*(lambda a: (int(a[0][0]), *a[1:]))(ngram_trie.Pointers.encode(values)))
        assert (pointers[np.arange(500)] == values).all()


def test_a_trie_is_read_from_a_mapped_file(tmp_path):
    words, before = np.array([5, 9, 9, 9], np.uint64), np.array([[1, 7, 8, 7]], np.uint32)
    path = tmp_path / "trie"
    path.write_bytes(ngram_trie.build(words, before, np.array([1, 2, 3, 4]), 0.1, 1.0, 0.5))
    with path.open("rb") as file:
        trie = ngram_trie.Trie(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), 1, 0.1, 1.0, 0.5)
        count, above, below = trie.look_up(np.array([9, 9, 5, 6], np.uint64), np.array([[7, 1, 1, 1]], np.uint32))
    assert count.tolist() == [9, 9, 1, 0]
    assert 10**above == pytest.approx([6 + 0.95, 0.95, 1 + 0.15, 0.05], rel=2e-3)
    assert 10**below == pytest.approx([10, 10, 2, 1])
