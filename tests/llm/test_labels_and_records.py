"""Toxicity, personal data, chat formatting and web archives on made-up rows."""

from __future__ import annotations

import gzip
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from storelens.llm import chat, pii, toxicity, warc


def test_toxic_words_are_found_in_unseen_texts(spark):
    # Invented words stand for insults.
    pick = random.Random(2)
    plain = ["".join(pick.choice("abdeilmnorstu") for _ in range(pick.randrange(2, 9))) for _ in range(400)]

    def text(toxic: bool) -> str:
        words = [pick.choice(plain) for _ in range(60)]
        for _ in range(3 * toxic):
            words[pick.randrange(60)] = pick.choice(["zorgling", "Krabbix!", "vuxuro" + pick.choice("abcdef")])
        return " ".join(words)

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    tagger = toxicity.train(table, table.where("doc_id < 400").select("doc_id", "toxic"))
    odd = spark.createDataFrame([(1000, None), (1001, ""), (1002, " \n")], "doc_id long, text string")
    scored = {r["row"].doc_id: r for r in toxicity.score_documents(table.select("doc_id", "text").union(odd), tagger).collect()}
    right = [(scored[i].score >= 0.5) == bool(label) for i, _, label in rows if i >= 400]
    assert np.mean(right) > 0.97
    assert all(scored[i].score < 0.3 and scored[i].spans == [] for i in (1000, 1001, 1002))
    text0, spans = rows[500][1], scored[500].spans
    assert any("zorg" in text0[s.start:s.end] or "vuxuro" in text0[s.start:s.end] or "Krab" in text0[s.start:s.end] for s in spans)


def test_scores_do_not_depend_on_the_size_of_the_sample(spark):
    # An invented word stands for an insult; most toxic texts and a few clean ones hold it.
    pick = random.Random(7)
    plain = ["".join(pick.choice("abdeilmnorstu") for _ in range(pick.randrange(2, 9))) for _ in range(400)]
    rows = []
    for i in range(4000):
        words, toxic = [pick.choice(plain) for _ in range(30)], i % 10 == 0
        if pick.random() < (0.8 if toxic else 0.05):
            words[pick.randrange(30)] = "zorgling"
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").cache()
    docs, labels = table.select("doc_id", "text"), table.select("doc_id", "toxic")
    means = []
    for most in (4000, 800):
        scored = toxicity.score_documents(docs, toxicity.train(docs, labels, max_toxic=400, max_clean=most))
        means.append(dict(scored.groupBy(F.col("row.text").contains("zorgling")).agg(F.avg("score")).collect()))
    assert means[1][True] == pytest.approx(means[0][True], abs=0.08)
    assert means[1][False] == pytest.approx(means[0][False], abs=0.02)


def test_marginals_equal_those_of_all_tag_sequences():
    rng = np.random.default_rng(4)
    score, step = rng.normal(size=(3, 6)), rng.normal(size=(2, 2))
    inside = np.arange(6) < np.array([[6], [4], [1]])
    chance, _ = toxicity.marginals(np.where(inside, score, 0), inside, step)
    for row, length in enumerate((6, 4, 1)):
        tags = [[n >> i & 1 for i in range(length)] for n in range(1 << length)]
        weight = np.exp([sum(score[row, i] * t[i] for i in range(length)) + sum(step[a, b] for a, b in zip(t, t[1:])) for t in tags])
        assert np.allclose(chance[row, :length], weight @ np.array(tags) / weight.sum())


def test_marginals_depend_on_the_whole_text(monkeypatch):
    monkeypatch.setattr(toxicity, "CHAIN", 4)
    rng = np.random.default_rng(5)
    first, step = np.array([0, 10, 10, 13, 17]), rng.normal(size=(2, 2)) * 2
    tagger = toxicity.Tagger(rng.normal(size=17), step, np.zeros(4))
    chance = toxicity._token_chances(np.arange(17)[None], first, tagger)
    for low, high in zip(first[:-1], first[1:]):
        tags = np.array([[n >> i & 1 for i in range(high - low)] for n in range(1 << high - low)])
        weight = np.exp(tags @ tagger.feature[low:high] + step[tags[:, :-1], tags[:, 1:]].sum(axis=1)) if high > low else np.ones(1)
        assert np.allclose(chance[low:high], weight @ tags / weight.sum())


def test_token_chances_follow_the_share_of_toxic_texts():
    # An invented word stands for an insult; five texts in seven that hold it are toxic.
    pick = random.Random(6)
    plain = [f"word{i}" for i in range(300)]
    texts, toxic = [], []
    for i in range(3000):
        words = [pick.choice(plain) for _ in range(40)]
        if i % 100 < 7:
            words[pick.randrange(40)] = "zorgling"
        texts.append(" ".join(words))
        toxic.append(i % 100 < 5)
    column = pa.array(texts)
    tagger = toxicity.fit(column, np.array(toxic))
    words = toxicity.text_arrays.words_of(column)
    chance = toxicity._token_chances(toxicity.token_features(words), words.first, tagger)
    hits = np.array([w == "zorgling" for t in texts for w in t.split()])
    assert chance[hits].mean() == pytest.approx(5 / 7, abs=0.08)
    assert chance[~hits].mean() < 0.02


def test_any_column_name(spark):
    docs = spark.createDataFrame([("a b", 1)], "text string, `source-url of.page` int")
    scored = toxicity.score_documents(docs, toxicity.fit(pa.array([], pa.string()), np.zeros(0, dtype=bool)))
    assert scored.select("row.*").columns == docs.columns and scored.count() == 1


def test_training_without_toxic_examples():
    tagger = toxicity.fit(pa.array(["a b c", "d e"]), np.zeros(2, dtype=bool))
    assert not tagger.feature.any()


def test_base_spans():
    # Made-up contact data and a well-known test card number.
    text = "Mail a.b@c.example.org@x.y or +1 (212) 555-0100; 10.0.0.255 10.0.0.256 1.2.3.4.5; 4111 1111-1111 1111, 4111111111111112"
    found = [(kind, text[a:b]) for kind, a, b in pii.base_spans(text)]
    assert found == [("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("ip", "1.2.3.4"),
                     ("card", "4111 1111-1111 1111"), ("phone", "+1 (212) 555-0100")]
    assert pii.base_spans("1" * 200_000 + "a" * 200_000 + "@") == []


def test_looser_candidates_join_when_the_labelers_agree(spark):
    # Made-up numbers: some without a country code, after a word that names them.
    rows = [(i, f"phone: +1 212 555 {1000 + i} and tel 212 555 {2000 + i}, order 123 456 {3000 + i}") for i in range(50)]
    docs = spark.createDataFrame([*rows, (99, None), (100, "")], "doc_id long, text string")
    found = {r.doc_id: r.found for r in pii.find_personal_data(docs).collect()}
    assert found[99] == [] and found[100] == []
    assert all([s.kind for s in found[i] if s.base] == ["phone"] for i in range(50))
    for i, text in rows:
        assert [text[s.start:s.end] for s in found[i]] == [f"+1 212 555 {1000 + i}", f"212 555 {2000 + i}"]


def test_hidden_addresses_join_and_impossible_ones_do_not(spark):
    # Made-up addresses, version and part numbers.
    rows = [(i, f"server 10.0.0.{i}, host 10[.]0[.]1[.]{i}, version 300.1.2.{i}, part no 312 456 {1000 + i}; mail a{i}@b.org or mail c{i} [at] d [dot] org") for i in range(50)]
    found = {r.doc_id: r.found for r in pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        assert [text[s.start:s.end] for s in found[i]] == [f"a{i}@b.org", f"c{i} [at] d [dot] org", f"10.0.0.{i}", f"10[.]0[.]1[.]{i}"]


def test_reliabilities_are_recovered():
    rng = np.random.default_rng(6)
    real = rng.random(4000) < 0.4
    votes = np.where(rng.random((4000, 4)) < [0.95, 0.9, 0.85, 0.6], real[:, None], ~real[:, None]) * 2 - 1
    patterns, where, count = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    chance, reliability = pii.estimate_reliability(patterns, count.astype(float))
    assert np.mean((chance[where.ravel()] > 0.5) == real) > 0.95
    assert np.allclose(reliability[1, :, 2], [0.95, 0.9, 0.85, 0.6], atol=0.05)


def test_chat_round_trip_with_parts(spark):
    # Made-up turns full of control strings and backslashes.
    tricky = ["<|end|>", "\\<|turn|>", "|content|>", "a\\", "<", "\\|", "", None, "x\n<|image|>"]
    part = "struct<type: string, text: string, ref: string, units: long>"
    turns = [(1, i, "assistant" if i % 2 else "user", [("text", t, None, None)]) for i, t in enumerate(tricky)]
    turns += [(2, 0, "user", [("text", "<", None, None), ("text", "|end|>", None, None), ("image", None, "a.png", 3), ("audio", None, "b.wav", None)]),
              (2, 0, "user", None), (None, None, None, [])]
    made = chat.format_conversations(spark.createDataFrame(turns, f"conv_id long, turn int, role string, parts array<{part}>"))
    back = {r.conv_id: r for r in chat.read_back(made).collect()}
    assert [t.text for t in back[1].turns] == [t or "" for t in tricky]
    assert back[1].loss_text == "".join(t or "" for t in tricky[1::2])
    assert [t.text for t in back[2].turns] == ["", "<|end|>"] and len(back[None].turns) == 1
    row = made.where("conv_id = 2").first()
    assert [(a.type, a.ref, a.tokens) for a in row.attachments] == [("image", "a.png", 768), ("audio", "b.wav", 25)]
    assert row.attachment_tokens == 793


def test_archives_round_trip(spark, scratch_dir):
    pages = [(1, "http://a/\n", "same"), (2, None, "same"), (3, "http://b/é", None), (4, "u", ""), (5, "u", "x" * 300_000)]
    archives = warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch_dir)
    rows = {r.page_id: r for r in warc.page_records(spark, archives, scratch_dir).collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in rows.items()} == {
        1: ("revisit", 2, 4), 2: ("response", None, 4), 3: ("revisit", 4, 0), 4: ("response", None, 0), 5: ("response", None, 300_000)}


def test_damaged_archive_is_salvaged(spark, scratch_dir, monkeypatch):
    # Deliberately broken: garbage between members, one flipped byte, a cut end.
    records = [warc.build_record(f"<urn:page:{i}>", "u", bytes([65 + i]) * 500) for i in range(6)]
    members = [gzip.compress(r) for r in records]
    broken = bytearray(members[2])
    broken[len(broken) // 2] ^= 255
    parts = [members[0], b"\x1f\x8b\x08 junk", members[1], bytes(broken), records[3], members[4], members[5][:-9]]
    path = f"{scratch_dir}/broken.warc.gz"
    with open(path, "wb") as file:
        file.write(b"".join(parts))
    archives = spark.createDataFrame([(path, sum(map(len, parts)))], "path string, size long")
    starts = np.cumsum([0, *map(len, parts)]).tolist()
    for step in (32 << 20, 100):
        monkeypatch.setattr(warc, "RANGE_BYTES", step)
        found = warc.read_archives(spark, archives, scratch_dir)
        assert sorted(r.record_id for r in found.collect()) == [f"<urn:page:{i}>" for i in (0, 1, 3, 4)]
        gaps = warc.damaged_ranges(found, archives).orderBy("start").collect()
        assert [(g.start, g.end) for g in gaps] == [(starts[1], starts[2]), (starts[3], starts[4]), (starts[6], starts[7])]
    assert found.agg(F.sum(F.length("payload"))).first()[0] == 2000


def test_long_headers_and_records_inside_records(spark, scratch_dir, monkeypatch):
    inner = warc.build_record("<urn:page:2>", "u", b"inside")
    records = [warc.build_record("<urn:page:1>", "u" * 70_000, b"x"), warc.build_record("<urn:page:3>", "u", b"y" * 500 + inner + b"z" * 500),
               b"WARC/1.1 but no header\r\n", warc.build_record("<urn:page:4>", "u", b"")]
    path = f"{scratch_dir}/plain.warc"
    with open(path, "wb") as file:
        file.write(b"".join(records))
    archives = spark.createDataFrame([(path, sum(map(len, records)))], "path string, size long")
    monkeypatch.setattr(warc, "RANGE_BYTES", 300)
    found = warc.read_archives(spark, archives, scratch_dir)
    assert sorted(r.record_id for r in warc.outermost(found).collect()) == [f"<urn:page:{i}>" for i in (1, 3, 4)]
    assert sorted(r.page_id for r in warc.page_records(spark, archives, scratch_dir).collect()) == [1, 3, 4]
    gap = spark.read.parquet(f"{scratch_dir}/damaged").first()
    assert gap.end - gap.start == len(records[2])
