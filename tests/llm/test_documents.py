"""Document operators against brute-force versions on small rows made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from storelens.llm import decontamination, mixing, resharding, simhash, substring_dedup, weighted_sampling

WORDS = [f"w{i}" for i in range(60)]


def some_texts() -> list[str | None]:
    """Random texts, copies, shared passages, repeats, blanks, NULL and one long text."""
    pick = random.Random(5)
    text = lambda n: " ".join(pick.choice(WORDS) for _ in range(n))
    shared, long = text(30), text(5000)
    texts = [text(pick.randrange(1, 80)) for _ in range(40)]
    texts += [f"{text(20)}\n{shared} {text(k)}" for k in range(6)] + [texts[3]] * 5
    return texts + [shared, "a " * 50, "a " * 40, "", "  \t\n", None, long, f"{text(9)} {long[9000:12000]}", "Één  twee drie vier"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "en", None if i % 9 == 0 else f"s{i % 4}") for i, t in enumerate(some_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3)


def texts_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.collect()}


def words_of(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_repeated_passages(docs):
    texts, first = texts_of(docs), {}
    for i in sorted(texts):
        words = words_of(texts[i])
        for j in range(len(words) - 12):
            first.setdefault(tuple(words[j:j + 13]), i)
    for row in substring_dedup.remove_repeated_passages(docs).collect():
        words = words_of(texts[row.doc_id])
        gone = [False] * len(words)
        for j in range(len(words) - 12):
            if first[tuple(words[j:j + 13])] < row.doc_id:
                gone[j:j + 13] = [True] * 13
        assert row.kept_text == " ".join(w for w, g in zip(words, gone) if not g)
        assert (row.n_words, row.n_removed) == (len(words), sum(gone))
        assert sum(r.end - r.start for r in row.repeats) == sum(gone)


@pytest.mark.parametrize("leaf_rows", [32, 4096])
def test_near_duplicates(docs, leaf_rows):
    prints = {}
    for i, text in texts_of(docs).items():
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[j:j + 3]), 42) for j in range(max(1, len(words) - 2))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    rows = simhash.link_near_duplicates(docs, leaf_rows=leaf_rows).collect()
    assert {r.doc_id: (r.bits & (1 << 64) - 1, r.component_id) for r in rows} == {i: (prints[i], group[i]) for i in prints}


def test_vantage_trees_bring_close_pairs_together():
    rng = np.random.default_rng(1)
    points = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, 3, replace=False)) for _ in points], dtype=np.uint64)
    near = np.concatenate((points, points ^ flips))
    met = np.zeros(len(points), dtype=bool)
    for mask in simhash.HALVES:
        tree = simhash.VantageTree(mask, 3, near[::3], 40, rng)
        assert tree.leaves > 8
        leaf, index = tree.route(near)
        pairs = leaf * len(points) + index % len(points)
        met[np.intersect1d(pairs[index < len(points)], pairs[index >= len(points)]) % len(points)] = True
    assert met.all()


@pytest.mark.parametrize("mask", simhash.HALVES)
def test_vantage_trees_part_fingerprints_that_share_a_half(mask):
    rng = np.random.default_rng(2)
    points = np.unique(rng.integers(0, 1 << 63, 20_000, dtype=np.uint64) & np.uint64(mask ^ (1 << 64) - 1))
    tree = simhash.VantageTree(mask, 3, points, 500, rng)
    leaf, index = tree.route(points)
    assert set(index.tolist()) == set(range(len(points)))
    assert np.bincount(leaf).max() < len(points) / 4
    near = np.bitwise_count(points[:50, None] ^ points) <= 3
    held = [set(leaf[index == i].tolist()) for i in range(50)]
    assert all(held[a] & set(leaf[index == b].tolist()) for a, b in zip(*np.nonzero(near)))


def test_fingerprints_estimate_similarity(docs):
    texts = texts_of(docs)
    order = sorted(texts)
    rows = {r.doc_id: r for r in weighted_sampling.fingerprint_with_edit(docs).collect()}
    errors, seen = [], {}
    for i, following in zip(order, order[1:] + order[:1]):
        text, other, part = texts[i], texts[following], len(texts[i]) // 4
        row = rows[i]
        assert row.edited == text[:len(text) - part] + other[:part]
        assert seen.setdefault(text, row.fingerprint) == row.fingerprint
        for near, b in ((row.near_edited, row.edited), (row.near_next, other)):
            x, y = Counter(words_of(text) or [""]), Counter(words_of(b) or [""])
            errors.append(near - sum((x & y).values()) / sum((x | y).values()))
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.12


def test_fingerprint_plan_does_not_grow_with_partitions(spark, docs):
    before, sizes = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in (8, 400):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            plan = weighted_sampling.fingerprint_with_edit(docs)._jdf.queryExecution().analyzed()
            sizes.append(len(re.sub(r"[-\d]+(,[-\d]+)+", "", plan.toString())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sizes[1] < 1.05 * sizes[0]


def test_fingerprints_need_no_python(docs):
    plan = weighted_sampling.fingerprint_with_edit(docs.limit(5))._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_mix_comes_near_its_targets(docs):
    plan = mixing.MixPlan(block_words=16)
    rows = mixing.words_taken(docs, plan).collect()
    assert all(r.taken <= 2 * r["size"] for r in rows)
    taken = defaultdict(int)
    for r in rows:
        taken[r.source, r.target] += r.taken
    assert all(abs(n - target) <= 40 for (_, target), n in taken.items())
    mixed = mixing.mixed_documents(docs, plan)
    assert mixed.columns == docs.columns
    # Rows that are equal in id, source and text are one document.
    assert mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(taken.values())


def test_slots_of_the_mix_are_not_broadcast(docs):
    for mix in (mixing.words_taken, mixing.mixed_blocks, mixing.mixed_documents):
        plan = mix(docs)._jdf.queryExecution().executedPlan().toString()
        assert [line for line in plan.splitlines() if "Join [source_no" in line and "block" in line and "ShuffledHashJoin" in line]
        assert not [line for line in plan.splitlines() if "BroadcastHashJoin [source_no" in line and "block" in line]


def test_mix_is_made_of_blocks_in_shards(docs):
    plan = mixing.MixPlan(block_words=16, shard_blocks=50)
    texts, rows = texts_of(docs), mixing.mixed_blocks(docs.unionByName(docs.limit(20)), plan).collect()
    source_of, shards, taken = {r.doc_id: r.source for r in docs.collect()}, defaultdict(list), Counter()
    for r in rows:
        shards[r.shard].append(r)
        taken.update((r.source, w) for w in words_of(r.text))
        assert r.n_words == len(words_of(r.text)) <= 16
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    assert [len(shards[i]) for i in range(len(shards) - 1)] == [50] * (len(shards) - 1)
    # Only the last block of each source is shorter, and no word comes more than twice as often as in its source.
    assert sum(r.n_words < 16 for r in rows) <= 2 * len(set(source_of.values()))
    words = Counter((source_of[i], w) for i, t in texts.items() for w in words_of(t))
    assert all(n <= 2 * words[k] for k, n in taken.items())
    # Each shard holds what was drawn for it.
    order = sorted(set(source_of.values()), key=lambda s: (s is None, s or ""))
    owed = np.array([sum(r.source == s for r in rows) for s in order])
    for i, held in shards.items():
        assert mixing.draw_shard(owed, 50, i, plan.seed)[1].tolist() == [sum(r.source == s for r in held) for s in order]
    by_doc = {r.doc_id: r for r in mixing.words_taken(docs, plan).collect()}
    assert sum(r.taken for r in by_doc.values()) == sum(taken.values())
    assert all((r.shards > 0) == (r.taken > 0) for r in by_doc.values())


def test_draws_add_up():
    owed = np.array([5_000_000_000, 3, 0, 700_000_000_000])
    before, counts = mixing.draw_shard(owed, 4096, 100_000_000, 3)
    assert counts.sum() == 4096 and before.sum() == 4096 * 100_000_000
    owed, upto = np.array([40, 3, 0, 90]), np.zeros(4, dtype=int)
    for shard in range(14):
        before, counts = mixing.draw_shard(owed, 10, shard, 3)
        assert before.tolist() == upto.tolist()
        upto += counts
    assert upto.tolist() == owed.tolist()


def test_targets_stop_at_the_limit_and_share_the_rest():
    assert mixing.target_words([100, 1000, 1000], [3, 1, 2], 3150, 2) == pytest.approx([200, 2950 / 3, 5900 / 3])
    assert mixing.target_words([0, 10], [3, 1], 15, 2) == [0, 15]


def test_permutation_takes_each_place_once():
    for size in (1, 2, 5, 1000):
        n = np.arange(size)
        assert sorted(mixing.permute(n, np.full(size, size), np.full(size, 9))) == n.tolist()


def test_shards_are_even_and_complete(docs, scratch_dir):
    more = docs.withColumn("shard", F.lit("a column of the input"))
    rows = resharding.balanced_shards(more, 4, f"file://{scratch_dir}").collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts_of(docs))
    size, slots = Counter(), defaultdict(list)
    for r in rows:
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_transfers_cost_the_least():
    cost = np.array([[0.0, 1, 3], [1, 0, 1], [3, 1, 0]])
    flow = resharding.least_cost_transfers([10, 2, 0], [4, 4, 4], cost)
    assert flow.sum(axis=1).tolist() == [10, 2, 0] and flow.sum(axis=0).tolist() == [4, 4, 4]
    second = [np.array([a, b, 2 - a - b]) for a in range(3) for b in range(3 - a)]
    assert (flow * cost).sum() == min(s @ cost[1] + (4 - s) @ cost[0] for s in second)


def test_benchmark_items_with_other_numbers(spark):
    # Made-up questions.
    items = spark.createDataFrame([(1, "A farmer named Ann has 3 red apples and eats 3 of them before the long day is over.")],
                                  "item_id long, text string")
    ask = "So a farmer named {} has {} red apples and eats {} of them before the long day is over. Well"
    docs = spark.createDataFrame([(1, ask.format("Ann", 3, 3)), (2, ask.format("Bob", 5, 5)), (3, ask.format("Bob", 5, 7)),
                                  (4, "Nothing of that kind stands in this text, which is about as long as the question."),
                                  (5, None), (6, "")], "doc_id long, text string")
    found = {r.doc_id: r.changed for r in decontamination.find_benchmark_items(docs, items).collect()}
    assert found == {1: False, 2: True}


def test_benchmark_slots_of_several_words(spark):
    # Made-up questions; in the documents every slot has a filler of another length or form.
    ask = ("{0} has {1} green pens in a box. {0} gives {1} of them to {2} and keeps the others. How many pens stay in the box?",
           "On the way to school {0} counts {1} blue cars, and then {2} counts twice as many blue cars on the way home.",
           "A train with {1} seats leaves at noon. {0} and {2} take it each day, though {0} has to stand in it.")
    items = spark.createDataFrame([(i, t.format("Anton", 5, "Mia")) for i, t in enumerate(ask)], "item_id long, text string")
    fill = [("Jean Luc", "six", "Ann Marie Stone"), ("Bo", "twenty-one", "Jean Luc"), ("Ann Marie Stone", "one hundred", "Bo"),
            ("Anton", "5", "Mia"), ("Jean Luc", 77, "Bo")]
    rows = [(10 * i + j, f"We read it to Carl. {t.format(*f)} Then we left.") for i, t in enumerate(ask) for j, f in enumerate(fill)]
    wrong = "Jean Luc has six green pens in a box. Tom Hill gives nine of them to Bo and keeps the others. How many pens stay in the box?"
    docs = spark.createDataFrame(rows + [(90, wrong)], "doc_id long, text string")
    found = decontamination.find_benchmark_items(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.changed) for r in found) == [(d, d // 10, d % 10 != 3) for d, _ in rows]


def test_names_beside_a_benchmark_item(spark):
    # A made-up question that begins and ends with a name.
    ask = "Anton walks along the old river path until he meets his friend Mia"
    items = spark.createDataFrame([(1, ask)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"It was Carl {ask} Stone who asked"), (2, ask)], "doc_id long, text string")
    assert {(r.doc_id, r.changed) for r in decontamination.find_benchmark_items(docs, items).collect()} == {(1, False), (2, False)}


def test_benchmark_blocks_follow_bytes():
    rows = [{"text": "é" * n} for n in (3, 3, 50, 1, 1)]
    assert [len(b) for b in decontamination._blocks(rows, 12)] == [2, 1, 2]


def test_short_and_numeric_benchmark_items(spark):
    # Made-up questions: short, a series, mostly numbers with one plain window, and one window long.
    texts = ["What is 7 times 8?", "2 4 6 8 10 12 14 16 18 20", "Add up all of the numbers in this list: " + " ".join(map(str, range(40))),
             "Name the largest river that crosses the desert", " "]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    rows = [(i, f"we were asked {text} and then left") for i, text in enumerate(texts)]
    rows += [(10, "What is 7 times 9?"), (11, "4 6 8 10 12 14 16 18 20 22"), (12, texts[0]), (13, "What is 7 times"), (14, texts[3])]
    found = decontamination.find_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id, r.start, r.end, r.share, r.changed) for r in found) == [
        *[(i, i, 3, 3 + len(texts[i].split()), 1.0, False) for i in range(4)], (12, 0, 0, 5, 1.0, False), (14, 3, 0, 8, 1.0, False)]


def test_empty_tables(docs, scratch_dir):
    none = docs.limit(0)
    assert substring_dedup.remove_repeated_passages(none).count() == 0
    assert simhash.link_near_duplicates(none).count() == 0
    assert weighted_sampling.fingerprint_with_edit(none).count() == 0
    assert mixing.words_taken(none).count() == 0
    assert resharding.balanced_shards(none, 3, f"file://{scratch_dir}").count() == 0
    assert decontamination.find_benchmark_items(docs, none.select(F.col("doc_id").alias("item_id"), "text")).count() == 0


def test_documents_are_not_broadcast_to_their_sources(spark):
    sizes = spark.range(3).selectExpr("id AS doc_id", "nullif('s' || id, 's2') AS source")
    sources = spark.createDataFrame([(0, "s0"), (1, "s1"), (2, None)], "source_no int, _source string")
    joined = mixing._with_source(sizes, sources)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BuildRight" in plan and "BuildLeft" not in plan
    assert sorted((r.doc_id, r.source_no) for r in joined.collect()) == [(0, 0), (1, 1), (2, 2)]
