"""Toxic spans and document scores from a linear-chain conditional random field.

Training takes documents labelled toxic or not:

1. *Token labels.* A word feature (the whole word or its first 4 to 9 bytes of a longer
   one, case folded) is telling if it stands in many toxic documents and in hardly any other.
   Tokens of toxic documents with a telling feature are labelled toxic.
2. *Tagger.* A two-state chain (clean, toxic) with a weight for each feature and each
   transition is fitted to these tokens by gradient ascent on its log-likelihood.
3. *Document score.* Forward-backward gives each token's chance of being toxic. A
   logistic regression turns a document's expected number of toxic tokens, their
   share and the largest chance into the chance that its label is toxic.

Training texts can be a sample with more toxic ones than the corpus has. Steps 2 and 3
then weight both labels back to their shares in the corpus, so that scores and spans
don't depend on the size of the sample.

Texts are cut into chains of ``CHAIN`` tokens, so that all of a batch advance together. A chain
takes over the state of those before and after it, so a tag depends on the whole text.
Training reads chains on their own; of those without a toxic token it takes one in
``CLEAN_CHAINS``, which counts as that many. Scoring reads nothing but the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm import text_arrays

CHAIN = 32
PREFIXES = [4, 5, 6, 7, 8, 9]
BUCKET_BITS = 18
CLEAN_CHAINS = 6
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_SIGN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass
class Tagger:
    """Weights of the chain and of the document score."""

    feature: np.ndarray
    step: np.ndarray
    document: np.ndarray


def token_features(words: text_arrays.Words) -> np.ndarray:
    """Feature buckets of each token, one row for each kind; 0 is for none."""
    codes = words.without_tail(_SIGN).prefix_hashes(_FOLD[words.data], PREFIXES)
    return (codes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def _chains(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token indexes of each chain (padded with -1), each chain's text and its number in it."""
    counts = -(-np.diff(first) // CHAIN)
    text = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (first[text] + number * CHAIN)[:, None] + np.arange(CHAIN)
    return np.where(at < first[text + 1][:, None], at, -1), text, number


def _states_around(odds: np.ndarray, inside: np.ndarray, move: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the chains before each chain, and those after it, say about its first and last state."""
    whole = np.repeat(np.eye(2)[:, :, None], len(number), axis=2)
    for t in range(odds.shape[1]):
        now = np.einsum("ijn,jk->ikn", whole, move)
        if t == 0:
            # A text's first token follows no other.
            now = np.where(number > 0, now, whole)
        now[:, 1] *= odds[:, t]
        whole = np.where(inside[:, t], now / now.sum(axis=(0, 1)), whole)
    enter, leave = np.ones((2, len(number))), np.ones((2, len(number)))
    order = np.argsort(number, kind="stable")
    rounds = np.split(order, np.searchsorted(number[order], np.arange(1, number.max(initial=0) + 1)))[1:]
    for at in rounds:
        state = np.einsum("in,ijn->jn", enter[:, at - 1], whole[:, :, at - 1])
        enter[:, at] = state / state.sum(axis=0)
    for at in reversed(rounds):
        state = np.einsum("ijn,jn->in", whole[:, :, at], leave[:, at])
        leave[:, at - 1] = state / state.sum(axis=0)
    return enter, leave


def marginals(score: np.ndarray, inside: np.ndarray, step: np.ndarray, weight: np.ndarray | float = 1.0,
              number: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains: each token's chance of being toxic, and the
    expected number of each transition. ``score`` is the log-odds of toxic from the
    features; ``inside`` is False for padding. A chain's transitions count ``weight`` times. With
    ``number``, a chain numbered above 0 goes on from the one before it; else each stands alone."""
    n, length = score.shape
    move = np.exp(step)
    odds = np.exp(np.clip(score, -30, 30))
    forward = np.empty((length, 2, n))
    backward = np.ones((length, 2, n))
    first = np.ones((2, n))
    if number is not None:
        enter, backward[-1] = _states_around(odds, inside, move, number)
        first = np.where(number > 0, move.T @ enter, first)
    first[1] *= odds[:, 0]
    forward[0] = first / first.sum(axis=0)
    for t in range(1, length):
        now = move.T @ forward[t - 1]
        now[1] *= odds[:, t]
        forward[t] = np.where(inside[:, t], now / now.sum(axis=0), forward[t - 1])
    pairs = np.zeros((2, 2))
    for t in range(length - 2, -1, -1):
        ahead = backward[t + 1].copy()
        ahead[1] *= odds[:, t + 1]
        both = forward[t][:, None] * move[:, :, None] * ahead[None]
        pairs += (both / both.sum(axis=(0, 1)) * (inside[:, t + 1] * weight)).sum(axis=2)
        before = move @ ahead
        backward[t] = np.where(inside[:, t + 1], before / before.sum(axis=0), backward[t + 1])
    both = forward * backward
    return (both[:, 1] / both.sum(axis=1)).T, pairs


def _telling_features(parts: Iterable[tuple], toxic: np.ndarray) -> np.ndarray:
    """Which features stand in many toxic documents and in hardly any other."""
    hits = np.zeros((2, 1 << BUCKET_BITS))
    for features, first, is_toxic in parts:
        document = np.repeat(np.arange(len(is_toxic)), np.diff(first))
        for row in features:
            once = np.unique(document << BUCKET_BITS | row)
            np.add.at(hits, (is_toxic[once >> BUCKET_BITS].astype(int), once & ((1 << BUCKET_BITS) - 1)), 1)
    n_toxic, n_clean = max(1, toxic.sum()), max(1, (~toxic).sum())
    telling = (hits[1] >= 2 + 0.02 * n_toxic) & (hits[1] / n_toxic > 12 * (hits[0] + 0.5) / n_clean)
    telling[0] = False
    return telling


def _document_facts(chance: np.ndarray, first: np.ndarray) -> np.ndarray:
    """What the document score is made from, one row for each document."""
    n = np.diff(first)
    sums = np.concatenate(([0.0], np.cumsum(chance)))
    total = sums[first[1:]] - sums[first[:-1]]
    most = np.zeros(len(n))
    if n.any():
        most[n > 0] = np.maximum.reduceat(chance, first[:-1][n > 0])
    return np.stack([np.ones(len(n)), np.log1p(np.maximum(total, 0)), most, np.sqrt(np.maximum(total, 0) / np.maximum(n, 1))], axis=1)


def _weigh(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Each token's sum of feature weights."""
    score = np.zeros(features.shape[1])
    for row in features:
        score += weights[row]
    return score


def _token_chances(features: np.ndarray, first: np.ndarray, tagger: Tagger) -> np.ndarray:
    at, _, number = _chains(first)
    inside = at >= 0
    chance = np.zeros(features.shape[1])
    if len(at):
        score = _weigh(tagger.feature, features)
        chance[at[inside]] = marginals(np.where(inside, score[at], 0.0), inside, tagger.step, number=number)[0][inside]
    return chance


def fit(texts: pa.Array, toxic: np.ndarray, rounds: int = 60, toxic_share: float | None = None) -> Tagger:
    """Fit the tagger to labelled texts. ``toxic_share`` is the share of toxic ones where
    the texts were sampled from, by default that of the texts. Without examples of both
    labels every text scores the share of toxic ones."""
    def parts() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Token features a chunk of texts at a time; only chosen chains are kept."""
        whole = pa.RecordBatch.from_arrays([texts, pa.array(toxic)], ["text", "toxic"])
        for batch in text_arrays.chunks(whole, "text", 1 << 20):
            words = text_arrays.words_of(batch.column("text"))
            yield token_features(words), words.first, batch.column("toxic").to_numpy(zero_copy_only=False)

    tagger = Tagger(np.zeros(1 << BUCKET_BITS), np.zeros((2, 2)), np.zeros(4))
    own = toxic.mean() if len(toxic) else 0.0
    share = own if toxic_share is None else toxic_share
    # How much a clean and a toxic text count; 1 on average.
    weight = np.array([(1 - share) / (1 - own), share / own]) if 0 < own < 1 else np.ones(2)
    base = (share * len(toxic) + 0.5) / (len(toxic) + 1.0)
    tagger.document[0] = np.log(base / (1 - base))
    telling = _telling_features(parts(), toxic)
    if not telling.any() or toxic.all():
        return tagger

    chosen, rng = [], np.random.default_rng(3)
    for features, first, is_toxic in parts():
        labels = np.repeat(is_toxic, np.diff(first)) & np.any([telling[row] for row in features], axis=0)
        at, text, _ = _chains(first)
        tagged = (labels[at] & (at >= 0)).any(axis=1)
        some = tagged | (rng.random(len(at)) < 1 / CLEAN_CHAINS)
        at, counts = at[some], (weight[is_toxic[text].astype(int)] * np.where(tagged, 1, CLEAN_CHAINS))[some]
        chosen.append((at >= 0, labels[at] & (at >= 0), counts, features[:, at[at >= 0]]))
    inside, tags, times = (np.concatenate([c[i] for c in chosen]) for i in (0, 1, 2))
    mine = np.concatenate([c[3] for c in chosen], axis=1)
    seen = np.zeros((2, 2))
    for i in range(2):
        for j in range(2):
            seen[i, j] = times @ ((tags[:, :-1] == i) & (tags[:, 1:] == j) & inside[:, 1:]).sum(axis=1)

    size = len(tagger.feature)
    weights, speed, mean = np.zeros(size + 4), np.zeros(size + 4), np.zeros(size + 4)
    for turn in range(1, rounds + 1):
        score = np.zeros(inside.shape)
        score[inside] = _weigh(weights[:size], mine)
        chance, pairs = marginals(score, inside, weights[size:].reshape(2, 2), times)
        short = ((tags - chance) * times[:, None])[inside]
        slope = np.concatenate((sum(np.bincount(row, short, size) for row in mine), (seen - pairs).ravel())) - 0.05 * weights
        mean = 0.9 * mean + 0.1 * slope
        speed = 0.99 * speed + 0.01 * slope**2
        weights += 0.2 * (mean / (1 - 0.9**turn)) / (np.sqrt(speed / (1 - 0.99**turn)) + 1e-3)
    tagger.feature, tagger.step = weights[:size], weights[size:].reshape(2, 2)

    facts = np.concatenate([_document_facts(_token_chances(features, first, tagger), first) for features, first, _ in parts()])
    times = weight[toxic.astype(int)]

    def likelihood(document: np.ndarray) -> float:
        odds = facts @ document
        return times @ (toxic * odds - np.logaddexp(0, odds)) - 0.25 * document @ document

    for _ in range(25):
        p = 1 / (1 + np.exp(-facts @ tagger.document))
        curve = (facts * (times * p * (1 - p))[:, None]).T @ facts + 0.5 * np.eye(4)
        move = np.linalg.solve(curve, facts.T @ (times * (toxic - p)) - 0.5 * tagger.document)
        # Newton's step can go too far where few texts are toxic; half of it then may not.
        while np.abs(move).max() > 1e-9 and likelihood(tagger.document + move) < likelihood(tagger.document):
            move /= 2
        tagger.document += move
    return tagger


def _score_batches(tagger: Tagger):
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_arrays.chunks(whole, "text", 1 << 20):
                words = text_arrays.words_of(batch.column("text"))
                chance = _token_chances(token_features(words), words.first, tagger)
                score = 1 / (1 + np.exp(-_document_facts(chance, words.first) @ tagger.document))
                _, offsets = text_arrays.utf8_texts(batch.column("text"))
                # Characters are the bytes that don't continue one.
                char = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
                spans: list[list] = [[] for _ in range(len(batch))]
                last = -2
                for i in np.flatnonzero(chance >= 0.5).tolist():
                    text = int(np.searchsorted(words.first, i, side="right")) - 1
                    start, end = (int(char[x] - char[offsets[text]]) for x in (words.start[i], words.end[i]))
                    if i == last + 1 and i > words.first[text]:
                        spans[text][-1]["end"] = end
                    else:
                        spans[text].append({"start": start, "end": end})
                    last = i
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), pa.array(score), pa.array(spans, spans_type)], ["row", "score", "spans"])
    return run


def train(docs: DataFrame, labels: DataFrame, max_toxic: int = 1500, max_clean: int = 3000) -> Tagger:
    """Fit a tagger to labelled documents: ``labels`` has ``doc_id`` and ``toxic``.

    At most ``max_toxic`` and ``max_clean`` of them are used, chosen by a hash of the
    id, and weighted by the share of toxic ones among all of them. Rows with NULL in either column, or without a document, are left out.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    some = known.where("toxic").orderBy(order, "doc_id").limit(max_toxic).union(
        known.where("NOT toxic").orderBy(order, "doc_id").limit(max_clean))
    table = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(some), "doc_id").toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    if not len(table):
        return fit(pa.array([], pa.string()), np.zeros(0, dtype=bool))
    share = known.join(docs.select("doc_id"), "doc_id").agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    return fit(pa.concat_arrays(table.column("text").chunks), table.column("toxic").to_numpy().astype(bool), toxic_share=share)


def score_documents(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """All columns of ``docs`` in the struct ``row``, ``score`` (0 to 1) and the toxic
    ``spans`` in characters. A NULL or blank text has the score of a text without
    toxic tokens and no spans."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text").cast("string").alias("text"))
    span = T.StructType().add("start", "long").add("end", "long")
    return rows.mapInArrow(_score_batches(tagger), T.StructType([rows.schema["row"]]).add("score", "double").add("spans", T.ArrayType(span)))
