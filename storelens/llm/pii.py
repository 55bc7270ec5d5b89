"""Find personal data by weak supervision: email, ip, card and phone spans.

Strict patterns give *base* spans, which always stay. Looser patterns propose more
candidates: numbers without a country code, addresses that hide their ``@`` or dots,
shorter cards. Several labelers vote on each candidate, for (1), against (-1) or not at all (0):

* shape: the usual grouping and punctuation for the kind, whichever pattern matched;
* check: a checksum or value range;
* gazetteer: lists of domain endings, country codes and card issuer digits;
* context: words just before the candidate that name the kind, or something else;
* border: letters or digits that touch the candidate speak against it, others for it.

How reliable each labeler is isn't known. Expectation-maximisation estimates it from how
often the votes agree over the whole corpus. Its posteriors then train the final
classifier, a logistic regression on votes and features of the span. Both work on counts
of distinct vote and feature patterns, a table whose size doesn't grow with the corpus.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.storage import new_output_dir, write_table

KINDS = ("email", "ip", "card", "phone")
LABELERS = ("shape", "check", "gazetteer", "context", "border")

# Patterns of base spans. An address is searched from its "@", see _emails.
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_EMAIL_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Looser patterns.
_HIDDEN_EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64} ?[\[(](?:at|AT)[\])] ?[\w-]{1,63}(?: ?(?:\.|[\[(](?:dot|DOT)[\])]) ?[\w-]{1,63}){1,8}")
_HIDDEN_IP = re.compile(r"(?<![0-9])[0-9]{1,3}(?: ?[\[(](?:\.|dot|DOT)[\])] ?[0-9]{1,3}){3}(?![0-9])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")

# Gazetteers: common domain endings, country calling codes, first digits of card issuers.
_ENDINGS = ("com", "net", "org", "edu", "gov", "io", "de", "fr", "es", "it", "uk", "eu")
_CALLING_CODES = ("1", "7", "20", "27", "30", "31", "32", "33", "34", "36", "39", "40", "41", "43", "44", "45", "46", "47",
                  "48", "49", "52", "54", "55", "61", "62", "63", "64", "65", "81", "82", "86", "90", "91")
_ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65", "22", "23", "24", "25", "26", "27")

# Words that name a kind, and words that name something else, just before a candidate.
_CUES = {
    "email": re.compile(r"(?i)\b(?:e-?mail|mail|contact|write to|correo|courriel)\W*$"),
    "ip": re.compile(r"(?i)\b(?:ip|address|host|server|client)\W*$"),
    "card": re.compile(r"(?i)\b(?:card|visa|mastercard|amex|credit|karte|carte|tarjeta)\W*(?:no|number)?\W*$"),
    "phone": re.compile(r"(?i)\b(?:phone|tel|telephone|call|mobile|cell|fax|telefon|tel[eé]fono)\W*$"),
}
_OTHER_CUES = re.compile(r"(?i)\b(?:order|invoice|isbn|version|token|id|sku|serial|build|part)\W*(?:no|number)?\W*$")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    values = [int(c) for c in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _in_range(address: str) -> bool:
    """Whether all numbers of an ip address are at most 255."""
    return all(len(p) < 4 and int(p or 0) <= 255 for p in (n.lstrip("0") for n in re.findall("[0-9]+", address)))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, in time linear in the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        domain, start = _EMAIL_DOMAIN.match(text, at), at
        while start > done and text[start - 1] in _EMAIL_LOCAL:
            start -= 1
        if domain and start < at:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the strict patterns that pass their checks, by kind and start."""
    found = [("email", a, b) for a, b in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if _in_range(m[0])]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _votes(kind: str, text: str, start: int, end: int) -> tuple[list[int], list[int]]:
    """Each labeler's vote on a candidate, and features of the span."""
    span, before, digits = text[start:end], text[max(0, start - 24):start], _digits(text[start:end])
    vote = lambda yes: 1 if yes else -1
    groups = [len(n) for n in re.findall("[0-9]+", span)]
    if kind == "email":
        shape = vote(span[0].isalnum() and ".." not in span)
        check, known = vote(len(span) <= 254), vote(re.split(r"\W+", span.rstrip(")]"))[-1].lower() in _ENDINGS)
    elif kind == "ip":
        # Longer dotted numbers are versions or sections.
        shape = vote(not re.match(r"\.[0-9]", text[end:end + 2]) and not re.search(r"[0-9]\.$", text[max(0, start - 2):start]))
        check, known = vote(_in_range(span)), vote(not span.startswith(("0.", "00")))
    elif kind == "card":
        shape = vote(min(groups[:-1], default=4) >= 4)
        check, known = vote(passes_luhn(digits)), vote(digits.startswith(_ISSUERS))
    else:
        shape = vote(len(groups) <= 6 and groups[-1] > 1)
        # Without a country code, area and exchange start with 2 to 9.
        check = vote(8 <= len(digits) <= 15 if span[0] == "+" else digits[0] > "1" and digits[3] > "1")
        known = vote(digits.startswith(_CALLING_CODES)) if span[0] == "+" else 0
    context = 1 if _CUES[kind].search(before) else -1 if _OTHER_CUES.search(before) else 0
    touching = text[max(0, start - 1):start].isalnum() or text[end:end + 1].isalnum()
    return [shape, check, known, context, vote(not touching)], [min(len(digits), 20), int(" " in span or "-" in span)]


def find_candidates(text: str) -> list[dict]:
    """Base spans and looser candidates of a text with their votes and features."""
    base = base_spans(text)
    taken = {(kind, at) for kind, start, end in base for at in range(start, end)}
    loose = [("email", *m.span()) for m in _HIDDEN_EMAIL.finditer(text)] if "[" in text or "(" in text else []
    loose += [("ip", *m.span()) for m in _HIDDEN_IP.finditer(text)] if "[" in text or "(" in text else []
    loose += [("phone", *m.span()) for m in _LOCAL_PHONE.finditer(text)]
    loose += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(_digits(m[0])) <= 19]
    loose += [("ip", *m.span()) for m in _IP.finditer(text)]
    loose = [(k, a, b) for k, a, b in loose if not any((k, at) in taken for at in range(a, b))]
    rows = []
    for strict, spans in ((True, base), (False, loose)):
        for kind, start, end in spans:
            votes, features = _votes(kind, text, start, end)
            rows.append({"kind": kind, "start": start, "end": end, "base": strict, "pattern": ",".join(map(str, votes + features))})
    return rows


def _candidate_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "found": [find_candidates(text) for text in batch["text"]]})


def estimate_reliability(votes: np.ndarray, count: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation for votes (rows: distinct patterns, seen ``count`` times).

    Each labeler has a chance for each vote, given that a candidate is real or not; votes
    are independent given that. A labeler that doesn't vote says nothing, as that depends on
    the pattern that proposed the candidate. Starts from the majority. Returns each pattern's
    chance to be real, and the vote chances (real or not, labeler, vote + 1).
    """
    real = 1 / (1 + np.exp(-1.5 * votes.sum(axis=1)))
    chance = np.ones((2, votes.shape[1], 3))
    for _ in range(rounds):
        weight = np.stack([1 - real, real]) * count
        for vote in (-1, 1):
            chance[:, :, vote + 1] = weight @ (votes == vote) + 0.5
        chance[:, :, ::2] /= chance[:, :, ::2].sum(axis=2, keepdims=True)
        prior = (weight.sum(axis=1) + 1) / (count.sum() + 2)
        score = np.log(prior) + np.log(chance[:, np.arange(votes.shape[1]), votes + 1]).sum(axis=2).T
        real = 1 / (1 + np.exp(np.clip(score[:, 0] - score[:, 1], -50, 50)))
    return real, chance


def train_classifier(patterns: list[str], count: np.ndarray, rounds: int = 30) -> np.ndarray:
    """The final classifier's chance for each vote and feature pattern of one kind."""
    facts = np.array([p.split(",") for p in patterns], dtype=int)
    votes = facts[:, :len(LABELERS)]
    real, _ = estimate_reliability(votes, count)
    # Votes for and against, number of digits and separators.
    inputs = np.column_stack([np.ones(len(facts)), votes == 1, votes == -1, facts[:, len(LABELERS):] / [20, 1]]).astype(float)
    weights, share = np.zeros(inputs.shape[1]), count / count.sum() * min(count.sum(), 10_000)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (share * (real - p)) - 0.1 * weights
        weights += np.linalg.solve((inputs * (share * p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(len(weights)), slope)
    return 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))


def find_personal_data(docs: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Spans of personal data in each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id`` and ``found``: an array of ``kind``, ``start``, ``end`` (characters, end
    exclusive), ``base`` (a strict pattern matched) and ``chance``, ordered by kind as in
    ``KINDS``, then start. Other candidates than base spans need a chance of ``threshold``, and
    neither their checksum or value range nor the words before may speak against them. NULL and empty texts have none.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    candidate = "struct<kind: string, start: long, end: long, base: boolean, pattern: string>"
    found = write_table(texts.mapInPandas(_candidate_rows, f"doc_id long, found array<{candidate}>"),
                        new_output_dir(spark, "pii"))
    counts = (found.select(F.explode("found").alias("c")).groupBy("c.kind", "c.pattern").count()
              .orderBy("kind", "pattern").toPandas())
    chances = {}
    for kind, seen in counts.groupby("kind"):
        chance = train_classifier(seen["pattern"].tolist(), seen["count"].to_numpy(dtype=float))
        chances |= {f"{kind} {pattern}": float(c) for pattern, c in zip(seen["pattern"], chance)}
    lookup = F.from_json(F.lit(json.dumps(chances)), "map<string, double>")
    order = F.array(*[F.lit(k) for k in KINDS])
    scored = F.transform("found", lambda c: F.struct(
        F.array_position(order, c["kind"]).alias("rank"), c["start"].alias("start"), c["end"].alias("end"), c["kind"].alias("kind"),
        c["base"].alias("base"), F.element_at(lookup, F.concat(c["kind"], F.lit(" "), c["pattern"])).alias("chance"),
        (~F.array_contains(F.array(*[F.split(c["pattern"], ",")[LABELERS.index(v)] for v in ("check", "context")]), "-1")).alias("valid")))
    kept = F.array_sort(F.filter(scored, lambda c: c["base"] | (c["valid"] & (c["chance"] >= threshold))))
    return found.select("doc_id", F.transform(kept, lambda c: F.struct(
        c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end"), c["base"].alias("base"),
        c["chance"].alias("chance"))).alias("found"))
