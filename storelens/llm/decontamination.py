"""Find benchmark questions in documents, also with other numbers or names.

Both sides are brought into template form: numbers, units and names become typed
placeholders, other words lose their case and closing punctuation. A placeholder may
stand for several words, such as "Jean Luc" or "one hundred", so an item and a document
stay aligned when their names differ in length. Windows of ``window`` template tokens are
joined by hash. Then the slots are checked: along one alignment of a document with an
item, each filler of the item must always stand for the same filler in the document.
"Ann has 3 apples, Ann eats 3" matches "Jean Luc has six apples, Jean Luc eats 6", but
not "Bob has 5 apples, Tom eats 7".

Short items and those made of numbers and names have too few template windows for that.
They are found as literal copies: their first words are joined by hash, then all compared.

The benchmark is joined in blocks of a fixed size in bytes, each sent to all tasks; the
documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm import text_arrays

# Units that may change together with a number.
UNITS = ("%", "$", "€", "£", "mm", "cm", "m", "km", "mg", "g", "kg", "t", "ml", "l", "s", "sec", "min", "h", "hr", "hours",
         "minutes", "seconds", "days", "weeks", "months", "years", "mph", "km/h", "miles", "feet", "inches", "pounds",
         "dollars", "euros", "cents", "liters", "meters", "kilometers", "grams", "kilograms")
NUMBER, UNIT, NAME = (np.uint64(n) for n in (1, 2, 3))

# Numbers as words; "twenty-one" and so on are made from these.
ONES = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine", "ten", "eleven", "twelve", "thirteen",
        "fourteen", "fifteen", "sixteen", "seventeen", "eighteen", "nineteen")
TENS = ("twenty", "thirty", "forty", "fifty", "sixty", "seventy", "eighty", "ninety")
POWERS = {"hundred": 100, "thousand": 1000, "million": 1_000_000, "billion": 1_000_000_000}

# Words that often open a sentence and are no names.
OPENERS = ("a", "an", "the", "if", "in", "on", "at", "to", "for", "from", "how", "what", "when", "where", "which", "who", "why", "he",
           "she", "it", "they", "we", "you", "there", "this", "that", "each", "every", "after", "before", "then", "and", "but", "so",
           "is", "are", "does", "do", "find", "suppose", "let")
BLOCK_BYTES = 4 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_CLOSING = np.zeros(256, dtype=bool)
_CLOSING[list(b".,;:!?\"')")] = True
_SENTENCE_END = np.zeros(256, dtype=bool)
_SENTENCE_END[list(b".!?:")] = True


def _codes(words: Iterable[str]) -> np.ndarray:
    return text_arrays.words_of(pa.array([" ".join(words)])).hashes()


def _spelled_numbers() -> tuple[np.ndarray, np.ndarray]:
    """Hashes of numbers as words, sorted, and those of the same numbers in digits."""
    value = {word: n for n, word in enumerate(ONES)} | POWERS
    for n, ten in enumerate(TENS, 2):
        value |= {ten: 10 * n} | {f"{ten}-{ONES[i]}": 10 * n + i for i in range(1, 10)}
    words = _codes(value)
    order = np.argsort(words)
    return words[order], _codes(map(str, value.values()))[order]


_UNIT_CODES = np.sort(_codes(UNITS))
_SPELLED, _IN_DIGITS = _spelled_numbers()


@dataclass
class Template:
    """Texts as words and as template tokens of one or more words.

    ``first_word[i]:first_word[i + 1]`` are the words of text ``i``, ``first[i]:first[i + 1]``
    its tokens, and ``at[j]:at[j + 1]`` the words of token ``j``. ``code`` says what a token
    is, ``filler`` what it reads.
    """

    first_word: np.ndarray
    word: np.ndarray
    first: np.ndarray
    code: np.ndarray
    filler: np.ndarray
    at: np.ndarray
    plain: np.ndarray


def template(column: pa.Array, plain: np.ndarray | None = None) -> Template:
    """Bring texts into template form.

    A capital marks a name, but at the start of a sentence only if the word isn't in
    ``plain``, sorted hashes of ordinary words. By default these are all words without a
    capital in ``column``. Neighbouring names are one token unless punctuation parts them,
    and so is a number followed by numbers in words. ``six`` and ``6`` fill a slot alike, but
    ``twenty five`` and ``25`` don't.
    """
    words = text_arrays.words_of(column)
    raw, bare = words.data, words.without_tail(_CLOSING)
    word = text_arrays.Words(_FOLD[raw], words.first, words.start, bare.end).hashes()
    starts = words.first[:-1][np.diff(words.first) > 0]
    digits = np.concatenate(([0], np.cumsum((raw >= 48) & (raw <= 57))))
    place = np.minimum(np.searchsorted(_SPELLED, word), len(_SPELLED) - 1)
    spelled = _SPELLED[place] == word
    capital = (raw[words.start] >= 65) & (raw[words.start] <= 90)
    if plain is None:
        plain = np.unique(np.concatenate((_codes(OPENERS), word[~capital])))
    opens = np.ones(len(word), dtype=bool)
    opens[1:] = _SENTENCE_END[raw[words.end[:-1] - 1]]
    opens[starts] = True
    name = capital.copy()
    name[capital & opens] = ~np.isin(word[capital & opens], plain)
    code = np.where(name, NAME, word)
    code = np.where(np.isin(word, _UNIT_CODES), UNIT, code)
    code = np.where(spelled | (digits[words.end] > digits[words.start]), NUMBER, code)

    goes_on = np.zeros(len(word), dtype=bool)
    goes_on[1:] = (code[1:] == code[:-1]) & ((code[1:] == NAME) | spelled[1:]) & (bare.end == words.end)[:-1]
    goes_on[starts] = False
    at = np.flatnonzero(~goes_on)
    within = np.arange(len(word)) - np.repeat(at, np.diff(np.append(at, len(word))))
    reads = text_arrays.mix(np.where(spelled, _IN_DIGITS[place], word) + within.astype(np.uint64))
    return Template(words.first, word, np.searchsorted(at, words.first), code[at],
                    np.add.reduceat(reads, at) if len(at) else reads, np.append(at, len(word)), plain)


@dataclass
class TemplateIndex:
    """Template windows of some benchmark items, sorted by hash.

    ``opening`` is for items that are found as literal copies: by number of words, the
    sorted hashes of their first words, and where these items start.
    """

    size: int
    item_ids: list
    items: Template
    window: np.ndarray
    at: np.ndarray
    opening: dict[int, tuple[np.ndarray, np.ndarray]]


def _windows(texts: Template, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the windows with at least half of their tokens literal."""
    at = text_arrays.windows_inside(texts.first, size)
    literal = np.concatenate(([0], np.cumsum(texts.code > NAME)))
    at = at[2 * (literal[at + size] - literal[at]) >= size]
    return at, text_arrays.window_hashes(texts.code, size)[at]


def _covered(first: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Share of each item's tokens in its template windows. Windows with its first token don't
    count, as inside a sentence that word can look like a name."""
    at = at[~np.isin(at, first)]
    edge = np.zeros(first[-1] + 1, dtype=np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + size, -1)
    inside = np.concatenate(([0], np.cumsum(np.cumsum(edge[:-1]) > 0)))
    return (inside[first[1:]] - inside[first[:-1]]) / np.maximum(np.diff(first), 1)


def build_index(items: list, size: int, min_share: float) -> TemplateIndex:
    """Index rows with ``item_id`` and ``text``."""
    texts = template(pa.array([r["text"] for r in items], pa.string()))
    at, window = _windows(texts, size)
    length = np.diff(texts.first_word)
    literal = (length > 0) & ((length <= size) | (_covered(texts.first, at, size) < min_share))
    opening = {}
    for n in np.unique(np.minimum(length[literal], size)).tolist():
        start = texts.first_word[:-1][literal & (np.minimum(length, size) == n)]
        hashes = text_arrays.window_hashes(texts.word, n)[start]
        order = np.argsort(hashes, kind="stable")
        opening[n] = hashes[order], start[order]
    order = np.argsort(window, kind="stable")
    return TemplateIndex(size, [r["item_id"] for r in items], texts, window[order], at[order], opening)


def _meet(theirs: np.ndarray, their_at: np.ndarray, ours: np.ndarray, our_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of equal hashes; ``theirs`` is sorted."""
    low = np.searchsorted(theirs, ours, side="left")
    count = np.searchsorted(theirs, ours, side="right") - low
    return np.repeat(our_at, count), their_at[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - low, count)]


def _literal_copies(index: TemplateIndex, docs: Template) -> Iterator[tuple[int, int, int, int]]:
    """Text, item, and the first word on both sides of each whole literal copy."""
    first, items = docs.first_word, index.items
    for n, (hashes, start) in index.opening.items():
        at = text_arrays.windows_inside(first, n)
        ours, theirs = _meet(hashes, start, text_arrays.window_hashes(docs.word, n)[at], at)
        text = np.searchsorted(first, ours, side="right") - 1
        item = np.searchsorted(items.first_word, theirs, side="right") - 1
        for t, i, a, b in zip(text.tolist(), item.tolist(), ours.tolist(), theirs.tolist()):
            length = items.first_word[i + 1] - b
            if a + length <= first[t + 1] and np.array_equal(docs.word[a:a + length], items.word[b:b + length]):
                yield t, i, a, b


def _slots(docs: Template, ours: np.ndarray, items: Template, theirs: np.ndarray, item: int) -> tuple[bool, bool]:
    """Whether each filler of the item stands for one filler of the document, and whether any differs.

    A name at either end of the item may have grown together with a name beside it in the
    document, so there a filler of another length says nothing.
    """
    inner = (theirs > items.first[item]) & (theirs < items.first[item + 1] - 1)
    equally_long = docs.at[ours + 1] - docs.at[ours] == items.at[theirs + 1] - items.at[theirs]
    slot = (docs.code[ours] <= NAME) & (inner | equally_long)
    code, mine, other = docs.code[ours[slot]], docs.filler[ours[slot]], items.filler[theirs[slot]]
    pairs = set(zip(code.tolist(), other.tolist(), mine.tolist()))
    return len(pairs) == len({p[:2] for p in pairs}), bool((mine != other).any())


def _matches(index: TemplateIndex, docs: Template, min_share: float) -> Iterator[tuple[int, int, float, int, int, bool]]:
    """Text, item id, share, first word, end and whether fillers differ, for each item and place."""
    items, copies = index.items, set()
    for t, i, a, b in _literal_copies(index, docs):
        start = int(a - docs.first_word[t])
        yield t, index.item_ids[i], 1.0, start, start + int(items.first_word[i + 1] - b), False
        copies.add((t, i, a - b))
    at, window = _windows(docs, index.size)
    ours, theirs = _meet(index.window, index.at, window, at)
    text = np.searchsorted(docs.first, ours, side="right") - 1
    item = np.searchsorted(items.first, theirs, side="right") - 1
    order = np.lexsort((ours, ours - theirs, item, text))
    ours, theirs, text, item = (x[order] for x in (ours, theirs, text, item))
    new = np.ones(len(ours), dtype=bool)
    new[1:] = (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(ours - theirs) != 0)
    edges = np.append(np.flatnonzero(new), len(new)).tolist()
    for a, b in zip(edges, edges[1:]):
        t, i = int(text[a]), int(item[a])
        mine = np.unique(ours[a:b, None] + np.arange(index.size))
        same = mine - ours[a] + theirs[a]
        share = len(mine) / (items.first[i + 1] - items.first[i])
        if share < min_share or (t, i, docs.at[mine[-1]] - items.at[same[-1]]) in copies:
            continue
        agree, changed = _slots(docs, mine, items, same, i)
        if agree:
            yield (t, index.item_ids[i], float(share), int(docs.at[mine[0]] - docs.first_word[t]),
                   int(docs.at[mine[-1] + 1] - docs.first_word[t]), changed)


def _find(index: TemplateIndex, min_share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_arrays.chunks(whole, "text"):
                docs = template(batch.column("text"), index.items.plain)
                columns = list(zip(*_matches(index, docs, min_share))) or [[]] * 6
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int64()),
                     pa.array(columns[2], pa.float64()), pa.array(columns[3], pa.int64()), pa.array(columns[4], pa.int64()),
                     pa.array(columns[5], pa.bool_())], ["doc_id", "item_id", "share", "start", "end", "changed"])
    return run


def _blocks(rows: Iterable, max_bytes: int) -> Iterator[list]:
    """Rows in lists with about ``max_bytes`` of text each (one row at least)."""
    some, size = [], 0
    for row in rows:
        length = len(row["text"].encode())
        if some and size + length > max_bytes:
            yield some
            some, size = [], 0
        some.append(row)
        size += length
    if some:
        yield some


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, window: int = 8, min_share: float = 0.3) -> DataFrame:
    """Rows of ``docs`` (``doc_id``, ``text``) that hold an item of ``benchmark``
    (``item_id``, ``text``), with the part that matches.

    Returns ``doc_id``, ``item_id``, ``share`` (of the item's template tokens that match),
    ``start`` and ``end`` (word positions), and ``changed`` (other numbers, units or
    names than in the item), once for each pair and place. A pair needs
    ``min_share``. Items with at most ``window`` words, or too few template windows for
    ``min_share``, also match as a whole, with the same numbers and names; only case and
    closing punctuation may differ. So an item of one word matches wherever that word
    stands. NULL and blank texts on either side match nothing. Repeated rows give repeated matches.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    schema = "doc_id long, item_id long, share double, start long, end long, changed boolean"
    found = [texts.mapInArrow(_find(build_index(some, window, min_share), min_share), schema)
             for some in _blocks(items.toLocalIterator(), BLOCK_BYTES)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)
