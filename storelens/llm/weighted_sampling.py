"""Document fingerprints by consistent weighted sampling, in Spark expressions only.

A text is a bag of words weighted by their counts.
For each of ``samples`` independent draws and each word (term) with weight S, take

    r, c ~ Gamma(2, 1) and b ~ Uniform(0, 1), fixed by the term and the draw,
    t = floor(ln S / r + b),
    ln a = ln c - r * (t - b + 1),

and keep the (term, t) with the smallest a. Two texts keep the same one with a
probability equal to their generalised Jaccard similarity, sum(min) / sum(max) of
the weights. So the share of equal draws estimates it, with a standard error of
at most 0.5 / sqrt(samples).

All draws for a term come from hashes, so equal texts get equal fingerprints in
every run. ``ln a`` and a hash of (term, t) are packed into one long whose order is
that of ``ln a``; a draw is then a plain minimum, combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.text_arrays import SEPARATOR_PATTERN

SAMPLES = 32

# ln a takes the high bits in steps of 2**-24, the hash of (term, t) the low ones.
_STEPS = float(1 << 24)
_LOW_BITS = 28


def _uniform(bits: Column, shift: int) -> Column:
    """A number in (0, 1) from 21 bits of a hash."""
    return (F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit(0x1FFFFF)) + F.lit(0.5)) / F.lit(float(1 << 21))


def sample(term: Column, weight: Column, draw: int) -> Column:
    """One draw's packed value for a term; the smallest over all terms is kept.

    ``term`` is a 64-bit hash, ``weight`` a positive number or NULL, which gives NULL.
    """
    first, second = F.xxhash64(term, F.lit(2 * draw)), F.xxhash64(term, F.lit(2 * draw + 1))
    r = -F.ln(_uniform(first, 0) * _uniform(first, 21))
    ln_c = F.ln(-F.ln(_uniform(second, 0) * _uniform(second, 21)))
    b = _uniform(first.bitwiseXOR(F.shiftright(second, 1)), 42)
    t = F.floor(F.ln(weight) / r + b)
    ln_a = ln_c - r * (t - b + F.lit(1.0))
    mark = F.xxhash64(term, t).bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    return F.shiftleft(F.floor(ln_a * F.lit(_STEPS)), _LOW_BITS).bitwiseOR(mark)


def mark_of(packed: Column) -> Column:
    """The kept (term, t) of a draw as 7 hex digits."""
    return F.lpad(F.lower(F.hex(packed.bitwiseAND(F.lit((1 << _LOW_BITS) - 1)))), _LOW_BITS // 4, "0")


def _words(text: Column) -> Column:
    """A text's words; one empty word for a text without any."""
    found = F.array_remove(F.split(text, SEPARATOR_PATTERN), "")
    return F.when(F.size(found) == 0, F.array(F.lit(""))).otherwise(found)


def _signatures(versions: DataFrame, row: list[str], samples: int) -> DataFrame:
    """Packed draws ``full`` and ``edited`` (arrays) for each ``row`` of texts.

    Most terms weigh the same in both versions, so each (term, weight) is drawn once
    and shared. Expects rows to be partitioned by the first column of ``row``.
    """
    words = versions.select(*row, F.explode(F.array(
        F.struct(F.lit(1).alias("old"), F.lit(0).alias("new"), F.col("text").alias("text")),
        F.struct(F.lit(0).alias("old"), F.lit(1).alias("new"), F.col("edited").alias("text")))).alias("v"))
    words = words.select(*row, "v.old", "v.new", F.explode(_words(F.col("v.text"))).alias("word"))
    weights = words.groupBy(*row, F.xxhash64("word").alias("term")).agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"))
    use = lambda name, weight: F.struct(F.lit(name).alias("use"), weight.alias("weight"))
    drawn = weights.select(*row, "term", F.explode(
        F.when(F.col("old") == F.col("new"), F.array(use(0, F.col("old"))))
        .otherwise(F.array(use(1, F.col("old")), use(2, F.col("new"))))).alias("u"))
    kept = drawn.select(*row, "term", "u.use", "u.weight").where("weight > 0").groupBy(*row, "use").agg(
        *[F.min(sample(F.col("term"), F.col("weight"), i)).alias(f"s{i}") for i in range(samples)])
    return kept.groupBy(*row).agg(
        *[F.min(F.when(F.col("use") != skip, F.col(f"s{i}"))).alias(f"{name}{i}")
          for name, skip in (("full", 2), ("edited", 1)) for i in range(samples)])


def _likeness(one: str, other: str, samples: int) -> Column:
    """The share of equal draws."""
    equal = [F.when(F.col(f"{one}{i}") == F.col(f"{other}{i}"), 1).otherwise(0) for i in range(samples)]
    return sum(equal[1:], equal[0]) / F.lit(float(samples))


def fingerprint_with_edit(docs: DataFrame, samples: int = SAMPLES, edited: Callable[[Column], Column] = lambda text: text
                          ) -> DataFrame:
    """Fingerprint each text, an edited version of it, and compare with the next text.

    The edited version has the last quarter of the characters replaced by the first
    as many of the next document in order of ``doc_id`` (after the last: the first).
    Takes ``doc_id`` and ``text``; returns for each row ``doc_id``, ``n_chars``,
    ``edited`` (the edited text, or what the function ``edited`` makes of it),
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next`` (estimated
    similarities, 0 to 1).

    * A NULL text counts as empty. All texts without words have one fingerprint.
    * Rows with equal ids follow each other in order of a hash of their text; rows
      without id come first.

    Ids are cut into slices at approximate quantiles, and each slice also gets the
    first document of the following one. So a text is shuffled once, and no window
    spans more than a slice.
    """
    n_slices = 16 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    no_id = F.lit(-(1 << 63))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), no_id).alias("place_key"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    cuts = sorted(set(texts.approxQuantile("place_key", [i / n_slices for i in range(1, n_slices)], 0.25 / n_slices)))
    # One literal, however many slices there are; the optimizer turns it into an array once.
    borders = F.array_remove(F.split(F.lit(",".join(str(int(c)) for c in cuts)), ","), "").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(max(1, len(cuts).bit_length())))])
    # Binary search for the number of borders at or below the id.
    sliced = texts.withColumn("slice", F.aggregate(
        steps, F.lit(0), lambda low, step: F.when(F.get(borders, low + step - 1) <= F.col("place_key"), low + step)
        .otherwise(low)))

    every = Window.partitionBy()
    firsts = sliced.groupBy("slice").agg(F.min("place_key").alias("place_key")).select(
        "place_key", F.coalesce(F.lag("slice").over(Window.orderBy("slice")), F.max("slice").over(every)).alias("before"))
    placed = sliced.join(F.broadcast(firsts), "place_key", "left").select(
        "text", "place_key", F.explode(F.when(F.col("before").isNull(), F.array(F.struct(
            F.col("slice"), F.lit(False).alias("guest")))).otherwise(F.array(
                F.struct(F.col("slice"), F.lit(False).alias("guest")),
                F.struct(F.col("before").alias("slice"), F.lit(True).alias("guest"))))).alias("at"))
    in_order = Window.partitionBy("slice").orderBy("guest", "place_key", F.xxhash64("text"))
    n_chars = F.length("text")
    part = F.floor(n_chars / 4).cast("int")
    rows = (placed.select("text", "place_key", "at.slice", "at.guest")
            .withColumn("following", F.lead("text").over(in_order))
            .withColumn("place", F.row_number().over(in_order))
            .select("slice", "place", "guest", "place_key", n_chars.cast("long").alias("n_chars"), "text",
                    F.concat(F.substring("text", F.lit(1), n_chars - part),
                             F.substring(F.coalesce("following", F.lit("")), F.lit(1), part)).alias("edited")))

    signed = _signatures(rows, ["slice", "place"], samples)
    following = Window.partitionBy("slice").orderBy("place")
    signed = signed.select("*", *[F.lead(f"full{i}").over(following).alias(f"next{i}") for i in range(samples)])
    marks = lambda name: F.concat(*[mark_of(F.col(f"{name}{i}")) for i in range(samples)])
    signed = signed.select("slice", "place", marks("full").alias("fingerprint"), marks("edited").alias("edited_fingerprint"),
                           _likeness("full", "edited", samples).alias("near_edited"),
                           _likeness("full", "next", samples).alias("near_next"))
    # Both sides of this join read one shuffle of the text, as they use the same columns of it.
    return (rows.where(~F.col("guest")).select("slice", "place", F.nullif("place_key", no_id).alias("doc_id"), "n_chars",
                                               edited(F.col("edited")).alias("edited"))
            .join(signed, ["slice", "place"]).drop("slice", "place"))
