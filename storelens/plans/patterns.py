"""What is bought together, and what is bought after what."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from itertools import takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.operators.order_days import customer_orders
from storelens.operators.storage import new_output_dir, write_table


def _at_least(count: str, share: float, total: int) -> Column:
    """Whether ``count`` is at least ``share`` of ``total``, without rounding."""
    return F.col(count) >= F.lit(Decimal(str(share)) * total)


def _just_below(share: float) -> float:
    """A support for the miners that can't lose a pattern to rounding; see :func:`_at_least`."""
    return min(1.0, max(0.0, share * (1 - 1e-9)))


def product_basket_rules(order_items: DataFrame, products: DataFrame, min_share: float = 0.0002,
                         min_orders: int = 20) -> DataFrame:
    """Sets of two or more products that at least ``min_orders`` orders, and ``min_share`` of all,
    hold together: one row for each product of the set as ``consequent`` of the others.

    An order's basket is its distinct known products. Frequent sets are mined with FP-growth,
    which counts them without listing the candidates.
    """
    baskets = order_items.where("order_id IS NOT NULL").join(
        products.select("product_id").distinct(), "product_id", "left_semi").groupBy("order_id").agg(
        F.collect_set("product_id").alias("items"))
    folder = new_output_dir(order_items.sparkSession, "baskets")
    baskets = write_table(baskets.select("items"), f"{folder}/baskets")
    n = baskets.count()
    support = _just_below(max(min_share, min_orders / n if n else 0.0))
    sets = FPGrowth(itemsCol="items", minSupport=support).fit(baskets).freqItemsets
    sets = write_table(sets.where(_at_least("freq", min_share, n) & (F.col("freq") >= min_orders)).select(
        F.sort_array("items").alias("items"), "freq"), f"{folder}/sets")
    rules = sets.where(F.size("items") > 1).withColumn("consequent", F.explode("items")).withColumn(
        "antecedent", F.array_remove("items", F.col("consequent")))
    # Every part of a frequent set is frequent, so both joins find their row.
    given = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("given"))
    alone = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("alone"))
    confidence = F.col("freq") / F.col("given")
    return rules.join(given, "antecedent").join(alone, "consequent").select(
        "antecedent", "consequent", F.col("freq").alias("orders_together"), (F.col("freq") / n).alias("support"),
        confidence.alias("confidence"), (confidence / (F.col("alone") / n)).alias("lift"))


def _next_purchases(sequences: pa.ListArray, categories: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Where each customer next buys each category, for a batch of ``sequences`` (days of categories).

    A customer has one place before their first day and one for each day; places are numbered
    through the batch. Returns the customers' first places, and a table with a row for each
    place and a column for each category: the place of the next day with it, or the last row's
    number if there is none.
    """
    days = sequences.flatten()
    n_days, n_items = (pc.list_value_length(a).to_numpy(zero_copy_only=False) for a in (sequences, days))
    customer, none = np.arange(len(n_days)), len(days) + len(n_days)
    place = np.repeat(np.arange(len(days)) + 1 + np.repeat(customer, n_days), n_items)
    values = days.flatten()
    category = pc.fill_null(pc.index_in(values, pa.array(categories, values.type)), -1).to_numpy(zero_copy_only=False)
    place, category = place[category >= 0], category[category >= 0]
    following = np.full((none + 1, len(categories)), none, dtype=np.int64)
    following[place - 1, category] = place
    following = np.minimum.accumulate(following[::-1])[::-1]
    last = np.cumsum(n_days + 1) - 1
    of_others = following[:-1] > np.repeat(last, n_days + 1)[:, None]
    following[:-1][of_others] = none
    return last - n_days, following


def _count_next(begun: list[tuple[int, ...]], categories: list[str]) -> Callable:
    """Count the customers who follow each of ``begun`` (sorted, as numbers of categories) and
    then buy each category on a later day."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(begun), len(categories)), dtype=np.int64)
        for batch in batches:
            start, following = _next_purchases(batch.column("sequence"), categories)
            # The earliest places where customers complete each beginning of the sequence before.
            reached, before, none = [start], (), len(following) - 1
            for i, sequence in enumerate(begun):
                same = sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(sequence, before)))
                del reached[same + 1:]
                for category in sequence[same:]:
                    place = following[reached[-1], category]
                    reached.append(place[place != none])
                counts[i] += (following[reached[-1]] != none).sum(axis=0)
                before = sequence
        at, category = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"begun": at, "category": category, "freq": counts[at, category]})
    return run


def category_purchase_sequences(orders: DataFrame, order_items: DataFrame, products: DataFrame, labels: DataFrame,
                                min_share: float = 0.2) -> DataFrame:
    """Sequences of two or more categories that at least ``min_share`` of the customers bought from
    on strictly later days each, and how many of those who came that far went on to the last.

    Other purchases may lie between. Categories are the labels of ``label_conformance``.
    Sequences grow by one category in each pass over the customers. A sequence is frequent only
    if its beginning is, so a pass counts the continuations of those found by the one before.
    """
    label = labels.where("field = 'products.category' AND label IS NOT NULL").select(F.col("raw_value").alias("category"), "label")
    category = products.join(label, "category").select("product_id", F.col("label").alias("category"))
    bought = order_items.select("order_id", "product_id").join(category, "product_id").select("order_id", "category").distinct().join(
        customer_orders(orders).select("order_id", "customer_id", "day"), "order_id")
    # At most one row for each day and category, whatever a customer's number of orders.
    days = bought.groupBy("customer_id", "day").agg(F.collect_set("category").alias("categories"))
    spark = orders.sparkSession
    customers = write_table(days.groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("day", "categories")))["categories"].alias("sequence")).select("sequence"),
        f"{new_output_dir(spark, 'sequences')}/customers")
    n = customers.count()
    frequent = customers.select(F.explode(F.array_distinct(F.flatten("sequence"))).alias("category")).groupBy("category").agg(
        F.count(F.lit(1)).alias("freq")).where(_at_least("freq", min_share, n)).orderBy("category").collect()
    names = [r["category"] for r in frequent]
    found = {(i,): r["freq"] for i, r in enumerate(frequent)}
    begun = list(found)
    while begun:
        longer = customers.mapInArrow(_count_next(begun, names), "begun long, category long, freq long").groupBy(
            "begun", "category").agg(F.sum("freq").alias("freq")).where(_at_least("freq", min_share, n)).collect()
        new = {(*begun[r["begun"]], r["category"]): r["freq"] for r in longer}
        found, begun = found | new, sorted(new)
    rows = [([names[i] for i in sequence], freq, freq / n, freq / found[sequence[:-1]])
            for sequence, freq in found.items() if len(sequence) > 1]
    return spark.createDataFrame(rows, "sequence array<string>, customers long, support double, confidence double")
