"""Connected components of a graph whose edges lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.storage import new_output_dir, write_table


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(high, low))")).first())


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (``a``, ``b``) the smallest node it reaches.

    Returns ``node``, ``root`` for all nodes other than the roots themselves.
    Alternates two steps until nothing changes: every node points its larger
    neighbours at its smallest one, then every node points its smaller neighbours
    there. The number of rounds grows with the logarithm of the longest path. Each
    round is written to the shared folder, so a lost executor costs one round.
    """
    spark = edges.sparkSession
    folder = new_output_dir(spark, "components")
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    links = write_table(links, f"{folder}/0")
    before, after, step = None, _state(links), 0
    while before != after:
        step += 1
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            links.select("low", "high"))
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = (both.join(least, "node").where("other > node")
                 .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())
        root = large.groupBy("high").agg(F.min("low").alias("root"))
        small = large.join(root, "high").where("low <> root").select(F.col("low").alias("high"), F.col("root").alias("low"))
        links = write_table(small.union(root).distinct(), f"{folder}/{step}")
        before, after = after, _state(links)
    return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
