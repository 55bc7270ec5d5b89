"""Merkle tree over a dataset: one digest for all rows, and a short proof for each.

Rows are leaves. Within a part (a source), leaves stand in order of their id; every 16
neighbours become one node, whose digest covers theirs, until one is left. The parts'
top digests form a tree of the same kind, whose top is the root of the dataset.

The tree is kept as records from a node's digest to the digests of its children. To
prove leaves, requests start at the root and go down by the digits of their place (in
base 16): the digit selects a child, all others are collected. The collected segments,
put in reverse, lead from the leaf back to the root. Requests with the same leading
digits go down as one row, so the upper levels cost next to nothing.

All digests are SHA-256 in lowercase hex; a node's is that of its children's hex texts in order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators.storage import new_output_dir, write_table

FAN_OUT = 16


@dataclass
class Tree:
    """``leaves`` (``part``, ``place``, ``n`` leaves of the part, ``digest``, ``row``), and for
    each level above them its nodes (``part``, ``place``, ``n``, ``digest``, ``children``)."""

    leaves: DataFrame
    levels: list[DataFrame]

    def tops(self) -> DataFrame:
        """``part``, ``digest`` and ``height`` (levels above the leaves) of each part's top node."""
        found = [level.where("n = 1").select("part", "digest", F.lit(height).alias("height"))
                 for height, level in enumerate([self.leaves, *self.levels])]
        for more in found[1:]:
            found[0] = found[0].union(more)
        return found[0]


@dataclass
class Manifest:
    """The tree of all rows, and the tree whose leaves are the parts' top digests."""

    rows: Tree
    parts: Tree


def row_digest(fields: list[Column]) -> Column:
    """Digest of a row: each field as its UTF-8 length, ``:`` and its text, or ``-`` for NULL."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _grow(leaves: DataFrame, folder: str) -> Tree:
    """The tree over ``leaves`` (``part``, ``id``, ``digest``, ``row``), in order of ``id`` (NULL
    first), then of the digest.

    Places are counted within sort ranges, and each range adds the rows before it, so a
    part of any size is spread over many tasks.
    """
    order = [F.asc_nulls_first("id"), F.asc("digest")]
    ranges = write_table(leaves.orderBy("part", *order).withColumn("range", F.spark_partition_id()), f"{folder}/ordered")
    whole = Window.partitionBy("part")
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("part", "range").agg(F.count(F.lit(1)).alias("rows")).select(
        "part", "range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"), F.sum("rows").over(whole).alias("n"))
    place = F.row_number().over(Window.partitionBy("part", "range").orderBy(*order)) - 1
    placed = ranges.withColumn("own", place).join(starts, ["part", "range"]).select(
        "part", (F.col("start") + F.col("own")).alias("place"), "n", "digest", "row")
    level = placed = write_table(placed, f"{folder}/leaves")
    levels, most = [], placed.agg(F.max("n")).first()[0] or 0
    while most > 1:
        most = -(-most // FAN_OUT)
        child = F.struct("place", "digest")
        runs = level.where("n > 1").withColumn("child", child).withColumn("place", F.expr(f"place div {FAN_OUT}")).groupBy(
            "part", "place").agg(F.ceil(F.first("n") / FAN_OUT).alias("n"), F.sort_array(F.collect_list("child"))["digest"].alias("children"))
        level = write_table(runs.select("part", "place", "n", F.sha2(F.array_join("children", ""), 256).alias("digest"), "children"),
                            f"{folder}/level-{len(levels) + 1}")
        levels.append(level)
    return Tree(placed, levels)


def build_manifest(docs: DataFrame, digest: Column, part: str = "source", order: str = "doc_id",
                   keep: dict[str, Column] | None = None) -> Manifest:
    """Write the trees over all rows of ``docs`` to the shared folder.

    ``digest`` is a row's leaf (see :func:`row_digest`). Rows without a ``part`` form the
    first one. Equal rows are leaves of their own. ``keep`` names values that stay with
    each leaf, for :func:`prove`. An empty table has no leaves and no root.
    """
    folder = new_output_dir(docs.sparkSession, "merkle")
    kept = [value.alias(name) for name, value in (keep or {}).items()]
    leaves = write_table(docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit("")).alias("part"), F.col(order).alias("id"),
        digest.alias("digest"), F.struct(F.col(order).alias(order), *kept).alias("row")), f"{folder}/digests")
    rows = _grow(leaves, f"{folder}/rows")
    tops = rows.tops().select(F.lit("").alias("part"), F.col("part").alias("id"), "digest", F.struct("part", "height").alias("row"))
    return Manifest(rows, _grow(tops, f"{folder}/parts"))


def _descend(tree: Tree, tops: DataFrame, requests: DataFrame) -> DataFrame:
    """The way from ``tops`` (``part``, ``digest``, ``height``, ``path``, ``top``) down to each of the
    requested leaves: ``row``, ``digest``, ``top`` and ``path`` with the segments in between added.

    A segment holds the digests on the ``left`` and on the ``right`` of the selected child.
    """
    start = tops.withColumn("place", F.lit(0).cast("long"))
    here = start.where(F.col("height") == len(tree.levels)).drop("height")
    for height in range(len(tree.levels), 0, -1):
        size = FAN_OUT ** (height - 1)
        digit = F.expr(f"int(place div {size} % {FAN_OUT})").alias("digit")
        node = F.expr(f"place div {size * FAN_OUT}").alias("place")
        if height > 1:
            asked = requests.select("part", node, F.struct(digit).alias("ask")).distinct()
        else:
            asked = requests.select("part", node, F.struct(digit, "row").alias("ask"))
        asked = asked.groupBy("part", "place").agg(F.collect_list("ask").alias("asks"))
        records = tree.levels[height - 1].select("digest", "children").dropDuplicates(["digest"])
        turned = here.join(asked, ["part", "place"]).join(records, "digest").select(
            "part", "place", "top", "path", "children", F.explode("asks").alias("ask"))
        others = F.struct(F.array_join(F.slice("children", F.lit(1), F.col("ask.digit")), "").alias("left"),
                          F.array_join(F.slice("children", F.col("ask.digit") + 2, F.lit(FAN_OUT)), "").alias("right"))
        below = [F.element_at("children", F.col("ask.digit") + 1).alias("digest"), "top",
                 F.concat("path", F.array(others)).alias("path")]
        if height == 1:
            found = turned.select("ask.row", *below)
        else:
            here = turned.select("part", (F.col("place") * FAN_OUT + F.col("ask.digit")).alias("place"), *below).unionByName(
                start.where(F.col("height") == height - 1).drop("height"))
    # The only leaf of a part is its top.
    single = start.where("height = 0").join(requests.select("part", "row"), "part").select("row", "digest", "top", "path")
    return found.unionByName(single) if tree.levels else single


def prove(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """The proof of each requested leaf (rows of ``manifest.rows.leaves``, by default all).

    Returns the values kept with the leaf, ``leaf``, ``subroot`` (of its part), ``root`` and
    ``proof``: from the leaf up, the digests on the ``left`` and ``right`` in each node.
    """
    path = F.array().cast("array<struct<left: string, right: string>>")
    root = manifest.parts.tops().select("part", "digest", "height", path.alias("path"), F.col("digest").alias("top"))
    parts = _descend(manifest.parts, root, manifest.parts.leaves).select(
        "row.part", "digest", "row.height", "path", F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top"))
    # Written, as every level below takes the parts of its height from it.
    parts = write_table(parts, new_output_dir(parts.sparkSession, "merkle-parts"))
    found = _descend(manifest.rows, parts, manifest.rows.leaves if requests is None else requests)
    return found.select("row.*", F.col("digest").alias("leaf"), "top.subroot", "top.root", F.reverse("path").alias("proof"))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and its ``proof`` give; any change to the row changes it."""
    return F.aggregate(proof, leaf, lambda digest, beside: F.sha2(F.concat(beside["left"], digest, beside["right"]), 256))
