"""Reshard a dataset by minimum-cost flow: move the fewest bytes, rewrite few files.

A layout keeps rows in shards. Within a shard, rows fall by a hash of their id into
*blocks*, and some blocks share a *part* (a folder of files). To change the shards:

1. add up the bytes of each block (a table whose size depends on the layout only);
2. solve a transport problem from the old shard sizes to the new capacities, in which
   a byte that stays costs nothing and one that moves costs one;
3. fill each transfer with whole blocks, then even out what their sizes leave;
4. rewrite only the parts that lose a block. All other files stay as they are.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCKS = 256
PARTS = 16
PART_BYTES = 512 << 20
TASK_BYTES = 64 << 20


@dataclass(frozen=True)
class Layout:
    """Where a sharded dataset lies: part folders that hold whole old parts, and
    folders with rewritten parts. Rows are kept in the struct ``row``, beside
    ``size``, ``home`` (the shard the row's block was made in), ``block`` and ``shard``. Every
    ``part_blocks`` blocks of a home share a part."""

    whole: dict[tuple[int, int], str]
    rewritten: tuple[str, ...] = ()
    part_blocks: int = BLOCKS // PARTS

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows, each with the shard that now holds it."""
        frames = [_read_parts(spark, list(self.whole.values()))] if self.whole else []
        frames += [spark.read.parquet(path).select("row", "size", "home", "block", "shard") for path in self.rewritten]
        rows = frames[0]
        for other in frames[1:]:
            rows = rows.unionByName(other)
        return rows


def _read_parts(spark: SparkSession, paths: list[str]) -> DataFrame:
    rows = spark.read.parquet(*paths)
    return rows.select("row", "size", "home", "block", F.col("home").alias("shard"))


def write_layout(docs: DataFrame, folder: str, n_shards: int) -> Layout:
    """Write ``docs`` into ``n_shards`` shards. Rows with equal ``text`` start in one shard.

    The size of a row is the UTF-8 length of its text plus 8; NULL counts as empty. The number of
    parts and of writing tasks follows the size of all rows.
    """
    text = F.col("text").cast("string")
    total = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 8)).first()[0] or 0
    parts = max(PARTS, -(-total // (n_shards * PART_BYTES)))
    part_blocks = max(1, BLOCKS // parts)
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.pmod(F.xxhash64(text), F.lit(n_shards)).cast("int").alias("home"),
        F.pmod(F.xxhash64("doc_id", F.lit("block")), F.lit(parts * part_blocks)).cast("int").alias("block"))
    rows = rows.withColumn("in_shard", F.col("home")).withColumn("part", F.expr(f"int(block div {part_blocks})"))
    n_tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // TASK_BYTES))
    rows.repartition(n_tasks, "in_shard", "part").write.partitionBy("in_shard", "part").parquet(folder)
    written = docs.sparkSession.read.schema("in_shard int, part int").parquet(folder).distinct().collect()
    return Layout({(r["in_shard"], r["part"]): f"{folder}/in_shard={r['in_shard']}/part={r['part']}" for r in written},
                  part_blocks=part_blocks)


def least_cost_transfers(supply: list[int], capacity: list[int], cost: np.ndarray) -> np.ndarray:
    """How much to send from each old shard to each new one at the least total cost.

    Successive shortest paths: as long as bytes are left, send them along the cheapest
    route to free capacity. A route may take back what an earlier one has sent.
    """
    left, free = np.array(supply, dtype=np.int64), np.array(capacity, dtype=np.int64)
    if left.sum() > free.sum():
        raise ValueError("the new shards are too small for the data")
    flow = np.zeros(cost.shape, dtype=np.int64)
    while left.any():
        old = np.where(left > 0, 0.0, np.inf)
        came_from, taken_back = np.full(len(free), -1), np.full(len(left), -1)
        new = np.full(len(free), np.inf)
        while True:
            reach = old[:, None] + cost
            better = reach.min(axis=0) < new - 1e-9
            new[better], came_from[better] = reach.min(axis=0)[better], reach.argmin(axis=0)[better]
            back = np.where(flow > 0, new[None, :] - cost, np.inf)
            nearer = back.min(axis=1) < old - 1e-9
            old[nearer], taken_back[nearer] = back.min(axis=1)[nearer], back.argmin(axis=1)[nearer]
            if not better.any() and not nearer.any():
                break
        end = int(np.where(free > 0, new, np.inf).argmin())
        route, at = [], end
        while True:
            source = int(came_from[at])
            route.append((source, at, 1))
            if taken_back[source] < 0:
                break
            at = int(taken_back[source])
            route.append((source, at, -1))
        amount = min([int(left[source]), int(free[end])] + [int(flow[i, j]) for i, j, sign in route if sign < 0])
        for i, j, sign in route:
            flow[i, j] += sign * amount
        left[source] -= amount
        free[end] -= amount
    return flow


def place_blocks(blocks: list[tuple[int, tuple, int]], capacity: list[int]) -> dict[tuple, int]:
    """The new shard of each block. ``blocks`` has (old shard, key, bytes).

    Follows the least-cost transfers with whole blocks, then moves blocks from the
    fullest shard to the emptiest while that brings the two closer together.
    """
    n_old, n_new = max([b[0] for b in blocks], default=-1) + 1, len(capacity)
    supply, own = [0] * n_old, defaultdict(list)
    for old, key, size in blocks:
        supply[old] += size
        own[old].append((size, key))
    stay = np.ones((n_old, n_new)) - np.eye(n_old, n_new)
    flow = least_cost_transfers(supply, capacity, stay)
    shard, size_of = {key: old for old, key, _ in blocks}, {key: size for _, key, size in blocks}
    for old, mine in own.items():
        mine.sort(key=lambda b: (b[1], b[0]))
        for new in np.flatnonzero(flow[old]).tolist():
            due, rest = int(flow[old, new]), []
            if new == old:
                continue
            for size, key in mine:
                if size <= due:
                    shard[key], due = new, due - size
                else:
                    rest.append((size, key))
            mine = rest
        if old >= n_new:
            for _, key in mine:
                shard[key] = old % n_new
    load, holds = np.zeros(n_new, dtype=np.int64), defaultdict(list)
    for key, new in shard.items():
        load[new] += size_of[key]
        holds[new].append(key)
    excess = lambda: load - np.array(capacity)
    for _ in range(50 * n_new):
        full, empty = int(excess().argmax()), int(excess().argmin())
        gap = int(excess()[full] - excess()[empty])
        fitting = [k for k in holds[full] if 0 < size_of[k] < gap]
        if not fitting:
            break
        key = min(fitting, key=lambda k: (abs(2 * size_of[k] - gap), k))
        holds[full].remove(key)
        holds[empty].append(key)
        load[full] -= size_of[key]
        load[empty] += size_of[key]
        shard[key] = empty
    return shard


def reshard(spark: SparkSession, layout: Layout, n_shards: int, folder: str, weights: list[float] | None = None
            ) -> tuple[Layout, DataFrame]:
    """Bring a layout to ``n_shards`` shards with sizes near ``weights`` (default: equal).

    Writes the parts that change under ``folder`` and returns the new layout and a
    small DataFrame with each block's place: ``home``, ``block``, ``shard``, and
    ``before``, the number of rows in earlier blocks of that shard.
    """
    sums = (layout.read(spark).groupBy("shard", "home", "block")
            .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect())
    total = sum(r["size"] for r in sums)
    share = np.array(weights or [1.0] * n_shards) / sum(weights or [1.0] * n_shards)
    capacity = [int(x) for x in np.ceil(total * share)]
    shard = place_blocks([(r["shard"], (r["home"], r["block"]), r["size"]) for r in sums], capacity)

    places, before = [], defaultdict(int)
    for r in sorted(sums, key=lambda r: (r["home"], r["block"])):
        new = shard[r["home"], r["block"]]
        places.append((r["home"], r["block"], new, before[new]))
        before[new] += r["n"]
    places = spark.createDataFrame(places, "home int, block int, shard int, before long")

    moved = {(r["home"], r["block"] // layout.part_blocks) for r in sums if shard[r["home"], r["block"]] != r["shard"]}
    if not moved:
        return layout, places
    kept = {key: path for key, path in layout.whole.items() if key not in moved}
    changed = replace(layout, whole={key: path for key, path in layout.whole.items() if key in moved})
    rows = changed.read(spark).drop("shard").join(F.broadcast(places.drop("before")), ["home", "block"])
    rows.write.parquet(folder)
    return Layout(kept, (folder,), layout.part_blocks), places


def numbered_rows(spark: SparkSession, layout: Layout, places: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each row with its ``shard`` and ``slot``, its number in the shard from 0.

    Rows are numbered within their block and shifted by the blocks before it, so no
    task ever holds a whole shard. ``columns`` are those of the row to return
    (default: all); a column named like a new one is replaced by it.
    """
    rows = layout.read(spark)
    names = [c for c in columns or rows.schema["row"].dataType.names if c not in ("shard", "slot", "size", "text_crc32")]
    in_block = Window.partitionBy("home", "block").orderBy("_id", "_text")
    rows = rows.select("home", "block", "size", F.col("row.doc_id").alias("_id"), F.xxhash64("row.text").alias("_text"),
                       F.crc32(F.coalesce("row.text", F.lit("")).cast("binary")).alias("_crc"),
                       F.struct(*[F.col(f"row.`{c}`") for c in names]).alias("row"))
    return (rows.withColumn("_n", F.row_number().over(in_block) - 1).join(F.broadcast(places), ["home", "block"])
            .select("row.*", "size", F.col("_crc").alias("text_crc32"), "shard",
                    (F.col("before") + F.col("_n")).alias("slot")))


def balanced_shards(docs: DataFrame, n_shards: int, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Write ``docs`` in shards by text, then even out the shards' sizes.

    Returns the rows read back with ``size``, ``text_crc32``, ``shard`` and ``slot``.
    Works on an empty table, with NULLs in any column and with repeated rows; equal
    texts stay together unless their shard has to shed some.
    """
    spark = docs.sparkSession
    layout = write_layout(docs, f"{folder}/first", n_shards)
    if not layout.whole:
        layout = Layout({}, (f"{folder}/empty",))
        docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.lit(0).cast("long").alias("size"),
                    *[F.lit(0).alias(c) for c in ("home", "block", "shard")]).limit(0).write.parquet(f"{folder}/empty")
    layout, places = reshard(spark, layout, n_shards, f"{folder}/moved")
    return numbered_rows(spark, layout, places, columns)
