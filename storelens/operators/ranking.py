"""Exact global ranking and running sums without a single-partition window.

``Window.orderBy(...)`` with no ``partitionBy`` moves every row to one task. For
a table the size of the customer base that does not scale, so this operator
ranks in three distributed steps:

1. ``orderBy`` range-partitions and sorts the rows (Spark samples the sort key
   to choose balanced ranges, ties included when the key is unique).
2. Each row is tagged with its range (``spark_partition_id``) and the result is
   checkpointed, so the assignment is fixed and survives a lost executor.
3. Per-range counts and sums (one row per range) give each range's offset; a
   window partitioned by range ranks within it and the offsets are added.

The offsets table has one row per range, a bound proven by construction, so it
is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators.storage import cut_lineage

_PART = "_rank_range"


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                running: dict[str, Column] | None = None, total_col: str | None = None) -> DataFrame:
    """Add a 1-based position ``rank_col`` by ``order`` over the whole table.

    ``running`` maps output names to numeric columns whose running sums over
    positions ``1..rank`` are added. ``total_col``, if given, receives the row
    count N of the whole table. Rows equal on every ``order`` key get distinct
    consecutive positions in an unspecified order, so make the key unique.
    """
    running = running or {}
    value_cols = {f"_run_{name}": col for name, col in running.items()}
    sorted_rows = df.select("*", *[c.alias(n) for n, c in value_cols.items()]).orderBy(*order)
    tagged = cut_lineage(sorted_rows.withColumn(_PART, F.spark_partition_id()))

    per_range = tagged.groupBy(_PART).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(n).alias(f"{n}_sum") for n in value_cols])
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        _PART,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        F.sum("_n").over(Window.partitionBy()).alias("_n_total"),
        *[F.coalesce(F.sum(f"{n}_sum").over(before), F.lit(0)).alias(f"{n}_before") for n in value_cols],
    )

    within = Window.partitionBy(_PART).orderBy(*order)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = tagged.join(F.broadcast(offsets), _PART).withColumn(
        rank_col, F.col("_n_before") + F.row_number().over(within))
    for name, vcol in zip(running, value_cols):
        ranked = ranked.withColumn(name, F.col(f"{vcol}_before") + F.sum(vcol).over(upto))
    if total_col:
        ranked = ranked.withColumn(total_col, F.col("_n_total"))
    helper = [_PART, "_n_before", "_n_total", *value_cols, *[f"{v}_before" for v in value_cols]]
    return ranked.drop(*helper)


def previous_in_sequence(df: DataFrame, key: str, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same ``key`` when rows
    are sorted by ``order`` ascending (NULL for a key's first row).

    Equivalent to ``lag(value).over(Window.partitionBy(key).orderBy(*order))``,
    but a key holding a large share of all rows is spread over several sort
    ranges: each range computes its own lags and its first row of a key takes
    the last row of the preceding range when that row has the same key. Key and
    order columns must be non-null.
    """
    seq = [key, *order]
    tagged = cut_lineage(df.orderBy(*seq).withColumn(_PART, F.spark_partition_id()))
    last = tagged.groupBy(_PART).agg(F.max(F.struct(*seq, F.col(value).alias("_v"))).alias("_last"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(_PART, F.last("_last", ignorenulls=True).over(before).alias("_carry"))
    within = Window.partitionBy(_PART, key).orderBy(*order)
    lagged = tagged.join(F.broadcast(carried), _PART, "left").withColumn(
        "_first", F.row_number().over(within) == 1).withColumn("_lag", F.lag(value).over(within))
    from_carry = F.when(F.col("_first") & (F.col(f"_carry.{key}") == F.col(key)), F.col("_carry._v"))
    return lagged.withColumn(out, F.coalesce(F.col("_lag"), from_carry)).drop(
        _PART, "_carry", "_first", "_lag")
