"""Current order rows from repeated deliveries, and merging the change feed.

Orders are delivered more than once: exact repeats and re-sent rows with a
later ``ingested_at``. The current row of an order is its latest delivery;
when two different deliveries share the latest ``ingested_at`` the order is
ambiguous and goes to quarantine instead.

Both steps are plain aggregations keyed by ``order_id`` built from ``max`` and
``min``. They are exact, insensitive to row order and repeats, combine
map-side (an order delivered a million times costs one row per partition in
the shuffle) and merge associatively, so a snapshot can be extended batch by
batch and gives the same table as one pass over everything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _micros(ts: str) -> Column:
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, F.col(ts))


def delivery_summary(orders: DataFrame, key: str = "order_id", ts: str = "ingested_at") -> DataFrame:
    """One row per order: ``hi`` and ``lo``, the greatest and least whole
    delivery among those with the greatest ``ts``.

    ``hi`` maximises (ts, row); ``lo`` minimises (-ts, row). They are equal
    exactly when all latest deliveries are identical.
    """
    body = F.struct(*[F.col(c) for c in orders.columns if c != key])
    t = _micros(ts)
    return orders.groupBy(key).agg(
        F.max(F.struct(t.alias("t"), body.alias("row"))).alias("hi"),
        F.min(F.struct((-t).alias("t"), body.alias("row"))).alias("lo"),
    )


def combine_summaries(stacked: DataFrame, key: str = "order_id") -> DataFrame:
    """Collapse stacked delivery summaries (several rows per order) to one row
    per order, as if built from all their rows at once."""
    return stacked.groupBy(key).agg(F.max("hi").alias("hi"), F.min("lo").alias("lo"))


def merge_summaries(a: DataFrame, b: DataFrame, key: str = "order_id") -> DataFrame:
    """Combine two delivery summaries as if built from the union of rows."""
    return combine_summaries(a.unionByName(b), key)


def unique_latest() -> Column:
    """Whether all latest deliveries of a summarised order are identical."""
    return F.col("hi.row").eqNullSafe(F.col("lo.row"))


def snapshot_from_summary(summary: DataFrame, columns: list[str], key: str = "order_id") -> DataFrame:
    """The current row of every unambiguous order, in ``columns`` order."""
    rows = summary.filter(unique_latest()).select(key, "hi.row.*")
    return rows.select(*columns)


def ambiguous_orders(summary: DataFrame, key: str = "order_id") -> DataFrame:
    """Order ids whose latest deliveries differ."""
    return summary.filter(~unique_latest()).select(key)


def orders_snapshot(orders: DataFrame) -> DataFrame:
    """One current row per order id, columns and values as delivered."""
    return snapshot_from_summary(delivery_summary(orders), orders.columns)


def snapshot_quarantine(orders: DataFrame) -> DataFrame:
    """Every delivery of an ambiguous order, with the reason."""
    bad = ambiguous_orders(delivery_summary(orders))
    return orders.join(bad, "order_id", "left_semi").withColumn(
        "quarantine_reason", F.lit("conflicting latest deliveries"))


def change_summary(changes: DataFrame, key: str = "order_id") -> DataFrame:
    """Per order (or other ``key``), the last non-null ``is_returned`` and ``net_amount`` among
    its changes ordered by (changed_at, change_id), and the time of its last
    change. Redelivered changes are identical rows and do not alter a max."""
    def last_value(field: str) -> Column:
        return F.max(F.when(F.col(field).isNotNull(),
                            F.struct("changed_at", "change_id", F.col(field).alias("v"))))

    return changes.groupBy(key).agg(
        last_value("is_returned").alias("ret"),
        last_value("net_amount").alias("amt"),
        F.max("changed_at").alias("last_changed_at"),
    )


def combine_change_summaries(summaries: DataFrame) -> DataFrame:
    """Collapse stacked change summaries (several rows per order) to one row
    per order, as if built from all their changes at once."""
    return summaries.groupBy("order_id").agg(
        F.max("ret").alias("ret"), F.max("amt").alias("amt"),
        F.max("last_changed_at").alias("last_changed_at"))


def merge_change_summaries(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two change summaries as if built from the union of changes."""
    return combine_change_summaries(a.unionByName(b))


def apply_change_summary(snapshot: DataFrame, summary: DataFrame) -> DataFrame:
    """The snapshot with the latest changed fields in place and
    ``last_changed_at`` added (NULL for orders without changes)."""
    joined = snapshot.join(summary, "order_id", "left")
    cols = []
    for c in snapshot.columns:
        if c == "is_returned":
            cols.append(F.coalesce(F.col("ret.v"), F.col("is_returned")).alias(c))
        elif c == "net_amount":
            cols.append(F.coalesce(F.col("amt.v"), F.col("net_amount")).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols, "last_changed_at")


def apply_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the change feed into an order snapshot (one row per order)."""
    return apply_change_summary(snapshot, change_summary(changes))


def unknown_order_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes that refer to no order of the snapshot, with the reason."""
    return changes.join(snapshot.select("order_id"), "order_id", "left_anti").withColumn(
        "quarantine_reason", F.lit("unknown order"))
