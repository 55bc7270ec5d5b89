"""How orders and monthly figures changed as late rows and corrections came in."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.columns import order_time_of, year_month
from storelens.operators.snapshot import (
    change_summary,
    delivery_summary,
    orders_snapshot,
    unknown_order_changes,
)


def order_state_history(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state of each current order's return flag and amount with the period it held.

    Version 1 is the order as delivered; each instant at which changes were made starts
    another version. A field that a change leaves open keeps its value. The result
    depends only on the set of changes, so repeated or split feeds give the same table.
    """
    snapshot = orders_snapshot(orders).select("order_id", "is_returned", "net_amount")

    def last_of_instant(field: str) -> Column:
        return F.max(F.when(F.col(field).isNotNull(), F.struct("change_id", F.col(field).alias("v"))))["v"].alias(field)

    instants = changes.join(snapshot, "order_id", "left_semi").groupBy(
        "order_id", F.col("changed_at").alias("valid_from")).agg(
        last_of_instant("is_returned"), last_of_instant("net_amount"))
    states = snapshot.withColumn("valid_from", F.lit(None).cast("timestamp_ntz")).unionByName(instants)
    in_time = Window.partitionBy("order_id").orderBy(F.asc_nulls_first("valid_from"))
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valid_to = F.lead("valid_from").over(in_time)
    return states.select(
        "order_id", F.row_number().over(in_time).alias("version"), "valid_from", valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        F.last("is_returned", ignorenulls=True).over(so_far).alias("is_returned"),
        F.last("net_amount", ignorenulls=True).over(so_far).alias("net_amount"))


def write_order_state_history(orders: DataFrame, changes: DataFrame, output_dir: str) -> DataFrame:
    """Write the history and the changes for unknown orders; return the history table."""
    path = os.path.join(output_dir, "order_history")
    order_state_history(orders, changes).write.mode("errorifexists").parquet(path)
    unknown_order_changes(orders_snapshot(orders), changes).dropDuplicates(["change_id"]).write.mode(
        "errorifexists").parquet(os.path.join(output_dir, "quarantine"))
    return orders.sparkSession.read.parquet(path).orderBy("order_id", "version")


def monthly_revenue_as_known(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Revenue, orders and returned orders per order month, as known at the end of each
    calendar month in which they moved.

    Deliveries and changes are summarised per order and month of arrival. Running
    maxima over those give the order's state at each month's end, and only the
    differences between states are added up, so the work follows the number of
    arrivals and not orders times months.
    """
    def per_month(rows: DataFrame, time: str, summary) -> DataFrame:
        key = F.struct("order_id", F.date_format(time, "yyyy-MM").alias("known_month")).alias("key")
        return summary(rows.withColumn("key", key))

    landed = per_month(orders, "ingested_at", lambda d: delivery_summary(d, key="key"))
    changed = per_month(changes, "changed_at", lambda d: change_summary(d, key="key")).drop("last_changed_at")
    arrivals = landed.unionByName(changed, allowMissingColumns=True).groupBy("key").agg(
        F.max("hi").alias("hi"), F.min("lo").alias("lo"), F.max("ret").alias("ret"), F.max("amt").alias("amt")
    ).select("key.*", "hi", "lo", "ret", "amt")
    by_month = Window.partitionBy("order_id").orderBy("known_month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = arrivals.select(
        "order_id", "known_month", F.max("hi").over(so_far).alias("hi"), F.min("lo").over(so_far).alias("lo"),
        F.max("ret").over(so_far).alias("ret"), F.max("amt").over(so_far).alias("amt"))

    # An order counts while its latest delivery is unambiguous.
    current = F.col("hi").isNotNull() & F.col("hi.row").eqNullSafe(F.col("lo.row"))
    flat = known.select("order_id", "known_month", current.alias("current"), "hi.row.order_date",
                        F.coalesce("amt.v", "hi.row.net_amount").alias("amount"),
                        F.coalesce("ret.v", "hi.row.is_returned").alias("is_returned"))
    state = flat.select("order_id", "known_month", F.when(F.col("current"), F.struct(
        year_month(order_time_of(flat)).alias("year_month"),
        F.coalesce("amount", F.lit(0).cast("decimal(18,2)")).alias("amount"),
        F.when(F.col("is_returned") == 1, 1).otherwise(0).alias("returned"))).alias("now"))
    steps = state.withColumn("before", F.lag("now").over(by_month))

    def signed(name: str, sign: int) -> Column:
        s = F.col(name)
        return F.when(s.isNotNull(), F.struct(
            s["year_month"].alias("year_month"), F.lit(sign).alias("orders"),
            (s["amount"] if sign > 0 else -s["amount"]).alias("amount"), (s["returned"] * sign).alias("returned")))

    moves = steps.where(~F.col("now").eqNullSafe(F.col("before"))).select(
        "known_month", F.explode(F.array(signed("now", 1), signed("before", -1))).alias("d")).where("d IS NOT NULL")
    net = moves.groupBy("d.year_month", "known_month").agg(
        F.sum("d.orders").alias("orders"), F.sum("d.amount").alias("amount"), F.sum("d.returned").alias("returned"),
    ).where("orders <> 0 OR amount <> 0 OR returned <> 0")
    running = Window.partitionBy("year_month").orderBy("known_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return net.select(
        "year_month", "known_month", F.sum("orders").over(running).alias("total_orders"),
        F.sum("amount").over(running).cast("decimal(38,2)").alias("total_net_revenue"),
        F.sum("returned").over(running).alias("returned_orders"),
    ).orderBy(F.asc_nulls_first("year_month"), "known_month")
