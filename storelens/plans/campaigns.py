"""Campaigns beside the customers and orders that their visits brought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.columns import exact_ratio, money
from storelens.operators.facts import ORDER_TIME, with_order_time
from storelens.operators.snapshot import orders_snapshot


def _or_zero(name: str):
    return F.coalesce(F.col(name), F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)").alias(name)


def _one_row_each(campaigns: DataFrame) -> DataFrame:
    return campaigns.where("campaign_id IS NOT NULL").dropDuplicates(["campaign_id"])


def campaign_customer_value(campaigns: DataFrame, touches: DataFrame, orders: DataFrame) -> DataFrame:
    """Budget of each campaign beside the customers who registered in one of its
    visits: how many, how many of them ever bought, and what they spent.

    A customer who registered through several campaigns counts in each. Spend is
    of all current orders, returned ones included. Campaigns without customers
    are listed with zeros.
    """
    acquired = touches.where("signed_up = 1 AND customer_id IS NOT NULL").select(
        "campaign_id", "customer_id").distinct()
    # One row per customer before the join, so a very large customer is one row in it.
    spend = orders_snapshot(orders).groupBy("customer_id").agg(
        F.sum("net_amount").alias("spend"), F.lit(1).alias("bought"))
    value = acquired.join(spend, "customer_id", "left").groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("acquired_customers"), F.count("bought").alias("buying_customers"),
        F.sum("spend").alias("customer_revenue"))
    joined = _one_row_each(campaigns).join(value, "campaign_id", "left").select(
        "campaign_id", "channel", "budget",
        F.coalesce("acquired_customers", F.lit(0)).alias("acquired_customers"),
        F.coalesce("buying_customers", F.lit(0)).alias("buying_customers"), _or_zero("customer_revenue"))
    return joined.select(
        "*", money(exact_ratio(F.col("budget"), F.col("acquired_customers"))).alias("cost_per_customer"),
        money(exact_ratio(F.col("customer_revenue"), F.col("budget"))).alias("value_return"),
    ).orderBy("campaign_id")


def campaign_order_attribution(campaigns: DataFrame, touches: DataFrame, orders: DataFrame,
                               window_days: int = 30) -> DataFrame:
    """Orders credited to the campaign of the customer's last visit, at most
    ``window_days`` days before the order day, beside the campaign's own figures.

    Visits and orders are reduced to one row per customer and day before they are
    put in sequence. A customer thus has at most one row per calendar day there,
    however many orders and visits it has.
    """
    known = _one_row_each(campaigns)
    visits = touches.where("customer_id IS NOT NULL").join(known, "campaign_id", "left_semi").select(
        "customer_id", F.col("touched_at").cast("date").alias("day"),
        F.struct("touched_at", "touch_id", "campaign_id").alias("visit"),
        F.lit(None).cast("decimal(18,2)").alias("net_amount"), F.lit(0).alias("is_order"))
    bought = with_order_time(orders_snapshot(orders)).where(
        F.col("customer_id").isNotNull() & F.col(ORDER_TIME).isNotNull()).select(
        "customer_id", F.col(ORDER_TIME).cast("date").alias("day"),
        F.lit(None).cast(visits.schema["visit"].dataType).alias("visit"), "net_amount", F.lit(1).alias("is_order"))
    days = visits.unionByName(bought).groupBy("customer_id", "day").agg(
        F.max("visit").alias("visit"), F.sum("net_amount").alias("revenue"), F.sum("is_order").alias("orders"))
    so_far = Window.partitionBy("customer_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    last = days.withColumn("visit", F.last("visit", ignorenulls=True).over(so_far)).where(
        (F.col("orders") > 0) & (F.date_diff("day", F.col("visit.touched_at").cast("date")) <= window_days))
    credit = last.groupBy(F.col("visit.campaign_id").alias("campaign_id")).agg(
        F.sum("orders").alias("credited_orders"), F.sum("revenue").alias("credited_revenue"))
    joined = known.join(credit, "campaign_id", "left").select(
        "campaign_id", "budget", F.col("attributed_revenue").alias("reported_revenue"),
        F.coalesce("credited_orders", F.lit(0)).alias("credited_orders"), _or_zero("credited_revenue"))
    return joined.select(
        "*", money(exact_ratio(F.col("credited_revenue"), F.col("budget"))).alias("credited_return"),
    ).orderBy("campaign_id")
