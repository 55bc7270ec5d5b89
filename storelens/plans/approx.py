"""Approximate analyses for interactive use at scale: quantiles of customer
spend, distinct customers per month from mergeable sketches, heavy-hitter
products and a sampled region-year revenue estimate with its error bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import order_time_of, year_month
from storelens.operators.facts import orders_with_customers

DEFAULT_PROBABILITIES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_customer_spend_quantiles(orders: DataFrame, probabilities=DEFAULT_PROBABILITIES,
                                    accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of total spend per customer.

    ``percentile_approx`` keeps a mergeable quantile summary per partition, so
    no customer total is sorted globally; with ``accuracy`` A the rank of each
    answer is within N / A of the exact one.
    """
    totals = orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum("net_amount").alias("spend")).filter(F.col("spend").isNotNull())
    probs = [float(p) for p in probabilities]
    q = totals.agg(F.percentile_approx("spend", probs, accuracy).alias("q"))
    pairs = q.select(F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("probability"),
                                            F.col("q").alias("spend_quantile"))).alias("pair"))
    return pairs.select(
        F.col("pair.probability").cast("double").alias("probability"),
        F.col("pair.spend_quantile").cast("decimal(38,2)").alias("spend_quantile"),
    ).orderBy("probability")


def monthly_customer_sketches(orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One HyperLogLog sketch of buying customer ids per month of the order
    day. Sketches of different months (or of new data) union into a sketch of
    the combined customers with the same error bound."""
    timed = orders.select("customer_id", order_time_of(orders, "order_date").alias("ot")).filter(
        F.col("customer_id").isNotNull() & F.col("ot").isNotNull())
    return timed.groupBy(year_month(F.col("ot")).alias("year_month")).agg(
        F.hll_sketch_agg("customer_id", lg_config_k).alias("sketch"))


def approx_distinct_customers_by_month(orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct buying customers per month (relative standard error
    about 1.04 / sqrt(2 ** lg_config_k), 0.8 % by default)."""
    sketches = monthly_customer_sketches(orders, lg_config_k)
    return sketches.select("year_month", F.hll_sketch_estimate("sketch").alias("approx_customers")).orderBy(
        "year_month")


def distinct_customers_of_months(sketches: DataFrame, months: list[str]) -> DataFrame:
    """Estimated distinct customers over the union of ``months``."""
    chosen = sketches.filter(F.col("year_month").isin(months))
    return chosen.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_customers"))


def approx_top_products(order_items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products carrying at least ``min_share`` of all order lines.

    Line counts per product are combined map-side, so each partition ships
    one row per distinct product it saw and the best-selling product costs no
    more than any other; the counts are exact, which meets any error bound.
    """
    counts = order_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    total = counts.agg(F.sum("approx_lines")).scalar()
    # One condition on both columns stays above the aggregate, so the counts for the
    # total and for the result are the same plan and the lines are read once.
    frequent = F.when(F.col("approx_lines") >= total * F.lit(min_share), F.col("product_id"))
    return counts.filter(frequent.isNotNull()).orderBy(F.desc("approx_lines"), "product_id")


def sampled_orders(orders: DataFrame, fraction: float, seed: int = 7) -> DataFrame:
    """Rows of a Bernoulli sample of order ids: every row of a chosen order is
    kept, chosen by a hash of the order id, so the sample does not depend on
    partitioning and repeats of an order stay together."""
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), F.col("order_id")), F.lit(buckets))
    return orders.filter(h < F.lit(int(round(fraction * buckets))))


def approx_revenue_by_region_year(orders: DataFrame, customers: DataFrame, fraction: float = 0.1,
                                  seed: int = 7, z: float = 1.96) -> DataFrame:
    """Sampled estimate of region-year revenue and order counts.

    Orders are sampled with probability ``fraction``; the Horvitz-Thompson
    estimate of revenue is the sampled revenue over ``fraction`` and its
    standard error is ``sqrt((1 - f) / f^2 * sum(order revenue^2))`` over the
    sampled orders. ``ci_low``/``ci_high`` are the estimate -/+ ``z`` standard
    errors (95 % by default).
    """
    sample = sampled_orders(orders.select("order_id", "customer_id", "order_year", "net_amount"),
                            fraction, seed)
    joined = orders_with_customers(sample, customers)
    per_order = joined.groupBy("region", "order_year", "order_id").agg(
        F.coalesce(F.sum("net_amount"), F.lit(0)).cast("double").alias("y"))
    f = F.lit(float(fraction))
    agg = per_order.groupBy("region", "order_year").agg(
        F.count(F.lit(1)).alias("sampled_orders"),
        F.sum("y").alias("sy"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
    )
    est = F.col("sy") / f
    se = F.sqrt((F.lit(1.0) - f) / (f * f) * F.col("syy"))
    return agg.select(
        "region", "order_year", "sampled_orders",
        F.lit(float(fraction)).alias("sample_fraction"),
        F.round(est, 2).alias("est_total_net_revenue"),
        F.round(F.col("sampled_orders") / f, 0).cast("bigint").alias("est_total_orders"),
        F.round(se, 2).alias("std_error"),
        F.round(est - F.lit(z) * se, 2).alias("ci_low"),
        F.round(est + F.lit(z) * se, 2).alias("ci_high"),
    ).orderBy(F.asc_nulls_first("region"), F.asc_nulls_first("order_year"))


__all__ = [
    "approx_customer_spend_quantiles",
    "approx_distinct_customers_by_month",
    "approx_revenue_by_region_year",
    "approx_top_products",
    "distinct_customers_of_months",
    "monthly_customer_sketches",
    "sampled_orders",
]
