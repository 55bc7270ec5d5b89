"""Approximate answers stay within their stated error bounds of the exact ones."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from storelens.plans import approx
from storelens.sources.tables import load_tables
from tests.builders import order, table


def test_spend_quantiles_within_rank_band(spark, sf001_dir):
    orders = load_tables(spark, sf001_dir).orders
    got = approx.approx_customer_spend_quantiles(orders).collect()
    totals = sorted(float(r.s) for r in orders.filter(F.col("customer_id").isNotNull()).groupBy(
        "customer_id").agg(F.sum("net_amount").alias("s")).filter(F.col("s").isNotNull()).collect())
    n = len(totals)
    for r in got:
        target = math.ceil(r.probability * n)
        ranks = [i + 1 for i, v in enumerate(totals) if v == float(r.spend_quantile)]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_distinct_customers_within_five_percent(spark, sf001_dir):
    orders = load_tables(spark, sf001_dir).orders
    got = {r.year_month: r.approx_customers for r in approx.approx_distinct_customers_by_month(orders).collect()}
    from storelens.functions.columns import order_time_of, year_month
    exact = {r.ym: r.n for r in orders.select(year_month(order_time_of(orders, "order_date")).alias("ym"),
                                              "customer_id").filter(
        F.col("ym").isNotNull() & F.col("customer_id").isNotNull()).groupBy("ym").agg(
        F.count_distinct("customer_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n
    sketches = approx.monthly_customer_sketches(orders)
    months = sorted(exact)[:6]
    union = approx.distinct_customers_of_months(sketches, months).first().approx_customers
    true_union = orders.select(year_month(order_time_of(orders, "order_date")).alias("ym"), "customer_id").filter(
        F.col("ym").isin(months) & F.col("customer_id").isNotNull()).select("customer_id").distinct().count()
    assert abs(union - true_union) <= 0.05 * true_union


def test_top_products_bounds(spark, sf001_dir):
    items = load_tables(spark, sf001_dir).order_items
    got = {r.product_id: r.approx_lines for r in approx.approx_top_products(items).collect()}
    total = items.count()
    exact = {r.product_id: r["count"] for r in items.filter(F.col("product_id").isNotNull()).groupBy(
        "product_id").count().collect()}
    for p, c in exact.items():
        if c >= 0.01 * total:
            assert p in got
        if c < 0.009 * total:
            assert p not in got
    for p, c in got.items():
        assert abs(c - exact[p]) <= 0.001 * total


def test_sampled_revenue_interval_covers_truth_mostly(spark, sf001_dir):
    t = load_tables(spark, sf001_dir)
    est = approx.approx_revenue_by_region_year(t.orders, t.customers, fraction=0.3)
    from storelens.plans.revenue import revenue_by_region_year
    truth = {(r.region, r.order_year): r.total_net_revenue
             for r in revenue_by_region_year(t.orders, t.customers).collect()}
    rows = [r for r in est.collect() if r.sampled_orders >= 30]
    covered = sum(1 for r in rows if r.ci_low <= truth[(r.region, r.order_year)] <= r.ci_high)
    assert rows and covered >= 0.8 * len(rows)


def test_sample_keeps_whole_orders(spark):
    o = table(spark, "store_orders", [order(i % 50, net_amount=1) for i in range(500)])
    kept = approx.sampled_orders(o, 0.5).groupBy("order_id").count().collect()
    assert all(r["count"] == 10 for r in kept)
