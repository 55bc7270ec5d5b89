"""Reports that must hold for very large experiments, customers and orders."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from storelens.operators.facts import customer_totals
from storelens.plans import customers, experiments, ingest, products, revenue
from tests.builders import order, table


def test_comparison_of_ten_billion_orders(spark):
    sums = spark.createDataFrame(
        [("A", "All", 10**10, Decimal("2500000000000.00"), 10**10), ("B", "All", 10**10, Decimal("2750000000000.00"), 10**10)],
        "ab_variant string, segment string, n long, s decimal(28,2), k long")
    row = experiments.compare_variant_sums(sums, "A", "B").first()
    assert (row.control_aov, row.treatment_aov, row.aov_difference, row.aov_lift_pct) == (250.0, 275.0, 25.0, 10.0)


def test_repeated_customer_rows_count_their_orders_as_often(spark):
    orders = table(spark, "store_orders", [order(1, 7, 10), order(2, 7, 5), order(2, 7, 5), order(3, None, 9)])
    people = table(spark, "customers", [{"customer_id": 7, "region": "EU", "acquisition_chan": "Email"}] * 2)
    row = customer_totals(orders, people).first()
    assert (row.spend, row.orders) == (Decimal(40), 2)
    assert customers.customer_value_by_channel(people, orders).first().total_customer_revenue == 40.0


def test_customer_orders_are_added_up_before_the_join(spark):
    orders = table(spark, "store_orders", [order(1)])
    people = table(spark, "customers", [{"customer_id": 1}])
    plan = customer_totals(orders, people)._jdf.queryExecution().optimizedPlan().toString()
    join, aggregate = plan.index("Join Inner"), plan.rindex("Aggregate")
    assert join < aggregate


def test_orders_are_counted_without_copies_of_lines(spark):
    orders = table(spark, "store_orders", [order(1, is_returned=1), order(2, is_returned=0)])
    lines = table(spark, "order_items", [{"item_id": i, "order_id": 1 + i // 2, "product_id": 1, "line_total": 3, "quantity": 1}
                                         for i in range(4)])
    goods = table(spark, "products", [{"product_id": 1, "category": "Toys", "margin_pct": 10, "list_price": 3}])
    report = products.category_performance(lines, goods, orders)
    assert "Expand" not in report._jdf.queryExecution().executedPlan().toString()
    assert tuple(report.first()) == ("Toys", 12.0, 10.0, 50.0)


def test_date_with_a_line_break_is_invalid(spark):
    orders = table(spark, "store_orders", [order(1, order_date="2024-01-05\n"), order(2, order_date="2024-01-05")])
    assert [r.year_month for r in revenue.monthly_revenue(orders).collect()] == [None, "2024-01"]


def test_control_check_reports_a_mismatch(spark):
    orders = table(spark, "store_orders", [order(1)])
    assert revenue.monthly_revenue_check(orders, {"total_orders": 1}).first().total_orders == 1
    with pytest.raises(ValueError, match="total_orders: expected 2, got 1"):
        revenue.monthly_revenue_check(orders, {"total_orders": 2})


def test_ingest_goes_on_after_a_stop_within_the_commit(spark, scratch_dir):
    orders = table(spark, "store_orders", [order(1), order(2, ingested_at="2024-02-01 00:00:00")])
    job = ingest.IncrementalOrderIngest(spark, os.path.join(scratch_dir, "state"))
    job.run(orders, "2024-01-20 00:00:00")
    # What a run leaves behind that stops while it writes its rows or its cutoff.
    os.makedirs(os.path.join(scratch_dir, "state", "committed", "_temporary", "0"))
    os.makedirs(os.path.join(scratch_dir, "state", "deliveries", "run=stopped", "_temporary"))
    job.run(orders, "2024-03-01 00:00:00")
    assert [r.order_id for r in job.snapshot().collect()] == [1, 2]


def test_rows_summarised_by_two_runs_count_once(spark, scratch_dir):
    orders = table(spark, "store_orders", [order(1), order(2, net_amount=1), order(2, net_amount=2)])
    job = ingest.IncrementalOrderIngest(spark, os.path.join(scratch_dir, "state"))
    names = [job.write_run(orders, "2024-01-20 00:00:00") for _ in range(2)]
    for name in names:
        job.runs.commit(name, "2024-01-20 00:00:00")
    assert [r.order_id for r in job.snapshot().collect()] == [1]


def test_snapshot_and_quarantine_are_written(spark, scratch_dir):
    orders = table(spark, "store_orders", [order(1), order(2, net_amount=1), order(2, net_amount=2)])
    assert [r.order_id for r in ingest.write_orders_snapshot(orders, scratch_dir).collect()] == [1]
    assert spark.read.parquet(os.path.join(scratch_dir, "quarantine")).count() == 2
