"""Hand-worked cases for order history, labels, campaign credit and CSV import."""

from __future__ import annotations

import os

from storelens.plans.campaigns import campaign_order_attribution
from storelens.plans.csv_import import import_csv_tables
from storelens.plans.history import order_state_history, write_order_state_history
from tests.builders import order, raw_table, table


def test_history_is_the_same_for_a_repeated_feed_and_quarantines_unknown_orders(spark, scratch_dir):
    orders = table(spark, "store_orders", [order(1, net_amount=10, is_returned=0), order(2, net_amount=5)])
    changes = table(spark, "order_changes", [
        {"change_id": 1, "order_id": 1, "changed_at": "2024-02-01 00:00:00", "is_returned": 1, "reason": "r"},
        {"change_id": 3, "order_id": 1, "changed_at": "2024-03-01 00:00:00", "net_amount": 7, "reason": "r"},
        {"change_id": 2, "order_id": 1, "changed_at": "2024-03-01 00:00:00", "net_amount": 8, "reason": "r"},
        {"change_id": 4, "order_id": 99, "changed_at": "2024-03-01 00:00:00", "net_amount": 8, "reason": "r"},
    ])
    written = write_order_state_history(orders, changes.union(changes), scratch_dir + "/out")
    rows = [(r.order_id, r.version, r.is_current, r.is_returned, float(r.net_amount)) for r in written.collect()]
    assert rows == [(1, 1, False, 0, 10.0), (1, 2, False, 1, 10.0), (1, 3, True, 1, 7.0), (2, 1, True, None, 5.0)]
    assert written.exceptAll(order_state_history(orders, changes)).count() == 0
    held = spark.read.parquet(scratch_dir + "/out/quarantine").collect()
    assert [(r.change_id, r.quarantine_reason) for r in held] == [(4, "unknown order")]


def test_order_is_credited_to_the_last_visit_within_the_window(spark):
    campaigns = table(spark, "campaigns", [{"campaign_id": c, "budget": 10} for c in (1, 2, 2)])
    touches = raw_table(spark, "campaign_touches", [
        {"touch_id": 1, "customer_id": 1, "campaign_id": 1, "touched_at": "2024-01-01 09:00:00"},
        {"touch_id": 2, "customer_id": 1, "campaign_id": 2, "touched_at": "2024-01-15 23:00:00"},
        {"touch_id": 3, "customer_id": 1, "campaign_id": 9, "touched_at": "2024-01-15 23:30:00"},
    ])
    orders = table(spark, "store_orders", [
        order(1, order_date="2024-01-15"), order(2, order_date="2024-01-14"), order(3, order_date="2024-02-14"),
        order(4, order_date="2024-02-15"), order(5, order_date="N/A"), order(6, customer_id=2)])
    rows = [(r.campaign_id, r.credited_orders, r.credited_return)
            for r in campaign_order_attribution(campaigns, touches, orders).collect()]
    assert rows == [(1, 1, 1.0), (2, 2, 2.0)]


def test_csv_import_keeps_rows_with_malformed_values(spark, scratch_dir):
    os.makedirs(scratch_dir + "/in")
    # Made up for this test: a misspelt number, an impossible date, empty text and a line break.
    with open(scratch_dir + "/in/products.csv", "w", encoding="utf-8", newline="") as f:
        f.write('"product_id","category","margin_pct","product_name","list_price"\n'
                '"1","Toys","12,5","two\nlines ""quoted""","9.99"\n"x2","",,"b",""\n"3",,"1.23456","c","5"\n')
    report = import_csv_tables(spark, scratch_dir + "/in", scratch_dir + "/out", ("products",)).collect()
    assert {r.column_name: tuple(r)[2:] for r in report} == {
        "product_id": (3, 0, 1), "category": (3, 1, 0), "margin_pct": (3, 1, 2), "product_name": (3, 0, 0),
        "list_price": (3, 0, 1)}
    rows = spark.read.parquet(scratch_dir + "/out/typed/products").orderBy("product_name").collect()
    assert [(r.product_id, r.category, r.product_name) for r in rows] == [
        (None, "", "b"), (3, None, "c"), (1, "Toys", 'two\nlines "quoted"')]
    held = spark.read.parquet(scratch_dir + "/out/invalid/products").collect()
    assert {(r.row_key, r.column_name, r.raw_value) for r in held} == {
        ("x2", "product_id", "x2"), ("1", "margin_pct", "12,5"), ("3", "margin_pct", "1.23456"), ("x2", "list_price", "")}
