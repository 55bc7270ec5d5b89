"""Hand-worked cases for the category mix, experiment guardrails and
acquisition payback reports, with repeated rows and NULL keys."""

from __future__ import annotations

from storelens.plans import customers as cust
from storelens.plans import experiments as exp
from storelens.plans import marketing as mkt
from storelens.plans import products as prod
from storelens.plans.recommendations import product_recommendations
from tests.builders import order, table


def test_category_mix_previous_share_needs_the_calendar_year_before(spark):
    o = table(spark, "store_orders", [
        order(1, 1, order_year=2022), order(2, 1, order_year=2024), order(3, 1, order_year=2025),
        order(4, 2, order_year=2025),
    ])
    c = table(spark, "customers", [{"customer_id": 1, "region": "EU"}, {"customer_id": 2, "region": None}])
    p = table(spark, "products", [
        {"product_id": 10, "category": "Toys", "list_price": 1},
        {"product_id": 11, "category": "Books", "list_price": 1},
    ])
    items = table(spark, "order_items", [
        {"item_id": 1, "order_id": 1, "product_id": 10, "line_total": 30, "quantity": 1},
        {"item_id": 2, "order_id": 2, "product_id": 10, "line_total": 25, "quantity": 1},
        {"item_id": 3, "order_id": 2, "product_id": 11, "line_total": 75, "quantity": 1},
        {"item_id": 4, "order_id": 3, "product_id": 10, "line_total": 10, "quantity": 1},
        {"item_id": 5, "order_id": 3, "product_id": 11, "line_total": 20, "quantity": 1},
        {"item_id": 6, "order_id": 4, "product_id": 10, "line_total": 5, "quantity": 1},
        # Line of an unknown product: dropped with the product join.
        {"item_id": 7, "order_id": 3, "product_id": 99, "line_total": 1000, "quantity": 1},
    ])
    rows = [tuple(r) for r in prod.regional_category_mix(items, p, o, c).collect()]
    assert rows == [
        (None, 2025, "Toys", 5.0, 100.0, None, None),
        ("EU", 2022, "Toys", 30.0, 100.0, None, None),
        ("EU", 2024, "Books", 75.0, 75.0, None, None),
        ("EU", 2024, "Toys", 25.0, 25.0, None, None),
        ("EU", 2025, "Books", 20.0, 66.67, 75.0, -8.33),
        ("EU", 2025, "Toys", 10.0, 33.33, 25.0, 8.33),
    ]


def test_guardrails_count_each_order_once_per_reason(spark):
    o = table(spark, "store_orders", [
        order(1, 1, 100, "2024-06-02", ab_variant="A", is_returned=1, discount_pct=10),
        order(2, 2, 50, "2024-06-03", ab_variant="A", is_returned=0, discount_pct=20),
        order(3, 3, 80, "2024-06-03", ab_variant="B", is_returned=0, discount_pct=None),
        # Before the start date and an unlisted label: both outside the experiment.
        order(4, 4, 10, "2024-05-31", ab_variant="B"),
        order(5, 5, 10, "2024-06-04", ab_variant="b"),
    ])
    changes = table(spark, "order_changes", [
        {"change_id": 1, "order_id": 1, "changed_at": "2024-06-10 00:00:00", "reason": "return_received"},
        {"change_id": 1, "order_id": 1, "changed_at": "2024-06-10 00:00:00", "reason": "return_received"},
        {"change_id": 2, "order_id": 1, "changed_at": "2024-06-11 00:00:00", "reason": "return_cancelled"},
        {"change_id": 3, "order_id": 3, "changed_at": "2024-06-12 00:00:00", "reason": "price_adjustment"},
        {"change_id": 4, "order_id": 4, "changed_at": "2024-06-12 00:00:00", "reason": "price_adjustment"},
    ])
    rows = [tuple(r) for r in exp.ab_guardrail_metrics(o, changes).collect()]
    assert rows == [
        ("A", 2, 75.0, 50.0, 15.0, 50.0, 0.0, 50.0),
        ("B", 1, 80.0, 0.0, None, 0.0, 100.0, 0.0),
    ]


def test_payback_counts_campaign_copies_once_and_idle_customers_as_zero(spark):
    c = table(spark, "customers", [
        {"customer_id": 1, "acquisition_chan": "Email", "signup_date": "2023-02-01"},
        {"customer_id": 1, "acquisition_chan": "Email", "signup_date": "2023-02-01"},
        {"customer_id": 2, "acquisition_chan": "Email", "signup_date": "2023-03-01"},
        {"customer_id": 3, "acquisition_chan": "Referral", "signup_date": "2023-01-05"},
    ])
    o = table(spark, "store_orders", [order(1, 1, 120), order(2, 1, 30), order(3, 3, 40)])
    camp = table(spark, "campaigns", [
        {"campaign_id": 7, "campaign_name": "x", "channel": "Email", "start_date": "2023-01-01", "budget": 100},
        {"campaign_id": 7, "campaign_name": "x", "channel": "Email", "start_date": "2023-01-01", "budget": 100},
        {"campaign_id": 8, "campaign_name": "y", "channel": "Display", "start_date": "2023-04-01", "budget": 0},
    ])
    rows = [tuple(r) for r in mkt.channel_acquisition_payback(c, o, camp).collect()]
    assert rows == [
        ("Display", 2023, 1, 0.0, 0, None, None, None, None),
        ("Email", 2023, 1, 100.0, 2, 150.0, 50.0, 75.0, 1.5),
        ("Referral", 2023, 0, None, 1, 40.0, None, 40.0, None),
    ]


def test_margin_contribution_weights_by_revenue_and_skips_unknown_margins(spark):
    o = table(spark, "store_orders", [
        order(1, 1, order_date="2024-03-05"), order(2, 1, order_date="2024-03-20 08:00:00"),
        # Not a real day: its lines have no month and are left out.
        order(3, 1, order_date="2024-02-30"),
    ])
    p = table(spark, "products", [
        {"product_id": 10, "category": "Toys", "margin_pct": 10, "list_price": 1},
        {"product_id": 11, "category": "Toys", "margin_pct": 40, "list_price": 1},
        {"product_id": 12, "category": "Books", "margin_pct": None, "list_price": 1},
        {"product_id": 13, "category": "Books", "margin_pct": "33.3333", "list_price": 1},
    ])
    items = table(spark, "order_items", [
        {"item_id": 1, "order_id": 1, "product_id": 10, "line_total": 300, "quantity": 1},
        {"item_id": 2, "order_id": 2, "product_id": 11, "line_total": 100, "quantity": 1},
        {"item_id": 3, "order_id": 2, "product_id": 12, "line_total": 50, "quantity": 1},
        {"item_id": 4, "order_id": 1, "product_id": 13, "line_total": 3, "quantity": 1},
        {"item_id": 5, "order_id": 3, "product_id": 10, "line_total": 999, "quantity": 1},
    ])
    rows = [tuple(r) for r in prod.product_margin_contribution(items, p, o).collect()]
    # Toys: margin 30 + 40 = 70 on 400; Books: 0.999999 on the 3 of known margin.
    assert rows == [
        ("Books", "2024-03", 53.0, 1.0, 33.33, 1.41),
        ("Toys", "2024-03", 400.0, 70.0, 17.5, 98.59),
    ]


def test_churn_flag_compares_silence_with_own_usual_gap(spark):
    o = table(spark, "store_orders", [
        # Customer 1: gaps 10 and 10, silent 30 days = 3 x 10, not strictly more.
        order(1, 1, order_date="2024-11-12"), order(2, 1, order_date="2024-11-22"),
        order(3, 1, order_date="2024-12-02"),
        # Customer 2: gap 5, silent 21 days > 3 x 5. Order 5 also sits on a
        # later day; its earliest day counts.
        order(4, 2, order_date="2024-12-06"), order(5, 2, order_date="2024-12-11"),
        order(5, 2, order_date="2024-12-20"),
        # Customer 3: one order, never flagged.
        order(6, 3, order_date="2023-01-01"),
    ])
    c = table(spark, "customers", [
        {"customer_id": 1, "region": "EU", "acquisition_chan": "Email"},
        {"customer_id": 2, "region": "EU", "acquisition_chan": "Email"},
        {"customer_id": 3, "region": "EU", "acquisition_chan": "Email"},
    ])
    rows = [tuple(r) for r in cust.customer_churn_flags(o, c, as_of="2025-01-01").collect()]
    assert rows == [("EU", "Email", 3, 2, 1, 50.0, round((30 + 21 + 731) / 3, 2))]


def test_attach_rate_is_directional_and_counts_orders_once(spark):
    o = table(spark, "store_orders", [
        order(1, 1, order_date="2024-05-01"), order(2, 1, order_date="2024-05-02"),
        order(3, 1, order_date="2024-05-03"), order(4, 1, order_date="2024-06-01"),
    ])
    p = table(spark, "products", [
        {"product_id": 10, "category": "Toys", "list_price": 1},
        {"product_id": 11, "category": "Books", "list_price": 1},
        {"product_id": 12, "category": None, "list_price": 1},
    ])
    items = table(spark, "order_items", [
        # Order 1 holds two Toys lines and a Books line: one order with both.
        {"item_id": 1, "order_id": 1, "product_id": 10, "quantity": 1},
        {"item_id": 2, "order_id": 1, "product_id": 10, "quantity": 1},
        {"item_id": 3, "order_id": 1, "product_id": 11, "quantity": 1},
        {"item_id": 4, "order_id": 2, "product_id": 10, "quantity": 1},
        {"item_id": 5, "order_id": 3, "product_id": 10, "quantity": 1},
        {"item_id": 6, "order_id": 3, "product_id": 12, "quantity": 1},
        # June: Toys alone, so no pair.
        {"item_id": 7, "order_id": 4, "product_id": 10, "quantity": 1},
    ])
    rows = [tuple(r) for r in prod.category_basket_attach_rate(items, p, o).collect()]
    assert rows == [
        ("2024-05", "Books", "Toys", 1, 1, 100.0),
        ("2024-05", "Toys", "Books", 3, 1, 33.33),
    ]


def test_recommendations_follow_similar_customers(spark):
    # Customers 1 to 3 buy mostly toys (10 to 12), 4 to 6 books (20, 21), which have more buyers in all.
    bought = {1: (10, 11), 2: (10, 12), 3: (11, 12), 4: (20, 21), 5: (20, 21), 6: (20, 21)}
    o = table(spark, "store_orders", [order(c, c) for c in bought] + [order(9, 9, order_date="2024-11-01")])
    p = table(spark, "products", [
        {"product_id": i, "category": "Toys" if i < 20 else "Books", "list_price": 1} for i in (10, 11, 12, 20, 21, 30)])
    lines = [(c, i) for c, own in bought.items() for i in own] + [(9, 30)]
    items = table(spark, "order_items", [
        {"item_id": n, "order_id": c, "product_id": i, "quantity": 1} for n, (c, i) in enumerate(lines)])
    rows = [tuple(r) for r in product_recommendations(items, p, o, k=2).collect()]
    assert [r for r in rows if r[0] in (1, 4)] == [(1, 1, 12), (1, 2, 20), (4, 1, 10), (4, 2, 11)]
    assert {r[0] for r in rows} == set(bought)
