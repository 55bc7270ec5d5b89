"""Hand-worked cases: NULLs, ties, unknown keys, empty input and boundaries."""

from __future__ import annotations

import pytest

from storelens.plans import customers as cust
from storelens.plans import experiments as exp
from storelens.plans import marketing as mkt
from storelens.plans import products as prod
from storelens.plans import revenue as rev
from tests.builders import order, raw_table, table


def customers(spark, rows):
    return table(spark, "customers", rows)


def orders(spark, rows):
    return table(spark, "store_orders", rows)


def test_unknown_customer_drops_from_region_report_but_counts_monthly(spark):
    o = orders(spark, [order(1, 1, 100), order(2, 1, 50), order(3, 99, 10)])
    c = customers(spark, [{"customer_id": 1, "region": "Europe"}])
    ry = rev.revenue_by_region_year(o, c).collect()
    assert [(r.total_net_revenue, r.total_orders, r.average_order_value) for r in ry] == [(150.0, 2, 75.0)]
    m = rev.monthly_revenue(o).collect()
    assert [(r.total_net_revenue, r.total_orders, r.average_order_value) for r in m] == [(160.0, 3, 53.33)]


def test_two_average_order_value_formulas(spark):
    rows = [order(1, 1, 10, "2024-06-02", ab_variant="A"), order(1, 1, 30, "2024-06-02", ab_variant="A")]
    o = orders(spark, rows)
    assert rev.monthly_revenue(o).first().average_order_value == 40.0
    assert exp.ab_overall(o).first().average_order_value == 20.0


def test_rounding_half_away_from_zero(spark):
    o = orders(spark, [order(1, 1, "1.00"), order(2, 1, "1.01")])
    assert rev.monthly_revenue(o).first().average_order_value == 1.01
    neg = orders(spark, [order(1, 1, "-1.00"), order(2, 1, "-1.01")])
    assert rev.monthly_revenue(neg).first().average_order_value == -1.01


def test_top_customers_breaks_ties_by_customer_id(spark):
    o = orders(spark, [order(1, 7, 50), order(2, 3, 50)])
    c = customers(spark, [{"customer_id": 7, "region": "A"}, {"customer_id": 3, "region": "B"}])
    assert [r.customer_id for r in cust.top_customers(o, c, n=1).collect()] == [3]


def test_category_fan_out(spark):
    items = table(spark, "order_items", [
        {"item_id": 1, "order_id": 1, "product_id": 10, "line_total": 10},
        {"item_id": 2, "order_id": 1, "product_id": 11, "line_total": 20},
        {"item_id": 3, "order_id": 1, "product_id": 20, "line_total": 5},
        {"item_id": 4, "order_id": 2, "product_id": 12, "line_total": 70},
    ])
    prods = table(spark, "products", [
        {"product_id": 10, "category": "X", "margin_pct": 10, "list_price": 1},
        {"product_id": 11, "category": "X", "margin_pct": 10, "list_price": 1},
        {"product_id": 12, "category": "X", "margin_pct": 40, "list_price": 1},
        {"product_id": 20, "category": "Y", "margin_pct": 30, "list_price": 1},
    ])
    o = orders(spark, [order(1, is_returned=1), order(2, is_returned=0)])
    got = {r.category: (r.total_revenue, r.average_margin_pct, r.return_rate_pct)
           for r in prod.category_performance(items, prods, o).collect()}
    assert got == {"X": (100.0, 20.0, 50.0), "Y": (5.0, 30.0, 100.0)}


@pytest.mark.parametrize("totals,expected", [
    ([10, 20, 30], (1, 20.0, 30.0, 50.0)),
    ([10, 10], (0, 10.0, None, None)),
])
def test_above_average_customers(spark, totals, expected):
    o = orders(spark, [order(i, i, t) for i, t in enumerate(totals, start=1)])
    r = cust.above_average_customers(o).first()
    assert tuple(r) == expected


def test_above_average_on_empty_input(spark):
    r = cust.above_average_customers(orders(spark, [])).collect()
    assert [tuple(x) for x in r] == [(0, None, None, None)]


def test_marketing_roi_is_a_ratio_of_sums_and_zero_budget_is_null_last(spark):
    camp = table(spark, "campaigns", [
        {"campaign_id": 1, "campaign_name": "a", "channel": "Email", "start_date": "2024-01-01",
         "budget": 100, "attributed_reven": 300},
        {"campaign_id": 2, "campaign_name": "b", "channel": "Email", "start_date": "2024-01-01",
         "budget": 300, "attributed_reven": 300},
        {"campaign_id": 3, "campaign_name": "c", "channel": "Zero", "start_date": "2024-01-01",
         "budget": 0, "attributed_reven": 50},
    ])
    rows = mkt.marketing_roi(camp).collect()
    assert [(r.channel, r.marketing_roi) for r in rows] == [("Email", 1.5), ("Zero", None)]


def test_monthly_check_counts_null_month_but_not_in_first_last(spark):
    o = orders(spark, [order(1, order_date="2024-01-05"), order(2, order_date=None)])
    r = rev.monthly_revenue_check(o).first()
    assert (r.total_months, r.first_month, r.last_month) == (2, "2024-01", "2024-01")


def test_monthly_check_on_empty_input(spark):
    r = rev.monthly_revenue_check(orders(spark, [])).collect()
    assert [tuple(x) for x in r] == [(0, None, None, None, None)]


def test_invalid_order_dates_become_null(spark):
    # Deliberately malformed order dates, made up for the test.
    dates = ["2024-01-05", "2023-02-30", "31/12/2023", "N/A", "", "2024-01-05 24:00:00",
             "2024-01-05 10:00:00", " 2024-01-05"]
    o = orders(spark, [order(i, order_date=d) for i, d in enumerate(dates)])
    months = {r.year_month: r.total_orders for r in rev.monthly_revenue(o).collect()}
    assert months == {"2024-01": 2, None: 6}


def test_growth_skips_missing_year_and_zero_base_is_null(spark):
    c = customers(spark, [{"customer_id": 1, "region": "R"}, {"customer_id": 2, "region": "S"}])
    o = orders(spark, [order(1, 1, 100, order_year=2022), order(2, 1, 150, order_year=2024),
                       order(3, 2, 0, order_year=2022), order(4, 2, 10, order_year=2023)])
    rows = {(r.region, r.order_year): (r.previous_year_revenue, r.yoy_growth_pct)
            for r in rev.regional_yoy_growth(o, c).collect()}
    assert rows[("R", 2024)] == (100.0, 50.0)
    assert rows[("R", 2022)] == (None, None)
    assert rows[("S", 2023)] == (0.0, None)


def test_discount_boundary(spark):
    o = orders(spark, [order(1, 1, discount_pct=10), order(2, 1, discount_pct=30),
                       order(3, 2, discount_pct=None),
                       order(4, 3, discount_pct=20), order(5, 3, discount_pct="20.5")])
    rows = {r.discount_segment: (r.total_customers, r.average_discount_pct)
            for r in cust.discount_segments(o).collect()}
    assert rows == {"Standard Discount (<=20%)": (2, 20.0), "High Discount (>20%)": (1, 20.25)}


def test_experiment_filter_is_exact(spark):
    o = orders(spark, [order(1, order_date="2024-05-31", ab_variant="A"),
                       order(2, order_date="2024-06-01", ab_variant="A"),
                       order(3, order_date="2024-06-01", ab_variant="a"),
                       order(4, order_date="2024-06-01", ab_variant="C"),
                       order(5, order_date="2024-06-01", ab_variant=None),
                       order(6, order_date="2024-06-01", ab_variant="A ")])
    rows = exp.ab_overall(o).collect()
    assert [(r.ab_variant, r.total_orders) for r in rows] == [("A", 1)]


def test_days_since_signup_labels(spark):
    c = customers(spark, [{"customer_id": i, "signup_date": "2024-06-01"} for i in range(1, 6)]
                  + [{"customer_id": 6, "signup_date": None}])
    dates = ["2024-05-31", "2024-06-01", "2024-07-31", "2024-07-31 12:00:00", "2024-08-01", "2024-07-01"]
    o = orders(spark, [order(i, i, 10, d, ab_variant="A") for i, d in enumerate(dates, start=1)])
    typed = exp._typed_experiment_rows(o, c, "2024-05-01", ("A",), 60)
    labels = {r.order_id: r.customer_type for r in typed.collect()}
    assert labels == {1: "Repeat", 2: "New", 3: "New", 4: "Repeat", 5: "Repeat", 6: "Repeat"}


def test_value_by_channel_ignores_non_buyers(spark):
    c = customers(spark, [{"customer_id": 1, "acquisition_chan": "Email"},
                          {"customer_id": 2, "acquisition_chan": "Email"}])
    o = orders(spark, [order(1, 1, 80)])
    r = cust.customer_value_by_channel(c, o).first()
    assert (r.total_customers, r.average_customer_spend) == (1, 80.0)


def test_pareto_example(spark):
    c = customers(spark, [{"customer_id": i, "region": "R"} for i in (1, 2, 3)])
    o = orders(spark, [order(1, 1, 50), order(2, 2, 30), order(3, 3, 20)])
    rows = cust.customer_pareto(o, c).collect()
    assert [r.cumulative_revenue_pct for r in rows] == [50.0, 80.0, 100.0]
    assert [r.cumulative_customer_pct for r in rows] == [33.33, 66.67, 100.0]
    profile = cust.top_customer_profile(o, c).collect()
    assert [r.top_customers for r in profile] == [1]


def test_empty_inputs_give_no_rows(spark):
    o, c = orders(spark, []), customers(spark, [])
    assert rev.revenue_by_region_year(o, c).count() == 0
    assert rev.monthly_revenue(o).count() == 0
    assert cust.customer_pareto(o, c).count() == 0
    assert exp.ab_overall(o).count() == 0


def test_raw_table_builder_keeps_truncated_names(spark):
    df = raw_table(spark, "customers", [{"customer_id": 1, "acquisition_chan": "Email"}])
    assert "acquisition_chan" in df.columns
