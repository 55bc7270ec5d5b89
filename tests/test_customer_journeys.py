"""Paths to a sale, baskets, purchase sequences, repurchase and experiment effects against
plain Python versions on small made-up tables."""

from __future__ import annotations

import datetime
import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.operators.facts import with_year_month
from storelens.operators.snapshot import orders_snapshot
from storelens.plans import demand, experiment_effects, patterns, products, repurchase
from storelens.sources.tables import load_tables
from tests.builders import order, raw_table, table

DAY = datetime.date(2024, 1, 1)


def day(n: int) -> str:
    return str(DAY + datetime.timedelta(days=n))


def test_basket_rules_equal_counted_subsets(spark):
    pick = random.Random(7)
    baskets = [set(pick.sample(range(7), pick.randrange(1, 6))) for _ in range(80)]
    items = [{"item_id": 0, "order_id": i, "product_id": p} for i, basket in enumerate(baskets) for p in [*basket, *basket, 99, None]]
    got = patterns.product_basket_rules(table(spark, "order_items", items), table(spark, "products", [{"product_id": p} for p in [*range(7), 3]]),
                                        min_share=0.1, min_orders=5).collect()
    held = Counter(s for basket in baskets for k in range(1, 6) for s in itertools.combinations(sorted(basket), k))
    want = {}
    for s, n in held.items():
        for p in s if len(s) > 1 and n >= 8 else ():
            rest = tuple(x for x in s if x != p)
            want[rest, p] = (n, n / 80, n / held[rest], n / held[rest] / (held[p,] / 80))
    assert max(len(rest) for rest, _ in want) > 1 and len(got) == len(want)
    for r in got:
        assert (r.orders_together, r.support, r.confidence, r.lift) == pytest.approx(want[tuple(r.antecedent), r.consequent])


def test_second_purchase_curve_by_hand(spark):
    # Days to the second order: 0, 10, 10, 30; watched without one: 10, 20.
    rows = [order(1, 1, 1, day(0)), order(2, 1, 1, day(0)), *[order(3 + 2 * i + k, 2 + i, 1, day(k * gap)) for i, gap in enumerate([10, 10, 30]) for k in (0, 1)],
            order(20, 5, 1, day(90)), order(21, 6, 1, day(80)), order(22, 7, 1, day(200))]
    people = [{"customer_id": i, "acquisition_chan": "Ads"} for i in (1, 1, 2, 3, 4, 5, 6, 7)]
    got = repurchase.second_purchase_curve(table(spark, "store_orders", rows), table(spark, "customers", people), DAY + datetime.timedelta(days=100)).collect()
    assert [(r.days, r.at_risk, r.bought_again) for r in got] == [(0, 6, 1), (10, 5, 2), (30, 1, 1)]
    assert [r.bought_again_pct for r in got] == pytest.approx([100 / 6, 50, 100])
    assert [r.standard_error for r in got[:2]] == pytest.approx([100 * 5 / 6 * (1 / 30) ** 0.5, 50 * (1 / 30 + 2 / 15) ** 0.5]) and got[2].standard_error is None


def test_buying_model_recovers_its_parameters():
    rng, rows = np.random.default_rng(5), Counter()
    true = repurchase.BuyingModel(r=0.8, alpha=6.0, a=0.9, b=3.0)
    for _ in range(20000):
        rate, loss, repeats, last, now = rng.gamma(true.r) / true.alpha, rng.beta(true.a, true.b), 0, 0.0, 0.0
        while rng.random() >= (loss if repeats else 0.0) and (now := now + rng.exponential(1 / rate)) <= 100:
            repeats, last = repeats + 1, now
        rows[repeats, round(last, 1), 100.0] += 1
    found = repurchase.fit_buying_model(np.array([[*k, n] for k, n in rows.items()]))
    assert (found.r, found.alpha, found.a / (found.a + found.b)) == pytest.approx((0.8, 6.0, 0.9 / 3.9), rel=0.15)


@pytest.mark.parametrize("dataset", ["sf001_dir", "odd_dir"])
def test_repurchase_chance_beats_one_chance_for_all(spark, request, dataset):
    orders = load_tables(spark, request.getfixturevalue(dataset)).orders
    later = repurchase.customer_orders(orders).where("day >= '2024-07-01' AND day < date_add(DATE '2024-07-01', 184)").select("customer_id").distinct()
    chance = repurchase.customer_repurchase_chance(orders).join(later.withColumn("y", F.lit(1.0)), "customer_id", "left").fillna(0.0, ["y"])
    share, error = chance.agg(F.avg("y"), F.avg(F.pow(F.col("buy_probability") - F.col("y"), 2))).first()
    assert error <= 0.9 * share * (1 - share)
    assert repurchase.customer_repurchase_chance(orders.limit(0)).count() == 0


def test_adjusting_for_earlier_spending_lowers_the_error(spark):
    pick, rows = random.Random(9), []
    for customer in range(400):
        usual = pick.uniform(10, 500)
        rows += [order(2 * customer, customer, round(usual, 2), "2024-03-01"),
                 order(2 * customer + 1, customer, round(usual + 20 * (customer % 2) + pick.uniform(-9, 9), 2), "2024-07-01", ab_variant="AB"[customer % 2])]
    row = experiment_effects.ab_adjusted_revenue_effect(table(spark, "store_orders", rows)).first()
    assert (row.n_control, row.n_treatment) == (200, 200)
    assert row.adjusted_difference == pytest.approx(20, abs=3 * row.adjusted_standard_error)
    assert row.adjusted_standard_error < row.standard_error / 10
    few = experiment_effects.ab_adjusted_revenue_effect(table(spark, "store_orders", rows[:2])).first()
    assert few.n_control == 1 and few.difference is few.adjusted_standard_error is None


def test_daily_readings_raise_few_false_alarms(spark):
    rng, rows = np.random.default_rng(11), []
    for experiment in range(400):
        for d in range(40):
            values = rng.normal(100, 30, (2, 25))
            rows.append((experiment, DAY + datetime.timedelta(days=d), *[x for v in values for x in (25, float(v.sum()), float((v * v).sum()))]))
    days = spark.createDataFrame(rows, "experiment int, day date, n_c long, s_c double, q_c double, n_t long, s_t double, q_t double")
    lowest = experiment_effects.anytime_p_values(days, 10.0, 100, ("experiment",)).groupBy("experiment").agg(F.min("p_value").alias("p"))
    alarms = lowest.agg(F.avg((F.col("p") < 0.05).cast("double"))).first()[0]
    assert 0 < alarms < 0.05


def test_category_slice_filters(spark):
    columns = "order_id long, category string, line_total decimal(18,2), margin_pct decimal(9,4), is_returned int, order_year int, order_month int, region string, sales_channel string, device string"
    base = [2024, 5, "Europe", "Website", "mobile"]
    rows = [(1, "Toys", 10, 5, 0, *base)]
    for i, other in enumerate([2023, 6, "Asia", "Phone", "tablet"]):
        for value in (other, None):
            rows.append((len(rows) + 1, "Toys", 2 ** (len(rows) - 1), 5, 0, *base[:i], value, *base[i + 1:]))
    detail = spark.createDataFrame(rows, columns.replace("decimal(18,2)", "int").replace("decimal(9,4)", "int")).withColumn(
        "line_total", F.col("line_total").cast("decimal(18,2)")).withColumn("margin_pct", F.col("margin_pct").cast("decimal(9,4)"))
    whole = 10 + 2**10 - 1
    for i, name in enumerate(["years", "months", "regions", "channels", "devices"]):
        row = products.category_slice(detail, **{name: [base[i]]}).first()
        # Its own two variations are left out, the NULL among them.
        assert row[1] == whole - 2 ** (2 * i) - 2 ** (2 * i + 1), row
    assert products.category_slice(detail).first()[1] == whole
    assert products.category_slice(detail, years=[]).count() == 0


def test_csv_load_keeps_rows_with_malformed_values(spark, scratch_dir):
    # Made-up exports with deliberately malformed values.
    texts = {"customers": "region,customer_id,acquisition_chan,signup_date\nEurope,1,Ads,2024-13-01\nAsia,x,Ads,2024-01-02\n",
             "store_orders": "order_id,customer_id,order_date,order_year,order_month,net_amount,discount_pct,is_returned,ab_variant,device,channel,ingested_at\n"
                             "7,1,N/A,2024,1,12.5.1,20,0,A,mobile,Phone,2024-01-02 10:00:00\n"}
    for name, text in texts.items():
        with open(f"{scratch_dir}/{name}.csv", "w") as file:
            file.write(text)
    for name in ("order_items", "products", "campaigns", "order_changes"):
        raw_table(spark, name, []).toPandas().to_csv(f"{scratch_dir}/{name}.csv", index=False)
    tables = load_tables(spark, scratch_dir, fmt="csv")
    assert [tuple(r) for r in tables.customers.orderBy("region").collect()] == [
        (None, "Asia", "Ads", datetime.date(2024, 1, 2)), (1, "Europe", "Ads", None)]
    row = tables.orders.first()
    assert (row.order_id, row.order_date, row.net_amount, row.discount_pct) == (7, "N/A", None, 20)
    assert tables.products.count() == 0


@pytest.mark.parametrize("dataset", ["sf001_dir", "odd_dir"])
def test_demand_forecast_beats_last_years_month(spark, request, dataset):
    t = load_tables(spark, request.getfixturevalue(dataset))
    months = with_year_month(orders_snapshot(t.orders)).select("order_id", "year_month")
    sold = t.order_items.dropDuplicates(["item_id"]).join(months, "order_id").groupBy("product_id", "year_month").agg(F.sum("quantity").alias("n"))
    year_ago = sold.where("year_month LIKE '2023%'").select(
        "product_id", F.regexp_replace("year_month", "^2023", "2024").alias("year_month"), F.col("n").alias("simple"))
    found = demand.product_demand_forecast(t.orders, t.order_items, t.products)
    assert found.count() == 3 * t.products.select("product_id").distinct().count()
    errors = found.join(sold, ["product_id", "year_month"], "left").join(year_ago, ["product_id", "year_month"], "left").fillna(0, ["n", "simple"])
    ours, simple = errors.agg(F.sum(F.abs(F.col("forecast_units") - F.col("n"))), F.sum(F.abs(F.col("simple") - F.col("n")))).first()
    assert ours <= 0.9 * float(simple)
