"""Checkout-experiment analyses: per-variant metrics, new versus repeat
customers, cumulative curves, significance tests, bootstrap intervals and
assignment audits.

The experiment population is the order rows whose order day is on or after the
start date and whose variant label equals a listed variant exactly (``a``,
``B `` and ``C`` are not variants). Variants are read per order row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.columns import days_between, exact_mean, mean_of_sums, money, order_time_of, percent
from storelens.functions.stats import chi_square_1df_p_udf, normal_p_udf, student_t_p_udf
from storelens.operators.facts import ORDER_TIME

DEFAULT_START = "2024-06-01"


def experiment_rows(orders: DataFrame, start: str = DEFAULT_START, variants=("A", "B")) -> DataFrame:
    """Order rows in the experiment, with their parsed ``order_time``.

    The start bound is also compared with the column as stored, so Parquet min/max
    statistics can skip files. Valid day text sorts like its day.
    """
    if orders.schema["order_date"].dataType.typeName() == "string":
        orders = orders.where(F.col("order_date") >= start)
    timed = orders.withColumn(ORDER_TIME, order_time_of(orders, "order_date"))
    start_ts = F.lit(start).cast("date").cast("timestamp_ntz")
    return timed.filter((F.col(ORDER_TIME) >= start_ts) & F.col("ab_variant").isin(list(variants)))


def _variant_measures(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
        F.sum("net_amount").alias("revenue"),
        exact_mean("net_amount").alias("aov"),
    )


def ab_overall(orders: DataFrame, start: str = DEFAULT_START, variants=("A", "B")) -> DataFrame:
    """Orders, customers, revenue and average order value per variant.

    Average order value here is the mean of ``net_amount`` over the kept rows,
    not revenue over distinct orders.
    """
    m = _variant_measures(experiment_rows(orders, start, variants), ["ab_variant"])
    return m.select("ab_variant", "total_orders", "total_customers",
                    money("revenue").alias("total_net_revenue"),
                    money("aov").alias("average_order_value")).orderBy("ab_variant")


def customer_type(order_time: Column, signup_date: Column, new_days: int = 60) -> Column:
    """``New`` when the order falls 0 to ``new_days`` days (fractions counted)
    after signup; ``Repeat`` otherwise, including negative and unknown gaps."""
    days = days_between(order_time, signup_date.cast("timestamp_ntz"))
    return F.when(days.between(0, new_days), "New").otherwise("Repeat")


def _typed_experiment_rows(orders: DataFrame, customers: DataFrame, start: str, variants,
                           new_days: int) -> DataFrame:
    rows = experiment_rows(orders, start, variants).select(
        "order_id", "customer_id", "net_amount", "ab_variant", ORDER_TIME)
    joined = rows.join(customers.select("customer_id", "signup_date"), "customer_id")
    return joined.withColumn("customer_type", customer_type(F.col(ORDER_TIME), F.col("signup_date"), new_days))


def ab_by_customer_type(orders: DataFrame, customers: DataFrame, start: str = DEFAULT_START,
                        variants=("A", "B"), new_days: int = 60) -> DataFrame:
    """Experiment metrics per variant for orders of new customers (placed
    within ``new_days`` of signup) and all other orders. The label belongs to
    the order, so one customer can appear in both groups."""
    typed = _typed_experiment_rows(orders, customers, start, variants, new_days)
    m = _variant_measures(typed, ["ab_variant", "customer_type"])
    return m.select("ab_variant", "customer_type", "total_orders", "total_customers",
                    money("revenue").alias("total_net_revenue"),
                    money("aov").alias("average_order_value")).orderBy("customer_type", "ab_variant")


def ab_comparison(orders: DataFrame, customers: DataFrame, start: str = DEFAULT_START,
                  control: str = "A", treatment: str = "B", new_days: int = 60) -> DataFrame:
    """Overall, New and Repeat results side by side: orders and average order
    value of control and treatment, their difference and the percent lift of
    treatment over control, from unrounded values."""
    variants = (control, treatment)

    def sums(rows: DataFrame, keys: list[str]) -> DataFrame:
        return rows.groupBy(*keys).agg(
            F.count_distinct("order_id").alias("n"),
            F.sum("net_amount").alias("s"),
            F.count("net_amount").alias("k"),
        )

    overall = sums(experiment_rows(orders, start, variants), ["ab_variant"]).withColumn(
        "segment", F.lit("All"))
    typed = _typed_experiment_rows(orders, customers, start, variants, new_days)
    by_type = sums(typed, ["ab_variant", "customer_type"]).withColumnRenamed("customer_type", "segment")
    both = overall.unionByName(by_type)

    return compare_variant_sums(both, control, treatment)


def compare_variant_sums(sums: DataFrame, control: str, treatment: str) -> DataFrame:
    """Both variants side by side from each one's distinct orders ``n``, revenue ``s``
    and number of amounts ``k`` per ``segment`` and ``ab_variant``."""
    def pick(col: str, variant: str) -> Column:
        return F.max(F.when(F.col("ab_variant") == variant, F.col(col)))

    seg = sums.groupBy("segment").agg(
        pick("n", control).alias("control_orders"), pick("s", control).alias("cs"),
        pick("k", control).alias("ck"),
        pick("n", treatment).alias("treatment_orders"), pick("s", treatment).alias("ts"),
        pick("k", treatment).alias("tk"),
    )
    # Means first, with 12 decimals: products of sums and counts would overflow
    # for large experiments.
    def mean(total: str, count: str) -> Column:
        return F.try_divide(F.col(total).cast("decimal(28,2)"), F.col(count).cast("decimal(20,0)")).cast("decimal(26,12)")

    control_mean, treatment_mean = mean("cs", "ck"), mean("ts", "tk")
    difference = (treatment_mean - control_mean).cast("decimal(26,12)")
    order = F.when(F.col("segment") == "All", 0).when(F.col("segment") == "New", 1).otherwise(2)
    return seg.select(
        "segment", "control_orders",
        money(control_mean).alias("control_aov"),
        "treatment_orders",
        money(treatment_mean).alias("treatment_aov"),
        money(difference).alias("aov_difference"),
        money(F.try_divide(difference * F.lit(100).cast("decimal(3,0)"), control_mean)).alias("aov_lift_pct"),
    ).orderBy(order)


def ab_daily_cumulative(orders: DataFrame, start: str = DEFAULT_START, variants=("A", "B")) -> DataFrame:
    """Cumulative distinct orders, revenue and row-mean order value per variant
    for each day with a kept row. An order counts from its first day."""
    rows = experiment_rows(orders, start, variants).withColumn("day", F.col(ORDER_TIME).cast("date"))
    daily = rows.groupBy("ab_variant", "day").agg(
        F.sum("net_amount").alias("revenue"), F.count("net_amount").alias("amounts"))
    first_days = rows.groupBy("ab_variant", "order_id").agg(F.min("day").alias("day")).groupBy(
        "ab_variant", "day").agg(F.count(F.lit(1)).alias("new_orders"))
    per_day = daily.join(first_days, ["ab_variant", "day"], "left")
    # One row per variant and day: a few hundred rows per variant at most.
    w = Window.partitionBy("ab_variant").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_day.select(
        "ab_variant", "day",
        F.sum(F.coalesce(F.col("new_orders"), F.lit(0))).over(w).alias("cumulative_orders"),
        F.sum("revenue").over(w).alias("rev"),
        F.sum("amounts").over(w).alias("n"),
    )
    return cum.select(
        "ab_variant", "day", F.col("cumulative_orders").cast("bigint"),
        money("rev").alias("cumulative_revenue"),
        money(F.try_divide(F.col("rev").cast("decimal(30,6)"), F.col("n"))).alias("cumulative_aov"),
    ).orderBy("ab_variant", "day")


def ab_sample_ratio_check(orders: DataFrame, start: str = DEFAULT_START, control: str = "A",
                          treatment: str = "B", expected_share: float = 0.5) -> DataFrame:
    """Pearson chi-square test (one degree of freedom) of the split of distinct
    customers between control and treatment against the planned share."""
    rows = experiment_rows(orders, start, (control, treatment))
    counts = rows.agg(
        F.count_distinct(F.when(F.col("ab_variant") == control, F.col("customer_id"))).alias("n_control"),
        F.count_distinct(F.when(F.col("ab_variant") == treatment, F.col("customer_id"))).alias("n_treatment"),
    )
    total = (F.col("n_control") + F.col("n_treatment")).cast("double")
    exp_c = total * expected_share
    exp_t = total * (1 - expected_share)
    chi = (F.pow(F.col("n_control") - exp_c, 2) / exp_c) + (F.pow(F.col("n_treatment") - exp_t, 2) / exp_t)
    valid = total > 0
    out = counts.select(
        "n_control", "n_treatment",
        F.when(valid, F.col("n_control") / total).alias("control_share"),
        F.when(valid, chi).alias("chi_square"),
    )
    return out.withColumn("p_value", chi_square_1df_p_udf(F.col("chi_square")))


def ab_aov_significance(orders: DataFrame, start: str = DEFAULT_START, control: str = "A",
                        treatment: str = "B") -> DataFrame:
    """Welch two-sample t test of mean order value (one value per kept row)
    between treatment and control, with Welch-Satterthwaite degrees of
    freedom and a two-sided p-value."""
    rows = experiment_rows(orders, start, (control, treatment)).filter(F.col("net_amount").isNotNull())
    x = F.col("net_amount").cast("double")

    def for_variant(v: str, fn):
        return fn(F.when(F.col("ab_variant") == v, x))

    s = rows.agg(
        for_variant(control, F.count).alias("n_control"),
        for_variant(treatment, F.count).alias("n_treatment"),
        for_variant(control, F.avg).alias("mean_control"),
        for_variant(treatment, F.avg).alias("mean_treatment"),
        for_variant(control, F.var_samp).alias("var_c"),
        for_variant(treatment, F.var_samp).alias("var_t"),
    )
    se2_c = F.col("var_c") / F.col("n_control")
    se2_t = F.col("var_t") / F.col("n_treatment")
    se2 = se2_c + se2_t
    ok = (F.col("n_control") >= 2) & (F.col("n_treatment") >= 2) & (se2 > 0)
    diff = F.col("mean_treatment") - F.col("mean_control")
    dof = F.pow(se2, 2) / (F.pow(se2_c, 2) / (F.col("n_control") - 1) + F.pow(se2_t, 2) / (F.col("n_treatment") - 1))
    out = s.select(
        "n_control", "n_treatment", "mean_control", "mean_treatment",
        diff.alias("difference"),
        F.when(ok, diff / F.sqrt(se2)).alias("t_statistic"),
        F.when(ok, dof).alias("degrees_of_freedom"),
    )
    return out.withColumn("p_value", student_t_p_udf(F.col("t_statistic"), F.col("degrees_of_freedom")))


def ab_return_rate_test(orders: DataFrame, start: str = DEFAULT_START, control: str = "A",
                        treatment: str = "B") -> DataFrame:
    """Two-proportion z test of the order return rate, treatment against
    control, with a pooled proportion and a two-sided p-value."""
    rows = experiment_rows(orders, start, (control, treatment))
    returned = F.col("is_returned") == 1

    def distinct_orders(v: str, cond=None):
        pred = F.col("ab_variant") == v
        if cond is not None:
            pred = pred & cond
        return F.count_distinct(F.when(pred, F.col("order_id")))

    s = rows.agg(
        distinct_orders(control).alias("orders_control"),
        distinct_orders(control, returned).alias("returned_control"),
        distinct_orders(treatment).alias("orders_treatment"),
        distinct_orders(treatment, returned).alias("returned_treatment"),
    )
    oc, rc = F.col("orders_control"), F.col("returned_control")
    ot, rt = F.col("orders_treatment"), F.col("returned_treatment")
    rate_c = F.try_divide(rc.cast("double"), oc)
    rate_t = F.try_divide(rt.cast("double"), ot)
    pooled = F.try_divide((rc + rt).cast("double"), oc + ot)
    ok = (oc > 0) & (ot > 0) & (pooled > 0) & (pooled < 1)
    z = (rate_t - rate_c) / F.sqrt(pooled * (1 - pooled) * (F.lit(1.0) / oc + F.lit(1.0) / ot))
    out = s.select("orders_control", "returned_control", "orders_treatment", "returned_treatment",
                   rate_c.alias("rate_control"), rate_t.alias("rate_treatment"),
                   F.when(ok, z).alias("z_statistic"))
    return out.withColumn("p_value", normal_p_udf(F.col("z_statistic")))


def _resampled_sums(replicates: int, seed: int):
    """For each batch of ``side``, ``net_amount`` and ``n`` equal rows, the resampled row counts
    and sums of amounts in every replicate."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            count, total = np.zeros((2, replicates), dtype=np.int64), np.zeros((2, replicates))
            for side, amount, n in zip(batch["side"], batch["net_amount"], batch["n"]):
                cents = int(amount * 100)
                drawn = np.random.default_rng([seed, side, int(cents < 0), abs(cents)]).poisson(n, replicates)
                count[side] += drawn
                total[side] += drawn * float(amount)
            yield pd.DataFrame({"b": np.arange(replicates), "n_c": count[0], "x_c": total[0], "n_t": count[1], "x_t": total[1]})
    return run


def ab_bootstrap_aov_interval(orders: DataFrame, start: str = DEFAULT_START, control: str = "A",
                              treatment: str = "B", replicates: int = 200, confidence: float = 0.95,
                              seed: int = 17) -> DataFrame:
    """Bootstrap confidence interval of treatment minus control mean order
    value (row means of non-null ``net_amount``).

    A Poisson bootstrap: in each replicate every row counts as often as a
    Poisson(1) draw says. Equal amounts of a variant are counted first, and n of them draw
    once from Poisson(n), which is the same as n draws. So the work follows
    the number of distinct amounts, and only sums per replicate are shuffled.
    Draws are seeded by variant and amount, so reruns agree.
    """
    rows = experiment_rows(orders, start, (control, treatment)).filter(F.col("net_amount").isNotNull())
    x = F.col("net_amount").cast("double")
    amounts = rows.groupBy((F.col("ab_variant") == treatment).cast("int").alias("side"), "net_amount").agg(F.count(F.lit(1)).alias("n"))
    per = amounts.mapInPandas(_resampled_sums(replicates, seed), "b int, n_c long, x_c double, n_t long, x_t double").groupBy(
        "b").agg(F.sum("x_c").alias("sx_c"), F.sum("n_c").alias("sw_c"), F.sum("x_t").alias("sx_t"), F.sum("n_t").alias("sw_t"))
    diffs = per.select((F.try_divide("sx_t", "sw_t") - F.try_divide("sx_c", "sw_c")).alias("d"))
    alpha = (1 - confidence) / 2
    ci = diffs.agg(F.struct(
        F.count("d").alias("replicates"),
        F.percentile("d", alpha).alias("ci_low"),
        F.percentile("d", 1 - alpha).alias("ci_high"),
        F.stddev_samp("d").alias("bootstrap_std_error"),
    )).scalar()
    observed = rows.agg(
        F.avg(F.when(F.col("ab_variant") == control, x)).alias("mean_control"),
        F.avg(F.when(F.col("ab_variant") == treatment, x)).alias("mean_treatment"),
    )
    return observed.select(
        F.lit(control).alias("control"), F.lit(treatment).alias("treatment"),
        "mean_control", "mean_treatment",
        (F.col("mean_treatment") - F.col("mean_control")).alias("observed_difference"),
        F.lit(confidence).alias("confidence"), ci["replicates"].alias("replicates"),
        ci["ci_low"].alias("ci_low"), ci["ci_high"].alias("ci_high"),
        ci["bootstrap_std_error"].alias("bootstrap_std_error"))


def variant_assignment_audit(orders: DataFrame, start: str = DEFAULT_START) -> DataFrame:
    """Experiment customers seen under more than one variant label (labels
    compared exactly, so malformed spellings show up), with their labels and
    distinct orders."""
    timed = orders.withColumn(ORDER_TIME, order_time_of(orders, "order_date"))
    start_ts = F.lit(start).cast("date").cast("timestamp_ntz")
    rows = timed.filter((F.col(ORDER_TIME) >= start_ts) & F.col("customer_id").isNotNull()
                        & F.col("ab_variant").isNotNull())
    per = rows.groupBy("customer_id").agg(
        F.array_sort(F.collect_set("ab_variant")).alias("variants"),
        F.count_distinct("order_id").alias("orders"),
    )
    return per.filter(F.size("variants") >= 2).orderBy("customer_id")


# Change-feed reasons watched as guardrails, as the feed writes them.
GUARDRAIL_REASONS = {
    "return_received": "later_return_orders_pct",
    "price_adjustment": "price_adjusted_orders_pct",
    "return_cancelled": "return_cancelled_orders_pct",
}


def ab_guardrail_metrics(orders: DataFrame, order_changes: DataFrame, start: str = DEFAULT_START,
                         variants=("A", "B")) -> DataFrame:
    """Guardrail measures per variant next to its average order value: the
    share of returned orders, the mean discount and the share of orders that
    later received a return, a price adjustment or a return cancellation in
    the change feed.

    The feed is reduced to one row of reason flags per order before it meets
    the experiment rows, so repeated change rows never multiply order rows
    and the join is one-to-many on ``order_id``. Shares are of distinct
    orders; the means are over the kept order rows, like the variant report.
    """
    flags = order_changes.groupBy("order_id").agg(*[
        F.max(F.col("reason") == reason).alias(reason) for reason in GUARDRAIL_REASONS])
    rows = experiment_rows(orders, start, variants).select(
        "order_id", "ab_variant", "net_amount", "discount_pct", "is_returned")
    # One row per order and variant first, so that orders are counted without
    # copying every row for each distinct count.
    returned = F.col("is_returned") == 1
    per_order = rows.groupBy("order_id", "ab_variant").agg(
        F.sum("net_amount").alias("amount"), F.count("net_amount").alias("amounts"),
        F.sum("discount_pct").alias("discount"), F.count("discount_pct").alias("discounts"),
        F.max(returned).alias("returned")).join(flags, "order_id", "left")

    def orders_where(cond: Column) -> Column:
        return F.count(F.when(cond, F.col("order_id")))

    agg = per_order.groupBy("ab_variant").agg(
        F.count("order_id").alias("orders"),
        mean_of_sums("amount", "amounts").alias("aov"),
        orders_where(F.col("returned")).alias("returned"),
        mean_of_sums("discount", "discounts").alias("discount"),
        *[orders_where(F.col(reason)).alias(reason) for reason in GUARDRAIL_REASONS],
    )
    return agg.select(
        "ab_variant",
        F.col("orders").alias("total_orders"),
        money("aov").alias("average_order_value"),
        money(percent(F.col("returned"), F.col("orders"))).alias("return_rate_pct"),
        money("discount").alias("average_discount_pct"),
        *[money(percent(F.col(reason), F.col("orders"))).alias(name)
          for reason, name in GUARDRAIL_REASONS.items()],
    ).orderBy("ab_variant")
