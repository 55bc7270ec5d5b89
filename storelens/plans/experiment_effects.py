"""Sharper and safer readings of the checkout experiment."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators.facts import ORDER_TIME, with_order_time
from storelens.operators.order_days import customer_orders

TEST_START = datetime.date(2024, 6, 1)


def ab_adjusted_revenue_effect(orders: DataFrame, start: datetime.date = TEST_START, control: str = "A",
                               treatment: str = "B") -> DataFrame:
    """Difference in revenue per customer between the variants, plain and adjusted for what each
    customer had spent before the test.

    Earlier spending explains part of the revenue but can't depend on the variant, so taking it
    out leaves the expected difference as it is and lowers its error. Everything follows from
    means, variances and covariances, which Spark adds up in one pass over the customers.
    Customers whose test orders have both variants are left out.
    """
    in_test = (F.col("day") >= start) & F.col("ab_variant").isin(control, treatment)
    variant = F.when(in_test, F.col("ab_variant"))
    amount = lambda which: F.coalesce(F.sum(F.when(which, F.col("net_amount"))), F.lit(0)).cast("double")
    people = customer_orders(orders).groupBy("customer_id").agg(
        F.min(variant).alias("variant"), F.max(variant).alias("other"), amount(in_test).alias("y"), amount(F.col("day") < start).alias("x"),
    ).where("variant = other")

    def moments(name: str, who: Column) -> list[Column]:
        x, y = F.when(who, F.col("x")), F.when(who, F.col("y"))
        return [F.count(y).alias(f"n_{name}"), F.avg(x).alias(f"x_{name}"), F.avg(y).alias(f"y_{name}"), F.var_samp(x).alias(f"xx_{name}"),
                F.var_samp(y).alias(f"yy_{name}"), F.covar_samp(x, y).alias(f"xy_{name}")]

    c = F.col
    row = people.agg(*moments("all", F.lit(True)), *moments("c", c("variant") == control), *moments("t", c("variant") == treatment))
    row = row.withColumn("theta", F.coalesce(F.try_divide("xy_all", "xx_all"), F.lit(0.0)))
    enough = (c("n_c") > 1) & (c("n_t") > 1)
    spread = lambda v: F.greatest(c(f"yy_{v}") - 2 * c("theta") * c(f"xy_{v}") + c("theta") * c("theta") * c(f"xx_{v}"), F.lit(0.0))
    difference = c("y_t") - c("y_c")
    return row.select(
        c("n_c").alias("n_control"), c("n_t").alias("n_treatment"), F.when(enough, difference).alias("difference"),
        F.when(enough, F.sqrt(c("yy_c") / c("n_c") + c("yy_t") / c("n_t"))).alias("standard_error"),
        F.when(enough, difference - c("theta") * (c("x_t") - c("x_c"))).alias("adjusted_difference"),
        F.when(enough, F.sqrt(spread("c") / c("n_c") + spread("t") / c("n_t"))).alias("adjusted_standard_error"))


def ab_anytime_test(orders: DataFrame, start: datetime.date = TEST_START, control: str = "A", treatment: str = "B",
                    tau: float = 10.0, min_values: int = 100) -> DataFrame:
    """A p-value of the difference in mean order value for each day, which stays valid however
    often it is read and whenever the test is stopped; see :func:`anytime_p_values`."""
    values = with_order_time(orders).withColumn("day", F.col(ORDER_TIME).cast("date")).where(
        (F.col("day") >= start) & F.col("ab_variant").isin(control, treatment) & F.col("net_amount").isNotNull())
    amount = F.col("net_amount").cast("decimal(18,2)")
    sums = [f(F.when(F.col("ab_variant") == variant, value)).alias(f"{name}_{v}")
            for v, variant in (("c", control), ("t", treatment))
            for name, f, value in (("n", F.count, amount), ("s", F.sum, amount), ("q", F.sum, amount * amount))]
    return anytime_p_values(values.groupBy("day").agg(*sums), tau, min_values).orderBy("day")


def anytime_p_values(days: DataFrame, tau: float, min_values: int, by: tuple[str, ...] = ()) -> DataFrame:
    """P-values from each day's count ``n``, sum ``s`` and sum of squares ``q`` of the control (``n_c`` and
    so on) and the treatment (``n_t`` ...), for each experiment named by the columns ``by``.

    Each day's evidence is the likelihood of all values so far if the true difference comes
    from a normal distribution with standard deviation ``tau``, relative to no difference. The
    p-value is the inverse of the greatest evidence so far. Days start once both variants
    have ``min_values`` values.
    """
    # An experiment has one row for each of its days.
    so_far = Window.partitionBy(*by).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    names = [f"{name}_{v}" for v in "ct" for name in "nsq"]
    days = days.select(*by, "day", *[F.sum(n).over(so_far).alias(n) for n in names]).where(
        (F.col("n_c") >= min_values) & (F.col("n_t") >= min_values))
    c = lambda name: F.col(name).cast("double")
    mean = lambda v: c(f"s_{v}") / c(f"n_{v}")
    # Divided by the count once more: the variance of the mean.
    spread = lambda v: F.try_divide(F.greatest(c(f"q_{v}") - c(f"s_{v}") * mean(v), F.lit(0.0)), c(f"n_{v}") * (c(f"n_{v}") - 1))
    days = days.withColumn("difference", mean("t") - mean("c")).withColumn("v", spread("c") + spread("t"))
    wide = F.col("v") + tau * tau
    evidence = F.when(F.col("v") > 0, F.log(F.col("v") / wide) / 2 + tau * tau * F.col("difference") * F.col("difference") / (
        2 * F.col("v") * wide)).otherwise(0.0)
    return days.select(
        *by, "day", F.col("n_c").alias("n_control"), F.col("n_t").alias("n_treatment"), "difference",
        F.least(F.lit(1.0), F.exp(-F.max(evidence).over(so_far))).alias("p_value"))
