"""When customers buy again: the time to a second order, and the chance of another one."""

from __future__ import annotations

import datetime
from dataclasses import dataclass
from math import lgamma

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators.order_days import customer_orders


def second_purchase_curve(orders: DataFrame, customers: DataFrame,
                          as_of: datetime.date = datetime.date(2024, 12, 31)) -> DataFrame:
    """Share of first-time buyers who ordered again within so many days, per acquisition channel.

    A Kaplan-Meier estimate: customers with one order count as long as they could be
    watched, up to ``as_of``. One row for each number of days after which someone bought again.
    """
    days = customer_orders(orders).where(F.col("day") <= as_of).groupBy("customer_id", "day").agg(F.count(F.lit(1)).alias("n"))
    # A customer has one row for each day at most; the first two say all.
    first = days.groupBy("customer_id").agg(F.slice(F.sort_array(F.collect_list(F.struct("day", "n"))), 1, 2).alias("first"))
    start, second = F.col("first")[0], F.get("first", F.lit(1))
    times = first.select(
        "customer_id", ((start["n"] > 1) | second.isNotNull()).cast("long").alias("again"),
        F.when(start["n"] > 1, 0).otherwise(F.date_diff(F.coalesce(second["day"], F.lit(as_of)), start["day"])).alias("days"))
    counted = customers.select("customer_id", "acquisition_channel").distinct().join(times, "customer_id").groupBy(
        "acquisition_channel", "days").agg(F.count(F.lit(1)).alias("n"), F.sum("again").alias("bought_again"))
    by_days = Window.partitionBy("acquisition_channel").orderBy("days")
    up_to = by_days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    risk = counted.withColumn("at_risk", F.sum("n").over(by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing))).where(
        "bought_again > 0")
    left = F.col("at_risk") - F.col("bought_again")
    steps = risk.withColumn("stay", F.product(left / F.col("at_risk")).over(up_to)).withColumn(
        "spread", F.sum(F.try_divide(F.col("bought_again").cast("double"), F.col("at_risk") * left)).over(up_to))
    return steps.select(
        "acquisition_channel", "days", "at_risk", "bought_again", (100 * (1 - F.col("stay"))).alias("bought_again_pct"),
        F.when(F.col("stay") > 0, 100 * F.col("stay") * F.sqrt("spread")).alias("standard_error")).orderBy("acquisition_channel", "days")


@dataclass(frozen=True)
class BuyingModel:
    """Buying until a customer is lost (BG/NBD).

    Each customer orders at random with an own rate, gamma distributed with shape ``r`` and
    scale ``alpha``, and after each order is lost with an own chance, beta distributed with ``a``
    and ``b``.
    """

    r: float
    alpha: float
    a: float
    b: float

    def log_likelihood(self, repeats: np.ndarray, last: np.ndarray, watched: np.ndarray) -> np.ndarray:
        """Of customers with so many ``repeats`` after the first order, the ``last`` of them after so much
        time, ``watched`` for so long."""
        r, alpha, a, b = self.r, self.alpha, self.a, self.b
        unique, place = np.unique(repeats, return_inverse=True)
        gammas = np.array([lgamma(r + x) - lgamma(r) + lgamma(a + b) + lgamma(b + x) - lgamma(b) - lgamma(a + b + x)
                           for x in unique.tolist()])[place]
        active = -(r + repeats) * np.log(alpha + watched)
        lost = np.log(a / (b + np.maximum(repeats, 1) - 1)) - (r + repeats) * np.log(alpha + last)
        return gammas + r * np.log(alpha) + np.where(repeats > 0, np.logaddexp(active, lost), active)

    def buys_again(self, repeats: Column, last: Column, watched: Column, ahead: float | Column) -> Column:
        """Chance of an order within the time ``ahead``: still a customer, and not silent for so long."""
        shape = repeats + self.r
        odds = F.when(repeats > 0, self.a / (repeats + self.b - 1) * F.pow((watched + self.alpha) / (last + self.alpha), shape)).otherwise(0.0)
        silent = F.pow((watched + self.alpha) / (watched + self.alpha + ahead), shape)
        return (1 - silent) / (1 + odds)


def fit_buying_model(patterns: np.ndarray, rounds: int = 60) -> BuyingModel:
    """The likeliest model for counted ``patterns``: rows of repeats, last, watched and how many
    customers show them. Newton's method on the logarithms of the four parameters."""
    repeats, last, watched, times = np.asarray(patterns, dtype=float).T

    def value(point: np.ndarray) -> float:
        # A weak pull keeps parameters finite that the data say nothing about.
        return times @ BuyingModel(*np.exp(point)).log_likelihood(repeats, last, watched) / times.sum() - 1e-4 * point @ point

    point, step, unit = np.log([1.0, max(1.0, watched.mean()), 1.0, 3.0]), 1e-3, np.eye(4)
    best = value(point)
    for _ in range(rounds):
        ahead, behind = (np.array([value(point + sign * step * e) for e in unit]) for sign in (1, -1))
        slope, curve = (ahead - behind) / (2 * step), np.diag((ahead - 2 * best + behind) / step**2)
        for i in range(4):
            for j in range(i):
                both = value(point + step * (unit[i] + unit[j]))
                curve[i, j] = curve[j, i] = (both - ahead[i] - ahead[j] + best) / step**2
        # Uphill also where the surface isn't curved like a hill.
        sizes, axes = np.linalg.eigh(curve)
        move = axes @ ((axes.T @ slope) / np.maximum(np.abs(sizes), 1e-3))
        move /= max(1.0, np.abs(move).max())
        while np.abs(move).max() > 1e-7 and value(point + move) <= best:
            move /= 2
        if np.abs(move).max() <= 1e-7:
            break
        point = point + move
        best = value(point)
    return BuyingModel(*np.exp(point))


def customer_repurchase_chance(orders: DataFrame, cutoff: datetime.date = datetime.date(2024, 7, 1),
                               horizon_days: int = 184) -> DataFrame:
    """Chance that each customer orders again within ``horizon_days`` from ``cutoff`` on, learned
    from the orders before it.

    The model is fitted to counts of equal histories in weeks, whose number the calendar bounds.
    The time ahead is stretched by how busy the same days were a year before.
    """
    before = customer_orders(orders).where(F.col("day") < cutoff)
    days = before.groupBy("customer_id").agg(
        F.count_distinct("day").alias("days"), F.min("day").alias("first"), F.max("day").alias("last"))
    history = days.select(
        "customer_id", (F.col("days") - 1).alias("repeats"), (F.date_diff("last", "first") / 7).alias("last"),
        (F.date_diff(F.lit(cutoff), "first") / 7).alias("watched"))
    patterns = history.groupBy("repeats", F.round("last").alias("last"), F.round("watched").alias("watched")).count().toPandas()
    if patterns.empty:
        return history.select("customer_id", F.lit(None).cast("double").alias("buy_probability"))
    model = fit_buying_model(patterns.to_numpy(dtype=float))
    ahead = horizon_days / 7 * _busyness(before, cutoff, horizon_days)
    return history.select("customer_id", model.buys_again(F.col("repeats"), F.col("last"), F.col("watched"), ahead).alias("buy_probability"))


def _busyness(orders: DataFrame, cutoff: datetime.date, horizon_days: int) -> float:
    """Orders a day in the same season of the last year, relative to the two half years around it."""
    start = cutoff - datetime.timedelta(days=365)
    season = F.date_diff("day", F.lit(start))
    inside = (season >= 0) & (season < horizon_days)
    around = (season >= -horizon_days) & (season < 365) & ~inside
    n_inside, n_around = orders.agg(F.count(F.when(inside, 1)), F.count(F.when(around, 1))).first()
    around_days = 365
    return (n_inside / horizon_days) / (n_around / around_days) if n_inside and n_around else 1.0
