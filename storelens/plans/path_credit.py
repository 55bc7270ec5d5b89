"""Credit for sales shared among campaign channels by the sales lost without each.

A customer's visits that lead to the same order form a path. All paths together give a
Markov chain: from the start over channels to a sale or to none. Taking a channel out of
the chain shows how many sales depend on it, wherever on the way it stood.

Paths are only ever counted as steps between two states, so the chain has one row for each
pair of channels, however many visits there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators.order_days import customer_orders
from storelens.operators.ranking import previous_in_sequence

START, CHANNEL, SALE, NONE = range(4)


def removal_effects(steps: pd.DataFrame) -> pd.DataFrame:
    """``channel``, ``visits`` and ``removal_effect`` from counted ``steps`` (``source_kind``, ``source``,
    ``target_kind``, ``target``, ``steps``). The effect is the share of sales lost if every step
    into the channel ends without one; NULL if there are no sales."""
    steps = steps.astype({"source": object, "target": object})
    into = steps[steps.target_kind == CHANNEL]
    visits = into.groupby(into.target.where(into.target.notna(), None), dropna=False)["steps"].sum()
    channels = [None if pd.isna(c) else c for c in visits.index]
    place = {c: i + 1 for i, c in enumerate(channels)}
    size = len(channels) + 1
    counts = np.zeros((size, size + 2))
    for row in steps.itertuples():
        source = 0 if row.source_kind == START else place[None if pd.isna(row.source) else row.source]
        target = {SALE: size, NONE: size + 1}.get(row.target_kind)
        counts[source, place[None if pd.isna(row.target) else row.target] if target is None else target] += row.steps
    chance = counts / counts.sum(axis=1, keepdims=True)

    def sale_from_start(without: int | None = None) -> float:
        moves = chance[:, :size].copy()
        if without is not None:
            moves[:, without] = 0
        return np.linalg.solve(np.eye(size) - moves, chance[:, size])[0]

    whole = sale_from_start()
    effects = [1 - sale_from_start(i) / whole if whole else None for i in range(1, size)]
    return pd.DataFrame({"channel": pd.Series(channels, dtype=object), "visits": visits.to_numpy(),
                         "removal_effect": pd.Series(effects, dtype=float)})


def _credit(steps: pd.DataFrame) -> pd.DataFrame:
    revenue = float(steps["revenue"].fillna(0).sum())
    steps = steps[steps["steps"].notna()]
    if steps.empty:
        return pd.DataFrame({"channel": [], "visits": [], "removal_effect": [], "credited_revenue": []})
    out = removal_effects(steps)
    total = out["removal_effect"].sum()
    out["credited_revenue"] = out["removal_effect"].fillna(0) * (revenue / total if total else 0)
    return out


def _state(kind: int | Column, channel: Column | None = None) -> Column:
    return F.struct((F.lit(kind) if isinstance(kind, int) else kind).alias("kind"),
                    (F.lit(None).cast("string") if channel is None else channel).alias("channel"))


def campaign_path_credit(campaigns: DataFrame, labels: DataFrame, touches: DataFrame, orders: DataFrame,
                         window_days: int = 30) -> DataFrame:
    """Visits, removal effect and credited revenue of each campaign channel.

    A visit leads to its customer's earliest order up to ``window_days`` days later, or to
    none. Consecutive visits that lead to the same order, or to none, are one path. Revenue
    is of the orders with a path. ``labels`` are those of ``label_conformance``; campaigns
    without a channel form one of their own.
    """
    channel = labels.where("field = 'campaigns.channel'").select(F.col("raw_value").alias("channel"), "label")
    known = campaigns.where("campaign_id IS NOT NULL").dropDuplicates(["campaign_id"]).join(
        channel, "channel", "left").select("campaign_id", F.col("label").alias("channel"))
    visits = touches.where("customer_id IS NOT NULL").distinct().join(known, "campaign_id").select(
        "customer_id", "touched_at", "touch_id", "channel", F.col("touched_at").cast("date").alias("day"))

    # Visits and orders meet as one row for each customer and day, which bounds a customer's rows.
    order = F.struct("day", "order_id", "net_amount")
    days = customer_orders(orders).groupBy("customer_id", "day").agg(F.min(order).alias("order"))
    days = days.unionByName(visits.select("customer_id", "day").distinct(), allowMissingColumns=True).groupBy(
        "customer_id", "day").agg(F.max("order").alias("order"))
    from_here = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    days = days.withColumn("order", F.first("order", ignorenulls=True).over(from_here)).select(
        "customer_id", "day", F.when(F.date_diff("order.day", "day") <= window_days, F.col("order")).alias("order"))
    led = visits.join(days, ["customer_id", "day"]).select(
        "customer_id", "touched_at", "touch_id", F.struct("channel", F.col("order.order_id").alias("order_id")).alias("visit"),
        F.col("order.net_amount").alias("net_amount"))
    led = previous_in_sequence(led, "customer_id", ["touched_at", "touch_id"], "visit", "before")

    goes_on = F.col("before").isNotNull() & F.col("before.order_id").eqNullSafe(F.col("visit.order_id"))
    end = lambda visit: _state(F.when(F.col(f"{visit}.order_id").isNull(), NONE).otherwise(SALE))
    visit_to = lambda visit: _state(CHANNEL, F.col(f"{visit}.channel"))
    arrive = led.select(F.when(goes_on, visit_to("before")).otherwise(_state(START)).alias("a"), visit_to("visit").alias("b"))
    leave = led.where(~goes_on & F.col("before").isNotNull()).select(visit_to("before").alias("a"), end("before").alias("b"))
    last = led.groupBy("customer_id").agg(F.max(F.struct("touched_at", "touch_id", "visit"))["visit"].alias("visit"))
    steps = arrive.union(leave).union(last.select(visit_to("visit"), end("visit"))).groupBy("a", "b").agg(
        F.count(F.lit(1)).cast("double").alias("steps")).select(
        F.col("a.kind").alias("source_kind"), F.col("a.channel").alias("source"), F.col("b.kind").alias("target_kind"),
        F.col("b.channel").alias("target"), "steps")
    paid = led.where("visit.order_id IS NOT NULL").groupBy("visit.order_id").agg(F.max("net_amount").alias("net_amount")).agg(
        F.sum("net_amount").cast("double").alias("revenue"))
    return steps.unionByName(paid, allowMissingColumns=True).groupBy().applyInPandas(
        _credit, "channel string, visits long, removal_effect double, credited_revenue double").orderBy("channel")
