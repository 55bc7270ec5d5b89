"""Units that each product is likely to sell in the coming months."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import year_month
from storelens.operators.facts import ORDER_TIME, with_order_time
from storelens.operators.snapshot import orders_snapshot


def product_demand_forecast(orders: DataFrame, order_items: DataFrame, products: DataFrame,
                            cutoff: datetime.date = datetime.date(2024, 10, 1), months: int = 3) -> DataFrame:
    """Forecast units of every product for the ``months`` from ``cutoff`` on, from orders before it.

    A single product's month is mostly chance. So a product only gives its level, its units of
    the last twelve months; how these spread over the year, and how sales grow from year to
    year, comes from all products. Products without sales in that time get 0.
    """
    first = F.lit(cutoff)
    months_ago = F.floor(F.months_between(F.lit(cutoff), F.trunc("day", "month"))).cast("int")
    dated = with_order_time(orders_snapshot(orders)).select("order_id", F.col(ORDER_TIME).cast("date").alias("day")).where(F.col("day") < first)
    lines = order_items.select("item_id", "order_id", "product_id", "quantity").dropDuplicates(["item_id"])
    units = lines.join(dated.select("order_id", months_ago.alias("ago")).where("ago <= 24"), "order_id").groupBy("product_id", "ago").agg(
        F.sum("quantity").alias("units"))
    recent = F.sum(F.when(F.col("ago") <= 12, F.col("units")))
    # One row: the year's units, those of the year before, and each coming month a year ago.
    overall = units.agg(recent.alias("year"), F.sum(F.when(F.col("ago") > 12, F.col("units"))).alias("before"),
                        *[F.sum(F.when(F.col("ago") == 12 - i, F.col("units"))).alias(f"month_{i}") for i in range(months)]).first()
    growth = overall["year"] / overall["before"] if overall["year"] and overall["before"] else 1.0
    shares = [(overall[f"month_{i}"] or 0) / overall["year"] * growth if overall["year"] else 0.0 for i in range(months)]
    ahead = F.array(*[F.struct(year_month(F.add_months(first, i)).alias("year_month"), F.lit(float(share)).alias("share"))
                      for i, share in enumerate(shares)])
    level = units.groupBy("product_id").agg(F.coalesce(recent, F.lit(0)).alias("level"))
    return products.select("product_id").distinct().join(level, "product_id", "left").select(
        "product_id", "level", F.explode(ahead).alias("month")).select(
        "product_id", "month.year_month", (F.greatest(F.coalesce("level", F.lit(0)), F.lit(0)) * F.col("month.share")).alias("forecast_units"))
