"""Current orders that belong to a customer and have a valid day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.facts import ORDER_TIME, with_order_time
from storelens.operators.snapshot import orders_snapshot


def customer_orders(orders: DataFrame) -> DataFrame:
    """The order snapshot with the order's ``day``, less orders without a customer or a valid day."""
    known = with_order_time(orders_snapshot(orders)).withColumn("day", F.col(ORDER_TIME).cast("date"))
    return known.where("customer_id IS NOT NULL AND day IS NOT NULL").drop(ORDER_TIME)
