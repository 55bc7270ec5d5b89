"""Shared intermediate results, unrounded, at a documented grain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import order_time_of, year_month

ORDER_TIME = "order_time"


def with_order_time(orders: DataFrame) -> DataFrame:
    """Add ``order_time`` (timestamp_ntz), the parsed order day-time."""
    return orders.withColumn(ORDER_TIME, order_time_of(orders, "order_date"))


def with_year_month(orders: DataFrame) -> DataFrame:
    """Add ``order_time`` and its ``year_month`` text (NULL for invalid dates)."""
    timed = with_order_time(orders)
    return timed.withColumn("year_month", year_month(F.col(ORDER_TIME)))


def orders_with_customers(orders: DataFrame, customers: DataFrame,
                          customer_cols: tuple[str, ...] = ("region",)) -> DataFrame:
    """Inner join of order rows to customer rows on ``customer_id``.

    NULL keys never match and every matching pair is kept, so a customer row
    delivered twice counts its orders twice, as the reports define. The join
    is left to the planner: customers grow with the business, so no broadcast
    is forced; adaptive execution converts it when the side is small. It splits
    the partition of a very large customer unless the next step groups by customer;
    such reports start from :func:`customer_totals`.
    """
    return orders.join(customers.select("customer_id", *customer_cols), "customer_id")


def region_year_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per (region, order_year): ``revenue`` (sum of non-null
    net_amount) and ``orders`` (distinct order ids), unrounded."""
    joined = orders_with_customers(orders.select("order_id", "customer_id", "order_year", "net_amount"),
                                   customers)
    return joined.groupBy("region", "order_year").agg(
        F.sum("net_amount").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )


def monthly_totals(orders: DataFrame) -> DataFrame:
    """One row per ``year_month`` of the order day (NULL is its own month):
    ``revenue`` and distinct ``orders``, unrounded."""
    months = with_year_month(orders.select("order_id", "order_date", "net_amount"))
    return months.groupBy("year_month").agg(
        F.sum("net_amount").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )


def customer_totals(orders: DataFrame, customers: DataFrame,
                    customer_cols: tuple[str, ...] = ("region", "acquisition_channel")) -> DataFrame:
    """One row per matched (customer_id, *customer_cols): ``spend`` (sum of
    non-null net_amount, NULL if none) and distinct ``orders``.

    Orders are added up per customer before the join, so a customer with a
    large share of all orders is one row in it. A customer row that comes
    several times counts its orders as often, hence the multiplication.
    """
    per_customer = orders.groupBy("customer_id").agg(
        F.sum("net_amount").alias("spend"), F.count_distinct("order_id").alias("orders"))
    copies = customers.groupBy("customer_id", *customer_cols).agg(F.count(F.lit(1)).alias("copies"))
    return copies.join(per_customer, "customer_id").select(
        "customer_id", *customer_cols,
        (F.col("spend") * F.col("copies").cast("decimal(10,0)")).cast("decimal(28,2)").alias("spend"), "orders")


def line_facts(order_items: DataFrame, products: DataFrame, orders: DataFrame,
               order_cols: tuple[str, ...] = ("is_returned",)) -> DataFrame:
    """Order lines inner-joined to their product and to their order rows.

    Every matching combination is one row. Products do not grow with orders,
    so the planner broadcasts them; the lines-to-orders join shuffles both
    sides on ``order_id``, which spreads evenly.
    """
    items = order_items.select("item_id", "order_id", "product_id", "line_total", "quantity")
    prods = products.select("product_id", "category", "margin_pct")
    ords = orders.select("order_id", *order_cols)
    return items.join(prods, "product_id").join(ords, "order_id")
