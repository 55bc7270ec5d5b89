"""Revenue over time and place: region-year, monthly, growth and shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.columns import days_between, exact_ratio, money, percent
from storelens.operators.facts import (
    ORDER_TIME,
    monthly_totals,
    orders_with_customers,
    region_year_revenue,
    with_year_month,
)


def revenue_by_region_year(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Net revenue, distinct orders and average order value per customer region
    and stored order year, sorted by region then year (NULLs first).

    Average order value is revenue over distinct orders. Returned orders are
    included; orders of unknown customers drop out with the inner join.
    """
    ry = region_year_revenue(orders, customers)
    return ry.select(
        "region",
        "order_year",
        money("revenue").alias("total_net_revenue"),
        F.col("orders").alias("total_orders"),
        money(exact_ratio(F.col("revenue"), F.col("orders"))).alias("average_order_value"),
    ).orderBy(F.asc_nulls_first("region"), F.asc_nulls_first("order_year"))


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Net revenue, distinct orders and average order value per ``YYYY-MM`` of
    the order day. Orders of unknown customers count; an invalid or missing
    order date forms one NULL month. Months without orders are absent."""
    m = monthly_totals(orders)
    return m.select(
        "year_month",
        money("revenue").alias("total_net_revenue"),
        F.col("orders").alias("total_orders"),
        money(exact_ratio(F.col("revenue"), F.col("orders"))).alias("average_order_value"),
    ).orderBy(F.asc_nulls_first("year_month"))


def monthly_revenue_check(orders: DataFrame, expected: dict | None = None) -> DataFrame:
    """Control totals of the monthly series, one row: number of months (the
    NULL month included), total revenue from unrounded monthly sums, summed
    monthly order counts and the first and last non-null month.

    With ``expected`` totals (column -> value) the check runs at once and raises
    ``ValueError`` with all differences, if there are any."""
    m = monthly_totals(orders)
    check = m.agg(
        F.count(F.lit(1)).alias("total_months"),
        money(F.sum("revenue")).alias("total_net_revenue"),
        F.sum("orders").cast("bigint").alias("total_orders"),
        F.min("year_month").alias("first_month"),
        F.max("year_month").alias("last_month"),
    )
    problems = control_total_mismatches(check.first(), expected) if expected else []
    if problems:
        raise ValueError("monthly control check failed: " + "; ".join(problems))
    return check


def control_total_mismatches(check_row, expected: dict) -> list[str]:
    """Compare one ``monthly_revenue_check`` row with expected control totals.

    ``expected`` maps any of the check's column names to the value it should
    hold; the result lists one message per differing column (empty when all
    agree). Revenue is compared to the cent.
    """
    problems = []
    for name, want in expected.items():
        got = check_row[name]
        if name == "total_net_revenue" and got is not None and want is not None:
            same = round(float(got) * 100) == round(float(want) * 100)
        else:
            same = got == want
        if not same:
            problems.append(f"{name}: expected {want!r}, got {got!r}")
    return problems


def regional_yoy_growth(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Year-over-year revenue change within each region.

    The previous value is the region's previous row by year, so a missing year
    is skipped over; growth is NULL for the first row or a zero base. The
    window runs over the small region-year aggregate, never over order rows.
    """
    ry = region_year_revenue(orders, customers)
    w = Window.partitionBy("region").orderBy(F.asc_nulls_first("order_year"))
    prev = ry.withColumn("previous", F.lag("revenue").over(w))
    growth = percent(F.col("revenue") - F.col("previous"), F.col("previous"))
    return prev.select(
        "region",
        "order_year",
        money("revenue").alias("total_net_revenue"),
        money("previous").alias("previous_year_revenue"),
        money(growth).alias("yoy_growth_pct"),
    ).orderBy(F.asc_nulls_first("region"), F.asc_nulls_first("order_year"))


def monthly_seasonality(orders: DataFrame) -> DataFrame:
    """Each month's share of its year's revenue and its revenue rank in that
    year (ties share a rank, NULL revenue ranks last), next to the monthly
    figures. The NULL month is dropped."""
    m = monthly_totals(orders).filter(F.col("year_month").isNotNull())
    m = m.withColumn("order_year", F.substring("year_month", 1, 4).cast("int"))
    by_year = Window.partitionBy("order_year")
    ranked = m.withColumn("year_revenue", F.sum("revenue").over(by_year)).withColumn(
        "revenue_rank_in_year", F.rank().over(by_year.orderBy(F.desc_nulls_last("revenue"))))
    return ranked.select(
        "year_month",
        "order_year",
        money("revenue").alias("total_net_revenue"),
        F.col("orders").alias("total_orders"),
        money(exact_ratio(F.col("revenue"), F.col("orders"))).alias("average_order_value"),
        money(percent(F.col("revenue"), F.col("year_revenue"))).alias("month_share_of_year_pct"),
        F.col("revenue_rank_in_year").cast("int"),
    ).orderBy("year_month")


def region_revenue_share(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each region's share of its year's revenue (a NULL year is its own year)."""
    ry = region_year_revenue(orders, customers)
    year_total = F.sum("revenue").over(Window.partitionBy("order_year"))
    return ry.select(
        "region",
        "order_year",
        money("revenue").alias("total_net_revenue"),
        money(percent(F.col("revenue"), year_total)).alias("share_pct"),
    ).orderBy(F.asc_nulls_first("region"), F.asc_nulls_first("order_year"))


def region_channel_rollup(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue and distinct orders by region, acquisition channel and year with
    subtotals per (region, channel), per region and a grand total.

    ``level`` is the number of grouping columns of the row (3 down to 0), which
    tells a subtotal's NULL apart from a real NULL value.
    """
    joined = orders_with_customers(
        orders.select("order_id", "customer_id", "order_year", "net_amount"), customers,
        ("region", "acquisition_channel"))
    rolled = joined.rollup("region", "acquisition_channel", "order_year").agg(
        F.sum("net_amount").alias("revenue"),
        F.count_distinct("order_id").alias("total_orders"),
        (F.lit(3) - F.grouping("region") - F.grouping("acquisition_channel")
         - F.grouping("order_year")).alias("level"),
    )
    return rolled.select(
        F.col("level").cast("int"),
        "region",
        "acquisition_channel",
        "order_year",
        money("revenue").alias("total_net_revenue"),
        "total_orders",
    ).orderBy(F.desc("level"), F.asc_nulls_first("region"), F.asc_nulls_first("acquisition_channel"),
              F.asc_nulls_first("order_year"))


def device_channel_summary(orders: DataFrame) -> DataFrame:
    """Revenue, distinct orders, average order value and order return rate per
    device and sales channel, as given (case and spaces matter)."""
    o = orders.select("order_id", "device", "channel", "net_amount", "is_returned")
    agg = o.groupBy("device", F.col("channel").alias("sales_channel")).agg(
        F.sum("net_amount").alias("revenue"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct(F.when(F.col("is_returned") == 1, F.col("order_id"))).alias("returned"),
    )
    return agg.select(
        "device",
        "sales_channel",
        money("revenue").alias("total_net_revenue"),
        "total_orders",
        money(exact_ratio(F.col("revenue"), F.col("total_orders"))).alias("average_order_value"),
        money(percent(F.col("returned"), F.col("total_orders"))).alias("return_rate_pct"),
    ).orderBy(F.asc_nulls_first("device"), F.asc_nulls_first("sales_channel"))


def discount_band(d) -> F.Column:
    """Discount band label of a 0-100 percent discount; out-of-range values
    fall into the nearest end band and NULL is ``unknown``."""
    return (
        F.when(d.isNull(), "unknown")
        .when(d <= 0, "0")
        .when(d <= 10, "(0,10]")
        .when(d <= 20, "(10,20]")
        .when(d <= 30, "(20,30]")
        .otherwise("(30,100]")
    )


def discount_return_rate(orders: DataFrame) -> DataFrame:
    """Return rate and average order value of orders per discount band. An
    order id on rows of two bands counts in both."""
    o = orders.select("order_id", "net_amount", "is_returned",
                      discount_band(F.col("discount_pct")).alias("discount_band"))
    agg = o.groupBy("discount_band").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct(F.when(F.col("is_returned") == 1, F.col("order_id"))).alias("returned_orders"),
        F.sum("net_amount").alias("revenue"),
    )
    return agg.select(
        "discount_band",
        "total_orders",
        "returned_orders",
        money(percent(F.col("returned_orders"), F.col("total_orders"))).alias("return_rate_pct"),
        money("revenue").alias("total_net_revenue"),
        money(exact_ratio(F.col("revenue"), F.col("total_orders"))).alias("average_order_value"),
    ).orderBy("discount_band")


def regional_discount_response(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Average order value and return rate per customer region, stored order year
    and discount band, to see where discounts pay.

    Joined rows as in :func:`revenue_by_region_year`; returned orders stay in the
    revenue, and an order id on rows of two bands counts in both.
    """
    group = ("region", "order_year", "discount_band")
    banded = orders.select("order_id", "customer_id", "order_year", "net_amount", "is_returned",
                           discount_band(F.col("discount_pct")).alias("discount_band"))
    per_order = orders_with_customers(banded, customers).groupBy("order_id", *group).agg(
        F.sum("net_amount").alias("revenue"), F.max(F.col("is_returned") == 1).alias("returned"))
    agg = per_order.groupBy(*group).agg(
        F.count("order_id").alias("total_orders"), F.sum("revenue").alias("revenue"),
        F.count(F.when(F.col("returned"), F.col("order_id"))).alias("returned_orders"))
    return agg.select(
        *group, "total_orders",
        money("revenue").alias("total_net_revenue"),
        money(exact_ratio(F.col("revenue"), F.col("total_orders"))).alias("average_order_value"),
        money(percent(F.col("returned_orders"), F.col("total_orders"))).alias("return_rate_pct"),
    ).orderBy(F.asc_nulls_first("region"), F.asc_nulls_first("order_year"), "discount_band")


def late_arrival_profile(orders: DataFrame) -> DataFrame:
    """How late order rows land after their order day, per order month.

    Lag is ``ingested_at`` minus the order day-time in fractional days; rows
    without a valid order day are left out. Negative lags count as within one
    day.
    """
    timed = with_year_month(orders.select("order_date", "ingested_at")).filter(
        F.col(ORDER_TIME).isNotNull())
    lag = timed.withColumn("lag_days", days_between(F.col("ingested_at"), F.col(ORDER_TIME)))
    agg = lag.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("lag_days") <= 1, 1)).alias("within_1_day"),
        F.count(F.when((F.col("lag_days") > 1) & (F.col("lag_days") <= 30), 1)).alias("within_30_days"),
        F.count(F.when(F.col("lag_days") > 30, 1)).alias("over_30_days"),
        F.max("lag_days").alias("max_lag"),
    )
    return agg.select("year_month", "rows", "within_1_day", "within_30_days", "over_30_days",
                      money("max_lag").alias("max_lag_days")).orderBy("year_month")
