"""Product and category analyses over order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.columns import mean_of_sums, money, order_time_of, percent, year_month
from storelens.operators.facts import line_facts, orders_with_customers


def order_categories(lines: DataFrame) -> DataFrame:
    """One row for each order and category, with sums over its lines.

    Joined lines are partitioned by order already, so this needs no shuffle of
    lines, and the orders of a category are then plain counts.
    """
    return lines.groupBy("order_id", "category").agg(
        F.sum("line_total").alias("revenue"), F.sum("margin_pct").alias("margin"),
        F.count("margin_pct").alias("margins"), F.max(F.col("is_returned") == 1).alias("returned"))


def category_totals(per_order: DataFrame) -> DataFrame:
    """Unrounded revenue, mean margin, orders and returned orders per category,
    from :func:`order_categories`."""
    return per_order.groupBy("category").agg(
        F.sum("revenue").alias("revenue"),
        mean_of_sums("margin", "margins").alias("margin"),
        F.count(F.when(F.col("returned"), F.col("order_id"))).alias("returned"),
        F.count("order_id").alias("orders"),
    )


def category_report(totals: DataFrame) -> DataFrame:
    """Line revenue, mean margin and order return rate per category, rounded."""
    return totals.select(
        "category",
        money("revenue").alias("total_revenue"),
        money("margin").alias("average_margin_pct"),
        money(percent(F.col("returned"), F.col("orders"))).alias("return_rate_pct"),
    ).orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("category"))


def category_performance(order_items: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Line revenue, unweighted mean margin of sold lines and the share of
    returned orders per product category. An order counts once in each
    category it touches; sorted by revenue, highest first."""
    return category_report(category_totals(order_categories(line_facts(order_items, products, orders))))


def order_line_detail(order_items: DataFrame, products: DataFrame, orders: DataFrame,
                      customers: DataFrame) -> DataFrame:
    """Denormalised order lines with order attributes, customer region and
    product category, unrounded, sorted by order day then item id."""
    ords = orders.select(
        "order_id", "customer_id",
        order_time_of(orders, "order_date").cast("date").alias("order_date"),
        "order_year", "order_month", "device", F.col("channel").alias("sales_channel"), "is_returned",
    )
    ords = orders_with_customers(ords, customers)
    items = order_items.select("item_id", "order_id", "product_id", "line_total")
    prods = products.select("product_id", "category", "margin_pct")
    joined = items.join(prods, "product_id").join(ords, "order_id")
    return joined.select(
        "item_id", "order_id", "customer_id", "order_date", "order_year", "order_month", "region",
        "device", "sales_channel", "category", "line_total", "margin_pct", "is_returned",
    ).orderBy(F.asc_nulls_first("order_date"), "item_id")


def category_slice(detail: DataFrame, years=None, months=None, regions=None, channels=None,
                   devices=None) -> DataFrame:
    """Category measures over order-line detail rows filtered by order year,
    month, region, sales channel and device. Each filter is a list of allowed
    values or None for no filter; a NULL value never passes a given list."""
    rows = detail
    for column, allowed in (("order_year", years), ("order_month", months), ("region", regions),
                            ("sales_channel", channels), ("device", devices)):
        if allowed is not None:
            rows = rows.filter(F.col(column).isin(list(allowed)))
    return category_report(category_totals(order_categories(rows)))


def category_monthly_trend(order_items: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Line revenue and distinct orders per category and month of the order
    day, with the change against the same category's previous calendar month
    (NULL when that month has no row or zero revenue)."""
    lines = line_facts(order_items, products, orders.select(
        "order_id", year_month(order_time_of(orders, "order_date")).alias("year_month")),
        order_cols=("year_month",))
    lines = lines.filter(F.col("year_month").isNotNull())
    cm = lines.groupBy("order_id", "category", "year_month").agg(F.sum("line_total").alias("revenue")).groupBy(
        "category", "year_month").agg(F.sum("revenue").alias("revenue"), F.count("order_id").alias("orders"))
    month_before = F.date_format(F.add_months(F.to_date(F.concat("year_month", F.lit("-01"))), -1), "yyyy-MM")
    by_month = Window.partitionBy("category").orderBy("year_month")
    previous = F.when(F.lag("year_month").over(by_month) == month_before, F.lag("revenue").over(by_month))
    change = percent(F.col("revenue") - F.col("previous"), F.col("previous"))
    return cm.withColumn("previous", previous).select(
        "category", "year_month",
        money("revenue").alias("line_revenue"),
        "orders",
        money("previous").alias("previous_revenue"),
        money(change).alias("change_pct"),
    ).orderBy(F.asc_nulls_first("category"), "year_month")


def top_products_per_category(order_items: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products of each category with the highest line revenue.

    Lines are aggregated per product first (map-side, so a best-selling
    product does not overload a task), then ranked within category; Spark
    pushes the ``rank <= k`` limit below the shuffle.
    """
    items = order_items.select("product_id", "line_total", "quantity")
    per_product = items.groupBy("product_id").agg(
        F.sum("line_total").alias("revenue"), F.sum("quantity").alias("units"))
    joined = per_product.join(products.select("product_id", "category"), "product_id")
    w = Window.partitionBy("category").orderBy(F.desc_nulls_last("revenue"), F.asc("product_id"))
    ranked = joined.withColumn("product_rank", F.row_number().over(w)).filter(F.col("product_rank") <= k)
    return ranked.select(
        "category", F.col("product_rank").cast("int"), "product_id",
        money("revenue").alias("line_revenue"), F.col("units").cast("bigint"),
    ).orderBy(F.asc_nulls_first("category"), "product_rank")


def product_return_rate(order_items: DataFrame, orders: DataFrame, products: DataFrame,
                        min_orders: int = 30) -> DataFrame:
    """Return rate per product among products with at least ``min_orders``
    distinct orders, highest rate first."""
    lines = line_facts(order_items, products, orders)
    per_order = lines.groupBy("order_id", "product_id", "category").agg(
        F.max(F.col("is_returned") == 1).alias("returned"))
    agg = per_order.groupBy("product_id", "category").agg(
        F.count("order_id").alias("orders"),
        F.count(F.when(F.col("returned"), F.col("order_id"))).alias("returned_orders"),
    ).filter(F.col("orders") >= min_orders)
    return agg.select(
        "product_id", "category", "orders", "returned_orders",
        money(percent(F.col("returned_orders"), F.col("orders"))).alias("return_rate_pct"),
    ).orderBy(F.desc_nulls_last("return_rate_pct"), "product_id")


def category_pair_co_purchase(order_items: DataFrame, products: DataFrame, min_orders: int = 20) -> DataFrame:
    """Pairs of categories bought in the same order with support, confidence
    and lift (market-basket analysis at category level).

    Each order is reduced to its sorted set of categories, and identical sets
    are counted first; pairs are expanded only once per distinct set, weighted
    by how many orders carry it, never per order.
    """
    lines = order_items.select("order_id", "product_id").join(
        products.select("product_id", "category"), "product_id").filter(F.col("category").isNotNull())
    baskets = lines.groupBy("order_id").agg(F.array_sort(F.collect_set("category")).alias("basket"))
    basket_counts = baskets.groupBy("basket").agg(F.count(F.lit(1)).alias("n"))
    n_orders = basket_counts.agg(F.sum("n")).scalar()
    singles = basket_counts.select(F.explode("basket").alias("category"), "n").groupBy("category").agg(
        F.sum("n").alias("cnt"))
    idx = basket_counts.select("basket", "n", F.posexplode("basket").alias("i", "category_x"))
    pairs = idx.select("n", "category_x", F.explode(F.slice("basket", F.col("i") + 2,
                                                            F.size("basket"))).alias("category_y"))
    together = pairs.groupBy("category_x", "category_y").agg(F.sum("n").alias("orders_together")).filter(
        F.col("orders_together") >= min_orders)
    cx = singles.select(F.col("category").alias("category_x"), F.col("cnt").alias("cnt_x"))
    cy = singles.select(F.col("category").alias("category_y"), F.col("cnt").alias("cnt_y"))
    out = together.join(cx, "category_x").join(cy, "category_y")
    n = n_orders.cast("double")
    support = F.col("orders_together") / n
    return out.select(
        "category_x", "category_y", F.col("orders_together").cast("bigint"),
        support.alias("support"),
        (F.col("orders_together") / F.col("cnt_x")).alias("confidence_x_to_y"),
        (support / ((F.col("cnt_x") / n) * (F.col("cnt_y") / n))).alias("lift"),
    ).orderBy("category_x", "category_y")


def regional_category_mix(order_items: DataFrame, products: DataFrame, orders: DataFrame,
                          customers: DataFrame) -> DataFrame:
    """Each category's share of line revenue within its customer region and
    stored order year, beside the same share one year earlier and the change
    in percentage points.

    Orders meet customers first (fewer rows than lines), then the lines; the
    products side is small and goes to the planner's size-checked broadcast.
    Shares and the year-before lookup run over the small (region, year,
    category) aggregate, never over line rows. The previous share is NULL when
    the region sold nothing of the category in the calendar year before.
    """
    ords = orders_with_customers(orders.select("order_id", "customer_id", "order_year"), customers)
    lines = line_facts(order_items, products, ords, order_cols=("order_year", "region"))
    mix = lines.groupBy("region", "order_year", "category").agg(F.sum("line_total").alias("revenue"))
    region_year = Window.partitionBy("region", "order_year")
    mix = mix.withColumn("share", percent(F.col("revenue"), F.sum("revenue").over(region_year)))
    over_years = Window.partitionBy("region", "category").orderBy(F.asc_nulls_first("order_year"))
    prev_year = F.lag("order_year").over(over_years)
    mix = mix.withColumn("previous_share", F.when(prev_year == F.col("order_year") - 1,
                                                  F.lag("share").over(over_years)))
    return mix.select(
        "region", "order_year", "category",
        money("revenue").alias("line_revenue"),
        money("share").alias("share_pct"),
        money("previous_share").alias("previous_share_pct"),
        money(F.col("share") - F.col("previous_share")).alias("share_change_pts"),
    ).orderBy(F.asc_nulls_first("region"), F.asc_nulls_first("order_year"), F.asc_nulls_first("category"))


def product_margin_contribution(order_items: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Margin earned per category and month of the order day: line revenue,
    margin amount (line total times the product's margin percent), the
    revenue-weighted margin rate and the category's share of the month's
    margin.

    The weighted rate is margin over the revenue of the lines whose margin is
    known, unlike the category report's plain mean over lines. Amounts stay
    exact decimals until the output rounding; lines of invalid order days are
    left out, and the month totals come from a window over the small
    (category, month) aggregate.
    """
    lines = line_facts(order_items, products, orders.select(
        "order_id", year_month(order_time_of(orders, "order_date")).alias("year_month")),
        order_cols=("year_month",))
    lines = lines.filter(F.col("year_month").isNotNull())
    margin = F.col("line_total") * F.col("margin_pct") / F.lit(100).cast("decimal(3,0)")
    cm = lines.groupBy("category", "year_month").agg(
        F.sum("line_total").alias("revenue"),
        F.sum(margin).alias("margin"),
        F.sum(F.when(F.col("margin_pct").isNotNull(), F.col("line_total"))).alias("known_revenue"),
    )
    month_margin = F.sum("margin").over(Window.partitionBy("year_month"))
    hundred = F.lit(100).cast("decimal(3,0)")
    m = F.col("margin").cast("decimal(24,6)")
    return cm.select(
        "category", "year_month",
        money("revenue").alias("line_revenue"),
        money("margin").alias("margin_amount"),
        money(F.try_divide(m * hundred, F.col("known_revenue").cast("decimal(24,2)"))).alias(
            "weighted_margin_pct"),
        money(F.try_divide(m * hundred, month_margin.cast("decimal(24,6)"))).alias("month_margin_share_pct"),
    ).orderBy("year_month", F.asc_nulls_first("category"))


def category_basket_attach_rate(order_items: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """For each month of the order day and each ordered pair of categories
    (X, Y), the share of orders holding X that also hold Y.

    Each order of a month is reduced to its sorted set of categories and
    identical (month, set) baskets are counted first; the directed pairs are
    expanded once per distinct basket, weighted by its count, never per
    order. Lines of unknown products, NULL categories and invalid order days
    are left out; only pairs bought together at least once appear.
    """
    lines = line_facts(order_items, products, orders.select(
        "order_id", year_month(order_time_of(orders, "order_date")).alias("year_month")),
        order_cols=("year_month",))
    lines = lines.filter(F.col("year_month").isNotNull() & F.col("category").isNotNull())
    baskets = lines.groupBy("year_month", "order_id").agg(F.array_sort(F.collect_set("category")).alias("basket"))
    counted = baskets.groupBy("year_month", "basket").agg(F.count(F.lit(1)).alias("n"))
    # One pass for both counts: each category of a basket yields its partners
    # and one NULL partner that stands for the category on its own.
    holding = counted.select("year_month", "n", "basket", F.explode("basket").alias("category"))
    partners = F.concat(F.array(F.lit(None).cast("string")), F.array_remove("basket", F.col("category")))
    expanded = holding.select("year_month", "n", "category", F.explode(partners).alias("attached_category"))
    sums = expanded.groupBy("year_month", "category", "attached_category").agg(F.sum("n").alias("orders"))
    alone = F.max(F.when(F.col("attached_category").isNull(), F.col("orders")))
    counts = sums.withColumn("orders_with_category", alone.over(Window.partitionBy("year_month", "category")))
    joined = counts.filter(F.col("attached_category").isNotNull()).withColumnRenamed("orders", "orders_with_both")
    return joined.select(
        "year_month", "category", "attached_category",
        F.col("orders_with_category").cast("bigint"),
        F.col("orders_with_both").cast("bigint"),
        money(percent(F.col("orders_with_both"), F.col("orders_with_category"))).alias("attach_rate_pct"),
    ).orderBy("year_month", "category", "attached_category")
