"""Products to offer to each customer next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.columns import order_time_of
from storelens.operators.ranking import global_rank
from storelens.operators.snapshot import orders_snapshot


def product_recommendations(order_items: DataFrame, products: DataFrame, orders: DataFrame, k: int = 10,
                            cutoff: str = "2024-10-01", similar_weight: int = 4) -> DataFrame:
    """For each customer ``k`` products that similar customers buy and this one hasn't bought.

    Only purchases before ``cutoff`` count. Customers are similar if they bought most products
    from the same category. Of the ``2 * k`` products with the most buyers that a customer
    hasn't bought, those come first that have the most buyers when each similar one counts
    ``similar_weight`` times more. On equal numbers the smaller product id comes first.

    A customer with m products needs only the first m + 2k places of the ranking by buyers, so
    customers are never paired with all products; the list of places per customer is at
    most as long as the product table.
    """
    past = orders_snapshot(orders)
    past = past.where(F.col("customer_id").isNotNull() & (order_time_of(past) < F.lit(cutoff).cast("timestamp_ntz")))
    category = F.coalesce(F.lower(F.trim("category")), F.lit("")).alias("category")
    bought = order_items.select("order_id", "product_id").join(products.select("product_id", category), "product_id").join(
        past.select("order_id", "customer_id"), "order_id").select("customer_id", "product_id", "category").distinct()

    favourites = bought.groupBy("customer_id", "category").agg(F.count(F.lit(1)).alias("n")).groupBy("customer_id").agg(
        F.min(F.struct(-F.col("n"), "category"))["category"].alias("favourite"))
    similar = bought.join(favourites, "customer_id").groupBy("favourite", "product_id").agg(
        F.count(F.lit(1)).alias("similar_buyers"))

    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    places = global_rank(buyers, [F.desc("buyers"), F.asc("product_id")], "place").select(
        "product_id", "buyers", F.col("place").cast("int").alias("place"))
    own = bought.join(places, "product_id").groupBy("customer_id").agg(F.collect_list("place").alias("own"))
    free = F.slice(F.array_except(F.sequence(F.lit(1), F.size("own") + 2 * k), "own"), 1, 2 * k)
    offers = (own.select("customer_id", F.explode(free).alias("place")).join(places, "place")
              .join(favourites, "customer_id").join(similar, ["favourite", "product_id"], "left"))
    score = F.col("buyers") + similar_weight * F.coalesce("similar_buyers", F.lit(0))
    best = Window.partitionBy("customer_id").orderBy(score.desc(), "product_id")
    return offers.select("customer_id", F.row_number().over(best).alias("rank"), "product_id").where(
        F.col("rank") <= k).orderBy("customer_id", "rank")
