"""Marketing return per campaign channel and its comparison with the value of
the customers each acquisition channel brings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import exact_ratio, money
from storelens.plans.customers import customer_value_by_channel


def marketing_roi(campaigns: DataFrame) -> DataFrame:
    """Budget, attributed revenue and attributed revenue per budget dollar per
    campaign channel, as given (case and spaces matter).

    The ratio is of summed revenue over summed budget: strictly a return on ad
    spend, kept under the name ``marketing_roi``; the budget is not subtracted.
    A zero or missing budget gives NULL, sorted last.
    """
    agg = campaigns.groupBy("channel").agg(
        F.sum("budget").alias("budget"),
        F.sum("attributed_revenue").alias("revenue"),
    )
    return agg.select(
        "channel",
        money("budget").alias("total_budget"),
        money("revenue").alias("total_attributed_revenue"),
        money(exact_ratio(F.col("revenue"), F.col("budget"))).alias("marketing_roi"),
    ).orderBy(F.desc_nulls_last("marketing_roi"), F.asc_nulls_first("channel"))


def channel_value_vs_roi(customers: DataFrame, orders: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Customer value per acquisition channel beside campaign return per
    campaign channel, matched on exact channel text with a full outer join
    (the two channel lists need not agree; NULL channels never match)."""
    value = customer_value_by_channel(customers, orders).withColumnRenamed(
        "acquisition_channel", "value_channel")
    roi = marketing_roi(campaigns).withColumnRenamed("channel", "roi_channel")
    joined = value.join(roi, F.col("value_channel") == F.col("roi_channel"), "full")
    return joined.select(
        F.coalesce("value_channel", "roi_channel").alias("channel"),
        "total_customers", "average_customer_spend", "total_customer_revenue",
        "average_orders_per_customer", "total_budget", "total_attributed_revenue", "marketing_roi",
    ).orderBy(F.asc_nulls_first("channel"))


def channel_acquisition_payback(customers: DataFrame, orders: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Campaign spend per newly acquired customer beside the observed value of
    those customers, per channel and year.

    Campaign budgets count in the year their campaign starts, once per
    campaign id (re-sent copies of a campaign row are one campaign). The
    customers acquired are the distinct customers whose acquisition channel
    is the channel and who sign up in that year; their value is everything
    they have spent so far, customers without orders counting as zero. The
    two sides meet on exact channel text and year in a full outer join, so a
    channel with spend but no sign-ups, or sign-ups but no spend, still shows.
    ``payback_ratio`` is the cohort's spend over the budget.

    Order spend is summed per customer before it meets the customer rows, so
    the join is one-to-one on ``customer_id`` and a very active customer
    never multiplies rows.
    """
    spend = orders.groupBy("customer_id").agg(F.sum("net_amount").alias("spend"))
    cohort = customers.select(
        "customer_id",
        F.col("acquisition_channel").alias("channel"),
        F.year("signup_date").alias("year"),
    ).dropDuplicates()
    valued = cohort.join(spend, "customer_id", "left")
    acquired = valued.groupBy("channel", "year").agg(
        F.count_distinct("customer_id").alias("new_customers"),
        F.coalesce(F.sum("spend"), F.lit(0).cast("decimal(28,2)")).alias("cohort_spend"),
    )
    budgets = campaigns.dropDuplicates(["campaign_id"]).groupBy(
        "channel", F.year("start_date").alias("year")).agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.sum("budget").alias("budget"),
    )
    a = acquired.select(F.col("channel").alias("a_channel"), F.col("year").alias("a_year"),
                        "new_customers", "cohort_spend")
    b = budgets.select(F.col("channel").alias("b_channel"), F.col("year").alias("b_year"),
                       "campaigns", "budget")
    joined = a.join(b, (F.col("a_channel") == F.col("b_channel")) & (F.col("a_year") == F.col("b_year")),
                    "full")
    return joined.select(
        F.coalesce("a_channel", "b_channel").alias("channel"),
        F.coalesce("a_year", "b_year").alias("year"),
        F.coalesce(F.col("campaigns"), F.lit(0)).cast("bigint").alias("campaigns"),
        money("budget").alias("total_budget"),
        F.coalesce(F.col("new_customers"), F.lit(0)).cast("bigint").alias("new_customers"),
        money("cohort_spend").alias("cohort_spend"),
        money(exact_ratio(F.col("budget"), F.col("new_customers"))).alias("cost_per_new_customer"),
        money(exact_ratio(F.col("cohort_spend"), F.col("new_customers"))).alias("average_customer_spend"),
        money(exact_ratio(F.col("cohort_spend"), F.col("budget"))).alias("payback_ratio"),
    ).orderBy(F.asc_nulls_first("channel"), F.asc_nulls_first("year"), F.asc_nulls_first("new_customers"),
              F.asc_nulls_first("total_budget"))
