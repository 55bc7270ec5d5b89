"""Customer-level analyses: spend rankings, concentration, segments, value by
channel, retention and purchase rhythm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import exact_mean, exact_ratio, money, percent
from storelens.operators.facts import ORDER_TIME, customer_totals, with_order_time
from storelens.operators.ranking import global_rank, previous_in_sequence

SPEND_ORDER_KEYS = ("customer_id", "region", "acquisition_channel")


def _spend_rows(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return customer_totals(orders, customers).select(
        "customer_id",
        "region",
        "acquisition_channel",
        money("spend").alias("total_spend"),
        F.col("orders").alias("total_orders"),
        "spend",
    )


def _spend_sort():
    return [F.desc_nulls_last("total_spend"), F.asc("customer_id"),
            F.asc_nulls_first("region"), F.asc_nulls_first("acquisition_channel")]


def customer_spend(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Total spend and distinct orders per matched (customer, region,
    acquisition channel), largest rounded spend first, then customer id."""
    return _spend_rows(orders, customers).drop("spend").orderBy(*_spend_sort())


def top_customers(orders: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of :func:`customer_spend` (a distributed top-k)."""
    return customer_spend(orders, customers).limit(n)


def above_average_customers(orders: DataFrame) -> DataFrame:
    """How many customers spend strictly more than the mean customer total,
    the mean, their revenue and their share of all order revenue.

    No join: a NULL customer id is one customer. The comparison ``spend > mean``
    is made exactly as ``spend * customers > total``. The mean comes from a
    one-row aggregate, broadcast to the per-customer rows, so it is reported
    even when nobody exceeds it.
    """
    totals = orders.groupBy("customer_id").agg(F.sum("net_amount").alias("spend"))
    stats = totals.agg(F.struct(
        F.sum("spend").alias("all_spend"),
        F.count("spend").alias("n"),
        exact_mean("spend").alias("mean"),
    )).scalar()
    above = (F.col("spend").cast("decimal(28,2)") * stats["n"].cast("decimal(20,0)")) > stats["all_spend"]
    above_spend = F.sum(F.when(above, F.col("spend")))
    return totals.agg(
        F.count(F.when(above, 1)).alias("above_average_customers"),
        money(F.max(stats["mean"])).alias("average_customer_spend"),
        money(above_spend).alias("above_average_revenue"),
        money(percent(above_spend, F.max(stats["all_spend"]))).alias("revenue_share_pct"),
    )


def discount_segments(orders: DataFrame, threshold: float = 20) -> DataFrame:
    """Customers whose mean discount is strictly above ``threshold`` against all
    others (exactly at the threshold and NULL means included).

    Per customer: mean of non-null discount, distinct orders and spend; per
    segment: customers, mean of customer means, mean orders, mean spend,
    revenue and revenue over orders.
    """
    t = F.lit(threshold).cast("decimal(9,4)")
    per_customer = orders.groupBy("customer_id").agg(
        F.sum("discount_pct").alias("d_sum"),
        F.count("discount_pct").alias("d_n"),
        exact_mean("discount_pct").alias("mean_discount"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("net_amount").alias("spend"),
    )
    label_hi = f"High Discount (>{threshold:g}%)"
    label_std = f"Standard Discount (<={threshold:g}%)"
    segment = F.when(F.col("d_sum") > t * F.col("d_n").cast("decimal(20,0)"), label_hi).otherwise(label_std)
    seg = per_customer.withColumn("discount_segment", segment).groupBy("discount_segment").agg(
        F.count(F.lit(1)).alias("total_customers"),
        exact_mean("mean_discount").alias("mean_discount"),
        exact_mean("orders").alias("mean_orders"),
        exact_mean("spend").alias("mean_spend"),
        F.sum("spend").alias("revenue"),
        F.sum("orders").alias("orders"),
    )
    return seg.select(
        "discount_segment",
        "total_customers",
        money("mean_discount").alias("average_discount_pct"),
        money("mean_orders").alias("average_orders_per_customer"),
        money("mean_spend").alias("average_customer_spend"),
        money("revenue").alias("total_revenue"),
        money(exact_ratio(F.col("revenue"), F.col("orders"))).alias("average_order_value"),
    ).orderBy(F.asc_nulls_first("average_discount_pct"), "discount_segment")


def customer_value_by_channel(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Observed customer value (a lifetime-value proxy, not a forecast) and
    order frequency per acquisition channel; only customers with orders."""
    per_customer = customer_totals(orders, customers, ("acquisition_channel",))
    per_channel = per_customer.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("total_customers"),
        exact_mean("spend").alias("mean_spend"),
        F.sum("spend").alias("revenue"),
        exact_mean("orders").alias("mean_orders"),
    )
    return per_channel.select(
        "acquisition_channel",
        "total_customers",
        money("mean_spend").alias("average_customer_spend"),
        money("revenue").alias("total_customer_revenue"),
        money("mean_orders").alias("average_orders_per_customer"),
    ).orderBy(F.desc_nulls_last("average_customer_spend"), F.asc_nulls_first("acquisition_channel"))


def _ranked_spend(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer spend rows with exact ``spend_rank``, running spend and N."""
    rows = _spend_rows(orders, customers).withColumn("s", F.coalesce(F.col("spend"), F.lit(0)))
    order = [F.desc("s"), F.asc("customer_id"), F.asc_nulls_first("region"),
             F.asc_nulls_first("acquisition_channel")]
    return global_rank(rows, order, rank_col="spend_rank", running={"running": F.col("s")},
                       total_col="n_customers")


def customer_pareto(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers ranked by spend with running spend, cumulative revenue share
    and cumulative customer share (the Pareto curve), ranked without pulling
    all customers into one task."""
    ranked = _ranked_spend(orders, customers)
    all_spend = ranked.agg(F.sum("s")).scalar()
    return ranked.select(
        "customer_id",
        "region",
        "acquisition_channel",
        "total_spend",
        "total_orders",
        F.col("spend_rank").cast("bigint"),
        money("running").alias("running_spend"),
        money(percent(F.col("running"), all_spend)).alias("cumulative_revenue_pct"),
        money(percent(F.col("spend_rank"), F.col("n_customers"))).alias("cumulative_customer_pct"),
    ).orderBy("spend_rank")


def top_customer_profile(orders: DataFrame, customers: DataFrame, top_pct: float = 5) -> DataFrame:
    """Region and acquisition-channel profile of the top ``top_pct`` percent of
    customers by spend: customers, spend, mean spend, mean orders and share of
    all customer spend."""
    ranked = _ranked_spend(orders, customers)
    cutoff = F.ceil(F.col("n_customers") * F.lit(top_pct) / F.lit(100))
    all_spend = ranked.agg(F.sum("spend")).scalar()
    top = ranked.filter(F.col("spend_rank") <= cutoff)
    prof = top.groupBy("region", "acquisition_channel").agg(
        F.count(F.lit(1)).alias("top_customers"),
        F.sum("spend").alias("spend_sum"),
        exact_mean("spend").alias("mean_spend"),
        exact_mean("total_orders").alias("mean_orders"),
    )
    return prof.select(
        "region",
        "acquisition_channel",
        "top_customers",
        money("spend_sum").alias("total_spend"),
        money("mean_spend").alias("average_spend"),
        money("mean_orders").alias("average_orders"),
        money(percent(F.col("spend_sum"), all_spend)).alias("spend_share_pct"),
    ).orderBy(F.desc_nulls_last("total_spend"), F.asc_nulls_first("region"),
              F.asc_nulls_first("acquisition_channel"))


def customer_spend_deciles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Ten equal-count spend deciles (decile 1 holds the top spenders) with
    spend range, total and share."""
    ranked = _ranked_spend(orders, customers)
    decile = (F.lit(1) + F.floor((F.col("spend_rank") - 1) * 10 / F.col("n_customers"))).cast("int")
    all_spend = ranked.agg(F.sum("s")).scalar()
    d = ranked.withColumn("decile", decile).groupBy("decile").agg(
        F.count(F.lit(1)).alias("customers"),
        F.min("s").alias("lo"),
        F.max("s").alias("hi"),
        F.sum("s").alias("spend_sum"),
    )
    return d.select(
        "decile",
        "customers",
        money("lo").alias("min_spend"),
        money("hi").alias("max_spend"),
        money("spend_sum").alias("total_spend"),
        money(percent(F.col("spend_sum"), all_spend)).alias("spend_share_pct"),
    ).orderBy("decile")


def customer_rfm_scores(orders: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer.

    Scores are ``1 + floor(5 * (r - 1) / N)`` where ``r`` is the position from
    worst to best (ties by customer id); each position is an exact global rank.
    """
    timed = with_order_time(orders.select("order_id", "customer_id", "order_date", "net_amount"))
    valid = timed.filter(F.col("customer_id").isNotNull() & F.col(ORDER_TIME).isNotNull())
    per = valid.groupBy("customer_id").agg(
        F.max(F.col(ORDER_TIME).cast("date")).alias("last_day"),
        F.count_distinct("order_id").alias("frequency"),
        F.coalesce(F.sum("net_amount"), F.lit(0)).cast("decimal(38,2)").alias("monetary"),
    ).withColumn("recency_days", F.datediff(F.lit(as_of).cast("date"), F.col("last_day")).cast("int"))

    def score(rank_col: str) -> F.Column:
        return (F.lit(1) + F.floor(F.lit(5) * (F.col(rank_col) - 1) / F.col("n"))).cast("int")

    r = global_rank(per, [F.desc("recency_days"), F.asc("customer_id")], rank_col="r_pos", total_col="n")
    r = r.withColumn("r_score", score("r_pos")).drop("r_pos", "n")
    f = global_rank(r, [F.asc("frequency"), F.asc("customer_id")], rank_col="f_pos", total_col="n")
    f = f.withColumn("f_score", score("f_pos")).drop("f_pos", "n")
    m = global_rank(f, [F.asc("monetary"), F.asc("customer_id")], rank_col="m_pos", total_col="n")
    m = m.withColumn("m_score", score("m_pos")).drop("m_pos", "n")
    return m.select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def customer_yearly_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of each year's active customers, per region, who are active again
    in the following year. Activity uses the stored order year."""
    active = orders.filter(F.col("customer_id").isNotNull() & F.col("order_year").isNotNull()).select(
        "customer_id", "order_year").distinct()
    nxt = active.select("customer_id", (F.col("order_year") - 1).alias("order_year"),
                        F.lit(True).alias("retained"))
    flagged = active.join(nxt, ["customer_id", "order_year"], "left")
    regions = customers.select("customer_id", "region").distinct()
    joined = flagged.join(regions, "customer_id")
    agg = joined.groupBy("region", "order_year").agg(
        F.count_distinct("customer_id").alias("active_customers"),
        F.count_distinct(F.when(F.col("retained"), F.col("customer_id"))).alias("retained_customers"),
    )
    return agg.select(
        "region", "order_year", "active_customers", "retained_customers",
        money(percent(F.col("retained_customers"), F.col("active_customers"))).alias("retention_pct"),
    ).orderBy(F.asc_nulls_first("region"), F.asc_nulls_first("order_year"))


def signup_cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """For each signup-month cohort, the share of its customers ordering in
    each month since signup (month 0 is the signup month)."""
    cust = customers.filter(F.col("signup_date").isNotNull()).select(
        "customer_id", "signup_date").distinct()
    cohorts = cust.select("customer_id", "signup_date",
                          F.date_format("signup_date", "yyyy-MM").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count_distinct("customer_id").alias("cohort_size"))
    timed = with_order_time(orders.select("customer_id", "order_date")).filter(
        F.col(ORDER_TIME).isNotNull() & F.col("customer_id").isNotNull())
    order_months = timed.select(
        "customer_id",
        (F.year(ORDER_TIME) * 12 + F.month(ORDER_TIME)).alias("order_index"),
    ).distinct()
    joined = order_months.join(cohorts, "customer_id").withColumn(
        "months_since_signup",
        (F.col("order_index") - (F.year("signup_date") * 12 + F.month("signup_date"))).cast("int"),
    ).filter(F.col("months_since_signup") >= 0)
    act = joined.groupBy("cohort_month", "months_since_signup").agg(
        F.count_distinct("customer_id").alias("active_customers"))
    out = act.join(sizes, "cohort_month")
    return out.select(
        "cohort_month", "months_since_signup", "cohort_size", "active_customers",
        money(percent(F.col("active_customers"), F.col("cohort_size"))).alias("active_pct"),
    ).orderBy("cohort_month", "months_since_signup")


def repeat_purchase_interval(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Whole days between a customer's consecutive orders, summarised per
    acquisition channel (customers with a repeat order, gaps, mean and longest
    gap). An order's day is its earliest valid order day. Identical customer rows count once."""
    timed = with_order_time(orders.select("order_id", "customer_id", "order_date")).filter(
        F.col("customer_id").isNotNull() & F.col(ORDER_TIME).isNotNull())
    order_days = timed.groupBy("customer_id", "order_id").agg(
        F.min(F.col(ORDER_TIME).cast("date")).alias("day"))
    # A very large customer is split over several sort ranges rather than
    # handled by one task, as a window partitioned by customer would.
    with_prev = previous_in_sequence(order_days, "customer_id", ["day", "order_id"], "day", "prev_day")
    gaps = with_prev.withColumn("gap", F.datediff("day", "prev_day")).filter(F.col("gap").isNotNull())
    cust = customers.distinct().select("customer_id", "acquisition_channel")
    joined = gaps.join(cust, "customer_id")
    agg = joined.groupBy("acquisition_channel").agg(
        F.count_distinct("customer_id").alias("customers_with_repeat"),
        F.count(F.lit(1)).alias("gaps"),
        exact_mean("gap").alias("mean_gap"),
        F.max("gap").cast("int").alias("max_gap_days"),
    )
    return agg.select("acquisition_channel", "customers_with_repeat", "gaps",
                      money("mean_gap").alias("mean_gap_days"), "max_gap_days").orderBy(
        F.asc_nulls_first("acquisition_channel"))


def monthly_active_customers(orders: DataFrame) -> DataFrame:
    """Distinct buying customers, first-time buyers and orders per customer for
    each month of the order day."""
    timed = with_order_time(orders.select("order_id", "customer_id", "order_date")).filter(
        F.col("customer_id").isNotNull() & F.col(ORDER_TIME).isNotNull())
    timed = timed.withColumn("year_month", F.date_format(ORDER_TIME, "yyyy-MM"))
    monthly = timed.groupBy("year_month").agg(
        F.count_distinct("customer_id").alias("active_customers"),
        F.count_distinct("order_id").alias("orders"),
    )
    # A customer's first month is where it is new; count those per month
    # instead of joining every order row back to its customer.
    first = timed.groupBy("customer_id").agg(F.min(ORDER_TIME).alias("first_time"))
    newcomers = first.groupBy(F.date_format("first_time", "yyyy-MM").alias("year_month")).agg(
        F.count(F.lit(1)).alias("first_time_customers"))
    joined = monthly.join(newcomers, "year_month", "left")
    return joined.select(
        "year_month", "active_customers",
        F.coalesce(F.col("first_time_customers"), F.lit(0)).alias("first_time_customers"),
        money(exact_ratio(F.col("orders"), F.col("active_customers"))).alias("orders_per_customer"),
    ).orderBy("year_month")


def customer_churn_flags(orders: DataFrame, customers: DataFrame, as_of: str = "2025-01-01",
                         factor: int = 3) -> DataFrame:
    """Customers at risk of having lapsed, per region and acquisition channel.

    A repeat customer is at risk when the days from its last order to
    ``as_of`` exceed ``factor`` times its own usual gap between orders. The
    usual gap is the mean of the gaps between consecutive orders, which
    telescopes to (last day - first day) / (orders - 1), so one aggregation
    per customer gives it exactly, with no sort or lag over a customer's
    orders; the comparison is made in whole numbers. An order's day is its
    earliest valid order day; customers with one order are counted but never
    flagged. ``at_risk_pct`` is of repeat customers.
    """
    timed = with_order_time(orders.select("order_id", "customer_id", "order_date")).filter(
        F.col("customer_id").isNotNull() & F.col(ORDER_TIME).isNotNull())
    order_days = timed.groupBy("customer_id", "order_id").agg(
        F.min(F.col(ORDER_TIME).cast("date")).alias("day"))
    per = order_days.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    since = F.datediff(F.lit(as_of).cast("date"), F.col("last_day"))
    span = F.datediff(F.col("last_day"), F.col("first_day"))
    at_risk = (F.col("n") >= 2) & (since.cast("bigint") * (F.col("n") - 1) > F.lit(factor) * span)
    flags = per.select("customer_id", "n", since.alias("since"), at_risk.alias("at_risk"))
    cust = customers.select("customer_id", "region", "acquisition_channel").distinct()
    agg = flags.join(cust, "customer_id").groupBy("region", "acquisition_channel").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("n") >= 2, 1)).alias("repeat"),
        F.count(F.when(F.col("at_risk"), 1)).alias("risk"),
        exact_mean("since").alias("mean_since"),
    )
    return agg.select(
        "region", "acquisition_channel",
        F.col("buyers").alias("customers"),
        F.col("repeat").alias("repeat_customers"),
        F.col("risk").alias("at_risk_customers"),
        money(percent(F.col("risk"), F.col("repeat"))).alias("at_risk_pct"),
        money("mean_since").alias("mean_days_since_last_order"),
    ).orderBy(F.asc_nulls_first("region"), F.asc_nulls_first("acquisition_channel"))
