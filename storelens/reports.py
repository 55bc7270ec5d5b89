"""Each analysis bound to the store tables kept under one folder.

Every function here takes ``(spark, data_dir)``, reads the six tables under
``data_dir`` (``<table>.parquet``) with declared schemas and returns the
analysis as a lazy DataFrame with the library's default parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators.storage import new_output_dir, write_table
from storelens.plans import customers as cust
from storelens.plans import experiments as exp
from storelens.plans import (allocation, approx, campaigns, demand, experiment_effects, history, ingest, jobs, labels, models, path_credit,
                             patterns, quality)
from storelens.plans import marketing as mkt
from storelens.plans import products as prod
from storelens.plans import recommendations, repurchase, sales_mart
from storelens.plans import revenue as rev
from storelens.sources.schemas import TABLE_NAMES
from storelens.sources.tables import load_tables, read_raw


def revenue_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return rev.revenue_by_region_year(t.orders, t.customers)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.monthly_revenue(load_tables(spark, data_dir).orders)


def monthly_revenue_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.monthly_revenue_check(load_tables(spark, data_dir).orders)


def regional_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return rev.regional_yoy_growth(t.orders, t.customers)


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.monthly_seasonality(load_tables(spark, data_dir).orders)


def region_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return rev.region_revenue_share(t.orders, t.customers)


def region_channel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return rev.region_channel_rollup(t.orders, t.customers)


def device_channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.device_channel_summary(load_tables(spark, data_dir).orders)


def regional_discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return rev.regional_discount_response(t.orders, t.customers)


def discount_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.discount_return_rate(load_tables(spark, data_dir).orders)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.late_arrival_profile(load_tables(spark, data_dir).orders)


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return cust.customer_spend(t.orders, t.customers)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return cust.top_customers(t.orders, t.customers)


def above_average_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.above_average_customers(load_tables(spark, data_dir).orders)


def discount_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.discount_segments(load_tables(spark, data_dir).orders)


def customer_value_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return cust.customer_value_by_channel(t.customers, t.orders)


def customer_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return cust.customer_pareto(t.orders, t.customers)


def top_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return cust.top_customer_profile(t.orders, t.customers)


def customer_spend_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return cust.customer_spend_deciles(t.orders, t.customers)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.customer_rfm_scores(load_tables(spark, data_dir).orders)


def customer_yearly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return cust.customer_yearly_retention(t.orders, t.customers)


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return cust.signup_cohort_retention(t.customers, t.orders)


def repeat_purchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return cust.repeat_purchase_interval(t.orders, t.customers)


def customer_churn_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return cust.customer_churn_flags(t.orders, t.customers)


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.monthly_active_customers(load_tables(spark, data_dir).orders)


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return prod.category_performance(t.order_items, t.products, t.orders)


def order_line_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the detail as a table under the session's checkpoint folder."""
    t = load_tables(spark, data_dir)
    detail = prod.order_line_detail(t.order_items, t.products, t.orders, t.customers)
    written = write_table(detail, new_output_dir(spark, "order_line_detail"))
    return written.orderBy(F.asc_nulls_first("order_date"), "item_id")


def category_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    detail = prod.order_line_detail(t.order_items, t.products, t.orders, t.customers)
    return prod.category_slice(detail)


def category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return prod.category_monthly_trend(t.order_items, t.products, t.orders)


def regional_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return prod.regional_category_mix(t.order_items, t.products, t.orders, t.customers)


def product_margin_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return prod.product_margin_contribution(t.order_items, t.products, t.orders)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return prod.top_products_per_category(t.order_items, t.products)


def product_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return prod.product_return_rate(t.order_items, t.orders, t.products)


def category_basket_attach_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return prod.category_basket_attach_rate(t.order_items, t.products, t.orders)


def category_pair_co_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return prod.category_pair_co_purchase(t.order_items, t.products)


def marketing_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    return mkt.marketing_roi(load_tables(spark, data_dir).campaigns)


def channel_value_vs_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return mkt.channel_value_vs_roi(t.customers, t.orders, t.campaigns)


def channel_acquisition_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return mkt.channel_acquisition_payback(t.customers, t.orders, t.campaigns)


def ab_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return exp.ab_overall(load_tables(spark, data_dir).orders)


def ab_by_customer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return exp.ab_by_customer_type(t.orders, t.customers)


def ab_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return exp.ab_comparison(t.orders, t.customers)


def ab_daily_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    return exp.ab_daily_cumulative(load_tables(spark, data_dir).orders)


def ab_guardrail_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return exp.ab_guardrail_metrics(t.orders, t.order_changes)


def ab_sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return exp.ab_sample_ratio_check(load_tables(spark, data_dir).orders)


def ab_aov_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    return exp.ab_aov_significance(load_tables(spark, data_dir).orders)


def ab_return_rate_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return exp.ab_return_rate_test(load_tables(spark, data_dir).orders)


def ab_bootstrap_aov_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return exp.ab_bootstrap_aov_interval(load_tables(spark, data_dir).orders)


def variant_assignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return exp.variant_assignment_audit(load_tables(spark, data_dir).orders)


def duplicate_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = {name: read_raw(spark, data_dir, name) for name in TABLE_NAMES}
    return quality.duplicate_row_audit(raw)


def referential_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return quality.referential_integrity_audit(t.orders, t.customers, t.order_items, t.products,
                                               t.order_changes)


def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return quality.orders_without_lines(t.orders, t.order_items)


def order_line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return quality.order_line_reconciliation(t.orders, t.order_items)


def orders_snapshot_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the snapshot and its quarantine under the session's checkpoint folder."""
    return ingest.write_orders_snapshot(load_tables(spark, data_dir).orders, new_output_dir(spark, "orders_snapshot"))


def order_changes_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the order table and its quarantine under the session's checkpoint folder."""
    t = load_tables(spark, data_dir)
    return ingest.write_order_changes_upsert(t.orders, t.order_changes, new_output_dir(spark, "orders_current"))


def raw_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads into a fresh folder under the session's checkpoint folder."""
    return ingest.raw_table_load(spark, data_dir, new_output_dir(spark, "raw_table_load"))


def incremental_order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the order rows in four runs into a fresh state folder."""
    orders = load_tables(spark, data_dir).orders
    return ingest.ingest_in_runs(spark, orders, new_output_dir(spark, "incremental_order_ingest"))


def approx_customer_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_customer_spend_quantiles(load_tables(spark, data_dir).orders)


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_by_month(load_tables(spark, data_dir).orders)


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_products(load_tables(spark, data_dir).order_items)


def approx_revenue_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return approx.approx_revenue_by_region_year(t.orders, t.customers)


def core_task_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the five reports into a fresh folder under the checkpoint folder."""
    return jobs.core_task_reports(spark, load_tables(spark, data_dir), new_output_dir(spark, "core_task_reports"))


def dashboard_extract_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the seven extracts into a fresh folder under the checkpoint folder."""
    return jobs.dashboard_extract_export(spark, load_tables(spark, data_dir),
                                         new_output_dir(spark, "dashboard_extract_export"))


def return_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return models.return_propensity_model(t.orders, t.order_items, t.products)


def customer_kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return models.customer_kmeans_segments(t.orders, t.customers)


def customer_next_year_spend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return models.customer_next_year_spend_model(t.orders, t.customers)


def monthly_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.monthly_revenue_forecast(load_tables(spark, data_dir).orders)


def campaign_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return campaigns.campaign_customer_value(t.campaigns, read_raw(spark, data_dir, "campaign_touches"), t.orders)


def campaign_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return campaigns.campaign_order_attribution(t.campaigns, read_raw(spark, data_dir, "campaign_touches"), t.orders)


def order_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the history and its quarantine under the session's checkpoint folder."""
    t = load_tables(spark, data_dir)
    return history.write_order_state_history(t.orders, t.order_changes, new_output_dir(spark, "order_history"))


def monthly_revenue_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return history.monthly_revenue_as_known(t.orders, t.order_changes)


def label_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the labelled tables into a fresh folder under the checkpoint folder."""
    tables = {name: read_raw(spark, data_dir, name) for name in ("customers", "store_orders", "products", "campaigns")}
    return labels.write_labelled_tables(tables, new_output_dir(spark, "labelled_tables"))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return recommendations.product_recommendations(t.order_items, t.products, t.orders)


def campaign_path_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    raw = {name: read_raw(spark, data_dir, name) for name in ("customers", "campaigns")}
    return path_credit.campaign_path_credit(
        t.campaigns, labels.label_conformance(raw), read_raw(spark, data_dir, "campaign_touches"), t.orders)


def product_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return patterns.product_basket_rules(t.order_items, t.products)


def category_purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return patterns.category_purchase_sequences(
        t.orders, t.order_items, t.products, labels.label_conformance({"products": t.products}))


def second_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return repurchase.second_purchase_curve(t.orders, t.customers)


def customer_repurchase_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    return repurchase.customer_repurchase_chance(load_tables(spark, data_dir).orders)


def ab_adjusted_revenue_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment_effects.ab_adjusted_revenue_effect(load_tables(spark, data_dir).orders)


def ab_anytime_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment_effects.ab_anytime_test(load_tables(spark, data_dir).orders)


def order_revenue_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the allocated lines into a fresh folder under the checkpoint folder."""
    t = load_tables(spark, data_dir)
    return allocation.write_order_revenue_allocation(t.orders, t.order_changes, t.order_items, new_output_dir(spark, "allocated_lines"))


def sales_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brings the sales table up to date in three runs in a fresh state folder."""
    t = load_tables(spark, data_dir)
    conformed = labels.label_conformance({name: read_raw(spark, data_dir, name) for name in ("customers", "products")})
    return sales_mart.refresh_in_runs(t.orders, t.order_changes, sales_mart.Lookups(t.order_items, t.products, t.customers, conformed),
                                      new_output_dir(spark, "sales_mart"))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return demand.product_demand_forecast(t.orders, t.order_items, t.products)
