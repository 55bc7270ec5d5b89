"""Physical plans keep the work on the JVM, prune columns at the scan and do
not move customer-level rows into a single partition."""

from __future__ import annotations

import pytest

from storelens import reports

BATCH = ["revenue_by_region_year", "customer_spend", "category_performance", "above_average_customers",
         "monthly_revenue", "regional_yoy_growth", "discount_segments", "ab_overall", "ab_by_customer_type",
         "customer_value_by_channel", "order_line_detail", "customer_pareto", "customer_spend_deciles",
         "repeat_purchase_interval", "orders_snapshot_dedup", "order_changes_upsert",
         "category_pair_co_purchase", "duplicate_row_audit", "regional_category_mix", "ab_guardrail_metrics",
         "channel_acquisition_payback", "product_margin_contribution", "customer_churn_flags",
         "category_basket_attach_rate"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_no_python_in_plan(spark, tiny_dir, name):
    text = plan_text(getattr(reports, name)(spark, tiny_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_customer_rows_never_in_single_partition(spark, tiny_dir):
    for name in ("customer_pareto", "customer_spend_deciles", "customer_rfm_scores", "top_customer_profile",
                 "repeat_purchase_interval"):
        text = plan_text(getattr(reports, name)(spark, tiny_dir))
        # The only single-partition windows allowed run over per-range offsets.
        for line in text.splitlines():
            if "SinglePartition" in line and "Exchange" in line:
                assert "_rank_range" in text
        assert "Window [row_number()" not in text or "_rank_range" in text


def test_scan_reads_only_needed_columns(spark, tiny_dir):
    text = plan_text(reports.monthly_revenue(spark, tiny_dir))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<order_id:bigint,order_date:string,net_amount:decimal(18,2)>" in scan


def test_experiment_filter_reaches_the_scan(spark, tiny_dir):
    text = plan_text(reports.ab_overall(spark, tiny_dir))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "In(ab_variant" in scan.split("PushedFilters")[1].split("ReadSchema")[0]


@pytest.mark.parametrize("name, table, scans", [
    ("approx_top_products", "order_items", 1), ("category_monthly_trend", "store_orders", 1),
    ("category_monthly_trend", "order_items", 1), ("referential_integrity_audit", "order_items", 2)])
def test_tables_are_read_once_per_use(spark, tiny_dir, name, table, scans):
    df = getattr(reports, name)(spark, tiny_dir)
    df.collect()
    # Scans that ran feed compiled code; those of the initial plan, printed too, don't.
    lines = plan_text(df).splitlines()
    ran = [line for before, line in zip(lines, lines[1:]) if "FileScan parquet" in line and "ColumnarToRow" in before]
    assert sum(f"/{table}.parquet" in line for line in ran) == scans


def test_churn_flags_need_no_sort_over_customer_orders(spark, tiny_dir):
    text = plan_text(reports.customer_churn_flags(spark, tiny_dir))
    assert "Window" not in text


def test_change_feed_reduced_per_order_before_the_join(spark, tiny_dir):
    text = plan_text(reports.ab_guardrail_metrics(spark, tiny_dir))
    changes_scan = [line for line in text.splitlines() if "order_changes.parquet" in line][0]
    assert "ReadSchema: struct<order_id:bigint,reason:string>" in changes_scan
    join_at = text.index("Join")
    assert "HashAggregate(keys=[order_id" in text[join_at:]
