"""Each analysis with reference SQL returns exactly the rows of that SQL, run
by DuckDB over the same tables, on a regular table set and on one with NULLs,
repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from storelens import reports
from storelens.plans.reference_sql import all_reference_sql
from tests.compare import diff_summary, multiset, norm_rows, run_reference

REFERENCE = all_reference_sql()

# Analyses whose output order is total on their sort keys.
ORDERED = {
    "revenue_by_region_year", "customer_spend", "top_customers", "category_performance",
    "marketing_roi", "monthly_revenue", "regional_yoy_growth", "region_revenue_share",
    "discount_segments", "ab_overall", "ab_by_customer_type", "ab_comparison",
    "customer_value_by_channel", "customer_pareto", "top_customer_profile", "monthly_seasonality",
    "customer_spend_deciles", "category_slice", "device_channel_summary", "discount_return_rate",
    "late_arrival_profile", "customer_yearly_retention", "signup_cohort_retention",
    "repeat_purchase_interval", "monthly_active_customers", "category_monthly_trend",
    "top_products_per_category", "product_return_rate", "category_pair_co_purchase",
    "duplicate_row_audit", "referential_integrity_audit", "orders_without_lines",
    "orders_snapshot_dedup", "order_changes_upsert", "order_line_reconciliation",
    "variant_assignment_audit", "ab_daily_cumulative", "regional_category_mix", "ab_guardrail_metrics",
    "channel_acquisition_payback", "product_margin_contribution", "customer_churn_flags",
    "category_basket_attach_rate", "regional_discount_response",
    "campaign_customer_value", "campaign_order_attribution", "order_state_history", "monthly_revenue_as_known",
    "label_conformance", "product_recommendations",
}


@pytest.mark.parametrize("dataset", ["sf001_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_sql(spark, request, dataset, name):
    data_dir = request.getfixturevalue(dataset)
    df = getattr(reports, name)(spark, data_dir)
    got = df.collect()
    cols, want = run_reference(data_dir, REFERENCE[name])
    assert df.columns == cols
    assert multiset(got) == multiset(want), diff_summary(got, want)
    if name in ORDERED:
        assert norm_rows(got) == norm_rows(want)
