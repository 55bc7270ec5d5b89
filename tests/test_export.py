"""Written reports and dashboard extracts read back as their analyses' rows."""

from __future__ import annotations

import glob
import os

import pytest

from storelens.plans import jobs
from storelens.sources.tables import load_tables
from tests.compare import multiset


def test_core_reports_written_in_order(spark, sf001_dir, scratch_dir):
    t = load_tables(spark, sf001_dir)
    counts = {r.report_name: r.row_count for r in jobs.core_task_reports(spark, t, scratch_dir).collect()}
    assert counts["top_customers"] == 10 and counts["above_average_customers"] == 1
    written = spark.read.parquet(os.path.join(scratch_dir, "revenue_by_region_year")).collect()
    from storelens.plans.revenue import revenue_by_region_year
    assert written == revenue_by_region_year(t.orders, t.customers).collect()


def test_extracts_round_trip(spark, sf001_dir, scratch_dir):
    t = load_tables(spark, sf001_dir)
    counts = {r.file_name: r.row_count for r in jobs.dashboard_extract_export(spark, t, scratch_dir).collect()}
    assert set(counts) == set(jobs.EXTRACT_FILES)
    frames = jobs.extract_frames(t)
    for fname, df in frames.items():
        back = spark.read.option("header", True).schema(jobs.for_csv(df).schema).csv(
            os.path.join(scratch_dir, fname))
        want = jobs.for_csv(df).collect()
        assert counts[fname] == len(want)
        assert multiset(back.collect()) == multiset(want), fname
    text = "".join(open(p).read() for p in glob.glob(os.path.join(scratch_dir, "tableau_a3_customer_pareto.csv",
                                                                  "*.csv")))
    assert "E7" not in text and "E6" not in text


def test_control_check_mismatch_stops_export(spark, sf001_dir, scratch_dir):
    t = load_tables(spark, sf001_dir)
    with pytest.raises(ValueError, match="total_months"):
        jobs.dashboard_extract_export(spark, t, scratch_dir, expected_totals={"total_months": 1})
    assert not glob.glob(os.path.join(scratch_dir, "tableau_*"))
