"""Laws of the typed load, the order snapshot, the change merge and the
run-by-run ingest."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from storelens.operators.snapshot import (
    apply_change_summary,
    change_summary,
    merge_change_summaries,
    orders_snapshot,
    snapshot_quarantine,
)
from storelens.plans import ingest
from storelens.sources.tables import load_tables
from tests.builders import order, raw_table, table


def test_raw_load_laws(spark, odd_dir, scratch_dir):
    summary = ingest.raw_table_load(spark, odd_dir, os.path.join(scratch_dir, "load")).collect()
    assert len(summary) == 6
    for r in summary:
        assert r.rows_read == r.rows_written + r.rows_quarantined
    clean = spark.read.parquet(os.path.join(scratch_dir, "load", "clean", "customers"))
    assert "acquisition_channel" in clean.columns and "acquisition_chan" not in clean.columns
    orders = spark.read.parquet(os.path.join(scratch_dir, "load", "clean", "store_orders"))
    assert orders.schema["order_date"].dataType.typeName() == "timestamp_ntz"
    again = ingest.raw_table_load(spark, odd_dir, os.path.join(scratch_dir, "load2")).collect()
    assert sorted(again) == sorted(summary)


def test_raw_load_quarantines_keyless_rows(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    raw_table(spark, "customers", [{"customer_id": 1}, {"customer_id": None, "region": "x"}]).write.parquet(
        os.path.join(src, "customers.parquet"))
    summary = ingest.raw_table_load(spark, src, os.path.join(scratch_dir, "out"), tables=("customers",)).first()
    assert (summary.rows_read, summary.rows_written, summary.rows_quarantined) == (2, 1, 1)
    bad = spark.read.parquet(os.path.join(scratch_dir, "out", "quarantine", "customers")).first()
    assert bad.quarantine_reason == "customer_id is null"


def test_snapshot_rules(spark):
    rows = [
        order(1, net_amount=10, ingested_at="2024-01-01 00:00:00"),
        order(1, net_amount=11, ingested_at="2024-01-02 00:00:00"),
        order(1, net_amount=11, ingested_at="2024-01-02 00:00:00"),
        order(2, net_amount=5, ingested_at="2024-01-03 00:00:00"),
        order(2, net_amount=6, ingested_at="2024-01-03 00:00:00"),
        order(3, net_amount=None, ingested_at="2024-01-03 00:00:00"),
    ]
    o = table(spark, "store_orders", rows)
    snap = {r.order_id: r.net_amount for r in orders_snapshot(o).collect()}
    assert {k: (float(v) if v is not None else None) for k, v in snap.items()} == {1: 11.0, 3: None}
    held = snapshot_quarantine(o).select("order_id").distinct().collect()
    assert [r.order_id for r in held] == [2]


def test_snapshot_laws_on_odd_rows(spark, odd_dir):
    orders = load_tables(spark, odd_dir).orders
    snap = orders_snapshot(orders)
    assert snap.count() == snap.select("order_id").distinct().count()
    held = snapshot_quarantine(orders).select("order_id").distinct().count()
    assert snap.count() + held == orders.select("order_id").distinct().count()
    shuffled = orders.unionByName(orders.limit(200)).repartition(5)
    assert sorted(orders_snapshot(shuffled).collect()) == sorted(snap.collect())


def test_change_merge_is_idempotent_and_split_invariant(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    snap = orders_snapshot(t.orders)
    once = apply_change_summary(snap, change_summary(t.order_changes))
    twice = apply_change_summary(snap, change_summary(t.order_changes.unionByName(t.order_changes)))
    assert sorted(once.collect()) == sorted(twice.collect())
    cut = t.order_changes.agg(F.percentile_approx("changed_at", 0.5)).first()[0]
    early = change_summary(t.order_changes.filter(F.col("changed_at") <= F.lit(cut)))
    late = change_summary(t.order_changes.filter(F.col("changed_at") > F.lit(cut)))
    split = apply_change_summary(snap, merge_change_summaries(late, early))
    assert sorted(split.collect()) == sorted(once.collect())


def test_latest_non_null_change_wins(spark):
    o = table(spark, "store_orders", [order(1, net_amount=10, is_returned=0)])
    ch = table(spark, "order_changes", [
        {"change_id": 1, "order_id": 1, "changed_at": "2024-02-01 00:00:00", "is_returned": 1,
         "reason": "return_received"},
        {"change_id": 3, "order_id": 1, "changed_at": "2024-03-01 00:00:00", "net_amount": 8,
         "reason": "price_adjustment"},
        {"change_id": 2, "order_id": 1, "changed_at": "2024-02-01 00:00:00", "is_returned": 0,
         "reason": "return_cancelled"},
        {"change_id": 4, "order_id": 9, "changed_at": "2024-02-01 00:00:00", "is_returned": 1,
         "reason": "return_received"},
    ])
    r = ingest.order_changes_upsert(o, ch).collect()
    assert len(r) == 1
    assert (r[0].is_returned, float(r[0].net_amount), str(r[0].last_changed_at)) == (0, 8.0, "2024-03-01 00:00:00")


def test_incremental_ingest_survives_a_stopped_run(spark, sf001_dir, scratch_dir):
    orders = load_tables(spark, sf001_dir).orders
    job = ingest.IncrementalOrderIngest(spark, os.path.join(scratch_dir, "state"))
    cuts = [str(c) for c in orders.agg(F.percentile_approx("ingested_at", [0.3, 0.6], 1000)).first()[0]]
    last = str(orders.agg(F.max("ingested_at")).first()[0])
    job.run(orders, cuts[0])
    job.write_run(orders, cuts[1])  # stopped before its commit
    assert str(job.runs.cutoff()) == cuts[0]
    job.run(orders, cuts[1])
    job.run(orders, last)
    job.run(orders, last)  # a rerun with nothing new changes nothing
    assert sorted(job.snapshot().collect()) == sorted(orders_snapshot(orders).collect())
