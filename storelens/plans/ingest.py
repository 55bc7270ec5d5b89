"""Loading the raw exports into clean tables and keeping the order table
current: typed load with quarantine, snapshot of repeated deliveries, merge of
the change feed and run-by-run incremental loading with a committed mark."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.columns import order_daytime
from storelens.operators.runs import RunTables, even_cutoffs
from storelens.operators.snapshot import (
    apply_changes,
    combine_summaries,
    delivery_summary,
    orders_snapshot,
    snapshot_from_summary,
    snapshot_quarantine,
    unknown_order_changes,
)
from storelens.sources.schemas import RAW_SCHEMAS, TABLE_NAMES
from storelens.sources.tables import normalize_columns, read_raw


def clean_table(name: str, raw: DataFrame) -> DataFrame:
    """Restore full column names and parse ``order_date`` text into the order
    day-time (invalid text becomes NULL; the row is kept)."""
    df = normalize_columns(raw)
    if name == "store_orders":
        df = df.withColumn("order_date", order_daytime(F.col("order_date")))
    return df


def raw_table_load(spark: SparkSession, source_dir: str, output_dir: str,
                   tables: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Load each raw export with its declared schema into ``output_dir``.

    Writes ``<output_dir>/clean/<table>`` (every row with a key, repeats kept,
    because the analyses count rows as delivered) and
    ``<output_dir>/quarantine/<table>`` (rows whose key, the first column, is
    NULL, with a reason). Returns one row per table with rows read, written and
    quarantined, the last two counted from the written tables. Rerunning into a fresh
    folder gives the same tables.
    """
    summaries = []
    for name in tables:
        raw = read_raw(spark, source_dir, name)
        key = RAW_SCHEMAS[name].fields[0].name
        clean_path = os.path.join(output_dir, "clean", name)
        bad_path = os.path.join(output_dir, "quarantine", name)
        clean_table(name, raw.filter(F.col(key).isNotNull())).write.mode("errorifexists").parquet(clean_path)
        raw.filter(F.col(key).isNull()).withColumn("quarantine_reason", F.lit(f"{key} is null")).write.mode(
            "errorifexists").parquet(bad_path)
        read = raw.agg(F.count(F.lit(1)).alias("rows_read"))
        written = spark.read.parquet(clean_path).agg(F.count(F.lit(1))).scalar()
        held = spark.read.parquet(bad_path).agg(F.count(F.lit(1))).scalar()
        summaries.append(read.select(
            F.lit(name).alias("table_name"), "rows_read",
            written.alias("rows_written"), held.alias("rows_quarantined"),
        ))
    return reduce(DataFrame.unionByName, summaries).orderBy("table_name")


def orders_snapshot_dedup(orders: DataFrame) -> DataFrame:
    """One current row per order: its latest delivery, unchanged. Orders
    whose latest deliveries differ are left out (see
    :func:`storelens.operators.snapshot.snapshot_quarantine`)."""
    return orders_snapshot(orders).orderBy("order_id")


def write_orders_snapshot(orders: DataFrame, output_dir: str) -> DataFrame:
    """Write the snapshot and its quarantine; return the snapshot table."""
    snap_path = os.path.join(output_dir, "orders_snapshot")
    orders_snapshot(orders).write.mode("errorifexists").parquet(snap_path)
    snapshot_quarantine(orders).write.mode("errorifexists").parquet(os.path.join(output_dir, "quarantine"))
    return orders.sparkSession.read.parquet(snap_path).orderBy("order_id")


def order_changes_upsert(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """The order snapshot with returns and amount corrections from the change
    feed applied: per order and field, the latest non-null change wins."""
    return apply_changes(orders_snapshot(orders), changes).orderBy("order_id")


def write_order_changes_upsert(orders: DataFrame, changes: DataFrame, output_dir: str) -> DataFrame:
    """Write the updated order table and the changes for unknown orders."""
    snap = orders_snapshot(orders)
    table_path = os.path.join(output_dir, "orders_current")
    apply_changes(snap, changes).write.mode("errorifexists").parquet(table_path)
    unknown_order_changes(snap, changes).write.mode("errorifexists").parquet(
        os.path.join(output_dir, "quarantine"))
    return orders.sparkSession.read.parquet(table_path).orderBy("order_id")


class IncrementalOrderIngest:
    """Run-by-run loading of newly landed order rows into the snapshot.

    A run writes one row for each order among its new rows: the delivery summary. Summaries of
    several runs combine like those of one, so the snapshot is read from all of them, a
    run's work follows its new rows, and rows that are summarised twice change nothing.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.runs = RunTables(spark, state_dir)

    def write_run(self, orders: DataFrame, cutoff: str) -> str:
        """Summarise the rows up to ``cutoff`` that landed since the last run; returns the
        run's name. Nothing is visible until the run is committed."""
        run = self.runs.new_run()
        self.runs.write("deliveries", run, delivery_summary(self.runs.landed(orders, "ingested_at", cutoff)))
        return run

    def run(self, orders: DataFrame, cutoff: str) -> None:
        """One complete run: summarise rows up to ``cutoff`` and commit."""
        self.runs.commit(self.write_run(orders, cutoff), cutoff)

    def snapshot(self) -> DataFrame:
        """The committed snapshot: one current row per unambiguous order."""
        summary = combine_summaries(self.runs.read("deliveries"))
        columns = ["order_id", *summary.schema["hi"].dataType["row"].dataType.names]
        return snapshot_from_summary(summary, columns).orderBy("order_id")


def ingest_in_runs(spark: SparkSession, orders: DataFrame, state_dir: str, runs: int = 4) -> DataFrame:
    """Load ``orders`` in ``runs`` runs of about equal size and return the snapshot."""
    job = IncrementalOrderIngest(spark, state_dir)
    for cutoff in even_cutoffs(orders, "ingested_at", runs):
        job.run(orders, cutoff)
    return job.snapshot()
