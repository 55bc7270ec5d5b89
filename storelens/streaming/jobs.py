"""Streaming jobs over landed order rows and order changes.

Each ``start_*`` function starts a query and returns its ``StreamingQuery``.
``available_now=True`` processes everything landed so far in micro-batches of
``max_files_per_trigger`` files and stops; otherwise the query keeps running.
A restart with the same checkpoint folder continues where the last committed
batch ended, without counting any row twice.

Results are written with ``foreachBatch``. A replayed batch id rewrites the
same output, so writes are idempotent.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.functions.columns import (
    days_between,
    exact_ratio,
    money,
    order_daytime,
    year_month,
)
from storelens.operators.facts import line_facts
from storelens.operators.snapshot import (
    apply_change_summary,
    change_summary,
    combine_change_summaries,
    orders_snapshot,
    unknown_order_changes,
)
from storelens.plans.experiments import DEFAULT_START
from storelens.plans.products import category_report, category_totals, order_categories
from storelens.sources.schemas import RAW_SCHEMAS

# Bounds a batch after a long stop, yet lets it use the whole cluster.
FILES_PER_TRIGGER = 1000


def landed_stream(spark: SparkSession, landing_dir: str, table: str,
                  max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Files of raw ``table`` rows landing under ``landing_dir``, as a stream
    read with the table's declared schema, oldest files first."""
    return (
        spark.readStream.schema(RAW_SCHEMAS[table])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def _start(frame: DataFrame, sink, checkpoint_dir: str, output_mode: str, available_now: bool,
           name: str) -> StreamingQuery:
    writer = (frame.writeStream.outputMode(output_mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint_dir).queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _overwrite(path: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return sink


def in_one_file(result: DataFrame, *order: Column | str) -> DataFrame:
    """The few rows of a result in ``order``, sorted by the one task that writes them.

    ``orderBy(...).coalesce(1)`` would sort every shuffle partition in that task, each with
    memory of its own."""
    return result.repartition(1).sortWithinPartitions(*order)


def start_monthly_revenue(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                          available_now: bool = True, max_files_per_trigger: int = FILES_PER_TRIGGER) -> StreamingQuery:
    """Monthly revenue, distinct orders and average order value, kept current.

    Revenue sums every row; the distinct order count adds one for the first
    appearance of each (month, order) pair, found by streaming deduplication.
    Both branches feed one stateful aggregation per month, whose complete
    result is written to ``<output_dir>/current`` after each batch.
    """
    rows = landed_stream(spark, landing_dir, "store_orders", max_files_per_trigger).select(
        year_month(order_daytime(F.col("order_date"))).alias("year_month"), "order_id", "net_amount")
    amounts = rows.select("year_month", "net_amount", F.lit(0).alias("new_order"))
    firsts = rows.dropDuplicates(["year_month", "order_id"]).select(
        "year_month", F.lit(None).cast("decimal(18,2)").alias("net_amount"), F.lit(1).alias("new_order"))
    totals = amounts.unionByName(firsts).groupBy("year_month").agg(
        F.sum("net_amount").alias("revenue"), F.sum("new_order").alias("orders"))
    out = os.path.join(output_dir, "current")

    def sink(batch: DataFrame, batch_id: int) -> None:
        result = in_one_file(batch.select(
            "year_month",
            money("revenue").alias("total_net_revenue"),
            F.col("orders").cast("bigint").alias("total_orders"),
            money(exact_ratio(F.col("revenue"), F.col("orders"))).alias("average_order_value"),
        ), F.asc_nulls_first("year_month"))
        _overwrite(out)(result, batch_id)

    return _start(totals, sink, checkpoint_dir, "complete", available_now, "monthly_revenue")


def start_ab_monitor(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                     start: str = DEFAULT_START, variants=("A", "B"), available_now: bool = True,
                     max_files_per_trigger: int = FILES_PER_TRIGGER) -> StreamingQuery:
    """Per-variant experiment orders, customers, revenue and row-mean order
    value, kept current; distinct counts come from streaming deduplication of
    (variant, order) and (variant, customer) pairs."""
    raw = landed_stream(spark, landing_dir, "store_orders", max_files_per_trigger)
    start_ts = F.lit(start).cast("date").cast("timestamp_ntz")
    rows = raw.filter((order_daytime(F.col("order_date")) >= start_ts)
                      & F.col("ab_variant").isin(list(variants))).select(
        "ab_variant", "order_id", "customer_id", "net_amount")
    zero = F.lit(0)
    amounts = rows.select("ab_variant", "net_amount", zero.alias("new_order"), zero.alias("new_customer"))
    new_orders = rows.dropDuplicates(["ab_variant", "order_id"]).select(
        "ab_variant", F.lit(None).cast("decimal(18,2)").alias("net_amount"), F.lit(1).alias("new_order"),
        zero.alias("new_customer"))
    new_customers = rows.filter(F.col("customer_id").isNotNull()).dropDuplicates(
        ["ab_variant", "customer_id"]).select(
        "ab_variant", F.lit(None).cast("decimal(18,2)").alias("net_amount"), zero.alias("new_order"),
        F.lit(1).alias("new_customer"))
    totals = amounts.unionByName(new_orders).unionByName(new_customers).groupBy("ab_variant").agg(
        F.sum("new_order").alias("orders"), F.sum("new_customer").alias("customers"),
        F.sum("net_amount").alias("revenue"), F.count("net_amount").alias("amounts"))
    out = os.path.join(output_dir, "current")

    def sink(batch: DataFrame, batch_id: int) -> None:
        result = in_one_file(batch.select(
            "ab_variant",
            F.col("orders").cast("bigint").alias("total_orders"),
            F.col("customers").cast("bigint").alias("total_customers"),
            money("revenue").alias("total_net_revenue"),
            money(F.try_divide(F.col("revenue").cast("decimal(30,6)"), F.col("amounts"))).alias(
                "average_order_value"),
        ), "ab_variant")
        _overwrite(out)(result, batch_id)

    return _start(totals, sink, checkpoint_dir, "complete", available_now, "ab_monitor")


def start_late_order_counts(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                            available_now: bool = True, max_files_per_trigger: int = FILES_PER_TRIGGER) -> StreamingQuery:
    """Rows landed per landing day, of which more than a day after their order
    day-time and without a valid order day."""
    raw = landed_stream(spark, landing_dir, "store_orders", max_files_per_trigger)
    ot = order_daytime(F.col("order_date"))
    rows = raw.select(F.col("ingested_at").cast("date").alias("landing_day"),
                      days_between(F.col("ingested_at"), ot).alias("lag_days"), ot.alias("ot"))
    counts = rows.groupBy("landing_day").agg(
        F.count(F.lit(1)).alias("rows_landed"),
        F.count(F.when(F.col("lag_days") > 1, 1)).alias("late_rows"),
        F.count(F.when(F.col("ot").isNull(), 1)).alias("invalid_date_rows"),
    )
    out = os.path.join(output_dir, "current")

    def sink(batch: DataFrame, batch_id: int) -> None:
        _overwrite(out)(in_one_file(batch, "landing_day"), batch_id)

    return _start(counts, sink, checkpoint_dir, "complete", available_now, "late_order_counts")


def _change_paths(output_dir: str) -> tuple[str, str, str]:
    return (os.path.join(output_dir, "snapshot"), os.path.join(output_dir, "changes"),
            os.path.join(output_dir, "quarantine"))


def current_orders(spark: SparkSession, output_dir: str) -> DataFrame:
    """The order table as of the last merged batch: the snapshot with the
    latest change of every order applied (merge on read of the batch logs)."""
    snapshot = spark.read.parquet(_change_paths(output_dir)[0])
    return apply_change_summary(snapshot, _logged_changes(spark, output_dir))


def _logged_changes(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest changes of each order over all merged batches."""
    changes_path = _change_paths(output_dir)[1]
    if not _table_exists(spark, changes_path):
        return _empty_change_summary(spark)
    return combine_change_summaries(spark.read.parquet(changes_path).drop("batch_id"))


def _table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def _empty_change_summary(spark: SparkSession) -> DataFrame:
    empty = spark.createDataFrame([], RAW_SCHEMAS["order_changes"])
    return change_summary(empty)


def _merge_changes_batch(spark: SparkSession, output_dir: str, changes: DataFrame, batch_id: int) -> None:
    snap_path, changes_path, quarantine_path = _change_paths(output_dir)
    snapshot = spark.read.parquet(snap_path)
    changes = changes.persist()
    known = change_summary(changes.join(snapshot.select("order_id"), "order_id", "left_semi"))
    # Dynamic partition overwrite: a replayed batch replaces only its own log.
    known.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(changes_path)
    unknown_order_changes(snapshot, changes).withColumn("batch_id", F.lit(batch_id)).write.mode(
        "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(quarantine_path)
    changes.unpersist()


def prepare_order_table(orders: DataFrame, output_dir: str) -> None:
    """Write the snapshot of ``orders`` that the change stream updates."""
    snap_path, _, _ = _change_paths(output_dir)
    if not _table_exists(orders.sparkSession, snap_path):
        orders_snapshot(orders).write.mode("errorifexists").parquet(snap_path)


def start_order_changes_upsert(spark: SparkSession, orders: DataFrame, landing_dir: str, output_dir: str,
                               checkpoint_dir: str, available_now: bool = True,
                               max_files_per_trigger: int = FILES_PER_TRIGGER) -> StreamingQuery:
    """Merge the order change feed into the order table, batch by batch.

    Every batch appends its per-order change summary (latest non-null field
    values by (changed_at, change_id) and last change time) to a change log
    partitioned by batch id, and its changes for unknown orders to the
    quarantine. The summaries combine with ``max``, so redelivered changes and
    changes that arrive after a later change give the same table;
    :func:`current_orders` applies the log to the snapshot.
    """
    prepare_order_table(orders, output_dir)
    changes = landed_stream(spark, landing_dir, "order_changes", max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        _merge_changes_batch(spark, output_dir, batch, batch_id)

    return _start(changes, sink, checkpoint_dir, "append", available_now, "order_changes_upsert")


def start_category_return_rate(spark: SparkSession, orders: DataFrame, order_items: DataFrame,
                               products: DataFrame, landing_dir: str, output_dir: str, checkpoint_dir: str,
                               available_now: bool = True, max_files_per_trigger: int = FILES_PER_TRIGGER) -> StreamingQuery:
    """Category revenue, margin and return rate kept current while return and
    cancellation changes stream in, in ``<output_dir>/current``.

    Changes alter neither the lines of an order nor their revenue and margin. So
    the order lines are joined and added up once, when the job first starts. Each
    batch is merged as in :func:`start_order_changes_upsert`; then only the changed
    orders are looked up in the table of orders and categories, to correct the
    number of returned orders. Computed from the logged changes as a whole, the
    correction is the same after a replayed batch."""
    prepare_order_table(orders, output_dir)
    per_order_path, totals_path = (os.path.join(output_dir, name) for name in ("order_categories", "category_totals"))
    if not _table_exists(spark, per_order_path):
        snapshot = spark.read.parquet(_change_paths(output_dir)[0])
        order_categories(line_facts(order_items, products, snapshot)).write.parquet(per_order_path)
    if not _table_exists(spark, totals_path):
        category_totals(spark.read.parquet(per_order_path)).write.parquet(totals_path)
    changes = landed_stream(spark, landing_dir, "order_changes", max_files_per_trigger)
    out = os.path.join(output_dir, "current")

    def sink(batch: DataFrame, batch_id: int) -> None:
        _merge_changes_batch(spark, output_dir, batch, batch_id)
        changed = _logged_changes(spark, output_dir).filter("ret IS NOT NULL").select(
            "order_id", (F.col("ret.v") == 1).cast("int").alias("now"))
        before = F.coalesce(F.col("returned"), F.lit(False)).cast("int")
        moved = spark.read.parquet(per_order_path).join(changed, "order_id").groupBy(
            F.col("category").alias("_category")).agg(F.sum(F.col("now") - before).alias("moved"))
        totals = spark.read.parquet(totals_path).join(moved, F.col("category").eqNullSafe(F.col("_category")), "left")
        report = category_report(totals.withColumn(
            "returned", F.col("returned") + F.coalesce("moved", F.lit(0))))
        report.coalesce(1).write.mode("overwrite").parquet(out)

    return _start(changes, sink, checkpoint_dir, "append", available_now, "category_return_rate")


def read_current(spark: SparkSession, output_dir: str) -> DataFrame:
    """The result table written after the last batch."""
    return spark.read.parquet(os.path.join(output_dir, "current"))
