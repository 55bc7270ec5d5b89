"""Streaming jobs that remember each customer: visit sessions and lapse alerts.

What a job remembers is a small table with a few rows for each customer. Each batch joins it
with the rows that landed, all customers at once, and writes it anew. Two folders take turns,
so the table that the batch before left stays as it is until the batch is over, and a repeated
batch gives the same. Each batch writes its results to a folder of its own, which a repeated
batch replaces.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.functions.columns import order_daytime
from storelens.streaming.jobs import FILES_PER_TRIGGER, landed_stream

DAY_MICROS = 86_400_000_000
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_PART = "customer_id long, session long, started long, ended long, visits long, campaigns array<string>, signed_up int, closed boolean"
_LAST_ORDER = "customer_id long, last_order_day int, since int, alert_day int, alerted boolean, known boolean"


def _micros(column: str) -> Column:
    """A day-time as microseconds since 1970, whatever the session's time zone."""
    return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, {column})")


def _start(frame: DataFrame, sink: Callable, checkpoint_dir: str, available_now: bool, name: str) -> StreamingQuery:
    writer = frame.writeStream.outputMode("append").foreachBatch(sink).option("checkpointLocation", checkpoint_dir).queryName(name)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def _remembered(spark: SparkSession, output_dir: str, schema: str, batch_id: int) -> DataFrame:
    """What the job knew after the batch before ``batch_id``."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(output_dir, "state", f"turn={(batch_id - 1) % 2}"))


def _remember(rows: DataFrame, output_dir: str, schema: str, batch_id: int) -> DataFrame:
    """Write what the job knows after ``batch_id`` and return it as written."""
    path = os.path.join(output_dir, "state", f"turn={batch_id % 2}")
    rows.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(schema).parquet(path)


def _sessions(parts: DataFrame, gap: int, settled_before: int) -> DataFrame:
    """Join ``parts`` of sessions that follow each other within ``gap`` microseconds.

    Parts from before ``settled_before``, where no more rows can arrive, become one part for each
    session. A session that no later visit can reach is ``closed``.
    """
    in_time = Window.partitionBy("customer_id").orderBy("started", "ended")
    goes_on = F.col("started") - F.lag("ended").over(in_time) <= gap
    # A visit can come again, or be credited to several campaigns, but counts once.
    again = (F.col("started") == F.lag("started").over(in_time)) & (F.col("ended") == F.lag("ended").over(in_time))
    # Dealt out by customer once, which serves all steps below.
    begun = parts.repartition("customer_id").withColumns({
        "begins": F.when(F.coalesce(goes_on, F.lit(False)), None).otherwise(F.col("started")),
        "visits": F.when(F.coalesce(again, F.lit(False)), 0).otherwise(F.col("visits"))}).withColumn(
        "session", F.max("begins").over(in_time))
    joined = begun.groupBy("customer_id", "session", F.when(F.col("started") >= settled_before, F.col("started")).alias("recent")).agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("visits").alias("visits"),
        F.array_distinct(F.flatten(F.collect_list("campaigns"))).alias("campaigns"), F.max("signed_up").alias("signed_up"))
    end = F.max("ended").over(Window.partitionBy("customer_id", "session"))
    return joined.drop("recent").withColumn("closed", end < settled_before - gap)


def start_visit_sessions(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str, gap_days: int = 7,
                         available_now: bool = True, max_files_per_trigger: int = FILES_PER_TRIGGER) -> StreamingQuery:
    """Campaign visits joined to sessions: a customer's touches, each at most ``gap_days`` after the
    one before.

    Rows may come up to a day late; what comes later still can only be a repeated row and is left
    out. A session is remembered as a summary up to there and by single visits from there on.
    Read the sessions, open ones too, with :func:`visit_sessions`.
    """
    touches = landed_stream(spark, landing_dir, "campaign_touches", max_files_per_trigger).select(
        "customer_id", _micros("touched_at").alias("at"), F.col("campaign_id").cast("string").alias("campaign"),
        F.coalesce(F.col("signed_up") == 1, F.lit(False)).cast("int").alias("signed_up"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        before = _remembered(batch.sparkSession, output_dir, _PART, batch_id)
        # The row without a customer holds the latest time of all rows so far.
        clock = before.where("customer_id IS NULL").agg(F.max("started")).first()[0]
        now = max((t for t in (clock, batch.agg(F.max("at")).first()[0]) if t is not None), default=0)
        new = batch.where("customer_id IS NOT NULL")
        if clock is not None:
            new = new.where(F.col("at") >= clock - DAY_MICROS)
        parts = new.select("customer_id", F.col("at").alias("started"), F.col("at").alias("ended"), F.lit(1).cast("long").alias("visits"),
                           F.array_compact(F.array("campaign")).alias("campaigns"), "signed_up")
        parts = parts.unionByName(before.where("customer_id IS NOT NULL AND NOT closed").select(parts.columns))
        clock_row = batch.sparkSession.createDataFrame([(None, None, now, now, 0, [], 0, False)], _PART)
        known = _remember(_sessions(parts, gap_days * DAY_MICROS, now - DAY_MICROS).unionByName(clock_row), output_dir, _PART, batch_id)
        known.where("closed").write.mode("overwrite").parquet(os.path.join(output_dir, "closed", f"batch={batch_id}"))

    return _start(touches, sink, checkpoint_dir, available_now, "visit_sessions")


def visit_sessions(spark: SparkSession, output_dir: str) -> DataFrame:
    """All sessions so far, as ``start_visit_sessions`` has written them to ``output_dir``."""
    state = spark.read.schema(f"{_PART}, batch long").parquet(os.path.join(output_dir, "state"))
    newest = state.agg(F.max("batch")).first()[0]
    closed = spark.read.schema(f"{_PART}, batch long").parquet(os.path.join(output_dir, "closed"))
    state = state.where((F.col("batch") == newest) & F.col("customer_id").isNotNull()).drop("turn")
    # A closed session is one row; only open ones are in parts.
    open_ = state.where("NOT closed").groupBy("customer_id", "session").agg(
        F.max("ended").alias("ended"), F.sum("visits").alias("visits"), F.max("signed_up").alias("signed_up"),
        F.flatten(F.collect_list("campaigns")).alias("campaigns"))
    sessions = closed.where(F.col("batch") < newest).unionByName(state.where("closed")).select(open_.columns).unionByName(open_)
    time = lambda column: F.expr(f"timestampadd(MICROSECOND, {column}, {_EPOCH})")
    return sessions.select("customer_id", time("session").alias("started_at"), time("ended").alias("ended_at"), "visits",
                           F.size(F.array_distinct("campaigns")).cast("long").alias("campaigns"), "signed_up")


def _lapses(orders: DataFrame, lapse_days: int, today: int | None) -> DataFrame:
    """Follow each customer's last known order through ``orders``: what was known before (``known``)
    and the latest order day of each day on which rows landed (``since``).

    Returns the order known last of each customer (``known``), and those with a new alert. An alert
    is raised if its day is over ``today``, or was when a newer order landed.
    """
    landed = Window.partitionBy("customer_id").orderBy(F.desc("known"), "since")
    before = F.max("last_order_day").over(landed.rowsBetween(Window.unboundedPreceding, -1))
    newer = orders.withColumn("before", before).where("before IS NULL OR last_order_day > before")
    until = F.lead("since").over(landed)
    lapsed = F.greatest(F.col("last_order_day") + lapse_days + 1, F.col("since"))
    followed = newer.withColumn("until", until).withColumn("lapsed", lapsed).withColumn(
        "alert_day", F.when(~F.col("alerted") & (F.col("lapsed") < F.coalesce("until", F.lit(today).cast("int"))), F.col("lapsed")))
    return followed.select("customer_id", "last_order_day", "since", "alert_day", (F.col("alerted") | F.col("alert_day").isNotNull()).alias("alerted"),
                           F.col("until").isNull().alias("known")).where("known OR alert_day IS NOT NULL")


def start_lapse_alerts(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str, lapse_days: int = 90,
                       available_now: bool = True, max_files_per_trigger: int = FILES_PER_TRIGGER) -> StreamingQuery:
    """One alert when a customer's last known order is more than ``lapse_days`` old, on the first day
    on which that holds.

    Rows arrive in the order of ``ingested_at``, which is the clock: an alert is raised once its
    day is over. Read the alerts with :func:`lapse_alerts`.
    """
    orders = landed_stream(spark, landing_dir, "store_orders", max_files_per_trigger).select(
        "customer_id", F.unix_date(F.col("ingested_at").cast("date")).alias("since"),
        F.unix_date(order_daytime(F.col("order_date")).cast("date")).alias("last_order_day"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        before = _remembered(batch.sparkSession, output_dir, _LAST_ORDER, batch_id).where("known")
        # Rows without a customer or an order day move the clock too.
        today = batch.agg(F.max("since")).first()[0]
        new = batch.where("customer_id IS NOT NULL AND last_order_day IS NOT NULL").groupBy("customer_id", "since").agg(
            F.max("last_order_day").alias("last_order_day")).withColumns({"alerted": F.lit(False), "known": F.lit(False)})
        known = _remember(_lapses(new.unionByName(before.select(new.columns)), lapse_days, today), output_dir, _LAST_ORDER, batch_id)
        known.where("alert_day IS NOT NULL").select("customer_id", "last_order_day", "alert_day").write.mode("overwrite").parquet(
            os.path.join(output_dir, "alerts", f"batch={batch_id}"))

    return _start(orders, sink, checkpoint_dir, available_now, "lapse_alerts")


def lapse_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """All alerts so far, as ``start_lapse_alerts`` has written them to ``output_dir``."""
    return spark.read.schema("customer_id long, last_order_day int, alert_day int").parquet(os.path.join(output_dir, "alerts")).select(
        "customer_id", F.date_from_unix_date("last_order_day").alias("last_order_day"), F.date_from_unix_date("alert_day").alias("alert_day"))
