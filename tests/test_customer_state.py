"""Streamed sessions and lapse alerts equal those of plain Python over all rows, whatever the
batches, with late and repeated rows and after a restart."""

from __future__ import annotations

import datetime
import random
import time
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from storelens.streaming import customer_state, jobs
from tests.builders import order, raw_table

START = datetime.datetime(2024, 1, 1)


def run(spark, start, table: str, batches: list[list[dict]], folder: str, files: int) -> str:
    """Land the batches in two goes, and run the job after each."""
    for low, high in ((0, len(batches) // 2), (len(batches) // 2, len(batches))):
        for i in range(low, high):
            raw_table(spark, table, batches[i]).coalesce(1).write.parquet(f"{folder}/landing/{i:03d}")
        start(spark, f"{folder}/landing", f"{folder}/out", f"{folder}/checkpoint", max_files_per_trigger=files).awaitTermination()
    return f"{folder}/out"


@pytest.mark.parametrize("files", [1, 3])
def test_visit_sessions(spark, scratch_dir, files):
    pick, touches = random.Random(13), []
    for i in range(400):
        hours = pick.randrange(24 * 120)
        touches.append({"touch_id": i, "customer_id": pick.choice([None, 1, 2, 3, 4, 5, 6, 7]), "campaign_id": pick.choice([None, 1, 2, 3]),
                        "touched_at": str(START + datetime.timedelta(hours=hours)), "signed_up": pick.choice([None, 0, 0, 1])})
    # A visit credited to two campaigns, and two visits exactly the gap apart.
    touches += [{**t, "touch_id": 1000 + t["touch_id"], "campaign_id": 9} for t in touches[:40]]
    touches += [{"touch_id": 2000 + i, "customer_id": 50, "touched_at": str(START + datetime.timedelta(days=7 * i, seconds=i // 3))} for i in range(5)]
    # Up to 20 hours late, some rows twice.
    arrival = lambda t: datetime.datetime.fromisoformat(t["touched_at"]) + datetime.timedelta(hours=pick.randrange(20))
    rows = sorted(((arrival(t), t["touch_id"], t) for t in touches + touches[::9]), key=lambda r: r[:2])
    batches = [[t for _, _, t in rows[i:i + 75]] for i in range(0, len(rows), 75)]
    got = customer_state.visit_sessions(spark, run(spark, customer_state.start_visit_sessions, "campaign_touches", batches, scratch_dir, files)).collect()

    visits = defaultdict(list)
    for t in touches:
        if t["customer_id"]:
            visits[t["customer_id"]].append((datetime.datetime.fromisoformat(t["touched_at"]), t))
    want = []
    for customer, mine in visits.items():
        sessions = []
        for at, t in sorted(mine, key=lambda v: v[0]):
            if not sessions or at - sessions[-1][-1][0] > datetime.timedelta(days=7):
                sessions.append([])
            sessions[-1].append((at, t))
        want += [(customer, s[0][0], s[-1][0], len({at for at, _ in s}), len({t.get("campaign_id") for _, t in s} - {None}),
                  int(any(t.get("signed_up") == 1 for _, t in s))) for s in sessions]
    assert sorted(map(tuple, got)) == sorted(want)


@pytest.mark.parametrize("files", [1, 4])
def test_lapse_alerts(spark, scratch_dir, files):
    pick, rows = random.Random(14), []
    for i in range(300):
        ordered = pick.randrange(500)
        landed = START + datetime.timedelta(days=ordered + pick.choice([0, 0, 0, 1, 40, 120]), hours=pick.randrange(24))
        rows.append(order(i, pick.choice([None, *range(40)]), 1, pick.choice(["N/A", *[str((START + datetime.timedelta(days=ordered)).date())] * 9]),
                          ingested_at=str(landed)))
    rows = sorted(rows + rows[::10], key=lambda r: r["ingested_at"])
    # The last row has no customer and only moves the clock.
    rows.append(order(999, None, ingested_at=str(START + datetime.timedelta(days=700))))
    batches = [rows[i:i + 60] for i in range(0, len(rows), 60)]
    got = customer_state.lapse_alerts(spark, run(spark, customer_state.start_lapse_alerts, "store_orders", batches, scratch_dir, files)).collect()

    landed = defaultdict(list)
    for r in rows:
        if r["customer_id"] is not None and r["order_date"] != "N/A":
            landed[r["customer_id"]].append((datetime.date.fromisoformat(r["ingested_at"][:10]), datetime.date.fromisoformat(r["order_date"])))
    want = {}
    for customer, mine in landed.items():
        for day in (START.date() + datetime.timedelta(days=n) for n in range(700)):
            last = max((ordered for at, ordered in mine if at <= day), default=None)
            if last and (day - last).days > 90:
                want.setdefault((customer, last), day)
    assert len(want) > 40
    assert sorted(map(tuple, got)) == sorted((*k, day) for k, day in want.items())


def test_many_customers_lapse_in_little_time(spark, scratch_dir):
    rows = spark.range(300_000)
    for name, day in (("000", "2024-01-01"), ("001", "2024-06-01")):
        late = rows.where("id % 2 = 0") if name == "001" else rows
        late.select(F.col("id").alias("order_id"), F.col("id").alias("customer_id"), F.lit(day).alias("order_date"),
                    F.lit(f"{day} 10:00:00").cast("timestamp_ntz").alias("ingested_at")).write.parquet(f"{scratch_dir}/landing/{name}")
    begun = time.monotonic()
    customer_state.start_lapse_alerts(spark, f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint",
                                      max_files_per_trigger=4).awaitTermination()
    alerts = customer_state.lapse_alerts(spark, f"{scratch_dir}/out")
    assert (alerts.count(), alerts.select("alert_day").distinct().collect()) == (300_000, [(datetime.date(2024, 4, 1),)])
    assert time.monotonic() - begun < 60


def test_visit_late_by_a_whole_day_counts(spark, scratch_dir):
    visit = lambda number, customer, at: {"touch_id": number, "customer_id": customer, "touched_at": at}
    batches = [[visit(1, 1, "2024-01-10 00:00:00")], [visit(2, 2, "2024-01-09 00:00:00"), visit(3, None, "2024-03-01 00:00:00")]]
    out = run(spark, customer_state.start_visit_sessions, "campaign_touches", batches, scratch_dir, 1)
    assert sorted((r.customer_id, r.visits) for r in customer_state.visit_sessions(spark, out).collect()) == [(1, 1), (2, 1)]


def test_results_are_sorted_once_in_the_writing_task(spark):
    days = spark.range(50).select((50 - F.col("id")).alias("day"))
    result = jobs.in_one_file(days, "day")
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Coalesce" not in plan and "rangepartitioning" not in plan
    assert result.rdd.getNumPartitions() == 1 and [r.day for r in result.collect()] == list(range(1, 51))


def test_sessions_are_built_with_one_shuffle(spark):
    visit = lambda day, campaign: (7, None, day, day, 1, [campaign], 0, False)
    parts = spark.createDataFrame([visit(1, "a"), visit(1, "b"), visit(3, "a"), visit(9, "a")], customer_state._PART)
    got = customer_state._sessions(parts.drop("session", "closed"), gap=2, settled_before=20)
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted((r.session, r.visits, sorted(r.campaigns)) for r in got.collect()) == [(1, 2, ["a", "b"]), (9, 1, ["a"])]
