"""The distributed ranking and lag operators equal their single-partition
definitions, including when one key holds a third of all rows, and do not
depend on the partition count."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from storelens.operators.ranking import global_rank, previous_in_sequence


def _rows(n=3000, seed=3):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # A third of all rows belong to key 0; values repeat often.
        key = 0 if i % 3 == 0 else rnd.randint(1, 200)
        out.append((key, i, rnd.randint(0, 50)))
    return out


def test_global_rank_matches_pandas(spark):
    df = spark.createDataFrame(_rows(), "k long, id long, v long").repartition(7)
    ranked = global_rank(df, [F.desc("v"), F.asc("id")], rank_col="r", running={"run": F.col("v")},
                         total_col="n").toPandas().sort_values("r")
    pdf = pd.DataFrame(_rows(), columns=["k", "id", "v"]).sort_values(["v", "id"], ascending=[False, True])
    pdf["r"] = range(1, len(pdf) + 1)
    pdf["run"] = pdf["v"].cumsum()
    assert ranked["id"].tolist() == pdf["id"].tolist()
    assert ranked["run"].tolist() == pdf["run"].tolist()
    assert set(ranked["n"]) == {len(pdf)}


def test_previous_in_sequence_matches_window_lag(spark):
    df = spark.createDataFrame(_rows(), "k long, id long, v long")
    got = previous_in_sequence(df, "k", ["v", "id"], "id", "prev").select("k", "id", "prev")
    want = df.withColumn("prev", F.lag("id").over(Window.partitionBy("k").orderBy("v", "id"))).select(
        "k", "id", "prev")
    assert sorted(got.collect()) == sorted(want.collect())


def test_results_do_not_depend_on_partition_count(spark):
    df = spark.createDataFrame(_rows(500), "k long, id long, v long")
    results = []
    for parts in (1, 3, 8):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        results.append(sorted(global_rank(df.repartition(parts), [F.asc("id")], rank_col="r").select(
            "id", "r").collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1] == results[2]
