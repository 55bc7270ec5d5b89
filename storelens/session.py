"""A SparkSession configured for the analyses in this package."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

# Target bytes per shuffle partition before adaptive execution merges small
# ones; large enough to keep task overhead low, small enough to sort in memory.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024

# Streaming distinct counts keep state for every order; RocksDB holds it on disk.
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def shuffle_partitions_for(shuffle_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES,
                           minimum: int = 200) -> int:
    """Shuffle partitions that keep each partition near ``target_bytes`` for a
    shuffle of ``shuffle_bytes`` (after projection and map-side combining).

    Adaptive execution can only merge partitions that turn out small, never
    split large ones outside skewed joins, so the starting count must come
    from the largest shuffle expected: for the order-line joins that is
    roughly the projected size of the order lines plus the orders.
    """
    return max(minimum, math.ceil(shuffle_bytes / target_bytes))


def build_session(app_name: str = "storelens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with adaptive execution and a UTC session clock.

    Adaptive query execution coalesces small shuffle partitions toward the
    advisory size, converts joins to broadcasts when a side turns out small
    at run time and splits skewed join partitions (one wholesale customer or
    one best-selling product can carry a large share of all rows). Pass
    ``shuffle_partitions`` (see :func:`shuffle_partitions_for`) on a large
    cluster; without it the cluster's own setting stays in force.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(TARGET_PARTITION_BYTES))
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
