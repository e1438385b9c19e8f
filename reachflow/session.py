"""Recommended session settings for running reachflow at scale.

The jobs rely on adaptive query execution for three things: coalescing small
shuffle partitions, splitting skewed join partitions (one account may be the
target of a large share of all messages, so its followers and its photos' rows
land in one shuffle partition), and turning a join into a broadcast only when
the runtime size of one side is below the threshold. Nothing in the library
forces a broadcast.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def builder(app: str = "reachflow", shuffle_partitions: int | None = None, **extra: str) -> SparkSession.Builder:
    """A session builder with the settings above; ``shuffle_partitions`` sets the
    starting number of shuffle partitions (adaptive execution coalesces them),
    sized so one partition of the largest shuffle stays near 128-256 MB."""
    b = SparkSession.builder.appName(app)
    for k, v in {**SETTINGS, **extra}.items():
        b = b.config(k, v)
    if shuffle_partitions is not None:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b
