"""Spark settings for running the jobs at scale.

``scale_settings`` sizes shuffles from the input size: the initial number of
shuffle partitions targets about ``partition_bytes`` per partition and
adaptive execution coalesces small ones and splits skewed join partitions at
run time. Broadcasts stay under a fixed size limit that adaptive execution
checks against measured sizes. Streaming state (such as the versions of every
order line) goes to the RocksDB state store, which spills to disk.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MB = 1 << 20


def scale_settings(input_bytes: int, cores: int, partition_bytes: int = 256 * MB,
                   broadcast_bytes: int = 64 * MB) -> dict[str, str]:
    initial = max(2 * cores, math.ceil(input_bytes / partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(initial),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.shuffle.partitions": str(initial),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.session.timeZone": "UTC",
    }


def build_session(app: str, input_bytes: int, cores: int, master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with ``scale_settings`` plus ``extra`` settings; ``master`` is for local runs only."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**scale_settings(input_bytes, cores), **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
