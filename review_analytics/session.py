"""Session settings the jobs are designed for on a cluster.

The jobs leave physical choices to Spark: join strategies, partition counts
after a shuffle and the splitting of skewed partitions are decided at run
time by adaptive query execution from measured sizes. These settings turn
that on and size partitions so that a task's input stays well inside an
executor's memory at any data size.
"""

from __future__ import annotations

import math

MIB = 1 << 20


def cluster_settings(
    input_bytes: int,
    total_cores: int,
    partition_bytes: int = 256 * MIB,
    broadcast_bytes: int = 64 * MIB,
) -> dict[str, str]:
    """Settings for a job reading about ``input_bytes`` on ``total_cores`` executor cores.

    * Scan splits and post-shuffle partitions aim at ``partition_bytes``.
    * The initial shuffle width is the input size over that target, at
      least two tasks per core; adaptive execution then merges partitions
      that came out small.
    * A join side is broadcast only once it is measured below
      ``broadcast_bytes``; skewed partitions (the hot business) are split.
    * Streaming state lives in RocksDB, so per-review state may exceed memory.
    """
    shuffle = max(2 * total_cores, math.ceil(input_bytes / partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.session.timeZone": "UTC",
    }


def apply_settings(builder, settings: dict[str, str]):
    """Add ``settings`` to a ``SparkSession.builder`` and return it."""
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder
