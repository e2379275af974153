"""Spark settings sized for the volume a job reads.

The reports rely on adaptive execution (partition coalescing, skew-join
splitting, runtime broadcast decisions) and on shuffle partitions of a
bounded size. ``cluster_settings`` turns an input volume and the executor
shape into those settings; apply them when the session is built, since some
(the state store provider) cannot change once a streaming query has run.
"""

from __future__ import annotations

import math

MIB = 1024 * 1024


def cluster_settings(
    input_bytes: int,
    executors: int,
    cores_per_executor: int,
    target_partition_bytes: int = 128 * MIB,
) -> dict[str, str]:
    """Settings for reading about ``input_bytes`` on ``executors`` x ``cores_per_executor`` cores.

    Shuffle partitions are sized so one partition of the largest exchange is
    about ``target_partition_bytes`` (adaptive execution merges smaller ones),
    and never fewer than three waves of tasks over the cluster.
    """
    cores = executors * cores_per_executor
    by_size = math.ceil(input_bytes / target_partition_bytes)
    partitions = max(3 * cores, by_size)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MIB),
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
