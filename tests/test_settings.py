"""Sizing of Spark settings from the input volume."""

from pulsekit.settings import MIB, cluster_settings


def test_partitions_follow_volume_and_cluster():
    small = cluster_settings(1024 * MIB, executors=2, cores_per_executor=4)
    assert small["spark.sql.shuffle.partitions"] == "24"
    large = cluster_settings(100 * 1024**4, executors=1000, cores_per_executor=8)
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (128 * MIB)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
