"""Spark settings suited to these jobs on large inputs.

The jobs rely on adaptive query execution: initial shuffle partitions are
set high and AQE coalesces them to ``advisory`` size after each stage,
splits skewed join partitions, and turns joins with a small measured side
into broadcasts. Scans read 256 MB splits. Streaming state lives in RocksDB
so keyed state can exceed executor memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_MB = 1024 * 1024


def recommended_settings(total_cores: int, input_bytes: int | None = None) -> dict[str, str]:
    """Settings for a cluster with ``total_cores`` executor cores reading about ``input_bytes``."""
    split = 256 * _MB
    initial = max(total_cores * 3, 200)
    if input_bytes:
        initial = max(initial, int(input_bytes // split) // 4)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(initial),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(split),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(initial),
        "spark.sql.files.maxPartitionBytes": str(split),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


def apply_where_unset(spark: SparkSession, settings: dict[str, str]) -> dict[str, str]:
    """Set each SQL setting the user did not set explicitly; returns the ones applied."""
    explicit = spark.sparkContext.getConf()
    applied = {}
    for key, value in settings.items():
        if explicit.contains(key):
            continue
        spark.conf.set(key, value)
        applied[key] = value
    return applied


def default_parallelism(spark: SparkSession) -> int:
    """The session's default parallelism (total executor cores on a cluster)."""
    return spark.sparkContext.defaultParallelism
