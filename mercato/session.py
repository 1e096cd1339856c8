"""A Spark session with the settings the reports are designed for.

Adaptive execution re-plans joins from measured sizes (broadcasting small sides and
splitting skewed partitions) and coalesces small shuffle partitions; the RocksDB state
store keeps streaming de-duplication state off the JVM heap; checkpoint files of the
distributed rankings are removed by Spark once their DataFrames are gone. ``spark.checkpoint.dir``
must name a folder every executor can reach (HDFS or an object store) on a cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "mercato", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
