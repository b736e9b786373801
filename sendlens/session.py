"""Session set-up and the shared folder jobs write into."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are planned for: AQE re-plans joins and partition counts
# from runtime sizes, splits skewed join partitions, and day boundaries are UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Coalesce shuffle partitions to the advisory size rather than to the core count.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Streaming state (event ids within the lateness bound) lives on local disk, not the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app: str = "sendlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep staged tables, streaming progress and warehouse copies there, so
    every executor sees them and they outlive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    return root.rstrip("/")


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/sendlens/{label}-{uuid.uuid4().hex[:12]}"
