"""Session helpers: building a session and finding the shared folder for job output."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (line deduplication, running totals) lives in RocksDB on local
    # disk with changelog checkpoints, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "coinsleuth", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on (UTC, adaptive execution)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and iteration checkpoints there so that a lost
    executor never loses state that only lived on its local disk.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/coinsleuth/{name}-{uuid.uuid4().hex[:12]}"


def run_tag(name: str) -> str:
    """A unique, catalog-safe name prefix for the databases of one run."""
    return f"{name}_{uuid.uuid4().hex[:8]}_"


def cut_lineage(df):
    """Materialise ``df`` into the shared folder and return a DataFrame reading it back.

    Used by every iterative job after each step: plans stay short, and a lost executor
    costs at most the current step instead of the whole lineage. The rows are cached first,
    so that the step runs once and Spark knows the result's real size: estimates would
    multiply with every join of a loop.
    """
    shared_dir(df.sparkSession)
    if df.is_cached:
        return df.select("*").checkpoint(eager=True)
    cached = df.select("*").persist()
    try:
        cached.count()
        return cached.select("*").checkpoint(eager=True)
    finally:
        cached.unpersist()
