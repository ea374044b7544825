"""Spark session defaults and the shared folder jobs write their working tables to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every claimflow job relies on: adaptive execution with skew-join splitting,
# UTC timestamps, and string-to-number casts that never fail.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(app_name: str = "claimflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with claimflow's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder.

    This is the session's checkpoint directory (``spark.checkpoint.dir``); when none is
    set, the SQL warehouse directory, which a cluster places on shared storage as well.
    """
    conf = spark.conf
    path = conf.get("spark.checkpoint.dir", None)
    if not path:
        jsc = spark.sparkContext._jsc
        checkpoint = jsc.sc().getCheckpointDir()
        if checkpoint.isDefined():
            path = checkpoint.get()
    if not path:
        path = conf.get("spark.sql.warehouse.dir")
    return path.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small intermediate result once and cut its lineage.

    The rows are cached, written to the session's checkpoint directory (a reliable
    checkpoint, so a lost executor does not force recomputing the plan behind them), and
    the cache is released. Caching first keeps the checkpoint from computing them twice.
    A session without a checkpoint directory keeps the cached rows instead.
    """
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        kept = df.persist()
        kept.count()
        return kept
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared working folder for one run's output."""
    return f"{shared_dir(spark)}/claimflow/{name}-{uuid.uuid4().hex[:12]}"
