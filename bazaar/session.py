"""Spark session helpers shared by jobs, tests and command-line use."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "bazaar",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs rely on.

    The session time zone is UTC because every timestamp in the data is a
    wall-clock value without a zone; AQE is on so joins and aggregates pick
    broadcast or sort-merge plans and coalesce shuffle partitions at run time.
    The jobs give no broadcast hints: a side is broadcast only when AQE has
    measured it under ``spark.sql.adaptive.autoBroadcastJoinThreshold``, and
    joins fall back to sort-merge (with skew splitting) beyond that.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(_DEFAULTS)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def scratch_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (the folder the cluster shares with all
    executors).  Jobs never fall back to a machine-local folder: on a cluster
    that would lose data when an executor goes away.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "the driver and all executors")
    return path


def ensure_checkpoint_dir(spark: SparkSession, path: str) -> str:
    """Set ``spark.checkpoint.dir`` to ``path`` only when it is still unset."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    os.makedirs(path, exist_ok=True)
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def materialize(df):
    """Compute ``df`` once and cut its lineage (``checkpoint`` into the shared
    checkpoint folder), for a result that several branches of a job reuse."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_dir(df.sparkSession))
    return df.checkpoint(eager=True)
