"""Session helpers: building a session and locating shared scratch storage."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time so instants render the same
# everywhere, adaptive execution so join strategies and partition counts are
# chosen from runtime sizes (broadcast only below the measured threshold).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "matchframe",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory).  Raises when none is configured: a
    machine-local temporary folder would not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "checkpoints and landed tables")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure DataFrame.checkpoint() has a directory and return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/matchframe-{name}-{uuid.uuid4().hex[:12]}"


def table_path(base: str, name: str) -> str:
    """Location of one landed table under a base folder."""
    return os.path.join(base, f"{name}.parquet")


# Partition columns of the per-league, per-season outputs.
LEAGUE_SEASON = ("league", "season")


def rebalanced(df, columns: list[str] | tuple[str, ...]):
    """Lay ``df`` out for a write partitioned by ``columns``.

    One shuffle (the ``rebalance`` hint) gathers each output partition's rows
    into few tasks, so a partition gets a few files rather than one per
    task; adaptive execution merges small partitions and splits a skewed
    one across tasks, so a hot league never lands in a single task.
    """
    return df.hint("rebalance", *columns)


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage of tables that many later jobs reuse (model fits run
    dozens of jobs over their inputs): every reuse then starts from files
    that survive lost executors, and plans stay small.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
