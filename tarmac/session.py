"""Session defaults and shared-folder helpers.

Callers normally bring their own ``SparkSession``; ``build_session`` is a
convenience for scripts and tests that want the settings these jobs are tuned
for: adaptive execution with skew-join splitting, UTC timestamps and no UI.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tarmac", **conf: str) -> SparkSession:
    """A session with the defaults above; keyword settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as the session names it.

    Reads ``spark.checkpoint.dir``. When the session names none, a folder under
    the session's warehouse directory (the cluster's shared table location) is
    used and registered, so iterative jobs can still cut their lineage with
    reliable checkpoints.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's written output under the shared warehouse directory."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(warehouse.rstrip("/"), "tarmac_output", f"{name}-{uuid.uuid4().hex}")


def cut_lineage(df):
    """Write ``df`` below the session's shared checkpoint folder and return it as read back, its lineage cut.

    Used by iterative jobs so each round starts from stored data: a lost
    executor then recomputes at most one round, and plans stay small. A
    ``checkpoint()`` cuts the plan too, but hands on the estimated sizes and
    value constraints of the old one. Both are put together anew by each join,
    so within some dozen rounds they take all of the driver's time and memory.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/round-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
