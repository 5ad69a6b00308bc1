"""Session helpers: a local session for development, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app: str = "sluice") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, adaptive execution, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name`` under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``. Only a local session may
    fall back to a new temporary folder (which then becomes its checkpoint
    folder too); a cluster session without the setting is an error, because
    a machine-local folder is not visible to other executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sluice-"))
        base = spark.sparkContext.getCheckpointDir()
    path = os.path.join(base.rstrip("/"), name, uuid.uuid4().hex)
    return path
