"""Intermediate results in the cluster's shared folder."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ..session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    This cuts the lineage: a lost executor costs the tasks that read the table, not the
    work that made it. The files stay until the checkpoint folder is cleaned.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def finished(spark: SparkSession, name: str, run_id: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table ``name`` of the run ``run_id``: read if an earlier attempt finished it, else made and stored.

    A note written after the table names its folder. An attempt that stopped halfway left no note.
    """
    notes = os.path.join(os.path.dirname(work_dir(spark, "runs")), run_id, name)
    try:
        note = spark.read.schema("path string").json(notes).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        note = None
    if note:
        return spark.read.parquet(note.path)
    path = work_dir(spark, name)
    make().write.parquet(path)
    spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("append").json(notes)
    return spark.read.parquet(path)
