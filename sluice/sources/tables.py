"""Reading the feed tables.

Every reader takes the folder that holds the tables, so the same jobs run on
a laptop folder or a cluster-wide object store. Filters on ``file_path`` are
written as ``startswith`` so Spark pushes them into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.blank import all_blank


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def path_segment(path: Column, index: int) -> Column:
    """Segment ``index`` (0-based) of a '/'-separated object path, null when absent."""
    return F.get(F.split(path, "/"), index)


def channel_of(path: Column) -> Column:
    """``dark`` when the third path segment contains 'dark', else ``live``."""
    third = path_segment(path, 2)
    return F.when(F.coalesce(third.contains("dark"), F.lit(False)), F.lit("dark")).otherwise(F.lit("live"))


def file_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def directory_of(path: Column, keep_slash: bool = True) -> Column:
    """Text up to the last '/', with or without that slash; empty when there is none."""
    name_len = F.length(file_name(path))
    head = F.left(path, F.length(path) - name_len)
    return head if keep_slash else F.regexp_replace(head, "/$", "")


def sheet_data_rows(spark: SparkSession, data_dir: str, prefix: str | None = None,
                    sheet: int | None = None, drop_blank: bool = True, keep_copies: bool = False) -> DataFrame:
    """Worksheet data rows (``row_no >= 1``) under ``prefix``, copies removed unless ``keep_copies``.

    A row delivered twice (same file, sheet and position) is one row. All-blank
    rows are dropped unless ``drop_blank`` is false.
    """
    rows = read_table(spark, data_dir, "sheet_rows").where(F.col("row_no") >= 1)
    if prefix:
        rows = rows.where(F.col("file_path").startswith(prefix))
    if sheet is not None:
        rows = rows.where(F.col("sheet") == sheet)
    if drop_blank:
        rows = rows.where(~all_blank("cells"))
    return rows if keep_copies else rows.dropDuplicates(["file_path", "sheet", "row_no"])
