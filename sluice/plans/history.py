"""The history of a collection whose loads replace each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ordering import file_day, file_times, running_total
from ..sources.tables import read_table
from .feeds import PERSON, load_feed

STATE = ("first_name", "last_name", "gender", "age")


def versions(records: DataFrame, times: DataFrame, key: str, state: tuple[str, ...], row_col: str) -> DataFrame:
    """Every version of every record of a channel, from loads that each replace all earlier records.

    ``records`` has ``channel``, ``file_path``, ``row_col``, ``key`` and the fields of ``state``;
    ``times`` has ``file_path`` and ``file_time``. A file is one load; files without a time do not
    count. A load holds the last row of each key. A version is an unbroken run of loads that hold
    the key with an equal state: ``file_path`` and ``valid_from`` are those of its first load, and
    ``valid_to`` is the time of the first load after it, null while it lasts.
    """
    loads = records.select("channel", "file_path").distinct().join(times.where(F.col("file_time").isNotNull()), "file_path")
    loads = running_total(loads, ["channel"], file_day(), ["file_time", "file_path"], 1, "load")
    held = records.groupBy("channel", "file_path", key).agg(F.max_by(F.struct(*state), row_col).alias("state"))
    held = held.join(loads, ["channel", "file_path"])
    order = Window.partitionBy("channel", key).orderBy("load")
    goes_on = (F.lag("load").over(order) == F.col("load") - 1) & F.lag("state").over(order).eqNullSafe(F.col("state"))
    runs = held.withColumn("opens", F.when(goes_on, 0).otherwise(1)).withColumn("version", F.sum("opens").over(order))
    found = runs.groupBy("channel", key, "version").agg(
        F.min_by(F.struct("file_path", "state", F.col("file_time").alias("valid_from")), "load").alias("first"), F.max("load").alias("last"))
    following = loads.select("channel", (F.col("load") - 1).alias("last"), F.col("file_time").alias("valid_to"))
    return found.join(following, ["channel", "last"], "left").select(
        "channel", key, "first.file_path", "first.state.*", "first.valid_from", "valid_to")


def person_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each au person, with the time it entered the collection and the time it left."""
    persons = load_feed(spark, data_dir, PERSON).accepted.select("channel", "file_path", "row_no", "id", *STATE)
    return versions(persons, file_times(read_table(spark, data_dir, "feed_files")), "id", STATE, "row_no")
