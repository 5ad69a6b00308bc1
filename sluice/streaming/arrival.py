"""Load feed files as their notifications arrive, exactly once per file version.

A file version is (path, modification time). The job reads the notification
log as a stream; each micro-batch keeps created notices that route to a
single-feed market, collapses repeated notices of a version, drops versions
already in the ledger, loads the new ones with their market's feed load, and
records them in the ledger. Restarting from the checkpoint resumes after the
last committed micro-batch; a replayed micro-batch rewrites only its own
ledger and collection folders, so it never loads a version twice or skips one.
A re-upload replaces the file's earlier records: readers take a file's records
from the latest micro-batch that loaded it (``loaded_records``).
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.routing import classify
from ..plans.feeds import BOOKS, CAR, JPCAR, LEDGER, PERSON, load_feed
from ..plans.markets import load_markets, load_routes

NOTICE_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("path", T.StringType()),
    T.StructField("length", T.LongType()), T.StructField("modification_time", T.TimestampType()),
    T.StructField("event_time", T.TimestampType()), T.StructField("event_type", T.StringType()),
])
# The feed load that each single-feed market runs on a newly arrived file.
MARKET_LOADS = {"m_au": PERSON, "m_fr": CAR, "m_jp": JPCAR, "m_us": BOOKS, "m_nz": LEDGER}
LEDGER_SCHEMA = ("path string, modification_time timestamp, market_id string, channel string, "
                 "first_event_id bigint, records bigint, batch_id bigint")


def notice_stream(spark: SparkSession, notices_dir: str, glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The notification log in ``notices_dir`` as a stream.

    ``glob`` selects files in that folder, or folders that hold the files of one table. It is put
    in braces because Spark streams a single file only when a pattern names it.
    """
    reader = spark.readStream.schema(NOTICE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{notices_dir.rstrip('/')}/{{{glob}}}" if glob else notices_dir)


def _ledger(spark: SparkSession, state_dir: str) -> DataFrame:
    path = os.path.join(state_dir, "ledger")
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def new_versions(notices: DataFrame, routes, markets, done: DataFrame) -> DataFrame:
    """Created, valid, single-feed-market file versions of a batch that the ledger does not hold."""
    cls = classify(notices.where(F.col("event_type").startswith("ObjectCreated")), routes, markets)
    versions = cls.where(F.col("valid") & F.col("market_id").isin(*MARKET_LOADS)).groupBy(
        "path", "modification_time", "market_id", "channel").agg(F.min("event_id").alias("first_event_id"))
    return versions.join(done.select("path", "modification_time"), ["path", "modification_time"], "left_anti")


def restrict_to_paths(df: DataFrame, paths: DataFrame) -> DataFrame:
    """Rows of ``df`` whose file_path is among ``paths``."""
    return df.join(paths, "file_path", "left_semi")


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, tables_dir: str, state_dir: str) -> None:
    """Load the batch's new file versions and record them in the ledger (idempotent per batch id).

    Only the records of the new paths are kept, by a semi-join.
    """
    markets, routes = load_markets(spark, tables_dir), load_routes(spark, tables_dir)
    done = _ledger(spark, state_dir).where(F.col("batch_id") < batch_id)
    fresh = new_versions(batch, routes, markets, done).persist()
    paths = fresh.select(F.col("path").alias("file_path")).distinct()
    arrived = {row.market_id for row in fresh.select("market_id").distinct().collect()}  # at most one row a market
    counts = [spark.createDataFrame([], "path string, records bigint")]
    for job in (job for market_id, job in MARKET_LOADS.items() if market_id in arrived):
        accepted = restrict_to_paths(load_feed(spark, tables_dir, job, markets).accepted, paths)
        target = os.path.join(state_dir, "collections", job.entity, f"batch_id={batch_id}")
        accepted.write.mode("overwrite").parquet(target)
        counts.append(spark.read.parquet(target).groupBy(F.col("file_path").alias("path"))
                      .agg(F.count(F.lit(1)).alias("records")))
    per_path = counts[0]
    for c in counts[1:]:
        per_path = per_path.unionByName(c)
    rows = fresh.join(per_path, "path", "left").select(
        "path", "modification_time", "market_id", "channel", "first_event_id",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"))
    rows.write.mode("overwrite").parquet(os.path.join(state_dir, "ledger", f"batch_id={batch_id}"))
    fresh.unpersist()


def run_ingest(spark: SparkSession, notices_dir: str, tables_dir: str, state_dir: str,
               glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Process every notification file available now, resuming from the checkpoint in ``state_dir``."""
    stream = notice_stream(spark, notices_dir, glob, max_files_per_trigger)
    q = (stream.writeStream.foreachBatch(lambda df, bid: process_batch(spark, df, bid, tables_dir, state_dir))
         .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
         .trigger(availableNow=True).start())
    q.awaitTermination()


def loaded_records(spark: SparkSession, state_dir: str, entity: str) -> DataFrame:
    """The records of an entity as they stand: of each file, those of its latest upload.

    An upload without accepted records removes the earlier ones. An entity of which no file was
    ever loaded has no table to read.
    """
    latest = _ledger(spark, state_dir).groupBy(F.col("path").alias("file_path")).agg(F.max("batch_id").alias("batch_id"))
    records = spark.read.parquet(os.path.join(state_dir, "collections", entity))
    return records.join(latest, ["file_path", "batch_id"], "left_semi").drop("batch_id")


def loaded_versions(spark: SparkSession, state_dir: str) -> DataFrame:
    """The ledger: one row per loaded file version."""
    return _ledger(spark, state_dir).select("path", "modification_time", "market_id", "channel", "first_event_id",
                                            "records")
