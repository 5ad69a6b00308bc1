"""Hold comment files until their batch's label file arrives, then release the set once.

Notices stream in; those that route to the comment market are keyed by
batch (folder and the name token after the third '_'). Per-batch state in
Spark's state store (``applyInPandasWithState``) remembers the first notice
of each required feed across triggers and restarts; when both are present the
batch is released with the event id that completed it, and never again.
Every trigger writes the batches it changed; the latest row per batch is the
current state, and waiting batches show which file is still missing. A batch
released in a trigger has its comment file loaded in that same trigger (a
replayed trigger rewrites only its own folders).
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from ..operators.routing import batch_token, classify, missing_feeds
from ..plans.feeds import COMMENT, load_feed
from ..plans.markets import Market, load_markets, load_routes
from ..sources.tables import directory_of, file_name
from .arrival import notice_stream, restrict_to_paths

OUT_SCHEMA = ("directory string, token string, channel string, comments_path string, labels_path string, "
              "ready boolean, released_event_id bigint, released_now boolean")
STATE_SCHEMA = ("comments_path string, comments_event bigint, labels_path string, labels_event bigint, "
                "released_event_id bigint")


def _update(key, batches, state):
    directory, token = key
    if state.exists:
        cp, ce, lp, le, rel = state.get
    else:
        cp = ce = lp = le = rel = None
    for pdf in batches:
        for feed_no, path, eid in sorted(zip(pdf["feed_no"], pdf["path"], pdf["event_id"]), key=lambda x: x[2]):
            eid = int(eid)
            if feed_no == 0 and (ce is None or eid < ce):
                cp, ce = path, eid
            elif feed_no == 1 and (le is None or eid < le):
                lp, le = path, eid
    released_now = False
    if rel is None and ce is not None and le is not None:
        rel = max(ce, le)
        released_now = True
    state.update((cp, ce, lp, le, rel))
    channel = "dark" if "_dark" in directory else "live"
    yield pd.DataFrame([{"directory": directory, "token": token, "channel": channel, "comments_path": cp,
                         "labels_path": lp, "ready": cp is not None and lp is not None,
                         "released_event_id": rel, "released_now": released_now}])


def batch_notices(notices: DataFrame, routes, markets, market_id: str) -> DataFrame:
    """Created notices valid for ``market_id`` with their batch key."""
    cls = classify(notices.where(F.col("event_type").startswith("ObjectCreated")), routes, markets)
    p = F.col("path")
    return cls.where(F.col("valid") & (F.col("market_id") == market_id)).select(
        directory_of(p, keep_slash=False).alias("directory"), batch_token(file_name(p)).alias("token"),
        "feed_no", "path", "event_id")


def run_feed_sets(spark: SparkSession, notices_dir: str, tables_dir: str, state_dir: str,
                  market_id: str = "m_ca", glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> None:
    """Advance the batch state with every notification file available now."""
    markets, routes = load_markets(spark, tables_dir), load_routes(spark, tables_dir)
    keyed = batch_notices(notice_stream(spark, notices_dir, glob, max_files_per_trigger), routes, markets, market_id)
    updates = keyed.groupBy("directory", "token").applyInPandasWithState(
        _update, OUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    out = os.path.join(state_dir, "batches")

    def sink(df, batch_id):
        df = df.persist()
        df.write.mode("overwrite").parquet(os.path.join(out, f"trigger={batch_id}"))
        released = df.where("released_now").select(F.col("comments_path").alias("file_path"))
        accepted = restrict_to_paths(load_feed(spark, tables_dir, COMMENT, markets).accepted, released)
        accepted.write.mode("overwrite").parquet(os.path.join(state_dir, "loaded", f"trigger={batch_id}"))
        df.unpersist()

    q = (updates.writeStream.foreachBatch(sink).outputMode("update")
         .option("checkpointLocation", os.path.join(state_dir, "checkpoint")).trigger(availableNow=True).start())
    q.awaitTermination()


def batch_states(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current state of every batch: the row written by its latest trigger."""
    rows = spark.read.parquet(os.path.join(state_dir, "batches"))
    cols = [c for c in rows.columns if c not in ("directory", "token", "trigger", "released_now")]
    return rows.groupBy("directory", "token").agg(F.max_by(F.struct(*cols), "trigger").alias("s")) \
        .select("directory", "token", "s.*")


def waiting_batches(spark: SparkSession, state_dir: str, markets: dict[str, Market], market_id: str = "m_ca") -> DataFrame:
    """Batches that still wait, with the required files that have not arrived: ``directory``, ``token``, ``present`` and ``missing``."""
    present = F.array_compact(F.array(file_name(F.col("comments_path")), file_name(F.col("labels_path"))))
    return batch_states(spark, state_dir).where(~F.col("ready")).select("directory", "token", present.alias("present")).withColumn(
        "missing", missing_feeds(F.col("present"), F.lit(market_id), markets))


def loaded_comments(spark: SparkSession, state_dir: str) -> DataFrame:
    """Comment records loaded from released batches, with the trigger that loaded them."""
    return spark.read.parquet(os.path.join(state_dir, "loaded"))
