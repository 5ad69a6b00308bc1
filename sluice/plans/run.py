"""The whole load of one market: read, map, validate, apply rules, write and report.

``run_feed`` composes the feed loads of a market into one job with written
outputs under a target root:

* ``<root>/<channel>/<collection>/version=<run>``: the new state of each
  collection: the stored rows outside the market's replace scope plus the
  accepted records (an empty load leaves the scope's rows in place);
* ``<root>/candidates/<entity>/run=<run>``: the mapped candidate rows, from which all else is derived;
* ``<root>/processed/<market>/run=<run>``: the files whose batches are complete and free of bad files;
* ``<root>/audit/rejects`` and ``<root>/audit/report``, partitioned by ``run_id``:
  rejected rows with their messages, and per-file counts (a rerun replaces its own partition).

Files are loaded by batch: a batch waits until all its required files (such as a label file) are
present, and one bad file rejects its whole batch. Once every new version is written, one commit
record makes all of them current together (``read_current``), so a run that fails on the way
leaves every collection as it was.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.rules import apply_rules
from ..session import work_dir
from ..operators.store import append_to_audit, commit_versions, replace_scope, scope_predicate, write_version
from ..sources.tables import read_table
from .feeds import FEEDS, load_feed, validated
from .loads import COLLECTIONS
from .markets import load_markets
from .routing import batch_outcomes


# Field that carries each entity's own business id, where it has one.
BUSINESS_ID = {"person": "id", "occupation": "id", "dependent": "id", "ledger": "account"}
# Entities without an id in their feed whose collections are replaced by business id: the document id serves.
OWN_DOCUMENT_ID = {"automobile"}
LINEAGE = ("file_path", "row_no", "line_no", "element_no", "channel", "_id")


def to_documents(records: DataFrame, entity: str, collection: str, prefix: str, row_col: str) -> DataFrame:
    """Records in the collection's document shape: ids, market tags and the JSON body."""
    body_cols = [c for c in records.columns if c not in LINEAGE]
    doc_id = F.col("_id") if "_id" in records.columns else F.concat(
        F.lit(prefix + entity + "_"), F.substring(F.sha2(F.concat_ws("#", "file_path", F.col(row_col).cast("string")),
                                                         256), 1, 32))
    none = F.lit(None).cast("string")
    business_id = F.col(BUSINESS_ID[entity]) if entity in BUSINESS_ID else doc_id if entity in OWN_DOCUMENT_ID else none
    return records.select(
        doc_id.alias("doc_id"), F.lit(collection).alias("collection"), "channel",
        F.col("brands"), F.col("owner"), F.col("country"),
        (F.col("language") if "language" in records.columns else F.lit(None).cast("string")).alias("language"),
        business_id.alias("business_id"),
        F.lit(None).cast("string").alias("soft_del"), F.current_timestamp().alias("loaded_at"),
        F.to_json(F.struct(*body_cols)).alias("body"))


def run_feed(spark: SparkSession, tables_dir: str, market_id: str, target_root: str, run_id: str,
             after_rules: list | None = None, existing: DataFrame | None = None) -> DataFrame:
    """Load every feed of a market, replace its slice of each collection and write the audit tables.

    ``existing`` is the current state of the collections (default: the stored
    documents table). Returns per written target the number of rows it
    received from this run.
    """
    markets = load_markets(spark, tables_dir)
    market = markets[market_id]
    loads = []
    for job in (j for j in FEEDS.values() if j.market_id == market_id):  # parsed once; all else reads the candidates
        path = os.path.join(target_root, "candidates", job.entity, f"run={run_id}")
        load_feed(spark, tables_dir, job, markets).candidates.write.parquet(path)
        loads.append(validated(spark.read.parquet(path), job, market))
    with_rows = reduce(DataFrame.unionByName, [ld.candidates.select("file_path") for ld in loads])
    outcomes = batch_outcomes(spark, tables_dir, with_rows).where(F.col("market_id") == market_id)
    path = os.path.join(target_root, "processed", market_id, f"run={run_id}")  # settled once, for all entities and channels
    outcomes.where(F.col("status") == "processed").select(F.col("path").alias("file_path")).write.parquet(path)
    processed = spark.read.parquet(path)
    entities = apply_rules({ld.job.entity: ld.accepted.join(processed, "file_path", "left_semi") for ld in loads}, after=after_rules or [])
    stored = existing if existing is not None else read_table(spark, tables_dir, "stored_documents")
    cycles = {lc.entity: lc for lc in market.lifecycles}
    versions = {}
    for ld in loads:
        entity, coll = ld.job.entity, COLLECTIONS[ld.job.entity]
        records = entities[entity]
        arrived = {row.channel for row in records.select("channel").distinct().collect()}
        for channel in ("live", "dark"):
            incoming = records.where(F.col("channel") == channel)
            lc = cycles.get(entity)
            scope = scope_predicate(market, coll, channel, lc.filter if lc else None, lc.predicate if lc else "and")
            current = stored.where((F.col("collection") == coll) & (F.col("channel") == channel))
            has_input = F.lit(channel in arrived)
            docs = to_documents(incoming, entity, coll, market.doc_prefix, ld.job.row_col)
            new_state = replace_scope(current, docs, scope, has_input)
            versions[f"{channel}/{coll}"] = write_version(new_state, os.path.join(target_root, channel, coll), run_id)
    rejects = [ld.rejects_with_messages() for ld in loads]
    reports = [ld.report() for ld in loads]
    append_to_audit(reduce(DataFrame.unionByName, rejects), os.path.join(target_root, "audit", "rejects"), run_id)
    append_to_audit(reduce(DataFrame.unionByName, reports), os.path.join(target_root, "audit", "report"), run_id)
    commit_versions(spark, target_root, f"{market_id}-{run_id}", versions)
    received = None
    for ld in loads:
        c = entities[ld.job.entity].groupBy("channel").agg(F.count(F.lit(1)).alias("rows")).select(
            F.concat_ws("/", "channel", F.lit(COLLECTIONS[ld.job.entity])).alias("target"), "channel",
            F.lit(COLLECTIONS[ld.job.entity]).alias("collection"), "rows")
        received = c if received is None else received.unionByName(c)
    return received


def run_all_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every market's load into a fresh folder and report what each target received."""
    root = work_dir(spark, "run")
    markets = load_markets(spark, tables_dir)
    out = None
    for mid in markets:
        if any(j.market_id == mid for j in FEEDS.values()):
            got = run_feed(spark, tables_dir, mid, root, "1")
            out = got if out is None else out.unionByName(got)
    return out
