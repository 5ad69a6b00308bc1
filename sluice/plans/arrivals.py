"""Streaming jobs over the notification log, run to completion on what is available now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.store import append_to_audit
from ..session import work_dir
from ..streaming.arrival import loaded_versions, run_ingest
from ..streaming.feed_sets import batch_states, run_feed_sets, waiting_batches
from .loads import (LOAD_BOOK_CATALOG_SQL, LOAD_CAR_LISTING_FEED_SQL, LOAD_JPCAR_FEED_SQL,
                    LOAD_LEDGER_FIXED_WIDTH_SQL, LOAD_PERSON_FEED_SQL)
from .markets import load_markets
from .routing import _CLASSIFIED


def ingest_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every single-feed market file version loaded once from the notification stream, with its records."""
    state = work_dir(spark, "ingest")
    run_ingest(spark, data_dir, data_dir, state, glob="feed_files.parquet")
    return loaded_versions(spark, state)


def await_feed_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment-market batch: which files arrived, whether it is ready, and the releasing event.

    The missing files of waiting batches are written to an audit table beside the job's state.
    """
    state = work_dir(spark, "feed-sets")
    run_feed_sets(spark, data_dir, data_dir, state, glob="feed_files.parquet")
    append_to_audit(waiting_batches(spark, state, load_markets(spark, data_dir)), f"{state}/missing", "1")
    return batch_states(spark, state)


# ---------------------------------------------------------------------------
# Expected results in DuckDB SQL, over the raw tables registered by name.


INGEST_ON_ARRIVAL_SQL = f"""
WITH v AS (SELECT path, modification_time, market_id, channel, min(event_id) AS first_event_id FROM {_CLASSIFIED} c
           WHERE feed_no IS NOT NULL AND starts_with(event_type, 'ObjectCreated')
             AND market_id IN ('m_au', 'm_fr', 'm_jp', 'm_us', 'm_nz')
           GROUP BY path, modification_time, market_id, channel),
r AS (SELECT file_path, count(*) AS n FROM (
        SELECT file_path FROM ({LOAD_PERSON_FEED_SQL}) UNION ALL SELECT file_path FROM ({LOAD_CAR_LISTING_FEED_SQL})
        UNION ALL SELECT file_path FROM ({LOAD_JPCAR_FEED_SQL}) UNION ALL SELECT file_path FROM ({LOAD_BOOK_CATALOG_SQL})
        UNION ALL SELECT file_path FROM ({LOAD_LEDGER_FIXED_WIDTH_SQL})) GROUP BY file_path)
SELECT v.path, timezone('UTC', v.modification_time) AS modification_time, v.market_id, v.channel, v.first_event_id, coalesce(r.n, 0) AS records
FROM v LEFT JOIN r ON r.file_path = v.path
"""

AWAIT_FEED_SET_SQL = f"""
WITH n AS (SELECT regexp_extract(path, '^(.*)/', 1) AS directory,
                  regexp_replace(regexp_extract(regexp_extract(path, '[^/]*$'), '^(?:[^_]*_){{3}}(.*)$', 1),
                                 '\\.[^.]*$', '') AS token, feed_no, path, event_id
           FROM {_CLASSIFIED} c WHERE feed_no IS NOT NULL AND starts_with(event_type, 'ObjectCreated')
             AND market_id = 'm_ca'),
b AS (SELECT directory, token, min(event_id) FILTER (WHERE feed_no = 0) AS ce, min(event_id) FILTER (WHERE feed_no = 1) AS le,
             arg_min(path, event_id) FILTER (WHERE feed_no = 0) AS cp, arg_min(path, event_id) FILTER (WHERE feed_no = 1) AS lp
      FROM n GROUP BY directory, token)
SELECT directory, token, CASE WHEN directory LIKE '%\\_dark%' ESCAPE '\\' THEN 'dark' ELSE 'live' END AS channel,
       cp AS comments_path, lp AS labels_path, cp IS NOT NULL AND lp IS NOT NULL AS ready,
       CASE WHEN ce IS NOT NULL AND le IS NOT NULL THEN greatest(ce, le) END AS released_event_id
FROM b
"""
