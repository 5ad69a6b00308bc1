"""Feed load jobs and their reports.

Each ``load_*`` job reads one market's feed table and returns the accepted,
stamped records. The report jobs combine the eight loads: counts per file,
the consolidated reject log, per-entity summaries, and where each entity is
written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.blank import all_blank
from ..operators.mapping import field_error, null_message
from ..sources.channels import channel_column
from ..sources.tables import read_table
from . import duck
from .feeds import (BOOKS, CAR, COMMENT, DEPENDENT, FEEDS, JPCAR, LEDGER, OCCUPATION, PERSON, FeedLoad,
                    load_feed)
from .markets import load_markets

# Collection that receives each entity.
COLLECTIONS = {
    "person": "person", "occupation": "occupation", "dependent": "dependent", "automobile": "automobile",
    "car": "car", "jpcar": "jpcar", "books": "books", "ledger": "ledger",
}


def load_person_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted au person records: id, names, gender, age, market tags and a document id."""
    return load_feed(spark, data_dir, PERSON).accepted


def load_occupation_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted au occupation records (worksheet 1), not joined to persons."""
    return load_feed(spark, data_dir, OCCUPATION).accepted


def load_dependent_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted au dependent records (worksheet 2) with an integer member count."""
    return load_feed(spark, data_dir, DEPENDENT).accepted


def load_comment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted ca comment records parsed from comma-separated text."""
    return load_feed(spark, data_dir, COMMENT).accepted


def load_car_listing_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted fr car listings; integer fields that fail conversion stay null."""
    return load_feed(spark, data_dir, CAR).accepted


def load_jpcar_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted jp car stock records with two integer fields."""
    return load_feed(spark, data_dir, JPCAR).accepted


def load_book_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted us catalogue books, one per catalog.book element."""
    return load_feed(spark, data_dir, BOOKS).accepted


def load_ledger_fixed_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted nz ledger lines sliced by position."""
    return load_feed(spark, data_dir, LEDGER).accepted


def all_loads(spark: SparkSession, data_dir: str) -> list[FeedLoad]:
    """The eight feed loads, sharing one read of the market configuration."""
    markets = load_markets(spark, data_dir)
    return [load_feed(spark, data_dir, job, markets) for job in FEEDS.values()]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def sheet_outcomes(spark: SparkSession, data_dir: str, markets=None) -> DataFrame:
    """Outcome of every worksheet candidate of all sheet feeds from one scan and one dedup.

    Each row is assigned to its feed by path prefix and sheet, and its first
    failing field is picked by the feed's mapping, all in one projection.
    """
    markets = markets or load_markets(spark, data_dir)
    jobs = [j for j in FEEDS.values() if j.source == "sheet"]
    hits = [(j, F.col("file_path").startswith(markets[j.market_id].path_prefix) & (F.col("sheet") == j.sheet))
            for j in jobs]
    rows = read_table(spark, data_dir, "sheet_rows").where(
        (F.col("row_no") >= 1) & reduce(lambda a, b: a | b, [h for _, h in hits]))
    rows = rows.dropDuplicates(["file_path", "sheet", "row_no"]).where(~all_blank("cells"))
    entity, error = F, F
    for j, h in hits:
        entity, error = entity.when(h, F.lit(j.entity)), error.when(h, field_error(j.fields))
    return rows.select("file_path", entity.alias("entity"), F.col("row_no").alias("row"),
                       channel_column("file_path"), error.alias("_error_field")).where(F.col("entity").isNotNull())


def candidate_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate row of every feed: file, entity, row, channel and first failing field."""
    markets = load_markets(spark, data_dir)
    others = [
        load_feed(spark, data_dir, job, markets).candidates.select(
            "file_path", F.lit(job.entity).alias("entity"), F.col(job.row_col).cast("bigint").alias("row"),
            "channel", "_error_field")
        for job in FEEDS.values() if job.source != "sheet"
    ]
    return _union([sheet_outcomes(spark, data_dir, markets), *others])


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and entity: candidate, accepted and rejected row counts."""
    bad = F.col("_error_field").isNotNull()
    return candidate_outcomes(spark, data_dir).groupBy("file_path", "entity").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(~bad).alias("passed"), F.count_if(bad).alias("failed"))


def reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected candidate with its entity, first blank mandatory field and message."""
    return candidate_outcomes(spark, data_dir).where(F.col("_error_field").isNotNull()).select(
        "file_path", "entity", "row", F.col("_error_field").alias("field"),
        null_message(F.col("_error_field")).alias("message"))


def merge_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file report lines plus one summed line per entity (file_path null)."""
    rep = load_report(spark, data_dir)
    rolled = rep.rollup("entity", "file_path").agg(
        F.sum("total").alias("total"), F.sum("passed").alias("passed"), F.sum("failed").alias("failed"),
        F.grouping_id().alias("_g"))
    return rolled.where(F.col("_g") < 2).select(
        "entity", "file_path", F.col("total").cast("bigint").alias("total"),
        F.col("passed").cast("bigint").alias("passed"), F.col("failed").cast("bigint").alias("failed"),
        F.format_string("Passed : %d, Failed: %d", "passed", "failed").alias("summary"))


def route_to_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records each ``<channel>/<collection>`` target receives from the eight loads."""
    outcomes = candidate_outcomes(spark, data_dir).where(F.col("_error_field").isNull())
    coll = F.create_map(*[x for kv in COLLECTIONS.items() for x in map(F.lit, kv)])[F.col("entity")]
    return outcomes.groupBy("channel", coll.alias("collection")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.concat_ws("/", "channel", "collection").alias("target"), "channel", "collection", "rows")


def market_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market and channel: files with candidates and summed total, passed, failed."""
    markets = load_markets(spark, data_dir)
    rep = load_report(spark, data_dir)
    m_id, chan = F.when(F.lit(False), F.lit(None).cast("string")), F.when(F.lit(False), F.lit(None).cast("string"))
    for m in markets.values():
        for ch in ("live", "dark"):
            hit = F.col("file_path").startswith(m.prefix_of(ch))
            m_id, chan = m_id.when(hit, F.lit(m.market_id)), chan.when(hit, F.lit(ch))
    return rep.select(m_id.alias("market_id"), chan.alias("channel"), "file_path", "total", "passed", "failed") \
        .where(F.col("market_id").isNotNull()).groupBy("market_id", "channel").agg(
            F.count_distinct("file_path").alias("files"), F.sum("total").cast("bigint").alias("total"),
            F.sum("passed").cast("bigint").alias("passed"), F.sum("failed").cast("bigint").alias("failed"))


# ---------------------------------------------------------------------------
# Expected results in DuckDB SQL, over the raw tables registered by name.

def _market_sql(market_id: str) -> str:
    return (f"(SELECT brands, owner, country, language, country || '_' || CASE WHEN multilanguage THEN "
            f"coalesce(language, '') || '_' ELSE '' END || owner || '_' || coalesce(id_prefix, '') AS prefix "
            f"FROM markets WHERE market_id = '{market_id}')")


def _feed_sql(job, source: str, value_of) -> str:
    """SELECT of accepted records for a feed whose raw values come from ``value_of(field)``."""
    row = job.row_col
    mand = [duck.blank(value_of(f)) for f in job.fields if f.mandatory]
    conv = {"string": duck.nullif_blank, "int": duck.to_int, "float": duck.to_float, "raw": lambda x: x}
    cols = {f.target: conv[f.kind](value_of(f)) for f in job.fields}
    cols["file_path"], cols[row] = "s.file_path", f"s.{row}"
    cols["channel"] = duck.channel("s.file_path")
    cols["_id"] = f"(m.prefix || substr(sha256(s.file_path || '#' || CAST(s.{row} AS VARCHAR)), 1, 32))"
    if job.entity == "person":
        cols["full_name"] = f"{cols['first_name']} || ' ' || {cols['last_name']}"
    for tag in ("country", "owner", "brands", "language"):
        cols[tag] = f"m.{tag}"
    select = ", ".join(f"{cols[c]} AS {c}" for c in job.columns)
    return f"SELECT {select} FROM {source} s, {_market_sql(job.market_id)} m WHERE NOT ({' OR '.join(mand)})"


def _sheet_feed_sql(job, prefix: str) -> str:
    return _feed_sql(job, duck.sheet_rows(prefix, job.sheet), lambda f: f"s.cells[{f.source + 1}]")


LOAD_PERSON_FEED_SQL = _sheet_feed_sql(PERSON, "acme/au/")
LOAD_OCCUPATION_FEED_SQL = _sheet_feed_sql(OCCUPATION, "acme/au/")
LOAD_DEPENDENT_FEED_SQL = _sheet_feed_sql(DEPENDENT, "acme/au/")
LOAD_CAR_LISTING_FEED_SQL = _sheet_feed_sql(CAR, "kestrel/fr/")
LOAD_JPCAR_FEED_SQL = _sheet_feed_sql(JPCAR, "kestrel/jp/")


def _comment_source() -> str:
    rec = duck.record("line")
    return (f"(SELECT file_path, line_no, {duck.fields('line')} AS f FROM comment_lines "
            f"WHERE line_no >= 1 AND length({rec}) > 0 AND starts_with(file_path, 'acme/ca/'))")


LOAD_COMMENT_FEED_SQL = _feed_sql(COMMENT, _comment_source(), lambda f: f"s.f[{int(f.source[1:]) + 1}]")


def _ledger_source() -> str:
    def cut(a, n):
        return f"CASE WHEN length(value) > {a} THEN substr(value, {a + 1}, {n}) END"
    return (f"(SELECT file_path, line_no, {cut(0, 6)} AS f_account, {cut(6, 12)} AS f_name, "
            f"{cut(18, 8)} AS f_amount FROM fixed_lines WHERE starts_with(file_path, 'acme/nz/') "
            f"AND NOT (line_no = 0 AND starts_with(value, 'ID ')))")


LOAD_LEDGER_FIXED_WIDTH_SQL = _feed_sql(LEDGER, _ledger_source(), lambda f: f"s.{f.source}")


def quarantine_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected candidate of the eight loads with its item number and quarantine message."""
    return _union([ld.rejects_with_messages() for ld in all_loads(spark, data_dir)])


def _book_source() -> str:
    joined = ("CASE WHEN len(list_filter(authors, lambda a: a IS NOT NULL)) > 0 THEN "
              "array_to_string(list_filter(authors, lambda a: a IS NOT NULL), ', ') END")
    return (f"(SELECT file_path, element_no, {joined} AS b_author, title AS b_title, genre AS b_genre, "
            f"price AS b_price, publish_date AS b_publish_date, description AS b_description "
            f"FROM {duck.books()} x WHERE starts_with(file_path, 'norvale/us/'))")


LOAD_BOOK_CATALOG_SQL = _feed_sql(BOOKS, _book_source(), lambda f: f"s.{f.source}")


def _outcomes_sql() -> str:
    """Every candidate of the eight feeds with its first failing field, as SQL."""
    sources = {
        "person": (duck.sheet_rows("acme/au/", 0), lambda f: f"s.cells[{f.source + 1}]"),
        "occupation": (duck.sheet_rows("acme/au/", 1), lambda f: f"s.cells[{f.source + 1}]"),
        "dependent": (duck.sheet_rows("acme/au/", 2), lambda f: f"s.cells[{f.source + 1}]"),
        "car": (duck.sheet_rows("kestrel/fr/", 0), lambda f: f"s.cells[{f.source + 1}]"),
        "jpcar": (duck.sheet_rows("kestrel/jp/", 0), lambda f: f"s.cells[{f.source + 1}]"),
        "automobile": (_comment_source(), lambda f: f"s.f[{int(f.source[1:]) + 1}]"),
        "books": (_book_source(), lambda f: f"s.{f.source}"),
        "ledger": (_ledger_source(), lambda f: f"s.{f.source}"),
    }
    parts = []
    for entity, (src, value_of) in sources.items():
        job = FEEDS[entity]
        err = " ".join(f"WHEN {duck.blank(value_of(f))} THEN '{f.name}'" for f in job.fields if f.mandatory)
        parts.append(f"SELECT s.file_path, '{entity}' AS entity, CAST(s.{job.row_col} AS BIGINT) AS row, "
                     f"{duck.channel('s.file_path')} AS channel, CASE {err} END AS error_field FROM {src} s")
    return " UNION ALL ".join(parts)


LOAD_REPORT_SQL = f"""
SELECT file_path, entity, count(*) AS total, count(*) FILTER (WHERE error_field IS NULL) AS passed,
       count(*) FILTER (WHERE error_field IS NOT NULL) AS failed
FROM ({_outcomes_sql()}) o GROUP BY file_path, entity
"""

REJECT_LOG_SQL = f"""
SELECT file_path, entity, row, error_field AS field, 'Field ''' || error_field || ''' cannot be NULL.' AS message
FROM ({_outcomes_sql()}) o WHERE error_field IS NOT NULL
"""

MERGE_REPORTS_SQL = f"""
WITH r AS ({LOAD_REPORT_SQL}),
u AS (SELECT entity, file_path, total, passed, failed FROM r
      UNION ALL SELECT entity, NULL, sum(total), sum(passed), sum(failed) FROM r GROUP BY entity)
SELECT entity, file_path, CAST(total AS BIGINT) AS total, CAST(passed AS BIGINT) AS passed,
       CAST(failed AS BIGINT) AS failed, 'Passed : ' || passed || ', Failed: ' || failed AS summary FROM u
"""

ROUTE_TO_COLLECTIONS_SQL = f"""
SELECT channel || '/' || entity AS target, channel, entity AS collection, count(*) AS rows
FROM ({_outcomes_sql()}) o WHERE error_field IS NULL GROUP BY channel, entity
"""

MARKET_LOAD_SUMMARY_SQL = f"""
WITH r AS ({LOAD_REPORT_SQL}),
p AS (SELECT market_id, 'live' AS channel, live_prefix AS prefix FROM markets
      UNION ALL SELECT market_id, 'dark', dark_prefix FROM markets)
SELECT p.market_id, p.channel, count(DISTINCT r.file_path) AS files, CAST(sum(total) AS BIGINT) AS total,
       CAST(sum(passed) AS BIGINT) AS passed, CAST(sum(failed) AS BIGINT) AS failed
FROM r JOIN p ON starts_with(r.file_path, p.prefix) GROUP BY p.market_id, p.channel
"""

QUARANTINE_LOG_SQL = f"""
WITH o AS ({_outcomes_sql()}),
n AS (SELECT *, row_number() OVER (PARTITION BY file_path, entity ORDER BY row) AS item FROM o)
SELECT file_path, row, channel, entity, error_field AS field, item,
       'sheet: ' || CASE entity WHEN 'occupation' THEN '1' WHEN 'dependent' THEN '2' WHEN 'books' THEN 'catalog.book'
                                ELSE '0' END
       || ', Item: ' || item || ', error: Field ''' || error_field || ''' cannot be NULL.' AS message
FROM n WHERE error_field IS NOT NULL
"""
