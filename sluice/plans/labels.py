"""Label mapping sheets: flags, per-language label lists, mapping documents, feed selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.blank import all_blank, blank_to_null, is_blank
from ..operators.combine import ordered_list
from ..operators.mapping import null_message
from ..operators.ordering import number_within
from ..operators.routing import anchored, classify, feed_is
from ..operators.store import append_to_audit, write_version
from ..session import work_dir
from ..sources.tables import directory_of, file_name, read_table
from . import duck as _d
from .markets import load_markets, load_routes
from .routing import _CLASSIFIED

# Fields that a label record must have, in the order of their checks.
LABEL_FIELDS = ("label_type", "original_id", "label_value")


def _rows(spark, data_dir):
    return read_table(spark, data_dir, "mapping_rows")


def normalize_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns as booleans: mandatory, sensitive, hash true only for YES; pii false only for NO."""
    def yes(c):
        return F.coalesce(F.upper(c) == "YES", F.lit(False))

    return _rows(spark, data_dir).select(
        "file_path", "row_no", yes("mandatory").alias("mandatory"),
        (~F.coalesce(F.upper("pii") == "NO", F.lit(False))).alias("pii"),
        yes("sensitive").alias("sensitive"), yes("hash").alias("hash"),
        F.coalesce("original_id", F.lit("")).alias("original_id"), F.coalesce("language", F.lit("")).alias("language"))


def labels_per_language(spark: SparkSession, data_dir: str, label_type: str = "category") -> DataFrame:
    """Distinct non-blank original ids of one label type per language, in first-seen order."""
    rows = _rows(spark, data_dir).where(F.col("label_type") == label_type)
    oid = F.when(~is_blank("original_id"), F.col("original_id"))
    firsts = rows.groupBy("language", oid.alias("oid")).agg(F.min(F.struct("file_path", "row_no")).alias("first"))
    return firsts.groupBy("language").agg(
        ordered_list(F.col("oid"), F.col("first")).alias("all_ids")).select(
        "language", F.filter("all_ids", lambda x: x.isNotNull()).alias("original_ids"))


def mapping_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per mapping file: lower-cased routing id and brand, and its rows in order."""
    rows = _rows(spark, data_dir)
    entry = F.struct("row_no", "locale", "language", "label_type", "original_id", "label_value")
    return rows.groupBy("file_path").agg(
        F.min_by(F.struct("routing_id", "brand"), "row_no").alias("head"),
        ordered_list(entry, F.col("row_no")).alias("mapping_table")).select(
        "file_path", F.lower("head.routing_id").alias("routing_id"), F.lower("head.brand").alias("brand"),
        "mapping_table")


def write_mapping_documents(spark: SparkSession, data_dir: str, target_root: str, version: str) -> str:
    """Write one JSON document per mapping file to the mapping collection as a new version."""
    docs = mapping_document(spark, data_dir).select(
        "file_path", F.to_json(F.struct("routing_id", "brand", F.col("mapping_table").alias("mappingTable")))
        .alias("body"))
    return write_version(docs, target_root, version)


def filter_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rows from the ca market's label feed (picked) and from all other feeds."""
    m = load_markets(spark, data_dir)["m_ca"]
    pattern = m.required_feeds[1].file_pattern
    p = F.col("file_path")
    picked = (file_name(p).rlike(anchored(pattern)) & (p.startswith(m.live_prefix) | p.startswith(m.dark_prefix)))
    return _rows(spark, data_dir).select("file_path", "row_no", picked.alias("picked"))


def label_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of every market's label files as a label record, with ``_error_field`` for its first blank mandatory field."""
    markets = load_markets(spark, data_dir)
    folders = {}
    for market in markets.values():
        tags = [F.lit(market.country).alias("country"), F.lit(market.owner).alias("owner"),
                F.array(*map(F.lit, market.brands)).cast("array<string>").alias("brands")]
        for channel in ("live", "dark"):
            folders.setdefault(market.prefix_of(channel), F.struct(F.lit(channel).alias("channel"), *tags))
    place = F
    for folder, tag in folders.items():
        place = place.when(directory_of(F.col("file_path")) == folder, tag)
    flags = {name: F.coalesce(F.upper(name) == "YES", F.lit(False)).alias(name) for name in ("mandatory", "sensitive", "hash")}
    flags["pii"] = (~F.coalesce(F.upper("pii") == "NO", F.lit(False))).alias("pii")
    error = F.coalesce(*[F.when(is_blank(name), F.lit(name)) for name in LABEL_FIELDS])
    return _rows(spark, data_dir).withColumn("_place", place).where(F.col("_place").isNotNull()).select(
        "file_path", "row_no", "_place.channel", F.lower("routing_id").alias("routing_id"), "locale",
        blank_to_null("language").alias("language"), "label_type", "original_id", "label_value",
        *[flags[name] for name in ("mandatory", "pii", "sensitive", "hash")], "_place.country", "_place.owner", "_place.brands",
        error.alias("_error_field"))


def load_label_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted label records of every market's label files; they serve other feeds and go to no collection.

    Rejected rows with their messages and the counts per file go to audit tables in the shared work folder.
    """
    found = label_candidates(spark, data_dir)
    bad = F.col("_error_field").isNotNull()
    numbered = number_within(found.select("file_path", "row_no", "channel", "_error_field"), ["file_path"], "row_no")
    rejects = numbered.where(bad).select(
        "file_path", F.col("row_no").alias("row"), "channel", F.lit("label").alias("entity"), F.col("_error_field").alias("field"), "item",
        F.format_string("sheet: 0, Item: %d, error: %s", "item", null_message(F.col("_error_field"))).alias("message"))
    report = found.groupBy("file_path").agg(F.count(F.lit(1)).alias("total"), F.count_if(~bad).alias("passed"), F.count_if(bad).alias("failed"))
    audit = work_dir(spark, "label-audit")
    append_to_audit(rejects, f"{audit}/rejects", "1")
    append_to_audit(report, f"{audit}/report", "1")
    return found.where(~bad).drop("_error_field")


def check_sheet_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected worksheets of listed feed files flagged empty or narrower than their mandatory fields.

    Expected sheets come from the notices (so listed files with no rows at all
    appear); shapes come from one aggregate over the worksheet rows.
    """
    expected_sheets = {"m_au": [(0, 3), (1, 2), (2, 2)], "m_fr": [(0, 4)], "m_jp": [(0, 2)]}
    markets = load_markets(spark, data_dir)
    notices = read_table(spark, data_dir, "feed_files").where(F.col("event_type").startswith("ObjectCreated"))
    cls = classify(notices, load_routes(spark, data_dir), markets)

    def sheets(expected: list[tuple[int, int]]):
        return F.array(*[F.struct(F.lit(s).alias("sheet"), F.lit(n).alias("mandatory")) for s, n in expected])

    is_label = feed_is(markets, lambda feed: "label" in feed.entities)
    sheet_list = F
    for mid, expected in expected_sheets.items():
        market = F.col("market_id") == mid
        sheet_list = sheet_list.when(market & is_label, sheets([(0, len(LABEL_FIELDS))])).when(market, sheets(expected))
    expected = cls.where("valid").select(F.col("path").alias("file_path"), sheet_list.alias("sheets")).distinct() \
        .select("file_path", F.explode("sheets").alias("s")).select("file_path", "s.sheet", "s.mandatory")
    rows = read_table(spark, data_dir, "sheet_rows").where((F.col("row_no") >= 1) & ~all_blank("cells"))
    shapes = rows.select("file_path", "sheet", "row_no", F.size("cells").alias("width")).dropDuplicates(
        ["file_path", "sheet", "row_no"]).groupBy("file_path", "sheet").agg(
        F.count(F.lit(1)).alias("data_rows"), F.max("width").alias("width"))
    labels = _rows(spark, data_dir)
    shapes = shapes.unionByName(labels.groupBy("file_path").agg(F.count(F.lit(1)).alias("data_rows")).select(
        "file_path", F.lit(0).alias("sheet"), "data_rows", F.lit(len(labels.columns) - 2).alias("width")))
    out = expected.join(shapes, ["file_path", "sheet"], "left").select(
        "file_path", F.col("sheet").cast("int"), F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
        F.coalesce("width", F.lit(0)).cast("int").alias("width"), F.col("mandatory").cast("int"))
    return out.withColumns({"empty": F.col("data_rows") == 0, "narrow": F.col("width") < F.col("mandatory")})


# ---------------------------------------------------------------------------
# Expected results in DuckDB SQL, over the raw tables registered by name.


NORMALIZE_FLAGS_SQL = """
SELECT file_path, row_no, coalesce(upper(mandatory) = 'YES', false) AS mandatory,
       NOT coalesce(upper(pii) = 'NO', false) AS pii, coalesce(upper(sensitive) = 'YES', false) AS sensitive,
       coalesce(upper(hash) = 'YES', false) AS hash, coalesce(original_id, '') AS original_id,
       coalesce(language, '') AS language
FROM mapping_rows
"""

LABELS_PER_LANGUAGE_SQL = f"""
WITH r AS (SELECT * FROM mapping_rows WHERE label_type = 'category'),
f AS (SELECT language, original_id, min((file_path, row_no)) AS first FROM r WHERE NOT {_d.blank('original_id')}
      GROUP BY language, original_id),
langs AS (SELECT DISTINCT language FROM r)
SELECT l.language, coalesce((SELECT list(original_id ORDER BY first) FROM f
                             WHERE f.language IS NOT DISTINCT FROM l.language), []) AS original_ids
FROM langs l
"""

MAPPING_DOCUMENT_SQL = """
SELECT file_path, lower(first(routing_id ORDER BY row_no)) AS routing_id, lower(first(brand ORDER BY row_no)) AS brand,
       list(struct_pack(row_no := row_no, locale := locale, language := language, label_type := label_type,
                        original_id := original_id, label_value := label_value) ORDER BY row_no) AS mapping_table
FROM mapping_rows GROUP BY file_path
"""

FILTER_BY_FEED_SQL = """
SELECT r.file_path, r.row_no,
  coalesce(regexp_matches(regexp_extract(r.file_path, '[^/]*$'), '^(?:' || m.required_feeds[2].file_pattern || ')')
           AND (starts_with(r.file_path, m.live_prefix) OR starts_with(r.file_path, m.dark_prefix)), false) AS picked
FROM mapping_rows r, (SELECT * FROM markets WHERE market_id = 'm_ca') m
"""

LOAD_LABEL_FEED_SQL = f"""
WITH place AS (SELECT live_prefix AS folder, 'live' AS channel, country, owner, brands FROM markets
               UNION ALL SELECT dark_prefix, 'dark', country, owner, brands FROM markets)
SELECT r.file_path, r.row_no, p.channel, lower(r.routing_id) AS routing_id, r.locale, {_d.nullif_blank('r.language')} AS language,
       r.label_type, r.original_id, r.label_value, coalesce(upper(r.mandatory) = 'YES', false) AS mandatory,
       NOT coalesce(upper(r.pii) = 'NO', false) AS pii, coalesce(upper(r.sensitive) = 'YES', false) AS sensitive,
       coalesce(upper(r.hash) = 'YES', false) AS hash, p.country, p.owner, p.brands
FROM mapping_rows r JOIN place p ON p.folder = regexp_extract(r.file_path, '^(.*/)?', 0)
WHERE NOT ({_d.blank('r.label_type')} OR {_d.blank('r.original_id')} OR {_d.blank('r.label_value')})
"""


CHECK_SHEET_SHAPE_SQL = f"""
WITH paths AS (SELECT DISTINCT c.path, CASE WHEN list_contains(m.required_feeds[c.feed_no + 1].entities, 'label')
                                            THEN 'label' ELSE c.market_id END AS market_id
               FROM {_CLASSIFIED} c JOIN markets m ON m.market_id = c.market_id
               WHERE feed_no IS NOT NULL AND starts_with(event_type, 'ObjectCreated')
                 AND c.market_id IN ('m_au', 'm_fr', 'm_jp')),
sheets AS (SELECT * FROM (VALUES ('m_au', 0, 3), ('m_au', 1, 2), ('m_au', 2, 2), ('m_fr', 0, 4), ('m_jp', 0, 2), ('label', 0, 3))
           v(market_id, sheet, mandatory)),
shape AS (SELECT file_path, sheet, count(*) AS data_rows, max(len(cells)) AS width FROM {_d.sheet_rows('', None)} r
          GROUP BY file_path, sheet
          UNION ALL SELECT file_path, 0, count(*), 11 FROM mapping_rows GROUP BY file_path)
SELECT p.path AS file_path, CAST(s.sheet AS INTEGER) AS sheet, coalesce(sh.data_rows, 0) AS data_rows,
       CAST(coalesce(sh.width, 0) AS INTEGER) AS width, CAST(s.mandatory AS INTEGER) AS mandatory,
       coalesce(sh.data_rows, 0) = 0 AS empty, coalesce(sh.width, 0) < s.mandatory AS narrow
FROM paths p JOIN sheets s ON s.market_id = p.market_id
LEFT JOIN shape sh ON sh.file_path = p.path AND sh.sheet = s.sheet
"""
