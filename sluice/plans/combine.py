"""Joins, merges and ordering across the au workbook sheets and between feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.blank import is_blank
from ..functions.document import full_name
from ..operators import combine as C
from ..operators.ordering import (BLOCK_ROWS, file_day, file_times, first_per_key, number_within, running_total,
                                  with_file_order)
from ..sources.tables import read_table, sheet_data_rows
from ..sources.xml import parse_book
from . import duck as _d
from .feeds import DEPENDENT, OCCUPATION, PERSON, load_feed
from .loads import LOAD_DEPENDENT_FEED_SQL, LOAD_OCCUPATION_FEED_SQL, LOAD_PERSON_FEED_SQL, sheet_outcomes
from .markets import load_markets

AU = "acme/au/"
MERGED = ["first_name", "last_name", "gender", "age"]


def _loads(spark, data_dir):
    markets = load_markets(spark, data_dir)
    return (load_feed(spark, data_dir, PERSON, markets).accepted,
            load_feed(spark, data_dir, OCCUPATION, markets).accepted,
            load_feed(spark, data_dir, DEPENDENT, markets).accepted)


def _notices(spark, data_dir):
    return read_table(spark, data_dir, "feed_files")


def match_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (occupation row, person row) pair of a workbook with exactly equal non-blank ids."""
    rows = sheet_data_rows(spark, data_dir, AU, None)
    key = F.get(F.col("cells"), 0)
    parents = rows.where((F.col("sheet") == 0) & ~is_blank(key)).select(
        "file_path", F.col("row_no").alias("parent_row_no"), key.alias("id"))
    children = rows.where((F.col("sheet") == 1) & ~is_blank(key)).select(
        "file_path", F.col("row_no").alias("child_row_no"), key.alias("id"))
    return children.join(parents, ["file_path", "id"]).select("file_path", "child_row_no", "parent_row_no", "id")


def orphan_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupation rows whose id matches no person row of the same workbook."""
    rows = sheet_data_rows(spark, data_dir, AU, None)
    key = F.get(F.col("cells"), 0)
    parents = rows.where((F.col("sheet") == 0) & ~is_blank(key)).select("file_path", key.alias("id"))
    children = rows.where(F.col("sheet") == 1).select("file_path", "row_no", key.alias("id"))
    return children.join(parents, ["file_path", "id"], "left_anti").select("file_path", "row_no", "id")


def nest_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted au person with its workbook's valid occupations of the same id, in row order."""
    persons, occ, _ = _loads(spark, data_dir)
    out = C.nest_children(persons.select("file_path", "row_no", "id"), occ, ["file_path", "id"],
                          "occupation", "row_no", "occupations")
    return out.select("file_path", "row_no", "id", "occupations")


def attach_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted au person with a household record from the dependent sheet."""
    persons, _, deps = _loads(spark, data_dir)
    out = C.attach_struct(persons.select("file_path", "row_no", "id"), deps, ["file_path", "id"], ["members"],
                          "row_no", "household")
    return out.select("file_path", "row_no", "id", "household")


def attach_at_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted au person's occupations placed at profile.work.occupations."""
    nested = nest_children(spark, data_dir)
    placed = C.attach_at_path(nested, "profile", "work.occupations", F.col("occupations"))
    return placed.select("file_path", "row_no", "id", "profile")


def person_with_household(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete au person document: fields, occupation list and household record."""
    persons, occ, deps = _loads(spark, data_dir)
    keys = ["file_path", "id"]
    base = persons.select("file_path", "row_no", "channel", "id", "full_name", "age")
    with_occ = C.nest_children(base, occ, keys, "occupation", "row_no", "occupations")
    full = C.attach_struct(with_occ, deps, keys, ["members"], "row_no", "household")
    return full.select("file_path", "row_no", "channel", "id", "full_name", "age", "occupations", "household")


def ordered_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """au occupation rows left-joined to dependent rows of the same workbook on id."""
    rows = sheet_data_rows(spark, data_dir, AU, None, drop_blank=False)
    c0, c1 = F.get(F.col("cells"), 0), F.get(F.col("cells"), 1)
    left = rows.where(F.col("sheet") == 1).select("file_path", "row_no", c0.alias("id"), c1.alias("occupation"))
    right = rows.where(F.col("sheet") == 2).select("file_path", F.col("row_no").alias("right_row_no"),
                                                   c0.alias("id"), c1.alias("members"))
    return left.join(right, ["file_path", "id"], "left").select(
        "file_path", "row_no", "id", "occupation", "right_row_no", "members")


def _ordered_persons(spark, data_dir):
    persons, _, _ = _loads(spark, data_dir)
    return with_file_order(persons, _notices(spark, data_dir), "row_no")


def enrich_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank gender and age of each au person filled from the earliest record of the same person."""
    recs = _ordered_persons(spark, data_dir).select("file_path", "row_no", "channel", "id", "gender", "age", "_order")
    return C.fill_from_group(recs, ["channel", "id"], ["gender", "age"], "_order").drop("_order")


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """One au person per (channel, id), later files taking priority field by field."""
    merged = C.merge_by_key(_ordered_persons(spark, data_dir), ["channel", "id"], MERGED, "_order",
                            count="sources")
    return merged.select("channel", "id", *MERGED, full_name(F.col("first_name"), F.col("last_name"))
                         .alias("full_name"), "sources")


def dark_live_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged (dark) against live au persons after merging each channel: only_dark, only_live, same, changed."""
    merged = merge_feeds(spark, data_dir)
    dark = merged.where(F.col("channel") == "dark").select("id", *[F.col(f).alias(f"d_{f}") for f in MERGED],
                                                          F.lit(True).alias("_d"))
    live = merged.where(F.col("channel") == "live").select("id", *[F.col(f).alias(f"l_{f}") for f in MERGED],
                                                          F.lit(True).alias("_l"))
    both = dark.join(live, "id", "full")
    differs = [F.when(~F.col(f"d_{f}").eqNullSafe(F.col(f"l_{f}")), F.lit(f)) for f in MERGED]
    changed = F.array_compact(F.array(*differs))
    status = (F.when(F.col("_l").isNull(), F.lit("only_dark")).when(F.col("_d").isNull(), F.lit("only_live"))
              .when(F.size(changed) == 0, F.lit("same")).otherwise(F.lit("changed")))
    return both.select("id", status.alias("status"),
                       F.when(status == "changed", changed).otherwise(F.array().cast("array<string>"))
                       .alias("changed_fields"))


def deep_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """us books merged by id attribute: authors concatenate, series merge per field, scalars keep the last."""
    books = read_table(spark, data_dir, "book_elements").select("file_path", "element_no", parse_book("xml").alias("b"))
    flat = books.select("file_path", "element_no", "b.*")
    ordered = with_file_order(flat, _notices(spark, data_dir), "element_no")
    scalars = ["title", "genre", "price", "publish_date", "description", "series_name", "series_index"]
    keyed = ordered.where(F.col("id").isNotNull())
    merged = C.merge_by_key(keyed, ["id"], scalars, "_order", lists=["authors"], count="elements") \
        .join(keyed.groupBy("id").agg(F.bool_or("has_series").alias("has_series")), "id")
    loose = ordered.where(F.col("id").isNull()).select("id", *scalars, "authors", F.lit(1).cast("bigint")
                                                       .alias("elements"), "has_series")
    series = F.when(F.col("has_series"), F.struct(F.col("series_name").alias("name"),
                                                  F.col("series_index").alias("index")))
    return merged.unionByName(loose).select("id", "authors", "title", "genre", "price", "publish_date",
                                            "description", series.alias("series"), "elements")


def dedupe_unique_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first accepted au person record per (channel, id) in file order."""
    return first_per_key(_ordered_persons(spark, data_dir), ["channel", "id"], "_order", ["file_path", "row_no"])


def dedupe_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per au workbook, the first occupation row per id and occupation, ignoring case."""
    _, occ, _ = _loads(spark, data_dir)
    keyed = occ.withColumns({"_uid": F.upper("id"), "_uocc": F.upper("occupation")})
    return first_per_key(keyed, ["file_path", "_uid", "_uocc"], "row_no", ["row_no", "id", "occupation"]) \
        .select("file_path", "row_no", "id", "occupation")


def group_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All accepted au person records per (channel, id) in load order, with their count."""
    recs = _ordered_persons(spark, data_dir)
    member = F.struct("file_path", "row_no")
    return recs.groupBy("channel", "id").agg(C.ordered_list(member, F.col("_order")).alias("members"),
                                              F.count(F.lit(1)).alias("n"))


def order_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sequence of all au records per channel: file order, then sheet priority, then row.

    The sequence is a per-channel rank, computed without a channel-wide sort:
    rows are numbered within (file, entity) by blocks, and each (file,
    entity) gets the count of everything before it from a small table of
    per-file counts.
    """
    priority = {"person": 0, "occupation": 1, "dependent": 2}
    outcomes = sheet_outcomes(spark, data_dir).where(
        F.col("_error_field").isNull() & F.col("entity").isin(*priority))
    prio = F.create_map(*[F.lit(x) for kv in priority.items() for x in kv])[F.col("entity")]
    recs = outcomes.select("channel", "file_path", F.col("row").alias("row_no"), "entity", prio.alias("priority"))
    times = file_times(_notices(spark, data_dir))
    numbered = number_within(recs, ["channel", "file_path", "priority"], "row_no", out="_in", start=0,
                             block=BLOCK_ROWS)
    counts = recs.groupBy("channel", "file_path", "priority").agg(F.count(F.lit(1)).alias("_n")) \
        .join(times, "file_path", "left")
    offsets = running_total(counts, ["channel"], file_day(), ["file_time", "file_path", "priority"], F.col("_n"), "_off") \
        .select("channel", "file_path", "priority", "_off")
    return numbered.join(offsets, ["channel", "file_path", "priority"]).select(
        "channel", "entity", "file_path", "row_no", (F.col("_off") + F.col("_in") + 1).cast("bigint").alias("seq"))


def adjust_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per au workbook person report with records dropped by the first-per-id rule moved to failed."""
    ld = load_feed(spark, data_dir, PERSON)
    bad = F.col("_error_field").isNotNull()
    rep = ld.candidates.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(~bad).alias("passed"),
        F.count_distinct(F.when(~bad, F.col("id"))).alias("_ids"))
    rule = (F.col("passed") - F.col("_ids")).cast("bigint")
    return rep.select("file_path", "total", (F.col("passed") - rule).alias("passed"),
                      (F.col("total") - F.col("passed") + rule).alias("failed"), rule.alias("rule_rejected"))


# ---------------------------------------------------------------------------
# Expected results in DuckDB SQL, over the raw tables registered by name.


_TIMES = ("t AS (SELECT path, max(modification_time) AS ft FROM feed_files "
          "WHERE starts_with(event_type, 'ObjectCreated') GROUP BY path)")
_ORDERED = (f"p AS ({LOAD_PERSON_FEED_SQL}), {_TIMES}, "
            "o AS (SELECT p.*, t.ft FROM p LEFT JOIN t ON t.path = p.file_path)")
_FILE_ORDER = "ft ASC NULLS LAST, file_path, row_no"

MERGE_FEEDS_SQL = f"""
WITH {_ORDERED}, m AS (
  SELECT channel, id,
    last(first_name ORDER BY {_FILE_ORDER}) FILTER (WHERE first_name IS NOT NULL) AS first_name,
    last(last_name ORDER BY {_FILE_ORDER}) FILTER (WHERE last_name IS NOT NULL) AS last_name,
    last(gender ORDER BY {_FILE_ORDER}) FILTER (WHERE gender IS NOT NULL) AS gender,
    last(age ORDER BY {_FILE_ORDER}) FILTER (WHERE age IS NOT NULL) AS age,
    count(*) AS sources
  FROM o GROUP BY channel, id)
SELECT channel, id, first_name, last_name, first_name || ' ' || last_name AS full_name, gender, age, sources FROM m
"""

ENRICH_JOIN_SQL = f"""
WITH {_ORDERED}, f AS (
  SELECT channel, id,
    first(gender ORDER BY {_FILE_ORDER}) FILTER (WHERE gender IS NOT NULL) AS g,
    first(age ORDER BY {_FILE_ORDER}) FILTER (WHERE age IS NOT NULL) AS a
  FROM o GROUP BY channel, id)
SELECT o.file_path, o.row_no, o.channel, o.id, coalesce(o.gender, f.g) AS gender, coalesce(o.age, f.a) AS age
FROM o JOIN f ON f.channel = o.channel AND f.id = o.id
"""

DEDUPE_UNIQUE_BY_SQL = f"""
WITH {_ORDERED}
SELECT channel, id, first(file_path ORDER BY {_FILE_ORDER}) AS file_path, first(row_no ORDER BY {_FILE_ORDER}) AS row_no
FROM o GROUP BY channel, id
"""

GROUP_RECORDS_SQL = f"""
WITH {_ORDERED}
SELECT channel, id, list(struct_pack(file_path := file_path, row_no := row_no) ORDER BY {_FILE_ORDER}) AS members,
       count(*) AS n
FROM o GROUP BY channel, id
"""

DARK_LIVE_DIFF_SQL = f"""
WITH m AS ({MERGE_FEEDS_SQL}),
d AS (SELECT * FROM m WHERE channel = 'dark'), l AS (SELECT * FROM m WHERE channel = 'live'),
j AS (
  SELECT coalesce(d.id, l.id) AS id, d.id IS NOT NULL AS in_d, l.id IS NOT NULL AS in_l,
    list_filter([CASE WHEN d.first_name IS DISTINCT FROM l.first_name THEN 'first_name' END,
                 CASE WHEN d.last_name IS DISTINCT FROM l.last_name THEN 'last_name' END,
                 CASE WHEN d.gender IS DISTINCT FROM l.gender THEN 'gender' END,
                 CASE WHEN d.age IS DISTINCT FROM l.age THEN 'age' END], lambda x: x IS NOT NULL) AS diff
  FROM d FULL JOIN l ON d.id = l.id)
SELECT id, CASE WHEN NOT in_l THEN 'only_dark' WHEN NOT in_d THEN 'only_live' WHEN len(diff) = 0 THEN 'same'
                ELSE 'changed' END AS status,
       CASE WHEN in_l AND in_d AND len(diff) > 0 THEN diff ELSE [] END AS changed_fields
FROM j
"""

NEST_CHILDREN_SQL = f"""
WITH p AS ({LOAD_PERSON_FEED_SQL}), c AS ({LOAD_OCCUPATION_FEED_SQL}),
l AS (SELECT file_path, id, list(occupation ORDER BY row_no) AS occ FROM c GROUP BY file_path, id)
SELECT p.file_path, p.row_no, p.id, coalesce(l.occ, []) AS occupations
FROM p LEFT JOIN l ON l.file_path = p.file_path AND l.id = p.id
"""

ATTACH_STRUCT_SQL = f"""
WITH p AS ({LOAD_PERSON_FEED_SQL}), c AS ({LOAD_DEPENDENT_FEED_SQL}),
h AS (SELECT file_path, id, last(members ORDER BY row_no) FILTER (WHERE members IS NOT NULL) AS members
      FROM c GROUP BY file_path, id)
SELECT p.file_path, p.row_no, p.id,
       CASE WHEN h.id IS NOT NULL THEN struct_pack(members := h.members) END AS household
FROM p LEFT JOIN h ON h.file_path = p.file_path AND h.id = p.id
"""

ATTACH_AT_PATH_SQL = f"""
SELECT file_path, row_no, id, struct_pack(work := struct_pack(occupations := occupations)) AS profile
FROM ({NEST_CHILDREN_SQL}) n
"""

PERSON_WITH_HOUSEHOLD_SQL = f"""
WITH p AS ({LOAD_PERSON_FEED_SQL}), n AS ({NEST_CHILDREN_SQL}), a AS ({ATTACH_STRUCT_SQL})
SELECT p.file_path, p.row_no, p.channel, p.id, p.full_name, p.age, n.occupations, a.household
FROM p JOIN n ON n.file_path = p.file_path AND n.row_no = p.row_no
       JOIN a ON a.file_path = p.file_path AND a.row_no = p.row_no
"""

MATCH_CHILDREN_SQL = f"""
WITH r AS {_d.sheet_rows('acme/au/', None)},
par AS (SELECT file_path, row_no, cells[1] AS id FROM r WHERE sheet = 0 AND NOT {_d.blank('cells[1]')}),
chi AS (SELECT file_path, row_no, cells[1] AS id FROM r WHERE sheet = 1 AND NOT {_d.blank('cells[1]')})
SELECT chi.file_path, chi.row_no AS child_row_no, par.row_no AS parent_row_no, chi.id
FROM chi JOIN par ON par.file_path = chi.file_path AND par.id = chi.id
"""

ORDERED_LEFT_JOIN_SQL = f"""
WITH r AS {_d.raw_sheet_rows('acme/au/', None)}
SELECT l.file_path, l.row_no, l.cells[1] AS id, l.cells[2] AS occupation, rr.row_no AS right_row_no,
       rr.cells[2] AS members
FROM (SELECT * FROM r WHERE sheet = 1) l
LEFT JOIN (SELECT * FROM r WHERE sheet = 2) rr ON rr.file_path = l.file_path AND rr.cells[1] = l.cells[1]
"""

DEDUPE_BY_KEYS_SQL = f"""
WITH c AS ({LOAD_OCCUPATION_FEED_SQL}),
k AS (SELECT *, row_number() OVER (PARTITION BY file_path, upper(id), upper(occupation) ORDER BY row_no) AS rn FROM c)
SELECT file_path, row_no, id, occupation FROM k WHERE rn = 1
"""

ORDER_BY_PRIORITY_SQL = f"""
WITH {_TIMES},
r AS (SELECT channel, 'person' AS entity, file_path, row_no, 0 AS priority FROM ({LOAD_PERSON_FEED_SQL})
      UNION ALL SELECT channel, 'occupation', file_path, row_no, 1 FROM ({LOAD_OCCUPATION_FEED_SQL})
      UNION ALL SELECT channel, 'dependent', file_path, row_no, 2 FROM ({LOAD_DEPENDENT_FEED_SQL}))
SELECT channel, entity, file_path, row_no,
       row_number() OVER (PARTITION BY channel ORDER BY t.ft ASC NULLS LAST, file_path, priority, row_no) AS seq
FROM r LEFT JOIN t ON t.path = r.file_path
"""

ADJUST_REPORT_SQL = f"""
WITH c AS (SELECT file_path, cells[1] AS id,
                  NOT ({_d.blank('cells[1]')} OR {_d.blank('cells[2]')} OR {_d.blank('cells[3]')}) AS ok
           FROM {_d.sheet_rows('acme/au/', 0)} r),
g AS (SELECT file_path, count(*) AS total, count(*) FILTER (WHERE ok) AS passed,
             count(DISTINCT id) FILTER (WHERE ok) AS ids FROM c GROUP BY file_path)
SELECT file_path, total, ids AS passed, total - ids AS failed, passed - ids AS rule_rejected FROM g
"""

ORPHAN_CHILDREN_SQL = f"""
WITH r AS {_d.sheet_rows('acme/au/', None)},
par AS (SELECT DISTINCT file_path, cells[1] AS id FROM r WHERE sheet = 0 AND NOT {_d.blank('cells[1]')})
SELECT c.file_path, c.row_no, c.cells[1] AS id FROM r c
WHERE c.sheet = 1 AND NOT EXISTS (SELECT 1 FROM par WHERE par.file_path = c.file_path AND par.id = c.cells[1])
"""

DEEP_MERGE_SQL = f"""
WITH {_TIMES}, b AS (SELECT x.*, t.ft FROM {_d.books()} x LEFT JOIN t ON t.path = x.file_path),
k AS (
  SELECT id, flatten(list(authors ORDER BY ft ASC NULLS LAST, file_path, element_no)) AS authors,
    last(title ORDER BY ft ASC NULLS LAST, file_path, element_no) FILTER (WHERE title IS NOT NULL) AS title,
    last(genre ORDER BY ft ASC NULLS LAST, file_path, element_no) FILTER (WHERE genre IS NOT NULL) AS genre,
    last(price ORDER BY ft ASC NULLS LAST, file_path, element_no) FILTER (WHERE price IS NOT NULL) AS price,
    last(publish_date ORDER BY ft ASC NULLS LAST, file_path, element_no) FILTER (WHERE publish_date IS NOT NULL)
      AS publish_date,
    last(description ORDER BY ft ASC NULLS LAST, file_path, element_no) FILTER (WHERE description IS NOT NULL)
      AS description,
    last(series_name ORDER BY ft ASC NULLS LAST, file_path, element_no) FILTER (WHERE series_name IS NOT NULL)
      AS series_name,
    last(series_index ORDER BY ft ASC NULLS LAST, file_path, element_no) FILTER (WHERE series_index IS NOT NULL)
      AS series_index,
    bool_or(has_series) AS has_series, count(*) AS elements
  FROM b WHERE id IS NOT NULL GROUP BY id
  UNION ALL
  SELECT id, authors, title, genre, price, publish_date, description, series_name, series_index, has_series, 1
  FROM b WHERE id IS NULL)
SELECT id, authors, title, genre, price, publish_date, description,
       CASE WHEN has_series THEN struct_pack(name := series_name, "index" := series_index) END AS series, elements
FROM k
"""
