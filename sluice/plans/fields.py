"""Field-level jobs: blank tests, conversions, text and date rules, record shapes.

Each job applies one mapping rule to a whole feed table so the rule can be
checked and used on its own. All of them are single projections over one
scan (no shuffle) except where a dedup or a per-file numbering is needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.blank import blank_to_null, is_blank
from ..functions.dates import day_name as weekday_name
from ..functions.dates import format_stamp, iso_stamp, seconds_between, to_date_ymd
from ..functions.document import to_document as json_document
from ..functions.ids import document_id
from ..functions.numbers import strict_bool, strict_long, to_bool as bool_of, to_float as float_of
from ..functions.numbers import to_int as int_of, to_localized_number as localized_of
from ..functions.text import (clean_string as strip_affixes, join_list as joined, pick_item as item_of,
                              rejoin_items, split_list as words_of, split_literal, split_to_structs as structs_of,
                              zip_lists)
from ..operators.mapping import Field, map_fields, split_valid
from ..operators.mapping import conform_schema as conform
from ..operators.mapping import missing_fields as missing_of
from ..operators.ordering import file_times, number_within
from ..sources.delimited import parse_records
from ..sources.fixed_width import is_header, slice_field
from ..sources.tables import read_table, sheet_data_rows
from ..sources.xml import parse_book
from . import duck as _d
from .feeds import BOOKS, CAR, COMMENT, DEPENDENT, JPCAR, LEDGER, PERSON, load_feed
from .loads import (LOAD_BOOK_CATALOG_SQL, LOAD_CAR_LISTING_FEED_SQL, LOAD_COMMENT_FEED_SQL,
                    LOAD_DEPENDENT_FEED_SQL, LOAD_JPCAR_FEED_SQL, LOAD_LEDGER_FIXED_WIDTH_SQL, LOAD_PERSON_FEED_SQL,
                    _comment_source)
from .markets import load_markets

AU, FR, JP = "acme/au/", "kestrel/fr/", "kestrel/jp/"


def _cell(i: int):
    return F.get(F.col("cells"), i)


def _person_rows(spark, data_dir):
    return sheet_data_rows(spark, data_dir, AU, 0)


def _delimited(spark, data_dir):
    return parse_records(read_table(spark, data_dir, "comment_lines"))


def _books(spark, data_dir):
    return read_table(spark, data_dir, "book_elements").select("file_path", "element_no",
                                                               parse_book("xml").alias("b"))


def _fixed(spark, data_dir):
    lines = read_table(spark, data_dir, "fixed_lines")
    v = F.col("value")
    return lines.where(~is_header(F.col("line_no"), v)).select(
        "file_path", "line_no", slice_field(v, 0, 6).alias("account"), slice_field(v, 6, 12).alias("name"),
        slice_field(v, 18, 8).alias("amount_text"))


# --- sources -----------------------------------------------------------------

def read_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment feed record split into 13 string fields, with its field count."""
    return _delimited(spark, data_dir)


def read_fixed_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-width ledger lines sliced into account, name and amount text, untrimmed."""
    return _fixed(spark, data_dir)


def read_xml_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalogue book element as a typed record with attributes, authors and series."""
    return _books(spark, data_dir).select(
        "file_path", "element_no", *[F.col(f"b.{c}").alias(c) for c in (
            "id", "lang", "authors", "title", "genre", "price", "publish_date", "description", "series_name",
            "series_index")])


def read_xml_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per author element of every book (path catalog.book[*].author[*])."""
    return _books(spark, data_dir).select("file_path", "element_no", F.col("b.id").alias("book_id"),
                                          F.posexplode("b.authors").alias("author_no", "author")) \
        .select("file_path", "element_no", F.col("author_no").cast("int"), "book_id", "author")


JPCAR_SCHEMA = T.StructType([
    T.StructField("manufacturer_name", T.StringType()), T.StructField("model_name", T.StringType()),
    T.StructField("transmission", T.StringType()), T.StructField("color", T.StringType()),
    T.StructField("odometer_value", T.LongType()), T.StructField("year_produced", T.IntegerType()),
    T.StructField("engine_fuel", T.StringType()), T.StructField("engine_has_gas", T.BooleanType()),
    T.StructField("engine_type", T.StringType()), T.StructField("engine_capacity", T.DoubleType()),
    T.StructField("body_type", T.StringType()), T.StructField("has_warranty", T.BooleanType()),
])
# Cell position of each jp stock column (position 2 is unused).
JPCAR_POSITIONS = (0, 1, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """jp car rows with an explicit typed schema; values that are not literals of the type are null."""
    rows = sheet_data_rows(spark, data_dir, JP, None, drop_blank=False)
    named = rows.select("file_path", "row_no", *[_cell(i).alias(f.name)
                                                 for i, f in zip(JPCAR_POSITIONS, JPCAR_SCHEMA.fields)])
    typed = conform(named, T.StructType([T.StructField("file_path", T.StringType()),
                                         T.StructField("row_no", T.LongType()), *JPCAR_SCHEMA.fields]))
    return typed


# --- blank tests and validation ---------------------------------------------

def is_blank_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blankness of every cell 0..5 of the au person worksheet."""
    rows = sheet_data_rows(spark, data_dir, AU, 0, drop_blank=False)
    pos = rows.select("file_path", "row_no", "cells", F.explode(F.sequence(F.lit(0), F.lit(5))).alias("position"))
    value = F.get(F.col("cells"), F.col("position"))
    return pos.select("file_path", "row_no", F.col("position").cast("int"), value.alias("value"),
                      is_blank(value).alias("blank"))


def drop_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worksheet data rows with at least one non-blank cell, unchanged."""
    return sheet_data_rows(spark, data_dir).select("file_path", "sheet", "row_no", "cells")


def number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item numbers of non-blank data rows per worksheet, from 1 without gaps."""
    rows = sheet_data_rows(spark, data_dir).select("file_path", "sheet", "row_no")
    return number_within(rows, ["file_path", "sheet"], "row_no", out="item", start=1)


def check_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """au last names of at least three characters; blank values fail."""
    last = _cell(2)
    ok = ~is_blank(last) & (F.char_length(last) >= 3)
    return _person_rows(spark, data_dir).select(
        "file_path", "row_no", last.alias("last_name"), ok.alias("ok"),
        F.when(~ok, F.lit("Field 'lastName' length must be at least 3.")).alias("message"))


def check_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """au person ids that fully match P and nine ASCII digits."""
    pid = _cell(0)
    return _person_rows(spark, data_dir).select(
        "file_path", "row_no", pid.alias("id"), F.coalesce(pid.rlike(r"\AP[0-9]{9}\z"), F.lit(False)).alias("ok"))


def missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every blank mandatory field of each au person row that has one."""
    miss = missing_of(PERSON.fields)
    return _person_rows(spark, data_dir).select("file_path", "row_no", miss.alias("missing")) \
        .where(F.size("missing") > 0)


def strict_cast_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records that strict conversion would reject: an integer field with non-numeric text."""
    markets = load_markets(spark, data_dir)
    checks = {"person": ["age"], "dependent": ["members"], "car": ["running", "engine_capacity", "body_type"],
              "jpcar": ["year_produced", "has_warranty"], "automobile": ["date", "session"]}
    frames = []
    for job in (PERSON, DEPENDENT, CAR, JPCAR, COMMENT):
        ld = load_feed(spark, data_dir, job, markets)
        fields = {f.target: f for f in job.fields}
        failing = F.coalesce(*[F.when(~is_blank(fields[n].raw()) & F.col(n).isNull(), F.lit(n))
                               for n in checks[job.entity]])
        frames.append(ld.candidates.where(F.col("_error_field").isNull()).select(
            F.lit(job.entity).alias("entity"), "file_path", F.col(job.row_col).cast("bigint").alias("row"),
            failing.alias("field")).where(F.col("field").isNotNull()))
    return reduce(DataFrame.unionByName, frames)


# --- conversions ---------------------------------------------------------------

def to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """au ages (sheet 0, cell 5) and member counts (sheet 2, cell 1) as truncated integers."""
    rows = sheet_data_rows(spark, data_dir, AU, None, drop_blank=False).where(F.col("sheet").isin(0, 2))
    src = F.when(F.col("sheet") == 0, _cell(5)).otherwise(_cell(1))
    return rows.select("file_path", "sheet", "row_no", int_of(src).alias("value"))


def to_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger amount text as a double; non-numbers give null."""
    return _fixed(spark, data_dir).select("file_path", "line_no", float_of("amount_text").alias("amount"))


def to_localized_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """fr running cell as a number after removing ' km' and ',' group separators."""
    rows = sheet_data_rows(spark, data_dir, FR, 0, drop_blank=False)
    running = strip_affixes(_cell(5), suffix=" km")
    return rows.select("file_path", "row_no", localized_of(running, group=",", decimal=".").alias("running"))


def to_bool(spark: SparkSession, data_dir: str) -> DataFrame:
    """jp gas and warranty cells as booleans by the token table."""
    rows = sheet_data_rows(spark, data_dir, JP, None, drop_blank=False)
    return rows.select("file_path", "row_no", bool_of(_cell(8)).alias("engine_has_gas"),
                       bool_of(_cell(12)).alias("has_warranty"))


def try_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict jp conversions: whole-literal integers, and any non-empty text as true."""
    rows = sheet_data_rows(spark, data_dir, JP, None, drop_blank=False)
    return rows.select("file_path", "row_no", strict_long(_cell(5)).alias("odometer"),
                       strict_long(_cell(6)).alias("year"), strict_bool(_cell(12)).alias("warranty"))


def to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book publish dates read as year-month-day covering the whole value."""
    return _books(spark, data_dir).select("file_path", "element_no", to_date_ymd("b.publish_date").alias("published"))


def format_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment ISO stamps formatted as dd.mm.yyyy HH:MM in UTC."""
    return _delimited(spark, data_dir).select("file_path", "line_no",
                                              format_stamp(iso_stamp("c2"), "dd.MM.yyyy HH:mm").alias("stamp_text"))


def compare_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from each comment's stamp to the arrival of its file."""
    arrived = file_times(read_table(spark, data_dir, "feed_files"), how="earliest")
    recs = _delimited(spark, data_dir).select("file_path", "line_no", iso_stamp("c2").alias("stamp"))
    return recs.join(arrived, "file_path", "left").select(
        "file_path", "line_no", seconds_between(F.col("stamp"), F.col("file_time")).alias("lag_seconds"))


def day_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday of each comment's stamp in the ca market language, falling back to English."""
    lang = load_markets(spark, data_dir)["m_ca"].language
    return _delimited(spark, data_dir).select("file_path", "line_no",
                                              weekday_name(iso_stamp("c2"), lang).alias("day_name"))


def copy_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display date: the publish date as dd/mm/yyyy when it parses, else unchanged."""
    b = _books(spark, data_dir)
    pub = to_date_ymd("b.publish_date")
    return b.select("file_path", "element_no",
                    F.when(pub.isNotNull(), F.date_format(pub, "dd/MM/yyyy")).otherwise(F.col("b.publish_date"))
                    .alias("display_date"))


# --- text ----------------------------------------------------------------------

def clean_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """fr running cell with one literal ' km' suffix removed; empty becomes null."""
    rows = sheet_data_rows(spark, data_dir, FR, 0, drop_blank=False)
    return rows.select("file_path", "row_no", strip_affixes(_cell(5), suffix=" km").alias("running"))


def pick_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """First, last and fifth word of each fr title, and the words rejoined with commas."""
    rows = sheet_data_rows(spark, data_dir, FR, 0, drop_blank=False)
    t = _cell(2)
    return rows.select("file_path", "row_no", item_of(t, " ", 0).alias("first_item"),
                       item_of(t, " ", -1).alias("last_item"), item_of(t, " ", 4).alias("fifth_item"),
                       rejoin_items(t, " ", ",").alias("rejoined"))


def split_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-blank words of each comment in first-seen order."""
    return _delimited(spark, data_dir).select("file_path", "line_no",
                                              words_of("c1", " ", distinct=True).alias("words"))


def split_to_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """jp engine fuel split on '-' into records {fuel}."""
    rows = sheet_data_rows(spark, data_dir, JP, None, drop_blank=False)
    return rows.select("file_path", "row_no", structs_of(_cell(7), "-", "fuel").alias("fuels"))


def join_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each book's authors joined with ', ', nulls skipped."""
    return _books(spark, data_dir).select("file_path", "element_no", joined("b.authors").alias("authors_text"))


def list_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment time cell split on ':' into integers, blank items dropped."""
    parts = F.transform(words_of("c6", ":"), int_of)
    return _delimited(spark, data_dir).select("file_path", "line_no", parts.alias("parts"))


def zip_struct_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """au given-name words zipped with family-name words; the first list sets the length."""
    given, family = split_literal(_cell(1), " "), split_literal(_cell(2), " ")
    return _person_rows(spark, data_dir).select("file_path", "row_no",
                                                zip_lists(given, family, ("given", "family")).alias("names"))


# --- record shapes -------------------------------------------------------------

def column_groups_to_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three specification records per fr listing, kept even when all blank."""
    rows = sheet_data_rows(spark, data_dir, FR, 0, drop_blank=False)
    spec = F.array(*[F.struct(F.lit(k).alias("kind"), blank_to_null(_cell(i)).alias("value"))
                     for k, i in (("fuel", 6), ("gear", 7), ("assembly", 10))])
    return rows.select("file_path", "row_no", spec.alias("specs"))


def nest_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested engine and listing records built from flat fr cells."""
    rows = sheet_data_rows(spark, data_dir, FR, 0, drop_blank=False)
    def b(i):
        return blank_to_null(_cell(i))

    return rows.select(
        "file_path", "row_no",
        F.struct(b(11).alias("capacity"), b(6).alias("fuel"), b(7).alias("gear")).alias("engine"),
        F.struct(b(1).alias("url"), b(3).alias("href"), b(0).alias("order")).alias("listing"))


def passthrough_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each book's series subtree copied unchanged into a label value."""
    b = _books(spark, data_dir)
    series = F.when(F.col("b.has_series"), F.struct(F.col("b.series_name").alias("name"),
                                                    F.col("b.series_index").alias("index")))
    return b.select("file_path", "element_no", series.alias("label_value"))


def default_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """au person rows with gender defaulted to 'U' and a constant source, applied before validation."""
    fields = (*PERSON.fields[:3], Field("gender", 3, default="U"), Field("source", constant="workbook"))
    mapped = map_fields(_person_rows(spark, data_dir), fields, keep=["file_path", "row_no"])
    ok, _ = split_valid(mapped)
    return ok.select("file_path", "row_no", "gender", "source")


def to_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted au persons as JSON documents without unset fields."""
    p = load_feed(spark, data_dir, PERSON).accepted
    doc = json_document({
        "_id": F.col("_id"), "id": F.col("id"), "firstName": F.col("first_name"), "lastName": F.col("last_name"),
        "fullName": F.col("full_name"), "gender": F.col("gender"), "country": F.col("country"),
        "age": F.col("age"), "brands": F.col("brands"), "owner": F.col("owner")})
    return p.select("file_path", "row_no", doc.alias("document"))


def generate_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document ids of every accepted primary-entity record, with their market prefix."""
    markets = load_markets(spark, data_dir)
    frames = []
    for job in (PERSON, COMMENT, CAR, JPCAR, BOOKS, LEDGER):
        ld = load_feed(spark, data_dir, job, markets)
        prefix = ld.market.doc_prefix
        frames.append(ld.candidates.where(F.col("_error_field").isNull()).select(
            F.lit(job.market_id).alias("market_id"), "file_path", F.col(job.row_col).cast("bigint").alias("row"),
            F.lit(prefix).alias("prefix"), document_id(prefix, F.col("file_path"), F.col(job.row_col)).alias("_id")))
    return reduce(DataFrame.unionByName, frames)


# ---------------------------------------------------------------------------
# Expected results in DuckDB SQL, over the raw tables registered by name.


IS_BLANK_SQL = f"""
SELECT file_path, row_no, CAST(p AS INTEGER) AS position, cells[p + 1] AS value, {_d.blank('cells[p + 1]')} AS blank
FROM {_d.raw_sheet_rows('acme/au/', 0)} r, range(0, 6) t(p)
"""

TO_INT_SQL = f"""
SELECT file_path, sheet, row_no, {_d.to_int("CASE WHEN sheet = 0 THEN cells[6] ELSE cells[2] END")} AS value
FROM {_d.raw_sheet_rows('acme/au/', None)} r WHERE sheet IN (0, 2)
"""

DROP_BLANK_ROWS_SQL = f"SELECT file_path, sheet, row_no, cells FROM {_d.sheet_rows('', None)} r"

NUMBER_ROWS_SQL = f"""
SELECT file_path, sheet, row_no, row_number() OVER (PARTITION BY file_path, sheet ORDER BY row_no) AS item
FROM {_d.sheet_rows('', None)} r
"""

CHECK_LENGTH_SQL = f"""
SELECT file_path, row_no, cells[3] AS last_name,
       (NOT {_d.blank('cells[3]')} AND length(cells[3]) >= 3) AS ok,
       CASE WHEN NOT (NOT {_d.blank('cells[3]')} AND length(cells[3]) >= 3)
            THEN 'Field ''lastName'' length must be at least 3.' END AS message
FROM {_d.sheet_rows('acme/au/', 0)} r
"""

CHECK_REGEX_SQL = f"""
SELECT file_path, row_no, cells[1] AS id, coalesce(regexp_full_match(cells[1], 'P[0-9]{{9}}'), false) AS ok
FROM {_d.sheet_rows('acme/au/', 0)} r
"""

MISSING_FIELDS_SQL = f"""
SELECT * FROM (
  SELECT file_path, row_no, list_filter([CASE WHEN {_d.blank('cells[1]')} THEN 'id' END,
      CASE WHEN {_d.blank('cells[2]')} THEN 'firstName' END, CASE WHEN {_d.blank('cells[3]')} THEN 'lastName' END],
      lambda x: x IS NOT NULL) AS missing
  FROM {_d.sheet_rows('acme/au/', 0)} r) WHERE len(missing) > 0
"""

CLEAN_STRING_SQL = f"""
SELECT file_path, row_no, nullif(CASE WHEN suffix(cells[6], ' km') THEN cells[6][1:-4] ELSE cells[6] END, '') AS running
FROM {_d.raw_sheet_rows('kestrel/fr/', 0)} r
"""

TO_LOCALIZED_NUMBER_SQL = f"""
SELECT file_path, row_no,
  {_d.to_float("replace(nullif(CASE WHEN suffix(cells[6], ' km') THEN cells[6][1:-4] ELSE cells[6] END, ''), ',', '')")} AS running
FROM {_d.raw_sheet_rows('kestrel/fr/', 0)} r
"""

PICK_ITEM_SQL = f"""
SELECT file_path, row_no, string_split(cells[3], ' ')[1] AS first_item, string_split(cells[3], ' ')[-1] AS last_item,
       string_split(cells[3], ' ')[5] AS fifth_item, array_to_string(string_split(cells[3], ' '), ',') AS rejoined
FROM {_d.raw_sheet_rows('kestrel/fr/', 0)} r
"""

TO_BOOL_SQL = f"""
SELECT file_path, row_no,
  CASE WHEN lower(cells[9]) IN ('1','true','y','yes','x') THEN true WHEN lower(cells[9]) IN ('0','false','n','no') THEN false END AS engine_has_gas,
  CASE WHEN lower(cells[13]) IN ('1','true','y','yes','x') THEN true WHEN lower(cells[13]) IN ('0','false','n','no') THEN false END AS has_warranty
FROM {_d.raw_sheet_rows('kestrel/jp/', None)} r
"""

TRY_CONVERT_SQL = f"""
SELECT file_path, row_no,
  CASE WHEN regexp_full_match(cells[6], '[+-]?[0-9]+') THEN TRY_CAST(cells[6] AS BIGINT) END AS odometer,
  CASE WHEN regexp_full_match(cells[7], '[+-]?[0-9]+') THEN TRY_CAST(cells[7] AS BIGINT) END AS year,
  length(cells[13]) > 0 AS warranty
FROM {_d.raw_sheet_rows('kestrel/jp/', None)} r
"""

CONFORM_SCHEMA_SQL = f"""
SELECT file_path, row_no, cells[1] AS manufacturer_name, cells[2] AS model_name, cells[4] AS transmission,
  cells[5] AS color,
  CASE WHEN regexp_full_match(cells[6], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(cells[6]) AS BIGINT) END AS odometer_value,
  CASE WHEN regexp_full_match(cells[7], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(cells[7]) AS INTEGER) END AS year_produced,
  cells[8] AS engine_fuel,
  CASE lower(trim(cells[9])) WHEN 'true' THEN true WHEN 'false' THEN false END AS engine_has_gas,
  cells[10] AS engine_type,
  CASE WHEN regexp_full_match(cells[11], '{_d.NUMBER}') THEN TRY_CAST(cells[11] AS DOUBLE) END AS engine_capacity,
  cells[12] AS body_type,
  CASE lower(trim(cells[13])) WHEN 'true' THEN true WHEN 'false' THEN false END AS has_warranty
FROM {_d.raw_sheet_rows('kestrel/jp/', None)} r
"""

SPLIT_TO_STRUCTS_SQL = f"""
SELECT file_path, row_no,
  coalesce(list_transform(list_filter(string_split(cells[8], '-'), lambda x: NOT {_d.blank('x')}),
           lambda x: struct_pack(fuel := x)), []) AS fuels
FROM {_d.raw_sheet_rows('kestrel/jp/', None)} r
"""

COLUMN_GROUPS_TO_LIST_SQL = f"""
SELECT file_path, row_no, [struct_pack(kind := 'fuel', value := {_d.nullif_blank('cells[7]')}),
  struct_pack(kind := 'gear', value := {_d.nullif_blank('cells[8]')}),
  struct_pack(kind := 'assembly', value := {_d.nullif_blank('cells[11]')})] AS specs
FROM {_d.raw_sheet_rows('kestrel/fr/', 0)} r
"""

NEST_STRUCT_SQL = f"""
SELECT file_path, row_no,
  struct_pack(capacity := {_d.nullif_blank('cells[12]')}, fuel := {_d.nullif_blank('cells[7]')},
              gear := {_d.nullif_blank('cells[8]')}) AS engine,
  struct_pack(url := {_d.nullif_blank('cells[2]')}, href := {_d.nullif_blank('cells[4]')},
              "order" := {_d.nullif_blank('cells[1]')}) AS listing
FROM {_d.raw_sheet_rows('kestrel/fr/', 0)} r
"""

DEFAULT_FIELD_SQL = f"""
SELECT file_path, row_no, CASE WHEN {_d.blank('cells[4]')} THEN 'U' ELSE cells[4] END AS gender, 'workbook' AS source
FROM {_d.sheet_rows('acme/au/', 0)} r
WHERE NOT ({_d.blank('cells[1]')} OR {_d.blank('cells[2]')} OR {_d.blank('cells[3]')})
"""

ZIP_STRUCT_LIST_SQL = f"""
SELECT file_path, row_no,
  CASE WHEN cells[2] IS NOT NULL THEN
         list_transform(generate_series(1, len(string_split(cells[2], ' '))),
           lambda i: struct_pack(given := string_split(cells[2], ' ')[i], family := string_split(cells[3], ' ')[i]))
       WHEN cells[3] IS NOT NULL THEN
         list_transform(generate_series(1, len(string_split(cells[3], ' '))),
           lambda i: struct_pack(given := string_split(cells[2], ' ')[i], family := string_split(cells[3], ' ')[i]))
  END AS names
FROM {_d.sheet_rows('acme/au/', 0)} r
"""

READ_FIXED_WIDTH_SQL = f"SELECT * FROM {_d.fixed()} f"

TO_FLOAT_SQL = f"SELECT file_path, line_no, {_d.to_float('amount_text')} AS amount FROM {_d.fixed()} f"

READ_DELIMITED_SQL = ("SELECT file_path, line_no, " +
                      ", ".join(f"f[{i + 1}] AS c{i}" for i in range(13)) +
                      f", CAST(len(f) AS INTEGER) AS width FROM {_d.delimited()} d")

SPLIT_LIST_SQL = f"""
SELECT file_path, line_no,
  CASE WHEN f[2] IS NOT NULL THEN {_d.first_distinct(f"list_filter(string_split(f[2], ' '), lambda x: NOT {_d.blank('x')})")} END
  AS words
FROM {_d.delimited()} d
"""

LIST_FIELD_SQL = f"""
SELECT file_path, line_no,
  CASE WHEN f[7] IS NOT NULL THEN list_transform(list_filter(string_split(f[7], ':'), lambda x: NOT {_d.blank('x')}),
                                                 lambda x: {_d.to_int('x')}) END AS parts
FROM {_d.delimited()} d
"""

FORMAT_DATE_SQL = f"""
SELECT file_path, line_no, strftime({_d.iso_stamp('f[3]')}, '%d.%m.%Y %H:%M') AS stamp_text FROM {_d.delimited()} d
"""

DAY_NAME_SQL = f"""
SELECT file_path, line_no,
  CASE WHEN (SELECT language FROM markets WHERE market_id = 'm_ca') = 'fr'
       THEN ['Lundi','Mardi','Mercredi','Jeudi','Vendredi','Samedi','Dimanche'][isodow({_d.iso_stamp('f[3]')})]
       ELSE ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][isodow({_d.iso_stamp('f[3]')})]
  END AS day_name
FROM {_d.delimited()} d
"""

COMPARE_DATES_SQL = f"""
WITH arrived AS (
  SELECT path, min(modification_time) AS t FROM feed_files WHERE starts_with(event_type, 'ObjectCreated') GROUP BY path)
SELECT d.file_path, d.line_no,
  CAST(trunc((epoch_us(a.t) - epoch_us(timezone('UTC', {_d.iso_stamp('d.f[3]')}))) / 1000000.0) AS BIGINT)
  AS lag_seconds
FROM {_d.delimited()} d LEFT JOIN arrived a ON a.path = d.file_path
"""

READ_XML_RECORDS_SQL = f"""
SELECT file_path, element_no, id, lang, authors, title, genre, price, publish_date, description, series_name,
       series_index FROM {_d.books()} b
"""

READ_XML_PATH_SQL = f"""
SELECT file_path, element_no, CAST(i - 1 AS INTEGER) AS author_no, id AS book_id, authors[i] AS author
FROM {_d.books()} b, generate_series(1, len(authors)) t(i) WHERE len(authors) > 0
"""

JOIN_LIST_SQL = f"""
SELECT file_path, element_no,
  CASE WHEN len(list_filter(authors, lambda a: a IS NOT NULL)) > 0
       THEN array_to_string(list_filter(authors, lambda a: a IS NOT NULL), ', ') END AS authors_text
FROM {_d.books()} b
"""

_YMD = ("CASE WHEN regexp_full_match(publish_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
        "THEN TRY_CAST(try_strptime(publish_date, '%Y-%m-%d') AS DATE) END")

TO_DATE_SQL = f"SELECT file_path, element_no, {_YMD} AS published FROM {_d.books()} b"

COPY_FIELD_SQL = f"""
SELECT file_path, element_no, coalesce(strftime({_YMD}, '%d/%m/%Y'), publish_date) AS display_date FROM {_d.books()} b
"""

PASSTHROUGH_FIELD_SQL = f"""
SELECT file_path, element_no, CASE WHEN has_series THEN struct_pack(name := series_name, "index" := series_index) END
  AS label_value FROM {_d.books()} b
"""


_PREFIX = ("country || '_' || CASE WHEN multilanguage THEN coalesce(language, '') || '_' ELSE '' END || owner || '_' "
           "|| coalesce(id_prefix, '')")

GENERATE_ID_SQL = "SELECT m.market_id, a.file_path, a.row, " + _PREFIX + " AS prefix, " \
    "(" + _PREFIX + ") || substr(sha256(a.file_path || '#' || CAST(a.row AS VARCHAR)), 1, 32) AS _id FROM (" + \
    " UNION ALL ".join(f"SELECT '{mid}' AS mid, file_path, CAST({rc} AS BIGINT) AS row FROM ({sql}) x" for mid, rc, sql in [
        ("m_au", "row_no", LOAD_PERSON_FEED_SQL), ("m_ca", "line_no", LOAD_COMMENT_FEED_SQL),
        ("m_fr", "row_no", LOAD_CAR_LISTING_FEED_SQL), ("m_jp", "row_no", LOAD_JPCAR_FEED_SQL),
        ("m_us", "element_no", LOAD_BOOK_CATALOG_SQL), ("m_nz", "line_no", LOAD_LEDGER_FIXED_WIDTH_SQL)]) + \
    ") a JOIN markets m ON m.market_id = a.mid"


def _strict_part(entity: str, source: str, accepted_sql: str, row: str, checks: list[tuple[str, str]]) -> str:
    cond = " ".join(f"WHEN NOT {_d.blank('s.' + raw)} AND a.{name} IS NULL THEN '{name}'" for name, raw in checks)
    return (f"SELECT '{entity}' AS entity, a.file_path, CAST(a.{row} AS BIGINT) AS row, CASE {cond} END AS field "
            f"FROM ({accepted_sql}) a JOIN {source} s ON s.file_path = a.file_path AND s.{row} = a.{row}")


STRICT_CAST_REJECTS_SQL = "SELECT * FROM (" + " UNION ALL ".join([
    _strict_part("person", _d.sheet_rows("acme/au/", 0), LOAD_PERSON_FEED_SQL, "row_no", [("age", "cells[6]")]),
    _strict_part("dependent", _d.sheet_rows("acme/au/", 2), LOAD_DEPENDENT_FEED_SQL, "row_no", [("members", "cells[2]")]),
    _strict_part("car", _d.sheet_rows("kestrel/fr/", 0), LOAD_CAR_LISTING_FEED_SQL, "row_no",
                 [("running", "cells[6]"), ("engine_capacity", "cells[12]"), ("body_type", "cells[13]")]),
    _strict_part("jpcar", _d.sheet_rows("kestrel/jp/", 0), LOAD_JPCAR_FEED_SQL, "row_no",
                 [("year_produced", "cells[7]"), ("has_warranty", "cells[13]")]),
    _strict_part("automobile", _comment_source(), LOAD_COMMENT_FEED_SQL, "line_no",
                 [("date", "f[6]"), ("session", "f[12]")]),
]) + ") x WHERE field IS NOT NULL"
