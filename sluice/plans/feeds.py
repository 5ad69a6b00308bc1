"""The market feed loads.

Each ``FeedJob`` describes one mapping: which table and worksheet it reads,
how cells map to fields, which fields are mandatory and which market stamps
the records. ``load_feed`` turns a job into three lazy DataFrames:

* ``candidates``: every input row with its typed fields and ``_error_field``;
* ``accepted``: valid rows stamped with channel, market tags and, for a
  market's primary entity, a rerun-stable ``_id``;
* ``rejected``: invalid rows with the first failing field and the message
  ``sheet: <s>, Item: <n>, error: Field '<f>' cannot be NULL.``

Nothing is collected: the whole load is one scan and one projection per
entity, plus a dedup shuffle for worksheet copies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.document import full_name
from ..functions.ids import document_id
from ..functions.text import join_list
from ..operators.mapping import Field, map_fields, null_message, split_valid
from ..operators.ordering import number_within
from ..sources.delimited import parse_records
from ..sources.fixed_width import is_header, slice_field
from ..sources.tables import channel_of, read_table, sheet_data_rows
from ..sources.xml import parse_book
from .markets import Market, load_markets


@dataclass(frozen=True)
class FeedJob:
    entity: str
    market_id: str
    source: str
    row_col: str
    fields: tuple[Field, ...]
    columns: tuple[str, ...]
    sheet: int | None = None
    sheet_label: str = "0"
    primary: bool = False


_TAGS = ("country", "owner", "brands")

PERSON = FeedJob(
    entity="person", market_id="m_au", source="sheet", row_col="row_no", sheet=0, sheet_label="0",
    primary=True,
    fields=(
        Field("id", 0, mandatory=True),
        Field("first_name", 1, label="firstName", mandatory=True),
        Field("last_name", 2, label="lastName", mandatory=True),
        Field("gender", 3),
        Field("age", 5, kind="int"),
    ),
    columns=("file_path", "row_no", "channel", "_id", "id", "first_name", "last_name", "full_name",
             "gender", "age", *_TAGS),
)

OCCUPATION = FeedJob(
    entity="occupation", market_id="m_au", source="sheet", row_col="row_no", sheet=1, sheet_label="1",
    fields=(Field("id", 0, mandatory=True), Field("occupation", 1, mandatory=True)),
    columns=("file_path", "row_no", "channel", "id", "occupation", *_TAGS),
)

DEPENDENT = FeedJob(
    entity="dependent", market_id="m_au", source="sheet", row_col="row_no", sheet=2, sheet_label="2",
    fields=(Field("id", 0, mandatory=True), Field("members", 1, mandatory=True, kind="int")),
    columns=("file_path", "row_no", "channel", "id", "members", *_TAGS),
)

CAR = FeedJob(
    entity="car", market_id="m_fr", source="sheet", row_col="row_no", sheet=0, sheet_label="0",
    primary=True,
    fields=(
        Field("web_scraper_order", 0, mandatory=True),
        Field("web_scraper_start_url", 1, mandatory=True),
        Field("title", 2, mandatory=True),
        Field("title_href", 3),
        Field("model", 4, mandatory=True),
        Field("running", 5, kind="int"),
        Field("fuel_type", 6),
        Field("gear_type", 7),
        Field("registered_in", 8),
        Field("color", 9),
        Field("assembly", 10),
        Field("engine_capacity", 11, kind="int"),
        Field("body_type", 12, kind="int"),
    ),
    columns=("file_path", "row_no", "channel", "_id", "web_scraper_order", "web_scraper_start_url", "title",
             "title_href", "model", "running", "fuel_type", "gear_type", "registered_in", "color",
             "assembly", "engine_capacity", "body_type", "country", "language", "owner", "brands"),
)

JPCAR = FeedJob(
    entity="jpcar", market_id="m_jp", source="sheet", row_col="row_no", sheet=0, sheet_label="0",
    primary=True,
    fields=(
        Field("manufacturer_name", 0, mandatory=True),
        Field("model_name", 1, mandatory=True),
        Field("transmission", 3),
        Field("color", 4),
        Field("odometer_value", 5),
        Field("year_produced", 6, kind="int"),
        Field("engine_fuel", 7),
        Field("engine_has_gas", 8),
        Field("engine_type", 9),
        Field("engine_capacity", 10),
        Field("body_type", 11),
        Field("has_warranty", 12, kind="int"),
    ),
    columns=("file_path", "row_no", "channel", "_id", "manufacturer_name", "model_name", "transmission",
             "color", "odometer_value", "year_produced", "engine_fuel", "engine_has_gas", "engine_type",
             "engine_capacity", "body_type", "has_warranty", "country", "language", "owner", "brands"),
)

COMMENT = FeedJob(
    entity="automobile", market_id="m_ca", source="comment", row_col="line_no", sheet_label="0",
    primary=True,
    fields=(
        Field("name", "c0", mandatory=True),
        Field("comment", "c1", mandatory=True),
        Field("time_stamp", "c2"),
        Field("likes", "c3"),
        Field("reply_count", "c4"),
        Field("date", "c5", kind="int"),
        Field("time", "c6"),
        Field("year", "c7"),
        Field("month", "c8"),
        Field("day", "c9"),
        Field("hour", "c10"),
        Field("session", "c11", kind="int"),
        Field("clean_text", "c12"),
    ),
    columns=("file_path", "line_no", "channel", "_id", "name", "comment", "time_stamp", "likes",
             "reply_count", "date", "time", "year", "month", "day", "hour", "session", "clean_text",
             "country", "language", "owner", "brands"),
)

BOOKS = FeedJob(
    entity="books", market_id="m_us", source="book", row_col="element_no", sheet_label="catalog.book",
    primary=True,
    fields=(
        Field("author", "b_author", label="author", mandatory=True),
        Field("title", "b_title", label="title", mandatory=True),
        Field("genre", "b_genre"),
        Field("price", "b_price"),
        Field("publish_date", "b_publish_date", label="publish_date", mandatory=True),
        Field("description", "b_description", label="description", mandatory=True),
    ),
    columns=("file_path", "element_no", "channel", "_id", "author", "title", "genre", "price",
             "publish_date", "description", *_TAGS),
)

LEDGER = FeedJob(
    entity="ledger", market_id="m_nz", source="ledger", row_col="line_no", sheet_label="0",
    fields=(
        Field("account", "f_account", label="account", mandatory=True, kind="raw"),
        Field("name", "f_name"),
        Field("amount", "f_amount", kind="float"),
    ),
    columns=("file_path", "line_no", "channel", "account", "name", "amount", *_TAGS),
)

FEEDS: dict[str, FeedJob] = {j.entity: j for j in (PERSON, OCCUPATION, DEPENDENT, COMMENT, CAR, JPCAR, BOOKS,
                                                      LEDGER)}


def feed_input(spark: SparkSession, data_dir: str, job: FeedJob, market: Market) -> DataFrame:
    """The job's candidate rows: lineage columns plus the raw values its fields read."""
    prefix = market.path_prefix
    if job.source == "sheet":
        rows = sheet_data_rows(spark, data_dir, prefix, job.sheet, keep_copies=True)
        return rows.select("file_path", "row_no", "cells")
    if job.source == "comment":
        lines = read_table(spark, data_dir, "comment_lines").where(F.col("file_path").startswith(prefix))
        return parse_records(lines)
    if job.source == "book":
        books = (
            read_table(spark, data_dir, "book_elements").where(F.col("file_path").startswith(prefix)))
        b = parse_book("xml")
        return books.select("file_path", "element_no", b.alias("b")).select(
            "file_path", "element_no",
            join_list(F.col("b.authors")).alias("b_author"),
            *[F.col(f"b.{n}").alias(f"b_{n}") for n in ("title", "genre", "price", "publish_date",
                                                         "description")],
        )
    if job.source == "ledger":
        lines = read_table(spark, data_dir, "fixed_lines").where(F.col("file_path").startswith(prefix))
        v = F.col("value")
        return lines.where(~is_header(F.col("line_no"), v)).select(
            "file_path", "line_no",
            slice_field(v, 0, 6).alias("f_account"),
            slice_field(v, 6, 12).alias("f_name"),
            slice_field(v, 18, 8).alias("f_amount"),
        )
    raise ValueError(f"unknown source {job.source!r}")


@dataclass
class FeedLoad:
    """Lazy results of one feed load."""

    job: FeedJob
    market: Market
    candidates: DataFrame
    accepted: DataFrame
    rejected: DataFrame

    def rejects_with_messages(self) -> DataFrame:
        """Rejected rows with their item number and quarantine message."""
        rc = self.job.row_col
        numbered = number_within(self.candidates, ["file_path"], rc, out="item", start=1)
        bad = numbered.where(F.col("_error_field").isNotNull())
        msg = F.format_string("sheet: %s, Item: %d, error: %s", F.lit(self.job.sheet_label), F.col("item"),
                              null_message(F.col("_error_field")))
        return bad.select("file_path", F.col(rc).alias("row"), "channel", F.lit(self.job.entity).alias("entity"),
                          F.col("_error_field").alias("field"), "item", msg.alias("message"))

    def report(self) -> DataFrame:
        """Per file: total, passed and failed candidate counts."""
        bad = F.col("_error_field").isNotNull()
        return self.candidates.groupBy("file_path").agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(~bad).alias("passed"),
            F.count_if(bad).alias("failed"),
        ).select("file_path", F.lit(self.job.entity).alias("entity"), "total", "passed", "failed")


def stamp(df: DataFrame, market: Market, with_language: bool) -> DataFrame:
    """Market tags: country, owner, brands and, when the market has one, language."""
    cols = {
        "country": F.lit(market.country),
        "owner": F.lit(market.owner),
        "brands": F.array(*[F.lit(b) for b in market.brands]).cast("array<string>"),
    }
    if with_language:
        cols["language"] = F.lit(market.language)
    return df.withColumns(cols)


def map_feed(raw: DataFrame, job: FeedJob, market: Market, copies: bool) -> FeedLoad:
    """Map, validate and stamp a feed's raw rows; with ``copies``, rows of the same place are one row."""
    raw = raw.withColumn("channel", channel_of(F.col("file_path")))
    sources = [c for c in raw.columns if c not in ("file_path", job.row_col)]
    mapped = map_fields(raw, job.fields, keep=["file_path", job.row_col, *sources])
    if copies:  # after the mapping, so that typed fields are shuffled and not the cells
        mapped = mapped.dropDuplicates(["file_path", job.row_col])
    return validated(mapped, job, market)


def validated(mapped: DataFrame, job: FeedJob, market: Market) -> FeedLoad:
    """The load of mapped candidate rows: accepted ones stamped, rejected ones with their first failing field."""
    ok, bad = split_valid(mapped)
    if job.primary:
        ok = ok.withColumn("_id", document_id(market.doc_prefix, F.col("file_path"), F.col(job.row_col)))
    if job.entity == "person":
        ok = ok.withColumn("full_name", full_name(F.col("first_name"), F.col("last_name")))
    ok = stamp(ok, market, "language" in job.columns)
    return FeedLoad(job, market, mapped, ok.select(*job.columns), bad)


def load_feed(spark: SparkSession, data_dir: str, job: FeedJob,
              markets: dict[str, Market] | None = None) -> FeedLoad:
    """Load one feed from its table."""
    markets = markets or load_markets(spark, data_dir)
    market = markets[job.market_id]
    return map_feed(feed_input(spark, data_dir, job, market), job, market, copies=job.source == "sheet")
