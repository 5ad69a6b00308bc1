"""Headers of feed files that depart from the usual one.

Fields are mapped by position, so a moved column loads into the wrong field without any error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.blank import is_blank
from ..sources.delimited import split_record
from ..sources.tables import path_segment, read_table

FEED = ["brand", "country", "sheet"]


def letters_of(name: Column) -> Column:
    """A name without case and without anything but letters and digits."""
    return F.lower(F.regexp_replace(name, r"[^\p{L}\p{N}]", ""))


def departures(headers: DataFrame) -> DataFrame:
    """Names that differ from the most frequent one at their position, among all headers of a feed.

    ``headers`` has ``file_path``, ``sheet`` and ``names``. Absent names count as empty. Only one
    row per name and position is compared across files, so the work grows with the headers alone.
    """
    feeds = headers.select("file_path", "sheet", "names", path_segment(F.col("file_path"), 0).alias("brand"),
                           F.coalesce(path_segment(F.col("file_path"), 1), F.lit("")).alias("country"))
    widths = feeds.groupBy(*FEED).agg(F.max(F.size("names")).alias("width")).where("width > 0")
    cells = feeds.join(widths, FEED).select("file_path", *FEED, "names", F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("position"))
    cells = cells.select("file_path", *FEED, "position", F.coalesce(F.get("names", F.col("position")), F.lit("")).alias("name"))
    usual = (cells.groupBy(*FEED, "position", "name").agg(F.count("*").alias("files"))
             .groupBy(*FEED, "position").agg(F.min_by("name", F.struct(-F.col("files"), "name")).alias("usual")))
    others = usual.groupBy(*FEED).agg(F.collect_list(F.struct("position", letters_of(F.col("usual")).alias("letters"))).alias("others"))
    found = cells.join(usual, [*FEED, "position"]).where(F.col("name") != F.col("usual")).join(others, FEED)
    own = letters_of(F.col("name"))
    moved = F.exists("others", lambda other: (other["position"] != F.col("position")) & (other["letters"] == own))
    status = (F.when(is_blank("name"), "missing").when(own == letters_of(F.col("usual")), "respelled")
              .when(moved, "moved").otherwise("unknown"))
    return found.select("file_path", "sheet", "position", "name", "usual", status.alias("status"))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header names of worksheets and comment files that depart from their feed's usual header."""
    sheets = read_table(spark, data_dir, "sheet_rows").where("row_no = 0").select("file_path", F.col("sheet").cast("int"), F.col("cells").alias("names"))
    comments = read_table(spark, data_dir, "comment_lines").where("line_no = 0").select(
        "file_path", F.lit(0).alias("sheet"), split_record("line", missing=()).alias("names"))
    return departures(sheets.unionByName(comments).dropDuplicates(["file_path", "sheet"]))
