"""Exact deduplication through content-defined chunks.

Every text becomes a recipe: the ordered list of its chunk identifiers. Two texts are equal
exactly when their recipes are, so long documents are compared, grouped and shuffled by
recipes of 64 characters for each kilobyte or more of text. Everything runs as DataFrame
expressions inside the JVM.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .tables import stored

# A chunk ends at the first line end after 1,024 characters, or at 8,192 characters.
CHUNK = r"(?s).{1024}.{0,7167}?\n|.{1,8192}"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lowered and every other character kept; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(lowered)


def chunks(text: Column) -> Column:
    """The chunks of ``text`` in order; boundaries depend on nearby content only, none for an empty text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def recipe(text: Column) -> Column:
    """Ordered chunk identifiers of ``text``."""
    return F.transform(chunks(text), lambda chunk: F.sha2(chunk, 256))


def verify_chunk_ids(docs: DataFrame, text: str = "text") -> None:
    """Compare the content behind every chunk identifier and fail if one stands for two contents.

    Copies are merged before the shuffle, so a text repeated many times moves once per task.
    """
    found = docs.select(F.explode(chunks(lower_ascii(F.col(text)))).alias("chunk"))
    contents = found.groupBy(F.sha2("chunk", 256).alias("id"), "chunk").agg(F.count("*").alias("uses"))
    clashes = contents.groupBy("id").count().where("count > 1")
    if not clashes.isEmpty():
        raise ValueError("two different chunks share an identifier")


def exact_groups(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Group rows with equal texts (A-Z lowered) and choose the row that stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (largest key of the group),
    ``group_size``, ``kept`` and ``text_sha256`` of the lowered text. A null text equals an
    empty one. Where the largest key itself is repeated, one of its rows stays. A group whose
    keys are all null keeps one row and has a null ``keep_id``. Other columns are ignored.
    """
    verify_chunk_ids(docs, text)
    lowered = docs.select(F.col(key).alias("doc_id"), lower_ascii(F.col(text)).alias("lowered"))
    recipes = stored(lowered.select("doc_id", F.monotonically_increasing_id().alias("row"),
                                    recipe(F.col("lowered")).alias("recipe"),
                                    F.sha2("lowered", 256).alias("text_sha256")), "recipes")
    groups = recipes.groupBy("recipe").agg(F.max(F.struct("doc_id", "row")).alias("keep"),
                                           F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one whole row for each distinct text, that with the largest key.

    Rows are grouped by recipe in one aggregate that merges copies before the shuffle, so the
    kept text moves once and a text with many copies does not gather in one task.
    """
    verify_chunk_ids(docs, text)
    rows = docs.select(recipe(lower_ascii(F.col(text))).alias("recipe"), F.struct("*").alias("row"))
    best = rows.groupBy("recipe").agg(F.max_by("row", F.struct(F.col(f"row.`{key}`"))).alias("row"))
    return best.select("row.*")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return exact_groups(read_table(spark, data_dir, "documents"))
