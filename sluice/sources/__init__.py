"""Feed readers by parser type.

A market's required feed names its parser (``csv``, ``txt``, ``xlsx``,
``xml``, ``fixed``). ``READERS`` maps each to a function ``(spark, paths,
**options) -> DataFrame``; ``register_reader`` adds or replaces one, which is
how a new input format is plugged in.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Reader = Callable[..., DataFrame]


def _workbooks(spark: SparkSession, paths, **_) -> DataFrame:
    from .workbook import read_workbooks
    return read_workbooks(spark, paths)


def _xml(spark: SparkSession, paths, row_tag: str = "book", schema=None, **_) -> DataFrame:
    reader = spark.read.format("xml").option("rowTag", row_tag).option("ignoreSurroundingSpaces", "false")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(paths).withColumn("_file", F.col("_metadata.file_path"))


def _fixed(spark: SparkSession, paths, **_) -> DataFrame:
    return spark.read.text(paths).withColumn("_file", F.col("_metadata.file_path"))


READERS: dict[str, Reader] = { "xlsx": _workbooks, "xml": _xml,
                              "fixed": _fixed}


def register_reader(parser: str, reader: Reader) -> None:
    """Add or replace the reader for a parser type."""
    READERS[parser] = reader


def read_feed_files(spark: SparkSession, parser: str, paths, **options) -> DataFrame:
    """Read feed files with the reader registered for ``parser``."""
    if parser not in READERS:
        raise ValueError(f"no reader for parser {parser!r}")
    return READERS[parser](spark, paths, **options)
