"""XML catalogue records.

Each stored element is parsed in the JVM with Spark's XML reader
(``from_xml``) against an explicit schema: attributes become fields, a
repeated child becomes an array, entities are decoded and CDATA is taken
literally. Leaf whitespace is kept; empty elements become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.blank import _col

BOOK_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("_lang", T.StringType()),
    T.StructField("author", T.ArrayType(T.StringType())),
    T.StructField("title", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("publish_date", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("series", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("index", T.StringType()),
    ])),
])

XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "attributePrefix": "_", "mode": "PERMISSIVE"}


def _empty_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def parse_book(xml: Column | str) -> Column:
    """A book element as ``struct<id, lang, authors, title, genre, price, publish_date,
    description, series_name, series_index, has_series>``.

    The fields are cleaned inside ``transform``, so each element is parsed once however many are used.
    """
    return F.get(F.transform(F.array(F.from_xml(_col(xml), BOOK_SCHEMA, XML_OPTIONS)), clean_book), 0)


def clean_book(b: Column) -> Column:
    """The fields of a record read with ``BOOK_SCHEMA``; empty elements become null."""
    authors = F.transform(F.coalesce(b["author"], F.array().cast("array<string>")), _empty_to_null)
    return F.struct(
        _empty_to_null(b["_id"]).alias("id"),
        _empty_to_null(b["_lang"]).alias("lang"),
        authors.alias("authors"),
        *[_empty_to_null(b[n]).alias(n) for n in ("title", "genre", "price", "publish_date", "description")],
        _empty_to_null(b["series"]["name"]).alias("series_name"),
        _empty_to_null(b["series"]["index"]).alias("series_index"),
        b["series"].isNotNull().alias("has_series"),
    )
