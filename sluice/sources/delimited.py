"""Comma-separated records held one per row.

A record is split into fields left to right: a field that starts with a
double quote runs to its closing quote (a doubled quote inside stands for one
quote, and an unclosed quote runs to the end of the record); any other field
runs to the next comma. One trailing carriage return is not data. The split
is a single regular expression evaluated in the JVM; possessive quantifiers
keep it linear on long quoted comments.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.blank import _col

# Missing-value spellings read as null, as a spreadsheet library would.
NA_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
             "None", "<NA>", "#N/A", "#NA")



def _field_pattern(separator: str, quote: str) -> str:
    """A separator and the field behind it, for single characters ``separator`` and ``quote``."""
    s, q = re.escape(separator), re.escape(quote)
    return rf"{s}({q}(?:[^{q}]++|{q}{q})*+{q}?[^{s}]*+|[^{s}]*+)"


def strip_carriage_return(c: Column | str) -> Column:
    """Drop one trailing '\\r'."""
    c = _col(c)
    return F.when(c.endswith("\r"), F.left(c, F.length(c) - 1)).otherwise(c)


def _unquote(field: Column, quote: str) -> Column:
    q = re.escape(quote)
    quoted = rf"(?s)\A{q}((?:[^{q}]++|{q}{q})*+){q}?(.*)\z"
    inner = F.replace(F.regexp_extract(field, quoted, 1), F.lit(quote * 2), F.lit(quote))
    return F.when(field.startswith(quote), F.concat(inner, F.regexp_extract(field, quoted, 2))).otherwise(field)


def split_record(record: Column | str, separator: str = ",", quote: str = '"', missing: tuple[str, ...] = NA_TOKENS) -> Column:
    """Decoded fields of one record, with the tokens of ``missing`` as null."""
    rec = strip_carriage_return(record)
    found = F.regexp_extract_all(F.concat(F.lit(separator), rec), F.lit(_field_pattern(separator, quote)), 1)
    quoted = F.transform(found, lambda field: _unquote(field, quote))
    # Records without a quote character split on every separator.
    plain = F.split(rec, re.escape(separator), -1)
    raw = F.when(rec.contains(quote), quoted).otherwise(plain)
    return F.transform(raw, lambda v: F.when(~v.isin(*missing), v)) if missing else raw


def parse_records(lines: DataFrame, line_col: str = "line", width: int = 13,
                  keep: tuple[str, ...] = ("file_path", "line_no")) -> DataFrame:
    """Data records (after the header line) as columns ``c0..c{width-1}`` plus ``width``.

    Empty records are skipped; missing fields are null and extra fields dropped.
    """
    rec = strip_carriage_return(line_col)
    fields = split_record(line_col)
    return (
        lines.where((F.col("line_no") >= 1) & (F.length(rec) > 0))
        .select(*keep, fields.alias("_fields"))
        .select(*keep, *[F.get("_fields", i).alias(f"c{i}") for i in range(width)],
                F.size("_fields").alias("width"))
    )
