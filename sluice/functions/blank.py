"""Blank-value tests shared by every feed mapping.

A value is blank when it is null, empty, only Unicode whitespace, or exactly
``NaN`` / ``nan`` (the spellings a spreadsheet export leaves for a missing
number). Blank optional values become null; blank mandatory values reject the
row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() accepts, written as a Java regex class.
WHITESPACE_CLASS = (
    r"[\t\n\u000B\f\r\u001C-\u001F \u0085\u00A0\u1680\u2000-\u200A"
    r"\u2028\u2029\u202F\u205F\u3000]"
)
# Missing-number spellings that count as blank.
BLANK_TOKENS = ("NaN", "nan")

_ALL_SPACE = r"\A" + WHITESPACE_CLASS + r"*\z"
_EDGE_SPACE = r"\A" + WHITESPACE_CLASS + r"+|" + WHITESPACE_CLASS + r"+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True when the value is null, empty, all whitespace, ``NaN`` or ``nan``."""
    c = _col(c)
    return c.isNull() | c.rlike(_ALL_SPACE) | c.isin(*BLANK_TOKENS)


def blank_to_null(c: Column | str) -> Column:
    """The value itself, or null when it is blank."""
    c = _col(c)
    return F.when(~is_blank(c), c)


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def all_blank(cells: Column | str) -> Column:
    """True when every element of an array is blank; an empty array counts."""
    return F.coalesce(F.forall(_col(cells), lambda x: is_blank(x)), F.lit(True))
