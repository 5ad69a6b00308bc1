"""Fixed-width text records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions.blank import _col


def slice_field(c: Column | str, start: int, length: int) -> Column:
    """Code points ``[start, start+length)`` untrimmed; null when the line ends before ``start``."""
    c = _col(c)
    return F.when(F.length(c) > start, F.substring(c, start + 1, length))


def is_header(line_no: Column, value: Column, marker: str = "ID ") -> Column:
    """The optional first line that names the columns."""
    return (line_no == 0) & value.startswith(marker)
