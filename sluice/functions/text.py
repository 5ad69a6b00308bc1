"""Text cleaning and splitting for feed cells.

Separators are literals, never patterns, so each is quoted before it reaches
Spark's regex-based ``split``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from .blank import _col, is_blank


def _literal(sep: str) -> str:
    return re.sub(r"([\\^$.|?*+()\[\]{}])", r"\\\1", sep)


def split_literal(c: Column | str, sep: str) -> Column:
    """Split on a literal separator, keeping empty items."""
    return F.split(_col(c), _literal(sep), -1)


def clean_string(c: Column | str, prefix: str | None = None, suffix: str | None = None) -> Column:
    """Strip a literal prefix and suffix once each; an empty result is null. No trimming."""
    c = _col(c)
    if prefix:
        c = F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)
    if suffix:
        c = F.when(c.endswith(suffix), F.left(c, F.length(c) - len(suffix))).otherwise(c)
    return F.nullif(c, F.lit(""))


def pick_item(c: Column | str, sep: str, index: int) -> Column:
    """Item ``index`` of the split value (negative counts from the end); out of range is null."""
    pos = index + 1 if index >= 0 else index
    return F.try_element_at(split_literal(c, sep), F.lit(pos))


def rejoin_items(c: Column | str, sep: str, joiner: str = ",") -> Column:
    """The split items joined again with ``joiner``."""
    return F.array_join(split_literal(c, sep), joiner)


def split_list(c: Column | str, sep: str | None, distinct: bool = False) -> Column:
    """Split into non-blank items in order, optionally keeping only first occurrences."""
    c = _col(c)
    items = split_literal(c, sep) if sep else F.array(c)
    items = F.filter(items, lambda x: ~is_blank(x))
    return F.array_distinct(items) if distinct else items


def split_to_structs(c: Column | str, sep: str, field: str) -> Column:
    """Split into ``[{field: item}]``, dropping blank items; null or blank gives ``[]``."""
    items = F.coalesce(split_list(c, sep), F.array().cast("array<string>"))
    return F.transform(items, lambda x: F.struct(x.alias(field)))


def join_list(c: Column | str, sep: str = ", ") -> Column:
    """Join array items with ``sep``, skipping nulls; no items gives null."""
    c = _col(c)
    joined = F.array_join(c, sep)
    return F.when(F.size(F.array_compact(c)) > 0, joined)


def zip_lists(first: Column, second: Column, names: tuple[str, str]) -> Column:
    """Zip two lists into records; the first non-null list sets the length.

    Unlike ``arrays_zip`` this never pads to the longer list: a shorter list
    leaves nulls and a longer one is cut.
    """
    a, b = names

    def zipped(lead: Column) -> Column:
        return F.transform(
            lead,
            lambda _x, i: F.struct(F.get(first, i).alias(a), F.get(second, i).alias(b)),
        )

    return F.when(first.isNotNull(), zipped(first)).when(second.isNotNull(), zipped(second))


def zip_nested_lists(first: Column, second: Column, names: tuple[str, str], inner: str) -> Column:
    """As ``zip_lists``, with the second list's items wrapped in a nested record ``{inner: item}``."""
    a, b = names

    def zipped(lead: Column) -> Column:
        return F.transform(lead, lambda _x, i: F.struct(
            F.get(first, i).alias(a), F.struct(F.get(second, i).alias(inner)).alias(b)))

    return F.when(first.isNotNull(), zipped(first)).when(second.isNotNull(), zipped(second))


def extract_path(c: Column, path: str) -> Column:
    """Follow a dotted path through nested records; a missing step gives null.

    Spark resolves a field of an array of records element-wise, so a
    repeated step maps the rest of the path over its elements
    (``authors.name`` on an array of records gives the array of names).
    """
    out = c
    for step in path.split("."):
        out = out.getField(step)
    return out
