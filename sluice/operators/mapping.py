"""Mapping raw cells to typed fields, with validation.

A mapping is a list of ``Field`` specs. ``map_fields`` turns it into one
projection: each field becomes a typed column, and ``_error_field`` holds the
label of the first mandatory field that is blank (in mapping order), or null
when the row is valid. Per field the order is: constant or source value,
default for a blank value, the mandatory check on that raw value, then the
conversion. A failed conversion leaves the field null without rejecting the
row.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.blank import blank_to_null, is_blank
from ..functions.numbers import to_bool, to_float, to_int

CONVERSIONS: dict[str, Callable[[Column], Column]] = {
    "string": blank_to_null,
    "int": to_int,
    "float": to_float,
    "bool": to_bool,
    "raw": lambda c: c,
}


@dataclass(frozen=True)
class Field:
    """One mapped field: where its value comes from, whether it is required and its type."""

    target: str
    source: int | str | None = None
    label: str | None = None
    mandatory: bool = False
    kind: str = "string"
    default: str | None = None
    constant: str | None = None

    def __post_init__(self):
        if self.kind not in CONVERSIONS:
            raise ValueError(f"unknown field type {self.kind!r} for {self.target!r}")
        if self.source is None and self.constant is None:
            raise ValueError(f"field {self.target!r} needs a source or a constant")

    @property
    def name(self) -> str:
        return self.label or self.target

    def raw(self, cells: str = "cells") -> Column:
        if self.constant is not None:
            value = F.lit(self.constant)
        elif isinstance(self.source, int):
            value = F.get(F.col(cells), self.source)
        else:
            value = F.col(self.source)
        if self.default is not None:
            value = F.when(is_blank(value), F.lit(self.default)).otherwise(value)
        return value


def field_error(fields: list[Field] | tuple[Field, ...], cells: str = "cells") -> Column:
    """Label of the first blank mandatory field, or null."""
    checks = [F.when(is_blank(f.raw(cells)), F.lit(f.name)) for f in fields if f.mandatory]
    return F.coalesce(*checks) if checks else F.lit(None).cast("string")


def missing_fields(fields: list[Field] | tuple[Field, ...], cells: str = "cells") -> Column:
    """Labels of every blank mandatory field, in mapping order."""
    checks = [F.when(is_blank(f.raw(cells)), F.lit(f.name)) for f in fields if f.mandatory]
    return F.array_compact(F.array(*checks))


def map_fields(df: DataFrame, fields: list[Field] | tuple[Field, ...], keep: list[str],
               cells: str = "cells") -> DataFrame:
    """Project ``keep`` columns, one typed column per field, and ``_error_field``."""
    values = [CONVERSIONS[f.kind](f.raw(cells)).alias(f.target) for f in fields]
    return df.select(*[F.col(k) for k in keep], *values, field_error(fields, cells).alias("_error_field"))


def null_message(field: Column) -> Column:
    """``Field '<f>' cannot be NULL.``"""
    return F.format_string("Field '%s' cannot be NULL.", field)


def split_valid(mapped: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) rows of a mapped frame."""
    ok = F.col("_error_field").isNull()
    return mapped.where(ok).drop("_error_field"), mapped.where(~ok)


_INTEGRAL = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def conform_value(c: Column, target) -> Column:
    """``c`` as ``target`` type when it is a literal of that type, else null.

    Integers take optional surrounding spaces, a sign and ASCII digits (in
    range); doubles a decimal or exponent literal; booleans ``true``/``false``
    in any case with surrounding spaces; other types use Spark's ``try_cast``.
    """
    if isinstance(target, T.StringType):
        return c.cast("string")
    if isinstance(target, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.when(c.rlike(_INTEGRAL), F.trim(c).try_cast(target))
    if isinstance(target, (T.DoubleType, T.FloatType)):
        return F.when(c.rlike(_DECIMAL), c.try_cast(target))
    if isinstance(target, T.BooleanType):
        low = F.lower(F.trim(c))
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    return c.try_cast(target)


def conform_schema(df: DataFrame, schema) -> DataFrame:
    """Give a table of text columns an explicit schema; non-literals become null.

    Columns of ``schema`` missing from ``df`` are added as nulls; other columns are dropped.
    """
    current = {f.name: f.dataType for f in df.schema.fields}

    def one(f):
        if f.name not in current:
            return F.lit(None).cast(f.dataType)
        if current[f.name] == f.dataType:
            return F.col(f.name)
        return conform_value(F.col(f.name).cast("string"), f.dataType)

    return df.select(*[one(f).alias(f.name) for f in schema.fields])
