"""Serialisation of records to JSON documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_document(fields: dict[str, Column]) -> Column:
    """A JSON object of the named fields; null fields are left out of the document."""
    return F.to_json(F.struct(*[c.alias(name) for name, c in fields.items()]))


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by a space; absent when there is no first name."""
    return F.when(first.isNotNull(), F.concat_ws(" ", first, last))
