"""Compiling a mapping document into one Spark projection.

A mapping document says how the cells of each worksheet become records::

    {"parserType": "xlsx", "sheets": [
      {"index": 0, "skip": 1, "fields": [
        {"target": "id", "source": {"index": 0}, "validations": {"mandatory": true, "regex": "P[0-9]+"}},
        {"target": "words", "type": "list", "source": {"index": 1}, "separators": {"list": " "}},
        {"target": "details", "type": "object", "fields": [{"target": "age", "type": "int", "source": {"index": 5}}]}]},
      {"index": 1, "fields": [...], "join": {"joinBy": [{"source": {"index": 0}, "target": "id"}], "targetListPath": "jobs"}}]}

The whole document is checked when it is compiled, so an unknown key or a field that cannot work
stops a load before it reads a row. Per field, in this order: constant or cell, default for a
blank value, checks on that raw value (mandatory, then length, then regex), cleaning, conversion.
A failed conversion gives null and rejects nothing.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.blank import blank_to_null, is_blank
from ..functions.numbers import to_bool, to_float, to_int, to_localized_number
from ..functions.text import clean_string, pick_item, rejoin_items, split_literal
from ..sources.fixed_width import slice_field
from .combine import attach_at_path, ordered_list
from .ordering import number_within

KEYS = {
    "document": {"parserType", "separator", "quoteMark", "sheets"},
    "sheet": {"index", "priority", "skip", "fields", "join"},
    "join": {"joinBy", "targetListPath"},
    "joinBy": {"source", "target"},
    "field": {"target", "type", "data_type", "fields", "source", "validations", "validation", "processing", "separators"},
    "source": {"index", "length", "value", "defaultValue"},
    "validations": {"mandatory", "length", "regex"},
    "validation": {"isAllowDuplicates"},
    "processing": {"removePrefix", "removeSuffix", "removeEmpty"},
    "separators": {"list", "onlyItem", "pattern", "decimal", "group"},
}
SCALARS = ("str", "int", "float", "bool", "date")
# Directives of date patterns and the letters Spark uses for them; one or two digits are read alike.
DATE_DIRECTIVES = {"%Y": "y", "%y": "yy", "%m": "M", "%d": "d", "%H": "H", "%M": "m", "%S": "s", "%b": "MMM", "%B": "MMMM"}


def _known(entry: dict, level: str, where: str) -> dict:
    if not isinstance(entry, dict):
        raise ValueError(f"{where}: {level} must be an object, not {entry!r}")
    unknown = sorted(entry.keys() - KEYS[level])
    if unknown:
        raise ValueError(f"{where}: unknown key {', '.join(unknown)} in {level}")
    return entry


def date_pattern(pattern: str) -> str:
    """A pattern such as ``%d/%m/%Y`` in Spark's letters."""
    out = pattern
    for directive, letters in DATE_DIRECTIVES.items():
        out = out.replace(directive, letters)
    if "%" in out:
        raise ValueError(f"unknown directive in date pattern {pattern!r}")
    return out


@dataclass(frozen=True)
class Check:
    """A condition under which a row is rejected."""

    field: str
    name: str
    fails: Column
    message: str


class MappedField:
    """One field of a mapping document: its value and its checks as columns."""

    def __init__(self, entry: dict, where: str, fixed_width: bool = False):
        _known(entry, "field", where)
        self.target = entry.get("target")
        if not self.target:
            raise ValueError(f"{where}: field without a target")
        self.where = f"{where}.{self.target}"
        self.source, self.rules, self.lists, self.processing, self.separators = (
            _known(entry.get(key) or {}, key, self.where)
            for key in ("source", "validations", "validation", "processing", "separators"))
        self.kind, self.item = entry.get("type", "str"), entry.get("data_type")
        self.fixed_width = fixed_width
        if self.kind not in (*SCALARS, "object", "list"):
            raise ValueError(f"{self.where}: unknown type {self.kind!r}")
        if self.item not in (None, "json", *SCALARS, *(["jsonarray"] if self.kind == "list" else [])):
            raise ValueError(f"{self.where}: unknown data_type {self.item!r}")
        self.fields = [MappedField(part, self.where, fixed_width) for part in entry.get("fields") or ()]
        if (self.kind == "object" or self.item == "jsonarray") and not self.fields:
            raise ValueError(f"{self.where}: needs fields")
        if self.fields and self.kind not in ("object", "list"):
            raise ValueError(f"{self.where}: only objects and lists have fields")
        if not self.fields and "index" not in self.source and self.source.get("value") in (None, ""):
            raise ValueError(f"{self.where}: needs a source index or a constant value")
        if fixed_width and "index" in self.source and "length" not in self.source:
            raise ValueError(f"{self.where}: a fixed-width source needs a length")

    def raw(self) -> Column:
        """The constant or the cell, with the default in place of a blank value."""
        if self.source.get("value") not in (None, ""):
            value = F.lit(str(self.source["value"]))
        elif self.fixed_width:
            value = slice_field("value", int(self.source["index"]), int(self.source["length"]))
        else:
            value = F.get("cells", int(self.source["index"]))
        if self.source.get("defaultValue") not in (None, ""):
            value = F.when(is_blank(value), F.lit(str(self.source["defaultValue"]))).otherwise(value)
        return value

    def checks(self) -> list[Check]:
        """Checks of this field, then of the fields in it."""
        found = []
        if self.rules.get("mandatory") in (True, "true"):
            found.append(Check(self.target, "mandatory", is_blank(self.raw()), f"Field '{self.target}' cannot be NULL."))
        if "length" in self.rules:
            least = int(self.rules["length"])
            found.append(Check(self.target, "length", F.coalesce(F.length(self.raw()) < max(1, least), F.lit(True)),
                               f"Field '{self.target}' must have at least {least} characters."))
        if self.rules.get("regex"):
            whole = F.coalesce(self.raw().rlike(rf"\A(?:{self.rules['regex']})\z"), F.lit(False))
            found.append(Check(self.target, "regex", ~whole, f"Field '{self.target}' does not match regex '{self.rules['regex']}'"))
        return found + [check for part in self.fields for check in part.checks()]

    def _cleaned(self, value: Column) -> Column:
        return clean_string(value, self.processing.get("removePrefix"), self.processing.get("removeSuffix"))

    def _converted(self, value: Column, kind: str) -> Column:
        if kind == "int":
            return to_int(value)
        if kind == "float" and self.separators.keys() & {"decimal", "group"}:
            return to_localized_number(value, self.separators.get("group", ""), self.separators.get("decimal", "."))
        if kind == "date":
            pattern = date_pattern(self.separators.get("pattern", "%Y-%m-%d"))
            return F.try_to_timestamp(value, F.lit(pattern)).cast("timestamp_ntz")
        return {"float": to_float, "bool": to_bool}.get(kind, blank_to_null)(value)

    def _items(self) -> Column:
        """The cleaned cell split into items as text; null for a blank cell."""
        value = self._cleaned(blank_to_null(self.raw()))
        return split_literal(value, self.separators["list"]) if self.separators.get("list") else F.when(value.isNotNull(), F.array(value))

    def value(self) -> Column:
        """The typed value."""
        if self.kind == "object":
            return F.struct(*[part.value().alias(part.target) for part in self.fields])
        if self.item == "jsonarray":  # every field describes one element, blank elements included
            return F.array(*[part.value() for part in self.fields])
        if self.fields:  # lists zipped by position; the first that is not null sets the length
            lists = [part._items() for part in self.fields]
            return F.transform(F.coalesce(*lists), lambda _, i: F.struct(
                *[part._converted(F.get(items, i), part.item or part.kind).alias(part.target) for part, items in zip(self.fields, lists)]))
        if self.item == "json":
            return self.raw()
        if self.kind == "list":
            items = self._items()
            if self.processing.get("removeEmpty", True):
                items = F.filter(items, lambda item: ~is_blank(item))
            items = F.transform(items, lambda item: self._converted(item, self.item or "str"))
            return items if self.lists.get("isAllowDuplicates", True) else F.array_distinct(items)
        value = blank_to_null(self.raw())
        if self.separators.get("list"):
            only = self.separators.get("onlyItem")
            value = rejoin_items(value, self.separators["list"]) if only is None else pick_item(value, self.separators["list"], int(only))
        return self._converted(self._cleaned(value), self.kind)


class MappedSheet:
    """One worksheet of a mapping document, compiled."""

    def __init__(self, entry: dict, where: str, fixed_width: bool = False):
        _known(entry, "sheet", where)
        self.index, self.priority, self.skip = entry.get("index", 0), entry.get("priority"), int(entry.get("skip", 1))
        self.fields = [MappedField(field, where, fixed_width) for field in entry.get("fields") or ()]
        if not self.fields:
            raise ValueError(f"{where}: sheet without fields")
        names = [field.target for field in self.fields]
        if len(set(names)) < len(names):
            raise ValueError(f"{where}: a target occurs twice")
        self.join = _known(entry["join"], "join", where) if entry.get("join") else None
        if self.join:
            self.keys = [_known(key, "joinBy", where) for key in self.join.get("joinBy") or ()]
            if not self.keys or not self.join.get("targetListPath"):
                raise ValueError(f"{where}: a join needs joinBy and targetListPath")
            self.sources = [_known(key.get("source") or {}, "source", where) for key in self.keys]

    def project(self, rows: DataFrame, keep: list[str]) -> DataFrame:
        """``keep``, the fields as record ``_record`` and the first failed check as ``_failed``; a rejected row has no record."""
        checks = [check for field in self.fields for check in field.checks()]
        verdicts = [F.when(c.fails, F.struct(F.lit(c.field).alias("field"), F.lit(c.name).alias("check"), F.lit(c.message).alias("message")))
                    for c in checks]
        failed = F.coalesce(*verdicts, F.lit(None).cast("struct<field: string, check: string, message: string>"))
        record = F.struct(*[field.value().alias(field.target) for field in self.fields])
        return rows.select(*keep, failed.alias("_failed"), record.alias("_record")).withColumn(
            "_record", F.when(F.col("_failed").isNull(), F.col("_record")))


class MappingDocument:
    """A checked mapping document; its first sheet without a join holds the records, joined sheets add lists to them."""

    def __init__(self, document: str | dict):
        content = _known(json.loads(document) if isinstance(document, str) else document, "document", "mapping")
        fixed = content.get("parserType") == "fixed"
        sheets = [MappedSheet(sheet, f"sheet {number}", fixed) for number, sheet in enumerate(content.get("sheets") or ())]
        self.parser, self.separator, self.quote = content.get("parserType", "csv"), content.get("separator", ","), content.get("quoteMark", '"')
        parents = [sheet for sheet in sheets if not sheet.join]
        if len(parents) != 1:
            raise ValueError("mapping: exactly one sheet must have no join")
        self.main, self.joined = parents[0], sorted((s for s in sheets if s.join), key=lambda s: (s.priority is None, s.priority or 0))
        names = {field.target for field in self.main.fields}
        for sheet in self.joined:
            if not {key.get("target") for key in sheet.keys} <= names:
                raise ValueError(f"sheet {sheet.index}: joinBy names a target that the main sheet lacks")


@dataclass(frozen=True)
class MappedLoad:
    """Lazy results of loading rows by a mapping document."""

    document: MappingDocument
    sheets: dict[int, DataFrame]
    records: DataFrame

    def rejected(self) -> DataFrame:
        """Rejected rows of all sheets: ``file_path``, ``sheet``, ``row_no``, ``item``, ``field``, ``check`` and ``message``."""
        parts = None
        for sheet in (self.document.main, *self.document.joined):
            numbered = number_within(self.sheets[sheet.index].select("file_path", "row_no", "_failed"), ["file_path"], "row_no", start=sheet.skip)
            text = F.format_string("sheet: %d, Item: %d, error: %s", F.lit(sheet.index), "item", "_failed.message")
            bad = numbered.where(F.col("_failed").isNotNull()).select(
                "file_path", F.lit(sheet.index).alias("sheet"), "row_no", "item", "_failed.field", "_failed.check", text.alias("message"))
            parts = bad if parts is None else parts.unionByName(bad)
        return parts


def load_mapped(rows: DataFrame, document: MappingDocument) -> MappedLoad:
    """Map worksheet rows (``file_path``, ``sheet``, ``row_no``, ``cells``) to records.

    ``records`` has one row for each row of the main sheet: its fields, ``failed_field`` and
    ``failed_check``. A rejected row has null in all fields. Rows of a joined sheet go to every
    record of the same file with equal keys, in row order; a blank key matches nothing. Their
    list holds the fields that are no keys: bare values if there is one such field, else records.
    """
    place = ["file_path", "row_no"]

    def mapped(sheet: MappedSheet, extra: dict[str, Column]) -> DataFrame:
        own = rows.where(F.col("sheet") == sheet.index).withColumns(extra) if extra else rows.where(F.col("sheet") == sheet.index)
        return sheet.project(own, [*place, *extra]).dropDuplicates(place)

    sheets = {document.main.index: mapped(document.main, {})}
    records = sheets[document.main.index].select(*place, "_record.*", F.col("_failed.field").alias("failed_field"),
                                                 F.col("_failed.check").alias("failed_check"))
    for sheet in document.joined:
        keys = {f"_key{n}": blank_to_null(F.lit(str(source["value"])) if source.get("value") else F.get("cells", int(source["index"])))
                for n, source in enumerate(sheet.sources)}
        sheets[sheet.index] = children = mapped(sheet, keys)
        used = {source.get("index") for source in sheet.sources}
        values = [F.col("_record")[field.target].alias(field.target) for field in sheet.fields if field.source.get("index") not in used]
        item = values[0] if len(values) == 1 else F.struct(*values)
        kinds = {key["target"]: records.schema[key["target"]].dataType for key in sheet.keys}
        lists = (children.where(F.col("_failed").isNull())
                 .withColumns({name: to_int(name) if kinds[key["target"]].simpleString() == "bigint" else F.col(name).try_cast(kinds[key["target"]])
                               for name, key in zip(keys, sheet.keys)})
                 .groupBy(F.col("file_path").alias("_file"), *keys).agg(ordered_list(item, F.col("row_no")).alias("_list")))
        same = (F.col("file_path") == F.col("_file"))
        for name, key in zip(keys, sheet.keys):
            same &= F.col(key["target"]) == F.col(name)
        empty = F.array().cast(lists.schema["_list"].dataType)
        joined = records.join(lists, same, "left").withColumn("_list", F.when(
            F.col("failed_check").isNull(), F.coalesce("_list", empty)))
        path = sheet.join["targetListPath"]
        column, _, rest = path.partition(".")
        joined = attach_at_path(joined, column, rest, F.col("_list")) if rest else joined.withColumn(path, F.col("_list"))
        records = joined.drop("_file", "_list", *keys)
    return MappedLoad(document, sheets, records.select(
        *[c for c in records.columns if not c.startswith("failed_")], "failed_field", "failed_check"))
