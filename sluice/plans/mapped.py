"""Loads that a mapping document describes completely."""

from __future__ import annotations

import pkgutil

from pyspark.sql import DataFrame, SparkSession

from ..operators.mapping_document import MappedLoad, MappingDocument, load_mapped
from ..operators.store import append_to_audit
from ..session import work_dir
from ..sources.tables import sheet_data_rows
from .markets import load_markets


def person_mapping() -> str:
    """The mapping document of the au workbooks."""
    return pkgutil.get_data(__package__, "person_mapping.json").decode()


def mapped_workbooks(spark: SparkSession, data_dir: str, market_id: str, mapping: str | dict) -> MappedLoad:
    """The worksheets of a market, loaded by ``mapping``. The document is checked before anything is read."""
    document = MappingDocument(mapping)
    prefix = load_markets(spark, data_dir)[market_id].path_prefix
    return load_mapped(sheet_data_rows(spark, data_dir, prefix, keep_copies=True), document)


def load_by_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """au workbooks loaded by their mapping document, with the failed check of each rejected row.

    Rejected rows of both worksheets are also written, with their item numbers and messages, to
    an audit table in the shared work folder.
    """
    load = mapped_workbooks(spark, data_dir, "m_au", person_mapping())
    append_to_audit(load.rejected(), work_dir(spark, "mapping-rejects"), "1")
    return load.records
