"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables folder) and returns the documents that go on; the last
one returns the packed pieces with their token ids. Every stage's result is written to the
cluster's shared folder and read back, so a lost executor repeats one stage at most. A run that
is started again under its own id goes on after the last finished stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.exact_dedup import drop_exact_copies
from sluice.llm.mixing import mixed_documents
from sluice.llm.near_duplicates import drop_near_copies
from sluice.llm.packing import pack_documents
from sluice.llm.quality import keep_good
from sluice.llm.tables import finished
from sluice.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return drop_exact_copies(docs)


def unlike_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Runs of words that the mix takes from each source, as documents."""
    mixed = mixed_documents(docs, sharded=False)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all texts, with their token ids and their place in the training sequences.

    The mix may take several runs of words from a document. Each has its own ``row``, so ``row``
    and ``piece`` identify a piece.
    """
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality", good_documents),
    ("exact copies", distinct_documents),
    ("near copies", unlike_documents),
    ("source mix", mixed_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """All stages over the ``documents`` table. Give ``run_id`` to continue an earlier run that had this id."""
    run_id = run_id or uuid.uuid4().hex
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = finished(spark, name.replace(" ", "_"), run_id, lambda: stage(spark, docs, data_dir))
    return docs
