"""Document quality scores from gradient-boosted trees over text statistics."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .boosted_trees import Forest, fit
from .words import range_hashes, text_slices, word_bounds

SAMPLE_ROWS = 20_000
KEEP_FROM = 0.7
STATISTICS = ("log bytes", "log words", "word length", "upper case", "digits", "symbols", "repeated symbols",
              "line ends", "other scripts", "distinct words", "top word", "distinct pairs", "symbol-only words",
              "words ending in symbols")
_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SYMBOL = (_BYTES > 32) & (_BYTES < 127) & ~_UPPER & ~_DIGIT & ~((_BYTES >= 97) & (_BYTES <= 122))


def _distinct_and_top(hashes: np.ndarray, docs: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of distinct values and uses of the commonest one, per document."""
    mixed = hashes ^ (docs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first, uses = np.unique(mixed, return_index=True, return_counts=True)
    top = np.zeros(count)
    np.maximum.at(top, docs[first], uses)
    return np.bincount(docs[first], minlength=count), top


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The ``STATISTICS`` of each document; all ratios are 0 for an empty text."""
    count = len(offsets) - 1
    size = np.diff(offsets)

    def share(mask: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(mask)))
        return (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(size, 1)

    symbol = _SYMBOL[data]
    doubled = np.zeros(len(data), bool)
    doubled[1:] = symbol[1:] & (data[1:] == data[:-1])
    starts, ends, docs = word_bounds(data, offsets)
    words = np.bincount(docs, minlength=count)
    per_word = np.maximum(words, 1)
    hashes = range_hashes(data, starts, ends)
    distinct, top = _distinct_and_top(hashes, docs, count)
    paired = docs[1:] == docs[:-1]
    pairs = (hashes[1:] * np.uint64(3) + hashes[:-1])[paired]
    distinct_pairs, _ = _distinct_and_top(pairs, docs[1:][paired], count)
    symbols = np.concatenate(([0], np.cumsum(symbol)))
    only = docs[symbols[ends] - symbols[starts] == ends - starts]
    last = docs[symbol[ends - 1]]
    return np.stack([
        np.log1p(size), np.log1p(words), (size - words) / per_word, share(_UPPER[data]), share(_DIGIT[data]),
        share(symbol), share(doubled), share(data == 10), share(data > 127), distinct / per_word, top / per_word,
        distinct_pairs / np.maximum(words - 1, 1), np.bincount(only, minlength=count) / per_word,
        np.bincount(last, minlength=count) / per_word], axis=1)


def features_of(texts: pa.Array) -> np.ndarray:
    """Statistics of a column of texts."""
    parts = [statistics(data, offsets) for _, _, data, offsets in text_slices(texts)]
    return np.concatenate(parts) if parts else np.zeros((0, len(STATISTICS)))


def held_out(key: Column) -> Column:
    """Whether a document is reserved for measuring: crc32 of its id, as text, leaves 2 modulo 4."""
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Forest:
    """Fit the trees on at most ``sample_rows`` labelled documents outside the held-out part.

    The sample is chosen by a hash of the id, so reruns agree. Labels that are null, repeated
    or without a document are tolerated: nulls and strays are left out, repeats count again.
    """
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .select("doc_id", F.col("quality").cast("double").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    @F.arrow_udf("array<double>")
    def measured(text: pa.Array) -> pa.Array:
        return pa.array(list(features_of(text)), pa.list_(pa.float64()))

    rows = texts.select("doc_id", "quality", measured("text").alias("features")).toArrow().sort_by("doc_id")
    features = np.array(rows["features"].to_pylist(), float).reshape(-1, len(STATISTICS))
    return fit(features, rows["quality"].to_numpy())


def scorer(model: Forest) -> Callable[[str], Column]:
    """A column function giving the probability that a text is of good quality."""

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(model.probability(features_of(text)))

    return score


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's ``score`` and the decision ``predicted`` (1 from 0.7). Null and empty texts get a score too."""
    score = scorer(train(docs, labels))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The whole rows of ``docs`` that the classifier accepts."""
    return docs.where(scorer(train(docs, labels))("text") >= KEEP_FROM)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones."""
    return score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
