"""Mixing sources to target weights.

The words of each source form one long sequence cut into blocks of a fixed number of words.
Each output shard draws how many of its slots every source fills. A source's slots run
through a pseudorandom permutation of its block indexes, once per pass over the source, and
the drawn blocks meet the documents they cover in a join on the block index.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table
from .tables import stored
from .words import mix, text_slices, word_bounds

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
BLOCK_WORDS = 256
SHARDS = 64
BUCKET_ROWS = 2_000
CUT_BYTES = 1 << 19
#: Each seed has its own permutations for this many sources.
SOURCES = 1 << 20


def targets(sizes: Sequence[int], weights: Sequence[float], share: float = 1.5, most: float = 2.0) -> np.ndarray:
    """Divide ``share`` of all words by weight; no source gives more than ``most`` times its size."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    result, free = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    left = share * sizes.sum()
    while free.any():
        wanted = left * weights / weights[free].sum()
        full = free & (wanted > most * sizes)
        if not full.any():
            result[free] = wanted[free]
            break
        result[full] = most * sizes[full]
        left -= result[full].sum()
        free &= ~full
    return result


def shard_draws(quotas: np.ndarray, shards: int = SHARDS, seed: int = 0) -> np.ndarray:
    """Slots that each shard gives each source: multinomial draws weighted by what a source still owes.

    The draws of all shards add up to ``quotas`` exactly, so no source drifts from its target.
    """
    random, left = np.random.default_rng(seed), quotas.astype(np.int64).copy()
    counts = np.zeros((shards, len(quotas)), np.int64)
    for shard, need in enumerate(np.diff(np.linspace(0, left.sum(), shards + 1).astype(np.int64))):
        while need:
            drawn = np.minimum(random.multinomial(need, left / left.sum()), left)
            counts[shard] += drawn
            left -= drawn
            need -= drawn.sum()
    return counts


def permuted(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(size)`` sends ``index``: a Feistel network on just
    enough bits, applied again while the value lies beyond ``size``."""
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    value, todo = index.astype(np.uint64), np.arange(len(index))
    key = mix(seed.astype(np.uint64) + np.uint64(1))
    while len(todo):
        left, right = value[todo] >> half[todo], value[todo] & mask[todo]
        for turn in range(4):
            left, right = right, left ^ (mix(right + key[todo] * np.uint64(2 * turn + 1)) & mask[todo])
        value[todo] = (left << half[todo]) | right
        todo = todo[value[todo] >= size[todo].astype(np.uint64)]
    return value.astype(np.int64)


@F.arrow_udf(T.LongType())
def _block_of(index: pa.Array, size: pa.Array, seed: pa.Array) -> pa.Array:
    return pa.array(permuted(index.to_numpy(), size.to_numpy(), seed.to_numpy()))


def _source_table(rows: DataFrame, weights: Sequence[float]) -> list[tuple]:
    """(source, number, source_size, blocks, quota, target) of each source; one small row per source."""
    sums = rows.groupBy("source").agg(F.sum("size").alias("words")).collect()
    sums.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = np.array([r.words for r in sums], np.int64)
    aims = targets(sizes, np.resize(weights, len(sizes)))
    blocks = -(-sizes // BLOCK_WORDS)
    quotas = np.minimum(2 * blocks, np.rint(aims * blocks / np.maximum(sizes, 1)).astype(np.int64))
    return [(r.source, n, int(sizes[n]), int(blocks[n]), int(quotas[n]), float(aims[n])) for n, r in enumerate(sums)]


def _positions(rows: DataFrame) -> DataFrame:
    """``start``: the number of words before each row within its source.

    Rows are summed in hashed buckets of about ``BUCKET_ROWS`` and then over the bucket totals,
    so a source with a third of all rows is spread over many tasks.
    """
    buckets = max(1, rows.count() // BUCKET_ROWS)
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "size"), F.lit(buckets)))
    inside = Window.partitionBy("number", "bucket").orderBy("doc_id", "size", "row")
    across = Window.partitionBy("number").orderBy("bucket")
    before = (rows.groupBy("number", "bucket").agg(F.sum("size").alias("words"))
              .select("number", "bucket", (F.sum("words").over(across) - F.col("words")).alias("offset")))
    rows = rows.withColumn("inside", F.sum("size").over(inside) - F.col("size"))
    return rows.join(before, ["number", "bucket"]).withColumn("start", F.col("offset") + F.col("inside"))


def _drawn_blocks(spark: SparkSession, sources: list[tuple], seed: int) -> DataFrame:
    """(number, shard, block, pass) of every filled slot."""
    counts = shard_draws(np.array([s[4] for s in sources], np.int64), seed=seed)
    firsts = counts.cumsum(0) - counts
    draws = [(int(n), int(shard), int(firsts[shard, n]), int(counts[shard, n]), sources[n][3])
             for shard, n in zip(*np.nonzero(counts))]
    slots = (spark.createDataFrame(draws, "number int, shard int, first long, count long, blocks long")
             .select("number", "shard", "blocks", F.col("first").alias("low"), (F.col("first") + F.col("count") - 1).alias("high"))
             .select("number", "shard", "blocks", "high", F.explode(F.expr("sequence(low, high, 65536L)")).alias("low"))
             .repartition("number", "low")
             .select("number", "shard", "blocks", F.explode(F.expr("sequence(low, least(high, low + 65535L))")).alias("slot")))
    order = F.col("number") + F.lit(seed * SOURCES).cast("long")
    return slots.select("number", "shard", _block_of(F.col("slot") % F.col("blocks"), "blocks", order).alias("block"),
                        F.expr("slot div blocks").alias("pass"))


def _taken_spans(rows: DataFrame, weights: Sequence[float], seed: int) -> DataFrame:
    """``rows`` (row, doc_id, source, size) with their source's figures and one row per drawn span
    (``shard``, ``pass``, ``low``, ``high``: word numbers inside the document); documents without any have nulls."""
    spark = rows.sparkSession
    sources = _source_table(rows, weights)
    if not sources:
        return rows.select("*", *(F.lit(None).cast("long").alias(c) for c in ("source_size", "pass", "low", "high")),
                           F.lit(None).cast("int").alias("shard"), F.lit(None).cast("double").alias("target"))
    table = spark.createDataFrame([(s[0], s[1], s[2], s[5]) for s in sources],
                                  "source string, number int, source_size long, target double")
    numbered = rows.join(table.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    placed = _positions(numbered)
    covering = placed.select("row", "number", "start", "size", F.explode(F.expr(
        f"sequence(start div {BLOCK_WORDS}, (start + size - 1) div {BLOCK_WORDS})")).alias("block")).where("size > 0")
    first = F.col("block") * BLOCK_WORDS - F.col("start")
    # Spark takes the slots for a tiny table, as they come from a few rows; the hint keeps them from being broadcast.
    drawn = _drawn_blocks(spark, sources, seed).hint("merge")
    spans = covering.join(drawn, ["number", "block"]).select(
        "row", "shard", "pass", F.greatest(first, F.lit(0)).alias("low"), F.least(first + BLOCK_WORDS, "size").alias("high"))
    return numbered.join(spans, "row", "left")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 0) -> DataFrame:
    """Words taken from each document when its source is mixed to its target.

    Sources are ordered by code point, null last, and take ``weights`` in turn. Returns per row
    of ``docs``: ``doc_id``, ``size`` (its words), ``source_size``, ``target`` and ``taken``.
    Blocks of ``BLOCK_WORDS`` words are drawn at most twice, so ``taken`` is at most twice
    ``size``; a null or empty text has size 0 and gives nothing. Equal input gives equal output.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source",
                              F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    return (_taken_spans(rows, weights, seed).groupBy("row", "doc_id", "size", "source_size", "target")
            .agg(F.coalesce(F.sum(F.col("high") - F.col("low")), F.lit(0)).cast("long").alias("taken")).drop("row"))


@F.arrow_udf(T.ArrayType(T.StructType().add("shard", T.IntegerType()).add("text", T.StringType())))
def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The drawn parts of each text, one string for every unbroken run of words in a shard and pass."""
    kind = pa.list_(pa.struct([("shard", pa.int32()), ("text", pa.string())]))
    results = [pa.array([], kind)]
    for low_row, high_row, data, offsets in text_slices(texts, CUT_BYTES):
        result = []
        starts, ends, docs = word_bounds(data, offsets)
        first = np.searchsorted(docs, np.arange(high_row - low_row + 1))
        for doc, parts in enumerate(spans[low_row:high_row].to_pylist()):
            runs: list[list[int]] = []
            for part in sorted((p["shard"], p["pass"], p["low"], p["high"]) for p in parts):
                if runs and runs[-1][:2] == [*part[:2]] and runs[-1][3] == part[2]:
                    runs[-1][3] = part[3]
                else:
                    runs.append(list(part))
            words = first[doc + 1] - first[doc]
            result.append([{"shard": shard, "text":
                data[offsets[doc] if low == 0 else starts[first[doc] + low]:
                     offsets[doc + 1] if high == words else ends[first[doc] + high - 1]].tobytes().decode()}
                for shard, _, low, high in runs])
        results.append(pa.array(result, kind))
    return pa.concat_arrays(results)


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 0, sharded: bool = True) -> DataFrame:
    """The mixed corpus itself, with the columns of ``docs`` and the output ``shard`` of each row.

    Each row holds an unbroken run of words that a shard takes in one pass over a source. Without
    ``sharded`` the corpus is one whole without that column, and a run goes on over all shards: the
    whole text where all its blocks are drawn, so a document appears up to twice in full.
    """
    rows = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mixed")
    spans = _taken_spans(rows.select("row", "doc.doc_id", "doc.source", "size"), weights, seed).where("pass is not null")
    parts = spans.groupBy("row").agg(F.collect_list(F.struct(
        (F.col("shard") if sharded else F.lit(0)).alias("shard"), "pass", "low", "high")).alias("parts"))
    cut = rows.join(parts, "row").select("doc", F.explode(_cut("doc.text", "parts")).alias("run"))
    columns = [F.col("run.text") if c == "text" else F.col(f"doc.`{c}`").alias(c) for c in docs.columns]
    return cut.select(*columns, *([F.col("run.shard")] if sharded else []))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document the mixed corpus takes."""
    return mix_sources(read_table(spark, data_dir, "documents"))
