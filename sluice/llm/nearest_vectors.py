"""Approximate nearest neighbours by inner product over balanced posting lists.

Every vector is stored in the list of its nearest centroid, and near a boundary in the
neighbouring lists too. A query finds its lists through a graph of the centroids and reads those
that are not much farther than the nearest. Neighbouring lists share a shelf, which one task
searches, so a query gets one short result a shelf. Long lists and many queries meet in blocks.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .tables import stored
from .vector_index import Graph, balanced_centroids, lifted

SAMPLE_ROWS = 20_000
LIST_ROWS = 200
MAX_LISTS = 4096
COPIES = 4
BOUNDARY = 1.15
RECALL = 0.96
TUNING_QUERIES = 400
BLOCK_ROWS = 8192
SHELVES = 32
SEARCHED_AT_ONCE = 128


def usable(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that take part: not null, not zero, all components finite."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(key).alias("id"), values.alias("vector")).where(
        F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


@dataclass(frozen=True)
class Index:
    """The centroid graph, the length that vectors are lifted to, their dimension, and how far a query looks:
    at most ``probes`` lists, none beyond ``ratio`` times the distance of the nearest. Every
    ``shelf`` lists in a row are neighbours and searched together.

    ``usual`` is the typical squared distance to the nearest centroid. It stands in for smaller
    ones, so a vector that lies on a centroid still reaches the lists around it.
    """

    graph: Graph
    longest: float
    dimension: int
    usual: float
    shelf: int = 1
    probes: int = 1
    ratio: float = 1.0

    def lists_of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lists that store each vector, and which of them hold it."""
        found, gap = self.graph.search(lifted(vectors, self.longest), COPIES)
        return found, gap <= BOUNDARY**2 * np.maximum(gap[:, :1], self.usual)

    def lists_for(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lists that each query reads, nearest first, and which of them are near enough."""
        scaled = queries * (self.longest / np.sqrt((queries**2).sum(1)))[:, None]
        found, gap = self.graph.search(np.concatenate((scaled, np.zeros((len(queries), 1))), 1), self.probes)
        return found, gap <= self.ratio**2 * np.maximum(gap[:, :1], self.usual)


def tuned(index: Index, rows: np.ndarray, count: int, recall: float = RECALL) -> Index:
    """Choose the fewest lists, and the smallest distance ratio, that hold ``recall`` of the true neighbours in ``rows``."""
    lists = len(index.graph.centroids)
    queries = rows[:TUNING_QUERIES]
    wide = replace(index, probes=lists, ratio=np.inf)
    score = queries @ rows.T
    score[np.arange(len(queries)), np.arange(len(queries))] = -np.inf
    true = np.argsort(-score, axis=1)[:, :min(count, len(rows) - 1)]
    if not true.size:
        return wide
    found, gap = wide.graph.search(np.concatenate((
        queries * (index.longest / np.sqrt((queries**2).sum(1)))[:, None], np.zeros((len(queries), 1))), 1), lists)
    place = np.full((len(queries), lists), lists)
    np.put_along_axis(place, found, np.arange(found.shape[1])[None, :], 1)
    held, holds = index.lists_of(rows)
    first = np.where(holds[true], place[np.arange(len(queries))[:, None, None], held[true]], lists).min(2)
    probes = int(np.quantile(first, (1 + recall) / 2, method="higher")) + 1
    far = np.sqrt(np.take_along_axis(gap, np.minimum(first, gap.shape[1] - 1), 1) / np.maximum(gap[:, :1], max(index.usual, 1e-12)))
    return replace(index, probes=min(probes, lists), ratio=float(np.quantile(far, (1 + recall) / 2, method="higher")))


def build_index(vectors: DataFrame, count: int, sample_rows: int = SAMPLE_ROWS) -> Index | None:
    """Fit the index on at most ``sample_rows`` vectors, for searches of ``count`` neighbours.

    The number of lists follows the number of vectors up to ``MAX_LISTS``. Only vectors of the
    commonest dimension can be compared; the others take no part. None without any vector.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    kinds = vectors.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("rows"), F.max(length).alias("longest"))
    common = kinds.orderBy(F.desc("rows"), "size").first()
    if common is None:
        return None
    sample = vectors.where(F.size("vector") == common["size"]).orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    rows = np.array(sample.toArrow()["vector"].to_pylist(), float)
    lists = min(MAX_LISTS, max(1, common["rows"] // LIST_ROWS))
    distinct = np.unique(lifted(rows, common["longest"]), axis=0)
    distinct = np.random.default_rng(0).permutation(distinct)
    graph = Graph.over(balanced_centroids(distinct, lists))
    usual = float(np.median(graph.search(distinct[:TUNING_QUERIES], 1)[1]))
    # As many lists as fit a block, but enough shelves to occupy a cluster.
    made = len(graph.centroids)
    shelf = max(1, min(made // SHELVES, BLOCK_ROWS * made // common["rows"]))
    index = Index(graph, common["longest"], common["size"], usual, shelf)
    return tuned(index, distinct[:, :-1], count)


def _with_lists(vectors: DataFrame, index: Index, queries: bool) -> DataFrame:
    """``vectors`` with the posting lists that store them or, for queries, that they read; one row for each shelf of these."""

    @F.arrow_udf("array<int>")
    def lists(values: pa.Array) -> pa.Array:
        rows = np.asarray(values.flatten(), float).reshape(-1, index.dimension)
        found, keep = (index.lists_for if queries else index.lists_of)(rows)
        return pa.array([which[near] for which, near in zip(found.astype(np.int32), keep)], pa.list_(pa.int32()))

    placed = vectors.where(F.size("vector") == index.dimension).select("id", "vector", lists("vector").alias("lists"))
    shelves = F.array_distinct(F.transform("lists", lambda x: F.floor(x / index.shelf).cast("int")))
    return placed.select("*", F.explode(shelves).alias("shelf"))


def _members(lists: pa.ChunkedArray, first: int, count: int) -> np.ndarray:
    """Which of ``count`` lists from ``first`` on each row names."""
    lists = lists.combine_chunks()
    which = lists.flatten().to_numpy() - first
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    here = (which >= 0) & (which < count)
    named = np.zeros((len(lists), count), bool)
    named[row[here], which[here]] = True
    return named


def _scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products added up in one fixed order, so equal vectors get equal scores."""
    total = np.zeros((len(queries), len(rows)))
    for k in range(rows.shape[1]):
        total += queries[:, k, None] * rows[None, :, k]
    return total


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` largest inner products found for each query among all other vectors.

    Both inputs come from ``usable``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id. Rows sharing an id count as one candidate, with their best score.
    """
    index = build_index(vectors, count)
    schema = "query_id long, vec_id long, score double"
    if index is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    def blocked(rows: DataFrame, own: str, other: str, others: DataFrame) -> DataFrame:
        """Deal each shelf's rows to blocks and repeat them for every block of the other side."""
        sizes = [side.groupBy("shelf").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))
                 for side, name in ((rows, "blocks"), (others, "repeats"))]
        placed = rows.join(sizes[0], "shelf").join(sizes[1], "shelf")
        return placed.select("shelf", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias(own),
                             F.explode(F.expr("sequence(0, repeats - 1)")).alias(other), "id", "vector", "lists")

    postings = stored(_with_lists(vectors, index, False), "postings")
    asked = stored(_with_lists(queries, index, True), "probes")
    left = blocked(postings, "part", "turn", asked).groupBy("shelf", "part", "turn")
    right = blocked(asked, "turn", "part", postings).groupBy("shelf", "part", "turn")

    def best(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        if not len(rows) or not len(wanted):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        rows, first = rows.sort_by("id"), rows["shelf"][0].as_py() * index.shelf
        values = np.array(rows["vector"].combine_chunks().flatten()).reshape(len(rows), -1)
        query, asked_for = wanted["id"].to_numpy(), np.array(wanted["vector"].combine_chunks().flatten()).reshape(len(wanted), -1)
        stores, reads = _members(rows["lists"], first, index.shelf), _members(wanted["lists"], first, index.shelf)
        ids, starts = np.unique(rows["id"].to_numpy(), return_index=True)
        found: list[tuple[np.ndarray, ...]] = []
        for k in range(0, len(query), SEARCHED_AT_ONCE):
            some = slice(k, k + SEARCHED_AT_ONCE)
            score = np.full((len(query[some]), len(rows)), -np.inf)
            for readers, held in zip(reads[some].T, stores.T):
                score[np.ix_(readers, held)] = _scores(asked_for[some][readers], values[held])
            if len(ids) < len(rows):
                score = np.maximum.reduceat(score, starts, axis=1)
            score[query[some, None] == ids] = -np.inf
            order = np.argsort(-score, axis=1, kind="stable")[:, :count]
            top = np.take_along_axis(score, order, 1)
            keep = np.isfinite(top)
            found.append((np.repeat(query[some], keep.sum(1)), ids[order[keep]], top[keep]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    pairs = left.cogroup(right).applyInArrow(best, schema)
    merged = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = merged.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct(
        (-F.col("score")).alias("order"), "vec_id", "score"))), 1, count).alias("top"))
    return ranked.select("query_id", F.posexplode("top").alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = usable(read_table(spark, data_dir, "embeddings"))
    return nearest(vectors, vectors.where("id % 20 = 0"))
