"""Finding all pairs of texts whose five-word shingles overlap by 80% or more.

Texts with equal shingles form one node. MinHash bands propose pairs of nodes. A pair is looked
at in the first band that it shares, its signatures are compared step by step and dropped once
the posterior chance of reaching the threshold is negligible; the rest is verified on the whole
shingle sets. Pairs are never written out: each task returns link counts and the edges that
connect a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .components import components
from .minhash import BAND_HASHES, HASHES, first_shared_band, needed_matches, promising, signatures, text_shingles
from .tables import stored
from .words import mix

THRESHOLD = 0.8
TOLERANCE = 1e-7
BLOCK_ROWS = 512
BLOCK_SHINGLES = 4_000_000
GROUP = ["bucket", "low", "high"]


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value for each row of a matrix."""
    width = rows.itemsize * (rows.shape[1] if rows.ndim > 1 else 1)
    return pa.Array.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def _matrix(values: pa.Array) -> np.ndarray:
    """The signatures in a binary column as a matrix."""
    return np.frombuffer(b"".join(values.to_pylist()), np.uint16).reshape(-1, HASHES)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, hashes, docs in text_shingles(batch["text"]):
            found, values = signatures(hashes, docs)
            first = np.searchsorted(docs, found)
            sums = [np.add.reduceat(mix(hashes + np.uint64(k)), first) if len(first) else hashes for k in (1, 2)]
            number = np.bincount(docs, minlength=end - row)[found]
            some = pa.array(found + row)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(some), batch["text_hash"].take(some), _binary(np.stack(sums, 1)),
                 pa.array(number.astype(np.int64)), _binary(values)],
                ["doc_id", "text_hash", "shingles_id", "shingles", "signature"])


def _buckets(texts: DataFrame) -> DataFrame:
    """(node, band, bucket) for every band of every node's signature."""

    @F.arrow_udf("array<long>")
    def bands(signature: pa.Array) -> pa.Array:
        values = _matrix(signature).reshape(len(signature), -1, BAND_HASHES).astype(np.uint64)
        key = np.arange(values.shape[1], dtype=np.uint64) + np.uint64(1)
        for k in range(BAND_HASHES):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + values[:, :, k])
        flat = pa.array(key.astype(np.int64).ravel())
        return pa.ListArray.from_arrays(pa.array(np.arange(len(signature) + 1, dtype=np.int32) * values.shape[1]), flat)

    return texts.select("node", "shingles", F.posexplode(bands("signature")).alias("band", "bucket"))


def _candidate_groups(texts: DataFrame) -> DataFrame:
    """Nodes that share a bucket with another one. A large bucket is cut into blocks, and each pair of blocks
    (``low``, ``high``) is a group of its own, so no group exceeds two blocks."""
    buckets = _buckets(texts)
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("members"), F.sum("shingles").alias("total")).where(
        "members > 1").select("bucket", F.greatest(F.ceil(F.col("members") / BLOCK_ROWS),
                                                   F.ceil(F.col("total") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    # Spark takes the buckets for a small table, as they are unfolded from few rows; the hint keeps them from being broadcast.
    placed = buckets.hint("merge").join(shared, "bucket").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    return placed.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "band", "block")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows in tables that never split a group, with a group number for each row."""
    waiting: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is not None:
            waiting.append(batch)
            if batch.num_rows == 0:
                continue
        if not waiting:
            return
        table = pa.Table.from_batches(waiting)
        keys = np.stack([table[c].to_numpy().astype(np.int64) for c in GROUP])
        starts = np.concatenate(([True], (keys[:, 1:] != keys[:, :-1]).any(0)))
        end = len(starts) if batch is None else int(np.flatnonzero(starts)[-1])
        if end:
            yield table.slice(0, end), np.cumsum(starts[:end])
        waiting = table.slice(end).to_batches()




def _pairs(table: pa.Table, groups: np.ndarray, needed: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the pairs in each group that survive pruning, every pair in one group only."""
    values = _matrix(table["signature"])
    band, block = table["band"].to_numpy(), table["block"].to_numpy()
    across = table["low"].to_numpy() != table["high"].to_numpy()
    for distance in range(1, len(groups)):
        a = np.flatnonzero(groups[distance:] == groups[:-distance])
        if not len(a):
            return
        a = a[~across[a] | (block[a] != block[a + distance])]
        a = a[promising(values[a], values[a + distance], needed)]
        a = a[first_shared_band(values[a], values[a + distance]) == band[a]]
        yield a, a + distance


def _pruner(needed: np.ndarray) -> Callable:
    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, groups in _whole_groups(batches):
            used = np.zeros(len(groups), bool)
            for a, b in _pairs(table, groups, needed):
                used[a] = used[b] = True
            yield from table.select([*GROUP, "node", "band", "block"]).filter(pa.array(used)).combine_chunks().to_batches()
    return prune


def _shared_shingles(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Size of the intersection of ``sets[a]`` and ``sets[b]`` for every pair, by bit rows over the shingles in use."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    wanted = uses > 1
    place = np.cumsum(wanted) - 1
    keep = wanted[column]
    width = -(-int(wanted.sum() or 1) // 64)
    bits = np.zeros((len(sets), width), np.uint64)
    at = place[column[keep]]
    np.bitwise_or.at(bits, (owner[keep], at >> 6), np.uint64(1) << (at & 63).astype(np.uint64))
    step = max(1, (8 << 20) // width)
    return np.concatenate([np.bitwise_count(bits[a[k:k + step]] & bits[b[k:k + step]]).sum(1, dtype=np.int64)
                           for k in range(0, len(a), step)])


def _verifier(needed: np.ndarray, threshold: float) -> Callable:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, groups in _whole_groups(batches):
            found = [p for p in _pairs(table, groups, needed) if len(p[0])]
            if not found:
                continue
            a, b = map(np.concatenate, zip(*found))
            order = np.argsort(groups[a], kind="stable")
            a, b = a[order], b[order]
            sets = [np.frombuffer(s, np.uint64) for s in table["set"].to_pylist()]
            size, copies = np.array([len(s) for s in sets]), table["copies"].to_numpy()
            links, root = np.zeros(len(groups), np.int64), np.arange(len(groups))
            cuts = np.flatnonzero(np.diff(groups[a])) + 1
            for pa_, pb in zip(np.split(a, cuts), np.split(b, cuts)):
                first = int(np.searchsorted(groups, groups[pa_[0]]))
                end = int(np.searchsorted(groups, groups[pa_[0]], "right"))
                both = _shared_shingles(sets[first:end], pa_ - first, pb - first)
                true = both >= threshold * (size[pa_] + size[pb] - both) - 1e-9
                x, y = pa_[true], pb[true]
                np.add.at(links, x, copies[y])
                np.add.at(links, y, copies[x])
                while len(x) and (root[x] != root[y]).any():
                    low = np.minimum(root[x], root[y])
                    np.minimum.at(root, x, low)
                    np.minimum.at(root, y, low)
            some = np.flatnonzero(links)
            node = table["node"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(node[some]), pa.array(node[root[some]]), pa.array(links[some])],
                                             ["node", "root", "links"])
    return verify


def _shingle_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The whole shingle set of each node, read again from the text of its first document."""

    @F.arrow_udf("binary")
    def shingle_set(text: pa.Array) -> pa.Array:
        sets: list[bytes] = []
        for row, end, hashes, found in text_shingles(text):
            cuts = np.searchsorted(found, np.arange(1, end - row))
            sets += [np.unique(part).tobytes() for part in np.split(hashes, cuts)]
        return pa.array(sets, pa.binary())

    texts = docs.select(F.col("doc_id").alias("first_id"), F.xxhash64("text").alias("text_hash"), "text")
    same = (texts["first_id"].eqNullSafe(nodes["first_id"])) & (texts["text_hash"] == nodes["text_hash"])
    unique = texts.join(nodes, same).select("node", "text").dropDuplicates(["node"])
    return unique.select("node", shingle_set("text").alias("set"))


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """Class and number of links of every document.

    Words are separated by white space and compared as they are; a text of fewer than five
    words is a single shingle. Two documents are linked when their shingle sets have a Jaccard
    similarity of at least ``threshold``; exact copies are linked too. ``class_id`` is the
    smallest ``doc_id`` that links lead to, ``n_links`` the number of rows linked directly. A
    document without words is linked to nothing and is its own class. Rows may repeat.

    ``text_hash`` tells rows with a repeated id apart.
    """
    needed = needed_matches(threshold, tolerance)
    kind = docs.schema["doc_id"].dataType.simpleString()
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    signed = stored(hashed.mapInArrow(_signed, f"doc_id {kind}, text_hash long, shingles_id binary, shingles long, "
                                               "signature binary"), "signatures")
    nodes = stored(signed.groupBy("shingles_id").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("first"), F.count("*").alias("copies"),
        F.max("shingles").alias("shingles"), F.max("signature").alias("signature"),
    ).withColumn("node", F.monotonically_increasing_id()), "nodes")

    def in_groups(rows: DataFrame) -> DataFrame:
        return rows.repartition(*GROUP).sortWithinPartitions(*GROUP, "node")

    columns = "bucket long, low int, high int, node long, band int, block int"
    candidates = stored(in_groups(_candidate_groups(nodes).join(nodes.select("node", "signature"), "node"))
                        .mapInArrow(_pruner(needed), columns), "candidates")
    wanted = nodes.select("node", "copies", "signature", F.col("first.doc_id").alias("first_id"), "first.text_hash").join(
        candidates.select("node").distinct(), "node", "left_semi")
    sets = _shingle_sets(docs, wanted).join(wanted.select("node", "copies", "signature"), "node")
    verified = stored(in_groups(candidates.join(sets, "node")).mapInArrow(
        _verifier(needed, threshold), "node long, root long, links long"), "links")

    roots = components(verified.where("node <> root").select("node", "root"))
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    classed = (nodes.select("node", "shingles_id", "copies", F.col("first.doc_id").alias("first_id"))
               .join(links, "node", "left").join(roots, "node", "left")
               .withColumn("root", F.coalesce("root", "node")))
    names = classed.groupBy("root").agg(F.min("first_id").alias("class_id"))
    labelled = classed.join(names, "root").select(
        "shingles_id", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = signed.select("doc_id", "text_hash", "shingles_id").join(labelled, "shingles_id").drop("shingles_id")
    wordless = hashed.where(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))).select(
        "doc_id", "text_hash", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return found.union(wordless)


def drop_near_copies(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one document of each class, that with the smallest id. Documents without links all stay."""
    extra = near_duplicates(docs, threshold).where("n_links > 0 and not (doc_id <=> class_id)").select(
        F.col("doc_id").alias("extra_id"), F.col("text_hash").alias("extra_hash")).distinct()
    gone = docs["doc_id"].eqNullSafe(extra["extra_id"]) & (F.xxhash64(docs["text"]) == extra["extra_hash"])
    return docs.join(extra, gone, "left_anti")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and link count of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents")).drop("text_hash")
