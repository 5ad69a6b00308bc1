"""Packing documents into training sequences of a fixed number of tokens."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .bin_packing import plan
from .bpe import encode, tokenizer_path
from .flat_arrays import slices
from .tables import stored

CAPACITY = 2048
END_OF_TEXT = 0


def _cut(batch: pa.RecordBatch, path: str, capacity: int, with_ids: bool) -> pa.RecordBatch:
    """The pieces of a few texts."""
    rows: list[tuple[int, int, int, int, int]] = []
    tokens: list[np.ndarray] = []
    for row, text in enumerate(batch["text"]):
        ids = np.append(encode(path, text.as_py() or "", special=True), END_OF_TEXT).astype("<u4")
        if with_ids:
            tokens.append(ids)
        end = len(ids) % capacity or capacity
        start = piece = 0
        while start < len(ids):
            end = min(end, len(ids))
            rows.append((row, piece, start, end - start, zlib.crc32(ids[start:end])))
            start, end, piece = end, end + capacity, piece + 1
    row, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
    made = {"doc_id": batch["doc_id"].take(pa.array(row)), "piece": pa.array(piece.astype(np.int32)), "start": pa.array(start),
            "length": pa.array(length), "ids_crc32": pa.array(crc)}
    if with_ids:
        ends = np.concatenate(([0], np.cumsum(length))).astype(np.int32)
        made |= {"row": batch["row"].take(pa.array(row)),
                 "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(tokens).astype(np.int32)))}
    return pa.RecordBatch.from_pydict(made)


def cut_texts(batches: Iterator[pa.RecordBatch], path: str, capacity: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    """The pieces of all texts, passed on after every few texts so that memory does not grow with a batch."""
    for batch in batches:
        for low, high in slices(batch["text"]):
            yield _cut(batch.slice(low, high - low), path, capacity, with_ids)


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """Tokenize each whole text, add the end id and cut only what exceeds ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``. A longer document is
    cut into full pieces, and its first piece holds the rest. ``with_ids`` adds the token ids and
    ``row``, a number for each row of ``docs``, which tells rows with one ``doc_id`` apart.
    """
    path = tokenizer or tokenizer_path()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return cut_texts(batches, path, capacity, with_ids)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    if with_ids:
        return docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(
            pieces, f"{schema}, row long, ids array<int>")
    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


def _places(patterns: list) -> tuple[np.ndarray, ...]:
    """Sorted keys (length, first rank) with the sequences, repeats and offset that ranks from there on get."""
    found, next_rank, sequence = [], {}, 0
    for pattern, number in patterns:
        offset = 0
        for length, times in pattern:
            rank = next_rank.get(length, 0)
            found.append(((length << 48) + rank, sequence, times, offset, length))
            next_rank[length] = rank + number * times
            offset += length * times
        sequence += number
    found.sort()
    return tuple(np.array(found, np.int64).reshape(-1, 5).T)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there, using as few sequences as possible.

    Only the histogram of lengths, at most ``capacity`` numbers, reaches the driver. A piece
    finds its place by its rank among the pieces of equal length; ranks are counted within
    each stored partition and shifted by the counts of the partitions before it.
    """
    columns = pieces.columns
    pieces = stored(pieces.withColumn("part", F.spark_partition_id()), "pieces")
    tally = pieces.groupBy("length", "part").agg(F.count("*").alias("pieces"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, number in tally.groupBy("length").agg(F.sum("pieces")).collect():
        counts[length] = number
    keys, sequences, repeats, offsets, lengths = _places(plan(counts))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        key = (length.to_numpy() << 48) + rank.to_numpy()
        at = np.searchsorted(keys, key, "right") - 1
        inside = key - keys[at]
        return pa.StructArray.from_arrays(
            [pa.array(sequences[at] + inside // repeats[at]), pa.array(offsets[at] + inside % repeats[at] * lengths[at])],
            ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("part")
    shift = tally.select("length", "part", (F.sum("pieces").over(earlier) - F.col("pieces")).alias("shift"))
    inside = Window.partitionBy("part", "length").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("inside", F.row_number().over(inside) - 1).join(shift, ["length", "part"])
    return ranked.withColumn("place", place("length", (F.col("shift") + F.col("inside")).cast("long"))).select(
        *columns, "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """Tokenized documents packed into sequences; a null or empty text is one piece holding the end id.

    ``with_ids`` adds each piece's token ids, so the pieces of a sequence joined by ``offset`` are the sequence.
    """
    return pack(token_pieces(docs, capacity, tokenizer, with_ids), capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))
