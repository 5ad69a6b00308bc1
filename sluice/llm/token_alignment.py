"""Aligning the tokens of two vocabularies over the same text.

Both token sequences cover the same bytes. Where a token of each ends at the same byte, the text
is cut, which gives the smallest groups of tokens that match each other. The last tokens of a
group are linked; how often the corpus links two ids tells which ids correspond.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .bpe import encode, load, tokenizer_path
from .flat_arrays import ranges, slices
from .tables import stored

PIECES = "piece_bpe_32k.model"
PROBED = 8  # common ends in a row before strides grow


def piece_model_path(folder: str | None = None) -> str:
    """The sentencepiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECES)


@lru_cache(maxsize=2)
def load_pieces(path: str) -> sentencepiece.SentencePieceProcessor:
    """A sentencepiece model, kept for the life of a Python worker."""
    return sentencepiece.SentencePieceProcessor(model_file=path)


def _flat(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])


@lru_cache(maxsize=2)
def byte_tokens(path: str) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all tokens of a rank file behind one another, and where each starts."""
    encoding = load(path)
    return _flat([encoding.decode_single_token_bytes(i) for i in range(encoding.max_token_value + 1)])


@lru_cache(maxsize=2)
def piece_tokens(path: str) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all pieces of a sentencepiece model behind one another, and where each starts."""
    model = load_pieces(path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return _flat([bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()
                  for i, name in enumerate(names)])


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of tokens of each side up to every common end, from the two lists of token ends.

    The lists are compared at the current shift between their indices: one by one at first, then in
    strides that double while they agree and halve after a difference, so long one-to-one stretches
    cost few comparisons. Where they differ, single steps lead to the next common end and the shift
    there. Both lists rise and have the same last value.
    """
    left, right, size = a.astype(np.int32).tobytes(), b.astype(np.int32).tobytes(), len(a)
    ends_a, ends_b = [*a.tolist(), -1], [*b.tolist(), -2]
    found: list[tuple[int, int, int]] = []
    i = j = resumed = 0
    while i < size:
        start = i
        probe = i + PROBED
        while i < probe and ends_a[i] == ends_b[j]:
            i += 1
            j += 1
        if i == probe:
            shift, stride, growing = 4 * (j - i), PROBED, True
            while stride:
                at, end = 4 * i, 4 * (i + stride)
                if end <= len(left) and left[at:end] == right[at + shift:end + shift]:
                    i += stride
                    stride *= 2 if growing else 1
                else:
                    growing = False
                    stride //= 2
            j = i + shift // 4
        # The end at which a stretch resumes has the shift of the stretch.
        found.append((start + 1 - resumed, j - i + start + 1 - resumed, i - start + resumed))
        resumed = 0
        if i < size:
            end_a, end_b = ends_a[i], ends_b[j]
            while end_a != end_b:
                if end_a < end_b:
                    i += 1
                    end_a = ends_a[i]
                else:
                    j += 1
                    end_b = ends_b[j]
            i, j, resumed = i + 1, j + 1, 1
    if resumed:
        found.append((i, j, 1))
    first_a, first_b, count = np.array(found, np.int64).reshape(-1, 3).T
    return ranges(first_a, count), ranges(first_b, count)


@lru_cache(maxsize=1)
def _numerals(size: int) -> list[str]:
    return [f"{number}{mark}" for mark in ",|;" for number in range(size)]


def group_text(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, size: int) -> str:
    """Groups as ``a1,a2|b1;a3|b2,b3``; ids are below ``size``."""
    codes = np.empty(len(a) + len(b), np.int64)
    sizes_a, sizes_b = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)
    place_a = np.arange(len(a)) + np.repeat(ends_b - sizes_b, sizes_a)
    place_b = np.arange(len(b)) + np.repeat(ends_a, sizes_b)
    codes[place_a], codes[place_b] = a, b
    codes[place_a[ends_a - 1]] += size
    codes[place_b[ends_b - 1]] += 2 * size
    return "".join(map(_numerals(size).__getitem__, codes.tolist()))[:-1]


def align_documents(docs: DataFrame, ranks: str | None = None, pieces: str | None = None) -> DataFrame:
    """Tokens of every whole text in both vocabularies, aligned; the byte-level one reads it after a space.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``groups`` (text as in ``group_text``) and ``links``: for
    every group one 32-bit integer, its last id of the first vocabulary times the size of the
    second plus its last id there. A null or empty text, or one whose pieces do not spell it, has
    no tokens. Each input row gives one output row; other columns are dropped.
    """
    ranks, pieces = ranks or tokenizer_path(), pieces or piece_model_path()

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, (_, first_a), (data_b, first_b) = load_pieces(pieces), byte_tokens(ranks), piece_tokens(pieces)
        size = max(len(first_a), len(first_b))
        for batch in batches:
            for row, end in slices(batch["text"]):
                texts = [text or "" for text in batch["text"].slice(row, end - row).to_pylist()]
                rows = []
                for text, ids in zip(texts, model.encode(texts, num_threads=1)):
                    b = np.array(ids, np.int64)
                    lengths = first_b[b + 1] - first_b[b]
                    if not text or data_b[ranges(first_b[b], lengths)].tobytes() != (" " + text).encode():
                        rows.append((0, 0, "", b""))
                        continue
                    a = encode(ranks, " " + text).astype(np.int64)
                    ends_a, ends_b = common_ends(np.cumsum(first_a[a + 1] - first_a[a]), np.cumsum(lengths))
                    links = a[ends_a - 1] * (len(first_b) - 1) + b[ends_b - 1]
                    rows.append((len(a), len(b), group_text(a, b, ends_a, ends_b, size), links.astype("<u4").tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, end - row), *map(pa.array, zip(*rows))], ["doc_id", "n_a", "n_b", "groups", "links"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(aligned, f"doc_id {kind}, n_a long, n_b long, groups string, links binary")


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked: ``link`` and ``count``, summed within batches first."""
    def tallied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = np.frombuffer(b"".join(batch["links"].to_pylist()), "<u4")
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int64)) for part in np.unique(links, return_counts=True)],
                                             ["link", "count"])

    return aligned.select("links").mapInArrow(tallied, "link long, count long").groupBy("link").agg(F.sum("count").alias("count"))


def score_links(aligned: DataFrame, counts: DataFrame, pieces: str | None = None) -> DataFrame:
    """``aligned`` without ``links`` but with ``n_links``, ``n_best`` and ``count_sum``.

    ``n_best`` counts links that are the most frequent ones of their second id, ties included.
    All tasks get ``counts``: of two linked tokens one ends with the other, so there are at most
    as many pairs as tokens have endings, under a million for these vocabularies.
    """
    size = load_pieces(pieces or piece_model_path()).get_piece_size()
    rows = counts.orderBy("link").toArrow()
    link, count = rows["link"].to_numpy(), rows["count"].to_numpy()
    highest = np.zeros(size, np.int64)
    np.maximum.at(highest, link % size, count)
    table = aligned.sparkSession.sparkContext.broadcast((link, count, count == highest[link % size]))

    @F.arrow_udf("struct<n_links: long, n_best: long, count_sum: long>")
    def score(column: pa.Array) -> pa.Array:
        link, count, best = table.value
        found = []
        for value in column.to_pylist():
            at = np.searchsorted(link, np.frombuffer(value, "<u4"))
            found.append((len(at), int(best[at].sum()), int(count[at].sum())))
        return pa.StructArray.from_arrays([pa.array(part, pa.int64()) for part in zip(*found)] or [pa.array([], pa.int64())] * 3,
                                          ["n_links", "n_best", "count_sum"])

    return aligned.withColumn("score", score("links")).select(*[c for c in aligned.columns if c != "links"], "score.*")


def aligned_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of every document in both vocabularies, with a digest of its groups and how usual its links are."""
    aligned = align_documents(read_table(spark, data_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    aligned = stored(aligned.select("doc_id", "n_a", "n_b", (F.octet_length("links") / 4).cast("long").alias("n_groups"),
                                    digest.alias("groups_sha256"), "links"), "alignments")
    return score_links(aligned, count_links(aligned))
