"""Tokens of each section of a document, counted on the document as a whole.

Encoding sections one by one gives other tokens than the model sees. Here every text is encoded
once; the byte length of each token gives its span, and spans are matched with the sections
that they overlap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table
from .bpe import encode, token_bytes, tokenizer_path

OUTPUT_ROWS = 100_000


def line_starts(data: np.ndarray) -> np.ndarray:
    """First byte of every line; a line keeps its line end."""
    starts = np.flatnonzero(data == 10) + 1
    return np.concatenate(([0], starts[starts < len(data)]))


def attribute(lengths: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Number of tokens of each section, from token lengths and section starts in bytes.

    A token that crosses a boundary belongs to the section that holds most of its bytes, and on
    a tie to the earlier one. Every token is counted once.
    """
    ends = np.cumsum(lengths)
    begins = ends - lengths
    first = np.searchsorted(starts, begins, "right") - 1
    last = np.searchsorted(starts, ends - 1, "right") - 1
    section = first.copy()
    bounds = np.append(starts, size)
    for token in np.flatnonzero(last > first):
        inside = np.arange(first[token], last[token] + 1)
        held = np.minimum(bounds[inside + 1], ends[token]) - np.maximum(bounds[inside], begins[token])
        section[token] = inside[held.argmax()]
    return np.bincount(section, minlength=len(starts))


def section_tokens(docs: DataFrame, sections: Callable[[np.ndarray], np.ndarray] = line_starts,
                   tokenizer: str | None = None) -> DataFrame:
    """Tokens of every section of every document.

    ``sections`` gets a text's bytes and returns where its sections start, the first at 0; by
    default sections are lines. Returns ``doc_id``, ``section`` (from 0), ``start`` and
    ``length`` in characters, and ``tokens``. A null or empty text is one section of 0 tokens.
    """
    path = tokenizer or tokenizer_path()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size_of = token_bytes(path)
        for batch in batches:
            parts: list[np.ndarray] = []
            held = 0
            for row, value in enumerate(batch["text"]):
                text = value.as_py() or ""
                data = np.frombuffer(text.encode(), np.uint8)
                starts = sections(data) if len(data) else np.zeros(1, np.int64)
                tokens = attribute(size_of[encode(path, text)], starts, len(data))
                letters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                bounds = letters[np.append(starts, len(data))]
                parts.append(np.stack([np.full(len(starts), row), np.arange(len(starts)), bounds[:-1], np.diff(bounds), tokens]))
                held += len(starts)
                if held >= OUTPUT_ROWS:
                    yield _batch(batch["doc_id"], parts)
                    parts, held = [], 0
            if parts:
                yield _batch(batch["doc_id"], parts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        counted, f"doc_id {kind}, section long, start long, length long, tokens long")


def _batch(ids: pa.Array, parts: list[np.ndarray]) -> pa.RecordBatch:
    row, *columns = np.concatenate(parts, axis=1)
    return pa.RecordBatch.from_arrays([ids.take(pa.array(row)), *map(pa.array, columns)],
                                      ["doc_id", "section", "start", "length", "tokens"])


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return section_tokens(read_table(spark, data_dir, "documents"))
