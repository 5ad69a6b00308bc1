"""Stretches of text that repeat the same words over and over, and their removal.

A run is a stretch of words in which every word equals the one a period before it, at least four
periods long. Texts are cut into overlapping tiles, one scale for each doubling of the period, and
tiles are searched on their own: at boundaries so close that every run holds one, Z-functions tell
for all periods how far the match reaches to both sides. Only the pieces found are shuffled, by
document and period, and joined where they touch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

WORD = re.compile(r"[^\x20\x09-\x0D]+")
MIN_WORDS, MIN_PERIODS = 6, 4
DIRECT = 4        # periods below 2 ** DIRECT are compared word by word
SHARED = 10       # scales below this one share their tiles
TILE_WORDS = 1 << 14
LONG_TEXT = 1 << 18
SEARCH_WORDS = 1 << 16


def spacing(scale: int) -> int:
    """Words between two boundaries for periods from ``2 ** scale``; a run matches over at least as many."""
    return (MIN_PERIODS - 1) << scale


def tiles(count: int) -> Iterator[tuple[int, int, int, int]]:
    """First and end scale, and first and end word, of all tiles of a text of ``count`` words.

    Tiles overlap by the spacing of their boundaries and the longest period, so every run lies in
    one tile or is found in all that hold a part of it, and the parts touch.
    """
    scale = 0
    while MIN_PERIODS << scale <= count:
        end = SHARED if scale < SHARED else scale + 1
        overlap = spacing(end - 1) + (1 << end)
        span = max(TILE_WORDS, 4 * overlap)
        for first in range(0, max(1, count - overlap), span - overlap):
            yield scale, end, first, min(count, first + span)
        scale = end


def z_function(values: list[int]) -> list[int]:
    """For every place, how many values from there on equal those from the start on."""
    size = len(values)
    z, left, right = [size] + [0] * (size - 1), 0, 0
    for i in range(1, size):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < size and values[k] == values[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def _compared(words: np.ndarray) -> Iterator[tuple]:
    """Stretches that match at periods below ``2 ** DIRECT``."""
    for period in range(1, min(1 << DIRECT, len(words))):
        same = np.concatenate(([False], words[period:] == words[:-period], [False]))
        edges = np.flatnonzero(same[1:] != same[:-1])
        yield np.full(len(edges) // 2, period), edges[::2], edges[1::2], np.zeros(len(edges) // 2, bool)


def _candidates(words: np.ndarray, places: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """Boundaries at which some period matches for half of the least length on one side."""
    found = []
    for step in (1, -1):
        at = places if step > 0 else places - 1
        row, column = np.nonzero(words[at[:, None] + periods] == words[at][:, None])
        place, at, period = places[row], at[row], periods[column]
        for _ in range(spacing(DIRECT) // 2 - 1):
            at = at + step
            same = words[at] == words[at + period]
            place, at, period = place[same], at[same], period[same]
            if not len(at):
                break
        found.append(place)
    return np.unique(np.concatenate(found))


def _around_boundaries(words: np.ndarray, scale: int, places: np.ndarray) -> Iterator[tuple]:
    """Stretches that match around boundaries at the periods of one scale; the last value tells which may go on."""
    reach, periods = spacing(scale), np.arange(1 << scale, 2 << scale)
    for place in _candidates(words, places, periods).tolist():
        ahead = words[place:place + reach + (2 << scale)]
        before = words[max(0, place - reach):place][::-1]
        behind = words[max(0, place - reach):place + (2 << scale)][::-1]
        near = periods[periods < len(ahead)]
        after = np.minimum(np.array(z_function(ahead.tolist()))[near], reach)
        back = np.array(z_function([*before.tolist(), -2, *behind.tolist()]))[len(before) + 1:]
        ago = back[len(behind) - len(before) - near] if len(before) else np.zeros(len(near), np.int64)
        yield near, place - ago, place + after, (after == reach) | (ago == reach)


def search_words(words: np.ndarray, bounds: np.ndarray, cut: np.ndarray, scales: range) -> np.ndarray:
    """Pieces of runs in many tiles at once: ``tile``, ``period``, and places from ``start`` to before ``stop``
    whose words equal those a period later.

    ``words`` holds the tiles behind one another, with no number in two of them; tile ``k`` ends at
    ``bounds[k + 1]``. ``cut[k]`` tells whether its text goes on before it and after it.
    """
    sizes = np.diff(bounds)
    padded = np.concatenate((words, np.full((2 << scales.stop) + spacing(DIRECT), -1, np.int32)))
    stretches = list(_compared(words)) if scales.start < DIRECT else []
    for scale in range(max(DIRECT, scales.start), scales.stop):
        places = np.arange(0, len(words), spacing(scale))
        places = places[sizes[np.searchsorted(bounds, places, "right") - 1] >= MIN_PERIODS << scale]
        stretches += _around_boundaries(padded, scale, places)
    if not stretches:
        return np.empty((4, 0), np.int64)
    period, start, stop, open_ended = (np.concatenate(part) for part in zip(*stretches))
    tile = np.searchsorted(bounds, start, "right") - 1
    edge = (start == bounds[tile]) & cut[tile, 0] | (stop + period == bounds[tile + 1]) & cut[tile, 1]
    least = np.maximum((MIN_PERIODS - 1) * period, MIN_WORDS - period)
    keep = (stop > start) & (open_ended | edge | (stop - start >= least))
    return np.stack([tile, period, start - bounds[tile], stop - bounds[tile]])[:, keep]


def _text_key() -> Column:
    return F.xxhash64("text")


def cut_tiles(docs: DataFrame) -> DataFrame:
    """Overlapping tiles of all texts, with words as numbers that are equal for equal words of a text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for row, text in enumerate(batch["text"]):
                seen: dict[str, int] = {}
                words = np.array([seen.setdefault(word, len(seen)) for word in WORD.findall(text.as_py() or "")], np.int32)
                for *scales, first, end in tiles(len(words)):
                    rows.append((row, *scales, first, len(words), words[first:end].tobytes()))
                    held += end - first
                    if held > 1 << 20:
                        yield batch_of(batch, rows)
                        rows, held = [], 0
            if rows:
                yield batch_of(batch, rows)

    def batch_of(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        row, *columns = map(pa.array, zip(*rows))
        return pa.RecordBatch.from_arrays([batch["doc_id"].take(row), batch["text_key"].take(row), *columns], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, text_key long, scale long, end_scale long, first long, count long, words binary")
    names = [part.split()[0] for part in schema.split(", ")]
    return docs.select("doc_id", "text", _text_key().alias("text_key")).mapInArrow(cut, schema)


def search_tiles(cut: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``period``, ``start`` and ``stop`` of the pieces that each tile holds."""
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scale, end_scale, first, count = (batch[name].to_numpy() for name in ("scale", "end_scale", "first", "count"))
            held, size = [], 0
            for row, words in enumerate(batch["words"]):
                held.append(np.frombuffer(words.as_py(), np.int32))
                size += len(held[-1])
                if row + 1 < len(batch) and size < SEARCH_WORDS and scale[row] == scale[row + 1]:
                    continue
                bounds = np.cumsum([0, *map(len, held)])
                rows = np.arange(row + 1 - len(held), row + 1)
                shift = np.cumsum([0, *(part.max() + 1 for part in held[:-1])])
                joined = np.concatenate([part + low for part, low in zip(held, shift)]).astype(np.int32)
                cut_off = np.stack([first[rows] > 0, first[rows] + np.diff(bounds) < count[rows]], axis=1)
                tile, period, start, stop = search_words(joined, bounds, cut_off, range(scale[row], end_scale[row]))
                own = rows[tile]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(own)), batch["text_key"].take(pa.array(own)),
                     *map(pa.array, (period, first[own] + start, first[own] + stop))], ["doc_id", "text_key", "period", "start", "stop"])
                held, size = [], 0

    kind = cut.schema["doc_id"].dataType.simpleString()
    return cut.mapInArrow(searched, f"doc_id {kind}, text_key long, period long, start long, stop long")


def find_runs(docs: DataFrame) -> DataFrame:
    """Every run of every text: ``doc_id``, ``text_key``, ``start`` (word number), ``length`` and ``period``.

    A run has at least six words and four times its smallest period, and cannot be extended.
    ``text_key`` tells texts with the same id apart; rows repeated as a whole count once. Null and
    empty texts have no runs. Tiles of texts of over 256 Ki characters are spread over the cluster.
    """
    long = F.coalesce(F.length("text"), F.lit(0)) > LONG_TEXT
    spread = cut_tiles(docs.where(long)).repartition("doc_id", "text_key", "scale", "first")
    pieces = search_tiles(cut_tiles(docs.where(~long))).unionByName(search_tiles(spread))
    before = Window.partitionBy("doc_id", "text_key", "period").orderBy("start", "stop")
    reached = F.max("stop").over(before.rowsBetween(Window.unboundedPreceding, -1))
    joined = (pieces.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("long"))
              .withColumn("run", F.sum("opens").over(before.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("doc_id", "text_key", "period", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop")))
    length = F.col("stop") - F.col("start") + F.col("period")
    whole = joined.withColumn("length", length).where(
        (F.col("length") >= MIN_WORDS) & (F.col("length") >= MIN_PERIODS * F.col("period")))
    return whole.groupBy("doc_id", "text_key", "start", "length").agg(F.min("period").alias("period"))  # not its multiples


@F.arrow_udf(StringType())
def _collapsed(text: pa.Array, runs: pa.Array) -> pa.Array:
    found = []
    for value, own in zip(text, runs):
        words = WORD.findall(value.as_py() or "")
        if own.is_valid and len(own):
            change = np.zeros(len(words) + 1, np.int64)
            for run in own.as_py():
                change[run["start"] + run["period"]] += 1
                change[run["start"] + run["length"]] -= 1
            words = [word for word, covers in zip(words, np.cumsum(change)) if not covers]
        found.append(" ".join(words))
    return pa.array(found, pa.string())


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``text`` without the repetitions: of each run only the first period stays.

    ``runs`` is a list of (``start``, ``length``, ``period``) in this order, empty if there are none.
    Words are joined by single spaces; a null text becomes an empty one. One row for each input row.
    """
    runs = find_runs(docs).groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))
    own, other = docs.select("doc_id", "text", _text_key().alias("text_key")).alias("own"), runs.alias("other")
    same = F.col("own.doc_id").eqNullSafe(F.col("other.doc_id")) & (F.col("own.text_key") == F.col("other.text_key"))
    joined = own.join(other, same, "left").select("own.doc_id", "own.text", F.coalesce("other.runs", F.array()).alias("runs"))
    return joined.select("doc_id", "runs", _collapsed("text", "runs").alias("text"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one (the first of equals), and digests of all runs and of the text left."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("shortness"), r.start.alias("start"),
                                                                 r.period.alias("period"))))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return collapse_runs(docs).withColumn("best", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", (-F.col("best.shortness")).alias("length"), "best.period",
        F.expr("-1000 * best.shortness div best.period").alias("exponent_milli"), F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))
