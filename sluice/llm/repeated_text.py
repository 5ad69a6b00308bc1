"""Removing every byte that lies in a 100-byte string seen earlier in the corpus.

Each 100-byte string holds an anchor: the 24-byte string with the smallest hash in it. Equal
strings have equal anchors, so only the surroundings of anchors that occur more than once are
compared. They meet by anchor, a suffix array orders them, and neighbours that agree in 100
bytes are occurrences of one string, of which the earliest stays. Exact copies of a whole text
are settled before, by their hash.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import work_dir
from ..sources.tables import read_table
from .suffix_order import ranges, suffix_arrays
from .tables import stored
from .words import mix, range_hashes, text_slices

LENGTH = 100
ANCHOR = 24
REACH = LENGTH - ANCHOR
ARRAY_TEXTS = 8
BATCH_ROWS = 12_000
PART_ROWS = 20_000
LAST = 2**63 - 1
FOUND = "order long, low long, high long, anchor long, parts int, around binary"


def _sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` (minimum or maximum) over every ``width`` neighbouring values."""
    done, result = 1, values
    while done < width:
        step = min(done, width - done)
        result = choose(result[:-step], result[step:])
        done += step
    return result


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all anchors; shorter texts than ``LENGTH`` have none."""
    if len(data) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    starts = np.arange(len(data) - ANCHOR + 1)
    hashes = range_hashes(data, starts, starts + ANCHOR)
    short = np.maximum((hashes >> np.uint64(32)).astype(np.uint32), 1)
    lowest = _sliding(short, REACH + 1, np.minimum)
    inside = np.zeros(len(data) + 1, np.int32)
    whole = np.diff(offsets) >= LENGTH
    np.add.at(inside, offsets[:-1][whole], 1)
    np.add.at(inside, offsets[1:][whole] - LENGTH + 1, -1)
    lowest = np.where(np.cumsum(inside[:len(lowest)]) > 0, lowest, 0)
    padded = np.concatenate((np.zeros(REACH, np.uint32), lowest, np.zeros(REACH, np.uint32)))
    at = np.flatnonzero(_sliding(padded, REACH + 1, np.maximum) == short)
    return at, hashes[at]


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        order = batch["order"].to_numpy()
        for row, _, data, offsets in text_slices(batch["text"], 1 << 18):
            at, hashes = anchors(data, offsets)
            doc = np.searchsorted(offsets, at, "right") - 1
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(order[row + doc]),
                                              pa.array(at - offsets[doc])], ["anchor", "order", "at"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each repeated anchor, once per task; later copies in the task are reported as repeats."""
    seen: dict[int, tuple[int, int]] = {}
    for batch in batches:
        places = batch["places"]
        for row, end, data, offsets in text_slices(batch["text"]):
            own = places.slice(row, end - row)
            doc = np.repeat(np.arange(end - row), np.diff(own.offsets.to_numpy()))
            at, parts = own.flatten().flatten()
            at = at.to_numpy()
            sort = np.lexsort((at, doc))
            at = at[sort] + offsets[doc]
            low, high = np.maximum(at - REACH, offsets[doc]), np.minimum(at + LENGTH, offsets[doc + 1])
            content = range_hashes(data, low, high)
            anchor = range_hashes(data, at, at + ANCHOR)
            order, begin = batch["order"].to_numpy()[row + doc], low - offsets[doc]
            first = np.zeros(len(at), bool)
            for k, (code, place) in enumerate(zip((content ^ anchor).tolist(), zip(order.tolist(), begin.tolist()))):
                first[k] = seen.setdefault(code, place) >= place
            text = data.tobytes()
            around = [text[a:b] if f else None for a, b, f in zip(low.tolist(), high.tolist(), first.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(order), pa.array(begin), pa.array(high - offsets[doc]), pa.array(anchor.view(np.int64)),
                 parts.take(pa.array(sort)), pa.array(around, pa.binary())], ["order", "low", "high", "anchor", "parts", "around"])


def _differ(strings: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the strings at positions ``a`` and ``b`` differ, pair by pair."""
    parts = [(strings[a[k:k + 50_000]] != strings[b[k:k + 50_000]]).any(1) for k in range(0, len(a), 50_000)]
    return np.concatenate((np.zeros(0, bool), *parts))


def _sorted_strings(array: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ``LENGTH``-byte strings in suffix order, for the texts of each suffix array: text, position in
    ``data``, and whether the string differs from the one before it."""
    sizes = np.diff(offsets)
    cells = sizes + 1
    symbols = np.ones(int(cells.sum()), np.int64)
    ends = np.cumsum(cells)
    source, where = ranges(offsets[:-1], sizes), ranges(ends - cells, sizes)
    symbols[where] = data[source].astype(np.int64) + 2
    last = np.concatenate((np.diff(array) > 0, [True]))
    symbols[ends[last] - 1] = 0
    bounds = np.concatenate(([0], ends[last]))
    text_at = np.full(len(symbols), -1)
    text_at[where] = source
    text_at = np.insert(text_at, bounds[:-1], -1)
    order = text_at[suffix_arrays(np.insert(symbols, bounds[:-1], 1), bounds + np.arange(len(bounds)))]
    order = order[order >= 0]
    text = np.searchsorted(offsets, order, "right") - 1
    whole = order + LENGTH <= offsets[text + 1]
    order, text = order[whole], text[whole]
    new = np.ones(len(order), bool)
    if len(order):
        strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
        new[1:] = (np.diff(array[text]) != 0) | _differ(strings, order[:-1], order[1:])
    return text, order, new


def _numbers(group: np.ndarray, data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A number for each string at ``at``, shared by equal ones of a group. Strings meet by hash, then their bytes are compared."""
    strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    code = range_hashes(data, at, at + LENGTH)
    sort = np.lexsort((code, group))
    same = (np.diff(code[sort]) == 0) & (np.diff(group[sort]) == 0)
    if _differ(strings, at[sort[:-1][same]], at[sort[1:][same]]).any():
        code = np.unique(strings[at].view(f"S{LENGTH}").ravel(), return_inverse=True)[1]
        sort = np.lexsort((code, group))
        same = (np.diff(code[sort]) == 0) & (np.diff(group[sort]) == 0)
    number = np.empty(len(at), np.int64)
    number[sort] = np.cumsum(np.concatenate(([True], ~same)))
    return number


def _copies(group: np.ndarray, order: np.ndarray, low: np.ndarray, data: np.ndarray, starts: np.ndarray,
            ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which texts ``data[start:end]`` equal an earlier one of their group, and which of these lie at another place."""
    content, size, own = range_hashes(data, starts, ends), ends - starts, np.arange(len(group))
    sort = np.lexsort((low, order, content, group))
    first = np.concatenate(([True], (np.diff(group[sort]) != 0) | (np.diff(content[sort]) != 0)))
    earliest = np.empty_like(sort)
    earliest[sort] = sort[first][np.cumsum(first) - 1]
    copy = (earliest != own) & (size == size[earliest])
    rows = np.flatnonzero(copy)
    if len(rows):
        unequal = data[ranges(starts[rows], size[rows])] != data[ranges(starts[earliest[rows]], size[rows])]
        copy[rows] = ~np.logical_or.reduceat(unequal, np.cumsum(size[rows]) - size[rows])
    return copy, copy & ((order != order[earliest]) | (low != low[earliest])) & (size >= LENGTH)


def _shared_parts(group: np.ndarray, data: np.ndarray, offsets: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, ...]:
    """Texts with a string whose hash occurs again in their group, and where the first such string starts and the last one ends.

    Nothing else can hold a repeat. Texts marked in ``whole`` keep all their strings.
    """
    count = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    at, text = ranges(offsets[:-1], count), np.repeat(np.arange(len(count)), count)
    code = range_hashes(data, at, at + LENGTH) ^ mix(group.astype(np.uint64))[text]
    sort = np.argsort(code)
    same = np.flatnonzero(np.diff(code[sort]) == 0)
    shared = whole[text]
    shared[sort[same]] = shared[sort[same + 1]] = True
    at, text = at[shared], text[shared]
    first = np.flatnonzero(np.diff(text, prepend=-1))
    last = np.flatnonzero(np.diff(text, append=-1))
    return text[first], at[first], at[last] + LENGTH


def _equal_strings(group: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ``LENGTH``-byte strings of the texts in ``data``: text, position, and a number shared by equal ones of a group.

    Every ``ARRAY_TEXTS`` texts of a group share a suffix array; the distinct strings of a group's arrays are then matched.
    """
    begins = np.flatnonzero(np.concatenate(([True], np.diff(group) > 0)))
    members = np.diff(np.append(begins, len(group)))
    array = np.cumsum((np.arange(len(group)) - np.repeat(begins, members)) % ARRAY_TEXTS == 0)
    found, low = [], 0
    while low < len(group):
        high = int(np.searchsorted(array, array[min(low + BATCH_ROWS, len(group)) - 1], "right"))
        text, at, new = _sorted_strings(array[low:high], data, offsets[low:high + 1])
        found.append((text + low, at, new))
        low = high
    text, at, new = map(np.concatenate, zip(*found))
    first = np.flatnonzero(new)
    number = np.arange(len(first))
    shared = np.repeat(members > ARRAY_TEXTS, members)[text[first]]
    if shared.any():
        number[shared] = len(first) + _numbers(group[text[first[shared]]], data, at[first[shared]])
    return text, at - offsets[text], number[np.cumsum(new) - 1]


def _spans(order: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of touching strings as (order, low, high)."""
    if not len(order):
        return order, low, low
    sort = np.lexsort((low, order))
    order, low = order[sort], low[sort]
    new = np.concatenate(([True], (np.diff(order) != 0) | (np.diff(low) > LENGTH)))
    begins = np.flatnonzero(new)
    return order[begins], low[begins], low[np.append(begins[1:], len(low)) - 1] + LENGTH


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats within each group; for a group in several parts also its first strings, with their hashes."""
    waiting: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is not None:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) < BATCH_ROWS:
                continue
        if not waiting:
            return
        table = pa.Table.from_batches(waiting)
        keys = np.stack([table["anchor"].to_numpy(), table["part"].to_numpy().astype(np.int64)])
        new = np.concatenate(([True], (np.diff(keys) != 0).any(0))) if len(table) else np.zeros(0, bool)
        end = len(new) if batch is None or not len(new) else int(np.flatnonzero(new)[-1])
        waiting = table.slice(end).to_batches()
        group, low = np.cumsum(new[:end]), 0
        while low < end:
            high = int(np.searchsorted(group, group[min(low + BATCH_ROWS, end) - 1], "right"))
            yield from _distinct_repeats(table.slice(low, high - low), group[low:high])
            low = high


def _spans_table(order: np.ndarray, low: np.ndarray, high: np.ndarray, strings: list[bytes] | None = None) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(order), pa.array(low), pa.array(high), pa.array(strings or [None] * len(order), pa.binary())],
                                      ["order", "low", "high", "string"])


def _distinct_repeats(table: pa.Table, group: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Report equal surroundings of an anchor at once and compare the distinct ones.

    Equal strings have their anchor at the same place, so surroundings that differ from no
    others of their anchor hold nothing more to find. The rest are cut to the part they share
    with others. Where many texts hold one passage, most of these parts are equal again.
    """
    _, _, data, offsets = next(text_slices(table["around"], 1 << 40))
    order, low, parts = (table[c].to_numpy() for c in ("order", "low", "parts"))
    starts, ends = offsets[:-1], offsets[1:]
    for cut in (False, True):
        copy, again = _copies(group, order, low, data, starts, ends)
        yield _spans_table(order[again], low[again], low[again] + (ends - starts)[again])
        members = np.bincount(group[~copy] - group[0])
        kept = np.flatnonzero(~copy & ((members[group - group[0]] > 1) | (parts > 1)))
        sizes = (ends - starts)[kept]
        data, offsets = data[ranges(starts[kept], sizes)], np.concatenate(([0], np.cumsum(sizes)))
        group, order, low, parts = group[kept], order[kept], low[kept], parts[kept]
        if not cut:
            text, starts, ends = _shared_parts(group, data, offsets, parts > 1)
            low = low[text] + starts - offsets[text]
            group, order, parts = group[text], order[text], parts[text]
        if not len(group):
            return
    yield from _repeats(group, order, low, parts, data, offsets)


def _repeats(group: np.ndarray, order: np.ndarray, start: np.ndarray, parts: np.ndarray, data: np.ndarray,
             offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Compare all strings of distinct texts, sorted by group."""
    text, at, code = _equal_strings(group, data, offsets)
    place = start[text] + at
    sort = np.lexsort((place, order[text], code, group[text]))
    text, place, code = text[sort], place[sort], code[sort]
    new = np.concatenate(([True], (np.diff(code) != 0) | (np.diff(group[text]) != 0)))
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = (order[text] != order[text[first]]) | (place != place[first])
    yield _spans_table(*_spans(order[text[later]], place[later]))
    split = np.flatnonzero(new & (parts[text] > 1))
    if len(split):
        begins = offsets[text[split]] + place[split] - start[text[split]]
        raw = data.tobytes()
        strings = [hashlib.blake2b(raw[b:b + LENGTH], digest_size=16).digest() for b in begins.tolist()]
        yield _spans_table(order[text[split]], place[split], place[split] + LENGTH, strings)


def repeated_spans(texts: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """(order, low, high): bytes of each text that are covered by strings with an earlier occurrence.

    ``texts`` has ``order`` (a number that ranks documents) and ``text``. Spans may overlap.
    """
    places = stored(texts.mapInArrow(_anchor_rows, "anchor long, order long, at long"), "anchors")
    repeated = places.groupBy("anchor").agg(F.count("*").alias("uses")).where("uses > 1").select(
        "anchor", F.ceil(F.col("uses") / part_rows).cast("int").alias("parts"))
    wanted = places.join(repeated, "anchor").groupBy("order").agg(F.collect_list(F.struct("at", "parts")).alias("places"))
    found = stored(texts.join(wanted, "order").select("order", "text", "places").mapInArrow(_surroundings, FOUND), "surroundings")
    copied = found.where("around is null and high - low >= 100").select("order", "low", "high")
    dealt = (found.where("around is not null").withColumn("part", F.pmod(F.xxhash64("order", "low"), "parts").cast("int"))
             .repartition("anchor", "part").sortWithinPartitions("anchor", "part"))
    compared = stored(dealt.mapInArrow(_compared, "order long, low long, high long, string binary"), "repeats")
    firsts = compared.where("string is not null")
    earliest = firsts.groupBy("string").agg(F.min(F.struct("order", "low")).alias("first"))
    later = firsts.join(earliest, "string").where("order <> first.order or low <> first.low")
    return copied.union(compared.where("string is null").select("order", "low", "high")).union(
        later.select("order", "low", "high"))


@F.arrow_udf(T.StructType([T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()),
                           T.StructField("kept_text", T.BinaryType())]))
def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """What is left of each text, with the number of removed bytes and of unbroken removed runs."""
    removed, runs, kept = [], [], []
    for text, own in zip(texts, spans):
        data = (text.as_py() or "").encode()
        parts, end, count, gone = [], 0, 0, 0
        for low, high in sorted((s["low"], s["high"]) for s in own.as_py() or ()):
            if low > end or not count:
                parts.append(data[end:low])
                count += 1
                end = low
            gone += max(0, high - end)
            end = max(end, high)
        removed.append(gone)
        runs.append(count)
        kept.append(b"".join((*parts, data[end:])))
    return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                                      ["n_removed", "n_spans", "kept_text"])


def remove_repeats(docs: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Each document without the bytes that repeat earlier text.

    A byte goes if a 100-byte string covering it also starts earlier: in a document with a
    smaller ``doc_id``, or earlier in the same one. Strings are judged on the input. Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken removed runs) and ``kept_text``
    (the remaining bytes). A null text is empty; a null id ranks last. Rows that share an id
    count as one place: the same text at the same position in both is not a repeat.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("rank"),
                       F.coalesce("text", F.lit("")).alias("text")).withColumn("code", F.sha2("text", 256))
    codes = stored(rows.select("doc_id", "rank", "code", F.octet_length("text").cast("long").alias("n_bytes")), "codes")
    firsts = codes.groupBy("code").agg(F.min("rank").alias("rank"))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"texts_{uuid.uuid4().hex}"
    texts = rows.join(firsts, ["code", "rank"]).select("doc_id", F.col("rank").alias("order"), "text")
    texts.repartition(buckets, "order").write.bucketBy(buckets, "order").option("path", work_dir(spark, "texts")).saveAsTable(name)
    texts = spark.table(name)
    spans = repeated_spans(texts.select("order", "text"), part_rows).groupBy("order").agg(
        F.collect_list(F.struct("low", "high")).alias("spans"))
    own = texts.join(spans, "order", "left").select("doc_id", "text", _without("text", "spans").alias("left"))
    judged = own.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "left.*")
    copies = codes.join(firsts.withColumnRenamed("rank", "first"), "code").where("rank > first")
    short = copies.where(F.col("n_bytes") < LENGTH).join(
        texts.where(F.octet_length("text") < LENGTH).select(F.sha2("text", 256).alias("code"), "text").distinct(), "code")
    return judged.union(
        copies.where(F.col("n_bytes") >= LENGTH).select("doc_id", "n_bytes", "n_bytes", F.lit(1).cast("long"), F.lit(b""))
    ).union(short.select("doc_id", "n_bytes", F.lit(0).cast("long"), F.lit(0).cast("long"), F.col("text").cast("binary")))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without repeated strings."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))
