"""Encoding with a word-based BPE vocabulary, and decoding.

The vocabulary lower-cases text, drops white space and merges the bytes of each word. The
frequent words of a corpus are merged once and compiled with their ids into a transducer
(``word_lexicon``), which every machine maps into memory. All other words are merged where they
occur, so the ids never depend on the choice of frequent words.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import work_dir
from ..sources.tables import read_table
from .flat_arrays import ranges, slices
from .word_lexicon import CODE_POINTS, Lexicon, build

VOCABULARY = "word_bpe_49k.json"
MAX_WORDS = 1 << 21
WORD = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
SLICE_BYTES = 1 << 17  # handled at once
KNOWN_WORDS = 1 << 16
SHORT_WORD = 200  # bytes up to which scanning all pairs is faster than a queue
NO_MERGE = (1 << 30, 0)
SPACE, LETTER, NUMBER, OTHER, SPECIAL, UNASSIGNED = range(6)
FIRST_SPECIAL, NEXT_TEXT = 0xD800, 0xDFFF  # lone surrogates, which no valid text holds


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(byte if byte in plain else next(spare)) for byte in range(256)]


class Vocabulary:
    """Merges single words exactly, by the ranks of a vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids = content["model"]["vocab"]
        self.end = content["model"]["end_of_word_suffix"]
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(content["model"]["merges"])}
        letters = byte_letters()
        self.inner = [ids[letter] for letter in letters]
        self.last = [ids[letter + self.end] for letter in letters]
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.tokens = {number: token for token, number in (ids | self.special).items()}
        self.known: dict[str, list[int]] = {}
        self.path = path

    @cached_property
    def library(self) -> Tokenizer:
        """The same vocabulary in the tokenizers library."""
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def merge(self, word: str) -> list[int]:
        """Ids of one word: always join the pair of lowest rank, the leftmost first."""
        data = word.encode()
        ids: list[int | None] = [*(self.inner[byte] for byte in data[:-1]), self.last[data[-1]]]
        merge_of = self.merges.get
        if len(ids) <= SHORT_WORD:
            merges = [merge_of(pair, NO_MERGE) for pair in zip(ids, ids[1:])]
            while merges and (best := min(merges)) != NO_MERGE:
                at = merges.index(best)
                ids[at:at + 2] = best[1:]
                del merges[at]
                if at:
                    merges[at - 1] = merge_of((ids[at - 1], ids[at]), NO_MERGE)
                if at < len(merges):
                    merges[at] = merge_of((ids[at], ids[at + 1]), NO_MERGE)
            return ids
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        waiting = [(*self.merges[pair], at) for at, pair in enumerate(zip(ids, ids[1:])) if pair in self.merges]
        waiting = [(rank, at, joined) for rank, joined, at in waiting]
        heapq.heapify(waiting)
        while waiting:
            rank, at, joined = heapq.heappop(waiting)
            right = after[at]
            if right == len(ids) or self.merges.get((ids[at], ids[right])) != (rank, joined):
                continue
            ids[at], ids[right] = joined, None
            after[at] = after[right]
            if after[at] < len(ids):
                before[after[at]] = at
            for left, place in ((before[at], before[at]), (at, at)):
                if left >= 0 and after[left] < len(ids) and (pair := self.merges.get((ids[left], ids[after[left]]))):
                    heapq.heappush(waiting, (pair[0], place, pair[1]))
        return [number for number in ids if number is not None]

    def ids(self, word: str) -> list[int]:
        """``merge`` with a memory of words met before."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= KNOWN_WORDS:
                self.known.clear()
            found = self.known[word] = self.merge(word)
        return found


@lru_cache(maxsize=2)
def load(path: str) -> Vocabulary:
    """A vocabulary file, kept for the life of a Python worker."""
    return Vocabulary(path)


@lru_cache(maxsize=1)
def letter_kinds() -> tuple[np.ndarray, np.ndarray]:
    """Lower case and kind of every code point."""
    lower, kind = np.arange(CODE_POINTS, dtype=np.uint32), np.full(CODE_POINTS, OTHER, np.uint8)
    for code in range(CODE_POINTS):
        letter = chr(code)
        small = letter.lower()
        if small != letter and len(small) == 1:
            lower[code], letter = ord(small), small
        category = unicodedata.category(letter)
        if category[0] in "LN":
            kind[code] = LETTER if category[0] == "L" else NUMBER
        elif category == "Cn":
            kind[code] = UNASSIGNED
    kind[[*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000, NEXT_TEXT]] = SPACE
    kind[FIRST_SPECIAL:FIRST_SPECIAL + 256] = SPECIAL
    return lower, kind


def split_words(letters: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in lower-case code points: runs of one kind, single digits and English endings."""
    space = kind == SPACE
    opens = (kind == NUMBER) | (kind == SPECIAL)
    opens[:1] = True
    opens[1:] |= kind[1:] != kind[:-1]
    padded = np.append(letters, [32, 32, 32])
    quote = np.flatnonzero((letters == ord("'")) & opens)
    one, two = padded[quote + 1], padded[quote + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    opens[quote[short | long] + 1] = False
    rest = np.concatenate((quote[short] + 2, quote[long] + 3))
    opens[rest[rest < len(opens)]] = True
    marks = np.flatnonzero(opens | space)
    word = ~space[marks]
    return marks[word].astype(np.int32), np.append(marks[1:], len(letters))[word].astype(np.int32)


def encode_texts(texts: list[str], vocabulary: Vocabulary, lexicon: Lexicon, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all ``texts`` behind one another, and where each text's ids end. ``numbers`` is ``lexicon.letter_table()``."""
    joined = "".join(text + chr(NEXT_TEXT) for text in texts)
    special = list(vocabulary.special)
    for number, token in enumerate(special):
        joined = joined.replace(token, chr(FIRST_SPECIAL + number))
    joined = unicodedata.normalize("NFC", joined).replace("İ", "i̇")
    lower, kinds = letter_kinds()
    letters = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind, letters = kinds[letters], lower[letters]
    if (kind == UNASSIGNED).any():  # the tokenizers library may know newer letters than Python does
        found = [encoding.ids for encoding in vocabulary.library.encode_batch(texts, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], "<u4"), np.cumsum([len(ids) for ids in found])
    starts, ends = split_words(letters, kind)
    place = lexicon.find(numbers[letters], starts, ends)

    unknown = np.flatnonzero(place < 0)
    added = {chr(FIRST_SPECIAL + n): (n, [vocabulary.special[token]]) for n, token in enumerate(special)}
    first_new = len(lexicon.first) - 1
    small = letters.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass") if len(unknown) else ""
    new = []
    for start, end in zip(starts[unknown].tolist(), ends[unknown].tolist()):
        word = small[start:end]
        entry = added.get(word)
        if entry is None:
            entry = added[word] = (len(added), vocabulary.ids(word))
        new.append(entry[0])
    place[unknown] = np.array(new, np.int32) + first_new
    first = np.concatenate((lexicon.first, lexicon.first[-1] + np.cumsum([len(ids) for _, ids in added.values()])))
    table = np.concatenate((lexicon.ids, [i for _, ids in added.values() for i in ids]))
    sizes = first[place + 1] - first[place]
    total = np.concatenate(([0], np.cumsum(sizes)))
    text_ends = np.searchsorted(starts, np.flatnonzero(letters == NEXT_TEXT))
    return table[ranges(first[place], sizes)].astype("<u4"), total[text_ends]


def frequent_words(docs: DataFrame, most: int = MAX_WORDS) -> list[str]:
    """Words that occur at least once in every ``1 / most`` of all letters; so there are at most ``most`` of them."""
    letters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD), 0)).alias("word"))
    counts = words.where("length(word) <= 64").groupBy("word").count()
    return [row.word for row in counts.where(F.col("count") * most >= letters).collect()]


def share_lexicon(spark: SparkSession, lexicon: Lexicon) -> str:
    """Store a lexicon in the cluster's shared folder and send it to every executor; returns its name there."""
    context = spark.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(work_dir(spark, "lexicon") + ".bin")
    file = target.getFileSystem(context._jsc.hadoopConfiguration()).create(target)
    file.write(bytearray(lexicon.to_bytes()))
    file.close()
    context.addFile(target.toString())
    return target.getName()


@lru_cache(maxsize=2)
def shared_lexicon(name: str) -> tuple[Lexicon, np.ndarray]:
    """A lexicon sent by ``share_lexicon`` with its letter table, kept for the life of a Python worker."""
    lexicon = Lexicon.open(SparkFiles.get(name))
    return lexicon, lexicon.letter_table()


def encode_documents(docs: DataFrame, vocabulary: str | None = None, words: int = MAX_WORDS) -> DataFrame:
    """Token ids of every whole text: ``doc_id`` and ``ids``, little-endian 32-bit integers as one binary value.

    A null or empty text has no ids. Names of special tokens in a text become those tokens.
    Every input row gives one output row, repeated rows included; other columns are dropped.
    ``words`` bounds the number of words in the lexicon and changes the speed only.
    """
    path = vocabulary or vocabulary_path()
    merger = load(path)
    name = share_lexicon(docs.sparkSession, build({word: merger.merge(word) for word in frequent_words(docs, words)}))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = load(path)
        lexicon, numbers = shared_lexicon(name)
        for batch in batches:
            for row, end in slices(batch["text"], SLICE_BYTES):
                texts = [text or "" for text in batch["text"].slice(row, end - row).to_pylist()]
                ids, ends = encode_texts(texts, merger, lexicon, numbers)
                offsets = np.concatenate(([0], 4 * ends)).astype(np.int32)
                values = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, end - row), values], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {kind}, ids binary")


@lru_cache(maxsize=2)
def token_texts(path: str) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 text of every token with a space behind it, in one array, and where each starts."""
    tokens = load(path).tokens
    parts = [(tokens.get(number, "") + " ").encode() for number in range(max(tokens) + 1)]
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])


def decode_ids(column: pa.Array, path: str) -> pa.Array:
    """The text of each row's ids, put together without a Python string for each."""
    data, first = token_texts(path)
    parts = [pa.array([], pa.string())]
    for row, end in slices(column, SLICE_BYTES):
        ids = column.slice(row, end - row)
        ends = np.cumsum(pc.binary_length(ids).to_numpy() // 4)
        numbers = np.frombuffer(b"".join(ids.to_pylist()), "<u4")
        lengths = first[numbers + 1] - first[numbers]
        lengths[ends[np.diff(ends, prepend=0) > 0] - 1] -= 1  # no space after a text's last token
        letters = data[ranges(first[numbers], lengths)]
        offsets = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], ends))].astype(np.int32)
        parts.append(pa.Array.from_buffers(pa.string(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]))
    return pa.concat_arrays(parts)


def decode_documents(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``encoded`` with ``text``: the tokens of ``ids``, joined by spaces as the vocabulary has no decoder of its own.

    Word ends stay marked. No ids give an empty text.
    """
    path = vocabulary or vocabulary_path()

    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        return decode_ids(column, path)

    return encoded.withColumn("text", text("ids"))


def encoded_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    decoded = decode_documents(encode_documents(read_table(spark, data_dir, "documents")))
    return decoded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
