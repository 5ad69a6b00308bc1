"""Word encoding, token alignment and run search against their libraries and brute force, on made-up rows."""

import collections
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sluice.llm import bpe, periodic_runs, token_alignment, word_bpe, word_lexicon

COLUMNS = "doc_id long, text string, ids string, runs int, groups string, text_key int"
TEXTS = ["It's the cat's CAT and 12 dogs' toys.", None, "", " \n", "Straße ΟΔΟΣ İstanbul, 漢字かな étude", "<|endoftext|>Hello<|startoftext|>",
         "x" * 3000, "ha " * 50 + "stop", "a b c " * 9 + "a b", "It's the cat's CAT and 12 dogs' toys.", "<s> ▁ <unk>", "one\x85two　three\x1cfour",
         "\U000105c0 newer than the tables"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a row that occurs twice, one without an id, and columns named like the results."""
    rows = [(i, text, "ids", 1, "groups", 2) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, None, None, None)], COLUMNS)


def test_encoding_equals_the_library(docs):
    library = Tokenizer.from_file(word_bpe.vocabulary_path())
    rows = word_bpe.decode_documents(word_bpe.encode_documents(docs, words=5)).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.text == library.decode(ids, skip_special_tokens=False)
    assert word_bpe.decode_documents(word_bpe.encode_documents(docs.limit(0))).count() == 0


def test_every_letter_is_encoded_like_the_library():
    library, own = Tokenizer.from_file(word_bpe.vocabulary_path()), word_bpe.load(word_bpe.vocabulary_path())
    lexicon = word_lexicon.build({word: own.merge(word) for word in ("a", "ab", "b", "s")})
    texts = [f"a{chr(code)}b{chr(code)}'{chr(code)}s" for code in range(0x3000) if not 0xD800 <= code < 0xE000]
    ids, ends = word_bpe.encode_texts(texts, own, lexicon, lexicon.letter_table())
    expected = [found.ids for found in library.encode_batch(texts, add_special_tokens=False)]
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == expected


def test_long_words_merge_like_the_library():
    library, own = Tokenizer.from_file(word_bpe.vocabulary_path()), word_bpe.load(word_bpe.vocabulary_path())
    pick = random.Random(3)
    for size in (1, 2, 199, 200, 201, 5000):
        word = "".join(pick.choice("aeinorst") for _ in range(size))
        assert own.merge(word) == library.encode(word, add_special_tokens=False).ids


def test_lexicon_numbers_words_and_shares_endings(tmp_path):
    words = sorted({"".join(p) for p in (stem + end for stem in ("walk", "talk", "balk", "é") for end in ("", "ed", "ing", "s"))})
    built = word_lexicon.build({word: [n, n + 1] for n, word in enumerate(words)})
    assert len(built.base) < 15
    (tmp_path / "words").write_bytes(built.to_bytes())
    lexicon = word_lexicon.Lexicon.open(str(tmp_path / "words"))
    asked = [*words, "walke", "w", "walkings", "x", "baled"]
    letters = lexicon.letter_table()[np.frombuffer("".join(asked).encode("utf-32-le"), np.uint32)]
    ends = np.cumsum([len(word) for word in asked])
    assert lexicon.find(letters, ends - [len(word) for word in asked], ends).tolist() == [*range(len(words)), -1, -1, -1, -1, -1]
    assert len(word_lexicon.build({}).ids) == 0


def test_byte_level_ids_equal_the_library():
    path = bpe.tokenizer_path()
    library = Tokenizer.from_file(path.replace(".tiktoken", ".json"))
    for text in ("a<|endoftext|>b", " " * 1_000_000, "\n" * 1_000_000 + "x", TEXTS[0], ""):
        assert bpe.encode(path, text, special=True).tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(bpe.encode(path, "<|endoftext|>")) == 7


def test_common_ends_equal_set_intersection():
    pick = random.Random(1)
    for _ in range(3000):
        size = pick.randint(1, 60)
        a, b = (np.array(sorted({*pick.choices(range(1, size + 1), k=pick.randint(0, 60)), size})) for _ in "ab")
        in_a, in_b = token_alignment.common_ends(a, b)
        assert a[in_a - 1].tolist() == b[in_b - 1].tolist() == sorted({*a.tolist()} & {*b.tolist()})


def test_alignment_equals_brute_force(docs):
    path, model = bpe.tokenizer_path(), token_alignment.load_pieces(token_alignment.piece_model_path())
    data, first = token_alignment.piece_tokens(token_alignment.piece_model_path())
    counts, expected = collections.Counter(), {}
    for row in docs.collect():
        text = row.text or ""
        a, b = bpe.encode(path, " " + text).tolist(), model.encode(text)
        spelt = [data[first[i]:first[i + 1]].tobytes() for i in b]
        if not text or b"".join(spelt) != (" " + text).encode():
            a, b, spelt = [], [], []
        ends = [np.cumsum([len(bpe.load(path).decode_single_token_bytes(i)) for i in a]).tolist(), np.cumsum([len(s) for s in spelt]).tolist()]
        groups, links, done = [], [], (0, 0)
        for end in sorted({*ends[0]} & {*ends[1]}):
            to = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append(",".join(map(str, a[done[0]:to[0]])) + "|" + ",".join(map(str, b[done[1]:to[1]])))
            links.append((a[to[0] - 1], b[to[1] - 1]))
            done = to
        counts.update(links)
        expected[row.doc_id] = (len(a), len(b), ";".join(groups), links)
    best = collections.Counter()
    for (_, b), count in counts.items():
        best[b] = max(best[b], count)
    aligned = token_alignment.align_documents(docs)
    rows = token_alignment.score_links(aligned, token_alignment.count_links(aligned)).collect()
    assert len(rows) == docs.count() and expected[1][:3] == expected[10][:3] == (0, 0, "")
    for row in rows:
        n_a, n_b, groups, links = expected[row.doc_id]
        assert tuple(row)[1:] == (n_a, n_b, groups, len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links))
    none = token_alignment.align_documents(docs.limit(0))
    assert token_alignment.score_links(none, token_alignment.count_links(none)).count() == 0


def runs_of(words):
    """All runs by comparing the words at every period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for at, equal in enumerate(same):
            if not equal:
                if at - start + period >= max(6, 4 * period):
                    found.setdefault((start, at - start + period), period)
                start = at + 1
    return sorted((*place, period) for place, period in found.items())


@pytest.mark.parametrize("tile_words, long_text", [(64, 50), (1 << 14, 1 << 18)])
def test_runs_equal_brute_force(spark, docs, monkeypatch, tile_words, long_text):
    monkeypatch.setattr(periodic_runs, "TILE_WORDS", tile_words)
    monkeypatch.setattr(periodic_runs, "SHARED", 5)
    monkeypatch.setattr(periodic_runs, "LONG_TEXT", long_text)
    pick, made = random.Random(2), []
    for number in range(40):
        words = []
        while len(words) < 30 * number:
            block = [str(pick.randint(0, pick.choice([1, 2, 50]))) for _ in range(pick.randint(1, 90))]
            words += (block * pick.randint(1, 9))[:pick.randint(1, 700)]
        made.append((100 + number // 2, " ".join(words)))
    rows = [*((row.doc_id, row.text) for row in docs.collect()), *made]
    expected = []
    for doc_id, text in rows:
        words = periodic_runs.WORD.findall(text or "")
        runs = runs_of(words)
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        expected.append((str(doc_id), runs, " ".join(word for at, word in enumerate(words) if at not in gone)))
    found = periodic_runs.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), [tuple(run) for run in r.runs], r.text) for r in found) == sorted(expected)
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0


def test_decoding_takes_little_memory():
    ids = np.random.default_rng(1).integers(0, 40_000, (4000, 500)).astype("<u4")
    column = pa.array([row.tobytes() for row in ids], pa.binary())
    word_bpe.token_texts(word_bpe.vocabulary_path())
    tracemalloc.start()
    texts = word_bpe.decode_ids(column, word_bpe.vocabulary_path())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    library = Tokenizer.from_file(word_bpe.vocabulary_path())
    assert texts[3999].as_py() == library.decode(ids[3999].tolist(), skip_special_tokens=False)
    assert peak < 1.7 * texts.nbytes
