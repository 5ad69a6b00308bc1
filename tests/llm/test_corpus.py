"""Corpus operators against SQL, brute force and round trips, on made-up rows that include odd ones."""

import hashlib
import random
import re
import tracemalloc
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from sluice.llm import (
    boosted_trees,
    exact_dedup,
    licences,
    minhash,
    mixing,
    near_duplicates,
    nearest_vectors,
    packing,
    quality,
    repeated_text,
    suffix_order,
    token_counts,
    web_archive,
    words,
)
from sluice.llm.bin_packing import plan
from sluice.llm.bpe import encode, tokenizer_path

SQL = Path(exact_dedup.__file__).parent
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, recipe string, row long, size string"


def prose(seed, words):
    """Made-up prose."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("aeiourstln") for _ in range(pick.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    long = prose(1, 400)
    near = long.replace(long.split()[200], "changed", 1)
    return [long, near, long.upper(), long, None, "", " \n", "Émile ÉCRIT", "émile écrit", "one two", "one two", "a" * 3000,
            prose(2, 40) + "\n" + prose(3, 60), prose(4, 30) + "\n" + prose(3, 60), "漢字 かな 漢字", prose(5, 3000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx", ("b", "a", None)[i % 3], len(t or ""), "r", 7, "s") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, None, None, None, None, None)], COLUMNS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


def test_exact_groups_equal_sql(spark, small):
    duckdb.sql(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM '{small}/documents.parquet'")
    expected = duckdb.sql((SQL / "exact_copies.sql").read_text()).fetchall()
    assert sorted(map(tuple, exact_dedup.exact_copies(spark, small).collect())) == sorted(expected)


def test_exact_groups_keep_one_row_each(docs, none):
    rows = exact_dedup.exact_groups(docs).collect()
    assert len(rows) == 18
    assert sum(r.kept for r in rows) == len({r.text_sha256 for r in rows})
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == sum(r.kept for r in rows)
    assert {r.doc_id for r in kept.collect()} >= {3, 5, 7, 8, 10}
    assert exact_dedup.exact_groups(none).count() == exact_dedup.drop_exact_copies(none).count() == 0


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(docs, none):
    rows = docs.collect()
    sets = [shingles(r.text) for r in rows]
    links = [sum(i != j and len(a & b) >= 0.8 * len(a | b) > 0 for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    found = near_duplicates.near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.n_links) for r in found) == sorted((str(r.doc_id), n) for r, n in zip(rows, links))
    assert {r.doc_id: r.class_id for r in found}[1] == 0
    left = near_duplicates.drop_near_copies(docs)
    assert left.columns == docs.columns and {1, 3, 10}.isdisjoint(r.doc_id for r in left.collect())
    assert near_duplicates.near_duplicates(none).count() == 0


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 3)
    base = prose(9, 300).split()
    rows = [(i, " ".join([*base[:20 * i], f"new{i}", *base[20 * i + 1:]])) for i in range(10)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 9)}


def test_pruning_keeps_pairs_at_the_threshold():
    needed = minhash.needed_matches(0.8, 1e-7)
    assert 0 < needed[32] < 0.8 * 32 and 0 < needed[160] < 0.8 * 160


def test_suffix_arrays_equal_sorting():
    pick = np.random.default_rng(0)
    for _ in range(50):
        parts = [np.concatenate(([9], pick.integers(1, 4, pick.integers(0, 40)), [0])) for _ in range(5)]
        offsets = np.concatenate(([0], np.cumsum([len(p) for p in parts])))
        symbols = np.concatenate(parts)
        order = suffix_order.suffix_arrays(symbols, offsets)
        for a, b in zip(offsets[:-1], offsets[1:]):
            assert list(order[a + 1:b]) == sorted(range(a + 1, b), key=lambda i: tuple(symbols[i:b]))


@pytest.mark.parametrize("part_rows", [20_000, 1])
def test_repeated_strings_equal_brute_force(docs, none, part_rows):
    rows = [(2**63 - 1 if r.doc_id is None else r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    first = {}
    for place, data in sorted(rows):
        for at in range(len(data) - 99):
            key = data[at:at + 100]
            first[key] = min(first.get(key, (place, at)), (place, at))
    expected = []
    for place, data in rows:
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if first[data[at:at + 100]] < (place, at):
                gone[at:at + 100] = b"\1" * 100
        left = bytes(c for c, g in zip(data, gone) if not g)
        expected.append((place, len(data), sum(gone), sum(map(bool, bytes(gone).split(b"\0"))), left))
    found = repeated_text.remove_repeats(docs, part_rows).collect()
    assert sorted((2**63 - 1 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_text))
                  for r in found) == sorted(expected)
    assert repeated_text.remove_repeats(none).count() == 0


@pytest.mark.parametrize("clash", [False, True])
def test_large_groups_equal_brute_force(monkeypatch, clash):
    """Many texts around one anchor, also when different strings share a hash."""
    if clash:
        monkeypatch.setattr(repeated_text, "range_hashes", lambda data, low, high: data[low].astype(np.uint64) % np.uint64(3))
    pick = np.random.default_rng(1)
    shared = pick.integers(97, 100, (4, 60)).astype(np.uint8)
    texts = [np.concatenate((shared[pick.integers(4)], shared[0], shared[pick.integers(4)]))[pick.integers(30):] for _ in range(90)]
    group = np.repeat([3, 4, 7], [50, 1, 39])
    offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
    text, at, number = repeated_text._equal_strings(group, np.concatenate(texts), offsets)
    assert len(text) == sum(len(t) - 99 for t in texts)
    strings = {}
    for t, a, n in zip(text, at, number):
        strings.setdefault((group[t], texts[t][a:a + 100].tobytes()), set()).add((group[t], n))
    assert all(len(numbers) == 1 for numbers in strings.values())
    assert len(set.union(*strings.values())) == len(strings)


def test_packing_round_trip(docs, texts, none):
    rows = packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).collect()
    for number, text in enumerate(texts):
        ids = np.append(encode(tokenizer_path(), text or ""), 0).astype("<u4")
        own = sorted((r for r in rows if r.doc_id == number), key=lambda r: r.piece)
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert sum(r.length for r in own) == len(ids)
        assert [zlib.crc32(ids[r.start:r.start + r.length]) for r in own] == [r.ids_crc32 for r in own]
        assert all(r.length == 2048 for r in own[1:])
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert ends.get(r.sequence_id, 0) == r.offset
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048
    assert packing.pack_documents(none).count() == 0


def test_plan_is_close_to_the_bound():
    counts = np.random.default_rng(3).integers(0, 30, 513)
    counts[0] = 0
    found = plan(counts, rounds=60)
    held = np.zeros(513, int)
    for pattern, number in found:
        assert sum(size * times for size, times in pattern) <= 512
        for size, times in pattern:
            held[size] += times * number
    assert (held == counts).all()
    assert sum(n for _, n in found) <= 1.01 * (counts * np.arange(513)).sum() / 512 + 1


def test_targets_stop_at_twice_the_size():
    assert mixing.targets([100, 100, 100], (3, 1, 2)).tolist() == [200, 250 / 3, 500 / 3]


def test_mix_comes_near_its_targets(spark, none):
    rows = [(i, prose(i, 300), "abc"[i % 7 % 3]) for i in range(120)]
    docs = spark.createDataFrame([*rows, (500, None, None)], "doc_id long, text string, source string")
    found = mixing.mix_sources(docs).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, mixing.mix_sources(docs.repartition(5)).collect()))
    taken = {}
    for r in found:
        assert r.taken <= 2 * r.size
        taken[r.target] = taken.get(r.target, 0) + r.taken
    assert all(abs(words - target) <= 2 * mixing.BLOCK_WORDS for target, words in taken.items())
    mixed = mixing.mixed_documents(docs, sharded=False)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(taken.values())
    assert mixing.mix_sources(none).count() == mixing.mixed_documents(none).count() == 0


def test_mixed_corpus_has_the_drawn_shards(spark):
    docs = spark.createDataFrame([(i, prose(i, 256), "abc"[i % 3]) for i in range(200)], "doc_id long, text string, source string")
    corpora = [mixing.mixed_documents(docs, seed=seed).collect() for seed in (0, 0, 1)]
    first, again, other = (sorted((r.shard, r.source, r.doc_id) for r in rows) for rows in corpora)
    assert first == again
    assert {d for _, _, d in first} != {d for _, _, d in other}
    counts = mixing.shard_draws(np.array([sum(s == name for _, s, _ in first) for name in "abc"]))
    assert all(sum(row[:2] == (shard, name) for row in first) == counts[shard, n]
               for shard in range(mixing.SHARDS) for n, name in enumerate("abc"))


def test_permutation_reaches_every_index():
    for size in (1, 2, 7, 100, 1025):
        sizes = np.full(size, size)
        assert sorted(mixing.permuted(np.arange(size), sizes, np.full(size, 3))) == list(range(size))


def test_line_tokens_add_up(docs, none):
    totals, lengths = {}, {}
    for r in token_counts.section_tokens(docs.dropDuplicates(["doc_id"])).collect():
        totals[r.doc_id] = totals.get(r.doc_id, 0) + r.tokens
        lengths[r.doc_id] = lengths.get(r.doc_id, 0) + r.length
    for r in docs.collect():
        assert totals[r.doc_id] == len(encode(tokenizer_path(), r.text or ""))
        assert lengths[r.doc_id] == len(r.text or "")
    assert token_counts.section_tokens(none).count() == 0


def test_crossing_tokens_go_to_the_larger_share():
    assert token_counts.attribute(np.array([2, 3, 2]), np.array([0, 3, 6]), 7).tolist() == [1, 2, 0]


def test_archives_equal_sql(spark, small, tmp_path):
    duckdb.sql(f"CREATE OR REPLACE VIEW pages AS SELECT * FROM '{small}/pages.parquet'")
    expected = duckdb.sql((SQL / "archived_pages.sql").read_text()).fetchall()
    found = web_archive.archived_pages(spark, small).drop("payload_digest")
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


def test_archive_round_trip(spark, tmp_path):
    html = "<p>WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\né</p>"
    pages = spark.createDataFrame([(1, "http://a.example/", html), (2, None, html), (2, None, html), (3, "x", None), (None, "y", "")],
                                  "page_id long, url string, html string")
    web_archive.write_captures(pages, str(tmp_path / "archives"))
    captures = web_archive.assemble(web_archive.read_records(spark, str(tmp_path / "archives"))).collect()
    assert len(captures) == 5 and all(c.request and c.metadata for c in captures)
    whole = [c.response for c in captures if c.response.kind == "response"]
    assert sorted(bytes(r.payload).decode() for r in whole) == ["", html]
    assert {c.response.refers_to for c in captures if c.response.kind == "revisit"} == {r.record_id for r in whole}


def test_licences_by_family(spark, none):
    rows = [(1, "Some prose.\nReleased under the MIT License."), (2, "The driver lost a license in the following year."),
            (3, None), (4, "Licensed under the Apache License, Version 2.0"), (5, "")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.paragraph, r.licence) for r in found if r.licence != "unknown"} == {(1, 1, "MIT"), (4, 0, "Apache")}
    assert licences.find_licences(none).count() == 0


def test_short_licence_notices(spark):
    lines = {"MIT License": "MIT", "SPDX-License-Identifier: MIT": "MIT", "License: MIT": "MIT", "GPL-3.0": "GPL", "MIT": "MIT",
             "All rights reserved.": "All rights reserved", "This project is dual licensed: MIT or Apache-2.0": "unknown",
             "mit": None, "Komm mit.": None, "The software is new.": None, "License": None}
    found = licences.find_licences(spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")).collect()
    by_line = {r.paragraph: r.licence for r in found}
    assert {line: by_line.get(n) for n, line in enumerate(lines)} == lines
    assert len(found) == len(by_line)


def test_licence_families_are_told_apart(spark):
    lines = {"License: LGPL-2.1": "LGPL", "GNU LESSER GENERAL PUBLIC LICENSE": "LGPL", "GNU General Public License": "GPL",
             "SPDX-License-Identifier: AGPL-3.0-only": "AGPL", "ISC License": "ISC", "Eclipse Public License - v 2.0": "EPL",
             "This notice may not be removed or altered from any source distribution.": "zlib", "Licensed under CC BY-NC 4.0.": "CC BY-NC",
             "CC BY": "CC BY", "Licensed under CC BY-SA 4.0.": "CC BY-SA", "CC BY-NC-SA 4.0": "CC BY-NC-SA",
             'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR': "MIT",
             'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND': "BSD"}
    found = licences.find_licences(spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")).collect()
    by_line = {r.paragraph: r.licence for r in found}
    assert {line: by_line.get(n) for n, line in enumerate(lines)} == lines


def test_quality_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality.quality_scores(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_quality_of_odd_rows(docs, none, spark):
    labels = spark.createDataFrame([(0, 1), (1, 0), (None, 1), (3, None)], "doc_id long, quality int")
    assert all(0 <= r.score <= 1 for r in quality.score_documents(docs, labels).collect())
    assert quality.score_documents(none, labels).count() == 0


def test_trees_learn_an_interaction():
    pick = np.random.default_rng(0)
    x = pick.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    forest = boosted_trees.fit(x[:3000], y[:3000])
    assert ((forest.probability(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97


def test_neighbours_equal_brute_force(spark):
    pick = np.random.default_rng(4)
    vectors = pick.normal(size=(900, 12))
    vectors[100:300] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 12), (1002, [float("nan")] * 12), (1003, [None] * 12)]
    usable = nearest_vectors.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = nearest_vectors.nearest(usable, usable.where("id % 20 = 0"), 5).collect()
    scores = vectors[::20] @ vectors.T
    scores[np.arange(45), np.arange(0, 900, 20)] = -np.inf
    true = np.argsort(-np.round(scores, 9), axis=1, kind="stable")[:, :5]
    hits = {(r.query_id, r.vec_id) for r in found}
    assert len(found) == 45 * 5
    assert np.mean([(20 * q, int(v)) in hits for q, row in enumerate(true) for v in row]) >= 0.9
    assert nearest_vectors.nearest(usable.limit(0), usable.limit(0)).count() == 0


def test_kept_text_hash_is_of_the_bytes(spark, small):
    row = repeated_text.unrepeated_documents(spark, small).where("n_removed = 0").first()
    text = spark.read.parquet(f"{small}/documents.parquet").where(f"doc_id = {row.doc_id}").first().text
    assert row.kept_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_shelves_of_several_lists_search_like_brute_force(spark, monkeypatch):
    """Many short lists on each shelf, and rows that repeat an id with another vector."""
    monkeypatch.setattr(nearest_vectors, "LIST_ROWS", 5)
    monkeypatch.setattr(nearest_vectors, "RECALL", 1.0)
    vectors = np.random.default_rng(4).normal(size=(600, 6))
    ids = [i if i < 590 else i - 590 for i in range(600)]
    usable = nearest_vectors.usable(spark.createDataFrame(
        [(i, v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>"))
    assert nearest_vectors.build_index(usable, 5).shelf > 1
    rows = nearest_vectors.nearest(usable, usable.where("id % 20 = 1 and id > 10"), 5).collect()
    right = 0
    for query in range(21, 590, 20):
        best: dict[int, float] = {}
        for i, score in zip(ids, vectors @ vectors[query]):
            if i != query:
                best[i] = max(score, best.get(i, score))
        found = {r.vec_id: r.score for r in rows if r.query_id == query}
        assert len(found) == 5 and all(abs(best[i] - s) < 1e-9 for i, s in found.items())
        right += len(found.keys() & set(sorted(best, key=lambda i: (-best[i], i))[:5]))
    assert right >= 0.9 * 5 * len(range(21, 590, 20))


def test_hashing_a_long_text_keeps_no_memory():
    data, at = np.zeros(5_000_000, np.uint8), np.arange(1000)
    tracemalloc.start()
    words.range_hashes(data, at, at + 100)
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept < 1_000_000


def test_unfolded_buckets_are_not_broadcast(spark):
    nodes = spark.range(3).selectExpr("id AS node", "9L AS shingles", "cast(repeat('ab', 160) AS binary) AS signature")
    joined = near_duplicates._candidate_groups(nodes)
    plan_text = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [bucket" in plan_text and "BroadcastHashJoin [bucket" not in plan_text


def test_pieces_are_passed_on_after_a_few_texts():
    texts = [prose(k, 400) for k in range(50)] * 20
    batch = pa.RecordBatch.from_pydict({"doc_id": range(1000), "text": texts, "row": range(1000)})
    found = list(packing.cut_texts(iter([batch]), tokenizer_path(), 2048, True))
    assert [row for part in found for row in part["row"].to_pylist()] == list(range(1000))
    assert max(part.num_rows for part in found) < 300
