"""Block-wise numbering against a single sorted pass; file order; first-per-key."""

import random

from pyspark.sql import functions as F

from sluice.operators.ordering import first_per_key, number_within


def test_number_within_matches_sorted_numbering(spark):
    rng = random.Random(7)
    rows = []
    for f in ("a", "b", "hot"):
        n = 2000 if f == "hot" else 37
        for r in rng.sample(range(10 * n), n):
            rows.append((f, r))
    df = spark.createDataFrame(rows, "file string, row long")
    got = {(r.file, r.row): r.item for r in number_within(df, ["file"], "row", start=1, block=64).collect()}
    want = {}
    for f in ("a", "b", "hot"):
        for i, r in enumerate(sorted(x for g, x in rows if g == f)):
            want[(f, r)] = i + 1
    assert got == want


def test_first_per_key_takes_smallest_order(spark):
    df = spark.createDataFrame([("k", 3, "c"), ("k", 1, "a"), ("k", 2, "b"), ("j", 5, "z")],
                               "key string, o int, v string")
    got = {r.key: r.v for r in first_per_key(df, ["key"], F.col("o"), ["v"]).collect()}
    assert got == {"k": "a", "j": "z"}
