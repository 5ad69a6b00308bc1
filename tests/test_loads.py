"""Feed loads against their SQL statements, on the smallest tables and on the odd tables."""

import pytest
from pyspark.sql import functions as F

from sluice.plans import loads
from sluice.plans.feeds import FEEDS, load_feed

from .sql_check import assert_same, duck

CASES = [
    (loads.load_person_feed, loads.LOAD_PERSON_FEED_SQL),
    (loads.load_occupation_feed, loads.LOAD_OCCUPATION_FEED_SQL),
    (loads.load_dependent_feed, loads.LOAD_DEPENDENT_FEED_SQL),
    (loads.load_comment_feed, loads.LOAD_COMMENT_FEED_SQL),
    (loads.load_car_listing_feed, loads.LOAD_CAR_LISTING_FEED_SQL),
    (loads.load_jpcar_feed, loads.LOAD_JPCAR_FEED_SQL),
    (loads.load_ledger_fixed_width, loads.LOAD_LEDGER_FIXED_WIDTH_SQL),
]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_load_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), duck(data_dir), sql)


def test_report_law_and_ids(spark, odd):
    rep = loads.load_report(spark, odd)
    assert rep.where(F.col("passed") + F.col("failed") != F.col("total")).count() == 0
    acc = load_feed(spark, odd, FEEDS["person"]).accepted
    assert acc.select("_id").distinct().count() == acc.count()
    assert acc.where(~F.col("_id").startswith("au_acme_")).count() == 0


def test_rerun_gives_same_ids(spark, small):
    a = loads.load_comment_feed(spark, small).select("file_path", "line_no", "_id")
    b = loads.load_comment_feed(spark, small).select("file_path", "line_no", "_id")
    assert a.exceptAll(b).count() == 0


def test_rejects_carry_item_messages(spark, odd):
    ld = load_feed(spark, odd, FEEDS["person"])
    rej = ld.rejects_with_messages().collect()
    for r in rej:
        assert r.message == f"sheet: 0, Item: {r.item}, error: Field '{r.field}' cannot be NULL."
    assert len(rej) == ld.rejected.count()


def test_results_do_not_depend_on_partitioning(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = loads.reject_log(spark, small).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = loads.reject_log(spark, small).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_shared_sheet_scan_equals_per_feed_loads(spark, request, which):
    data_dir = request.getfixturevalue(which)
    shared = loads.sheet_outcomes(spark, data_dir)
    per_feed = None
    for job in FEEDS.values():
        if job.source != "sheet":
            continue
        c = load_feed(spark, data_dir, job).candidates.select(
            "file_path", F.lit(job.entity).alias("entity"), F.col("row_no").alias("row"), "channel", "_error_field")
        per_feed = c if per_feed is None else per_feed.unionByName(c)
    assert sorted(map(tuple, shared.collect()), key=repr) == sorted(map(tuple, per_feed.collect()), key=repr)


def test_to_document_holds_exactly_the_set_fields(spark, odd):
    import json

    from sluice.plans import fields
    docs = {(r.file_path, r.row_no): json.loads(r.document) for r in fields.to_document(spark, odd).collect()}
    names = {"_id": "_id", "id": "id", "firstName": "first_name", "lastName": "last_name", "fullName": "full_name",
             "gender": "gender", "country": "country", "age": "age", "brands": "brands", "owner": "owner"}
    for r in loads.load_person_feed(spark, odd).collect():
        want = {k: r[v] for k, v in names.items() if r[v] is not None}
        assert docs[(r.file_path, r.row_no)] == want
