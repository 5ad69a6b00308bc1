"""A whole market run writes new collection versions and audit tables."""

import os

import pytest
from sluice.plans.feeds import load_feed
from sluice.plans.loads import load_ledger_fixed_width
from sluice.plans.run import run_feed
from sluice.sources.tables import read_table


@pytest.mark.parametrize(("market_id", "collection"), [("m_fr", "car"), ("m_ca", "automobile")])
def test_loading_twice_equals_loading_once(spark, small, tmp_path, market_id, collection):
    root = str(tmp_path / "target")
    run_feed(spark, small, market_id, root, "r1")
    first = spark.read.parquet(os.path.join(root, "live", collection, "version=r1"))
    run_feed(spark, small, market_id, root, "r2", existing=first)
    second = spark.read.parquet(os.path.join(root, "live", collection, "version=r2"))
    cols = ["doc_id", "collection", "channel", "business_id", "body"]
    assert first.count() == second.count()
    assert first.select(*cols).exceptAll(second.select(*cols)).count() == 0


def test_batch_outcomes_are_settled_once_for_all_targets(spark, small, tmp_path):
    """Every target reads the stored list of processed files."""
    root = str(tmp_path)
    received = {r.target: r.rows for r in run_feed(spark, small, "m_nz", root, "r1").collect()}
    files = {r.file_path for r in spark.read.parquet(f"{root}/processed/m_nz/run=r1").collect()}
    lines = [r for r in load_ledger_fixed_width(spark, small).collect() if r.file_path in files]
    assert files and sum(received.values()) == len(lines)
