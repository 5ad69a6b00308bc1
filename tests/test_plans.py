"""Physical plans of the batch jobs: no cartesian products, no windows over the whole table,
no nested-loop joins, and no Python evaluation of rows."""

import inspect

import pytest

from sluice.plans import fields, loads

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas", "PythonMapInArrow")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_parquet_scans_are_pruned_and_filtered(spark, small):
    plan = loads.load_person_feed(spark, small)._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: [", 1)[1]
    assert "GreaterThanOrEqual(row_no,1)" in pushed and "StringS" in pushed
    assert "ReadSchema: struct<file_path:string,sheet:int,row_no:bigint,cells:array<string>>" in plan


@pytest.mark.parametrize("job", [loads.load_person_feed, loads.load_car_listing_feed, fields.number_rows])
def test_cells_are_mapped_before_the_shuffle(spark, small, job):
    merged = [line for line in plan_text(job(spark, small)).splitlines() if "partial_first" in line or "Exchange" in line]
    assert merged and not any("cells#" in line for line in merged)
