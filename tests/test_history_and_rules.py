"""Versions, header drift and business rules against hand-written rows and brute force."""

import datetime

import pytest
from pyspark.sql import functions as F

from sluice.operators.ordering import running_total
from sluice.plans import headers, history


def day(number):
    return datetime.datetime(2026, 1, number)


def test_versions_by_hand(spark):
    # Four loads of a channel; "a" leaves and returns unchanged, "b" changes, "c" is given twice in one load.
    rows = [("live", "f1", 1, "a", "Ann"), ("live", "f1", 2, "b", "Bo"), ("live", "f2", 1, "b", "Bo"), ("live", "f3", 1, "a", "Ann"),
            ("live", "f3", 2, "b", "Bob"), ("live", "f3", 3, "c", "x"), ("live", "f3", 4, "c", None), ("live", "f4", 1, "c", None),
            ("dark", "d1", 1, "a", "Ann"), ("live", "unseen", 1, "a", "Ann")]
    times = [("f1", day(1)), ("f2", day(2)), ("f3", day(3)), ("f4", day(3)), ("d1", day(9)), ("empty", day(2)), ("unseen", None)]
    found = history.versions(spark.createDataFrame(rows, "channel string, file_path string, row_no long, id string, name string"),
                             spark.createDataFrame(times, "file_path string, file_time timestamp"), "id", ("name",), "row_no")
    assert sorted(map(tuple, found.collect())) == [
        ("dark", "a", "d1", "Ann", day(9), None),
        ("live", "a", "f1", "Ann", day(1), day(2)), ("live", "a", "f3", "Ann", day(3), day(3)),
        ("live", "b", "f1", "Bo", day(1), day(3)), ("live", "b", "f3", "Bob", day(3), day(3)),
        ("live", "c", "f3", None, day(3), None)]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_person_history_equals_replaying_the_loads(spark, request, which):
    folder = request.getfixturevalue(which)
    persons = history.load_feed(spark, folder, history.PERSON).accepted.collect()
    times = {r.file_path: r.file_time for r in history.file_times(spark.read.parquet(f"{folder}/feed_files.parquet")).collect()}
    expected = []
    for channel in ("live", "dark"):
        loads = {}
        for r in sorted(persons, key=lambda r: r.row_no):
            if r.channel == channel and times.get(r.file_path):
                loads.setdefault((times[r.file_path], r.file_path), {})[r.id] = (r.first_name, r.last_name, r.gender, r.age)
        held = {}
        for (time, path), state in sorted(loads.items()):
            for key in [key for key, version in held.items() if state.get(key) != version[1]]:
                start, values, since = held.pop(key)
                expected.append((channel, key, start, *values, since, time))
            for key, values in state.items():
                held.setdefault(key, (path, values, time))
        expected += [(channel, key, start, *values, since, None) for key, (start, values, since) in held.items()]
    assert sorted(map(str, map(tuple, history.person_history(spark, folder).collect()))) == sorted(map(str, expected))


def test_header_departures_by_hand(spark):
    usual = ["id", "firstName", "Age"]
    rows = [(f"x/au/{n}.csv", 0, usual) for n in range(3)]
    rows += [("x/au/a.csv", 0, ["﻿ID", "first name", "Age", "more"]), ("x/au/b.csv", 0, ["id", "age"]),
             ("x/au/c.csv", 0, ["nan", "firstName", "Years"]), ("x/fr/d.csv", 0, ["other"]), ("x/fr/e.csv", 0, [])]
    found = headers.departures(spark.createDataFrame(rows, "file_path string, sheet int, names array<string>")).collect()
    assert sorted(tuple(r) for r in found) == [
        ("x/au/a.csv", 0, 0, "﻿ID", "id", "respelled"), ("x/au/a.csv", 0, 1, "first name", "firstName", "respelled"),
        ("x/au/a.csv", 0, 3, "more", "", "unknown"), ("x/au/b.csv", 0, 1, "age", "firstName", "moved"),
        ("x/au/b.csv", 0, 2, "", "Age", "missing"), ("x/au/c.csv", 0, 0, "nan", "id", "missing"),
        ("x/au/c.csv", 0, 2, "Years", "Age", "unknown"), ("x/fr/d.csv", 0, 0, "other", "", "unknown")]


def test_running_total_over_blocks(spark):
    rows = [("g", n, n % 7) for n in range(100)] + [("h", 3, 5)]
    found = running_total(spark.createDataFrame(rows, "g string, n long, v long"), ["g"], F.floor(F.col("n") / 9), ["n"], F.col("v"), "before")
    assert all(r.before == (sum(k % 7 for k in range(r.n)) if r.g == "g" else 0) for r in found.collect())
