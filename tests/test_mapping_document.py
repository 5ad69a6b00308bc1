"""Mapping documents: what they refuse, and the records and rejects of made-up worksheets."""

import datetime
import json

import pytest

from sluice.operators.mapping_document import MappingDocument, load_mapped
from sluice.plans import mapped

ROWS = "file_path string, sheet int, row_no long, cells array<string>"
AT_ROWS = [
    ("a.xlsx", 0, 1, ["P1", "Ann  Mary", "Smith", " ", "x", "3.9"]),
    ("a.xlsx", 0, 1, ["P1", "Ann  Mary", "Smith", " ", "x", "3.9"]),
    ("a.xlsx", 0, 2, ["Q1", "nan", "Li"]),
    ("a.xlsx", 0, 4, ["P2", "Bo", "Li", "f"]),
    ("a.xlsx", 0, 5, ["P3", "Bo", "Lind", "f", None, "old"]),
    ("a.xlsx", 0, 6, ["Px", "Bo", "Lind"]),
    ("a.xlsx", 1, 2, ["P1", "Cook"]), ("a.xlsx", 1, 1, ["P1", "Baker"]), ("a.xlsx", 1, 3, ["P3", " "]), ("a.xlsx", 1, 4, [None, "Nurse"]),
    ("b.xlsx", 1, 1, ["P3", "Pilot"]),
]


def test_person_mapping_by_hand(spark):
    load = load_mapped(spark.createDataFrame(AT_ROWS, ROWS), MappingDocument(mapped.person_mapping()))
    none = (None,) * 7
    expected = {
        1: ("P1", 1, ["Ann", "Mary"], "Smith", "U", ("AU", 3), ["Baker", "Cook"], None, None),
        2: (*none, "id", "regex"),
        4: (*none, "last_name", "length"),
        5: ("P3", 3, ["Bo"], "Lind", "f", ("AU", None), [], None, None),
        6: (*none, "id", "regex"),
    }
    rows = load.records.collect()
    assert len(rows) == 5 and {r.row_no: tuple(r)[2:] for r in rows} == expected
    rejected = {(r.sheet, r.row_no): (r.item, r.message) for r in load.rejected().collect()}
    assert rejected[0, 4] == (3, "sheet: 0, Item: 3, error: Field 'last_name' must have at least 3 characters.")
    assert rejected[1, 3] == (3, "sheet: 1, Item: 3, error: Field 'occupation' cannot be NULL.")
    assert sorted(rejected) == [(0, 2), (0, 4), (0, 6), (1, 3), (1, 4)]


@pytest.mark.parametrize("change", [
    {"sheet": []}, {"sheets": []}, {"sheets": [{"fields": [{"target": "a", "source": {"index": 0}, "mandatory": True}]}]},
    {"sheets": [{"fields": [{"target": "a", "source": {"index": 0}, "validations": {"regx": "x"}}]}]},
    {"sheets": [{"fields": [{"target": "a"}]}]}, {"sheets": [{"fields": [{"source": {"index": 0}}]}]},
    {"sheets": [{"fields": [{"target": "a", "type": "integer", "source": {"index": 0}}]}]},
    {"sheets": [{"fields": [{"target": "a", "source": {"index": 0}}] * 2}]},
])
def test_faulty_documents_are_refused(change):
    with pytest.raises(ValueError):
        MappingDocument({"parserType": "csv", **change})


def test_unknown_key_stops_the_load_before_reading(spark, tmp_path):
    document = json.loads(mapped.person_mapping())
    document["sheets"][0]["fields"][0]["trim"] = True
    with pytest.raises(ValueError, match="unknown key trim"):
        mapped.mapped_workbooks(spark, str(tmp_path / "no-tables"), "m_au", document)


def test_every_kind_of_field(spark):
    def cell(index, **more):
        return {"source": {"index": index}, **more}

    fields = [
        {"target": "price", "type": "float", **cell(0), "separators": {"group": ".", "decimal": ","}, "processing": {"removeSuffix": " EUR"}},
        {"target": "day", "type": "date", **cell(1), "separators": {"pattern": "%d/%m/%Y"}},
        {"target": "last", **cell(2), "separators": {"list": "-", "onlyItem": -1}},
        {"target": "all", **cell(2), "separators": {"list": "-"}},
        {"target": "sizes", "type": "list", "data_type": "int", **cell(3), "separators": {"list": "|"}, "validation": {"isAllowDuplicates": False}},
        {"target": "pairs", "type": "list", "fields": [{"target": "name", **cell(2), "separators": {"list": "-"}},
                                                       {"target": "size", "type": "int", **cell(3), "separators": {"list": "|"}}]},
        {"target": "specs", "type": "list", "data_type": "jsonarray", "fields": [
            {"target": "x", "type": "object", "fields": [{"target": "value", **cell(4)}]},
            {"target": "y", "type": "object", "fields": [{"target": "value", **cell(5)}]}]},
        {"target": "copy", "data_type": "json", **cell(4)}, {"target": "ok", "type": "bool", **cell(6)},
    ]
    rows = spark.createDataFrame([("f", 0, 1, ["1.234,5 EUR", "1/2/2026", "a-b-c", "1|2|2| ", " ", "z", "YES"]), ("f", 0, 2, [None])], ROWS)
    first, second = sorted(load_mapped(rows, MappingDocument({"sheets": [{"fields": fields}]})).records.collect(), key=lambda r: r.row_no)
    assert tuple(first)[2:] == (1234.5, datetime.datetime(2026, 2, 1), "c", "a,b,c", [1, 2], [("a", 1), ("b", 2), ("c", 2)],
                                [(None,), ("z",)], " ", True, None, None)
    assert tuple(second)[2:] == (None, None, None, None, None, None, [(None,), (None,)], None, None, None, None)
