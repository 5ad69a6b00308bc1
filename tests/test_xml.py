"""Book elements parsed in Spark against the Python standard-library XML parser."""

import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from sluice.plans import fields, loads


def expected_book(xml):
    root = ET.fromstring(xml)

    def text(el):
        if el is None or el.text is None or el.text == "":
            return None
        return el.text

    series = root.find("series")
    return {
        "id": root.get("id") or None,
        "lang": root.get("lang") or None,
        "authors": [text(a) for a in root.findall("author")],
        "title": text(root.find("title")), "genre": text(root.find("genre")), "price": text(root.find("price")),
        "publish_date": text(root.find("publish_date")), "description": text(root.find("description")),
        "series_name": text(series.find("name")) if series is not None else None,
        "series_index": text(series.find("index")) if series is not None else None,
    }


@pytest.mark.parametrize("which", ["small", "odd"])
def test_read_xml_records_matches_elementtree(spark, request, which):
    data_dir = request.getfixturevalue(which)
    src = pq.read_table(f"{data_dir}/book_elements.parquet").to_pylist()
    expected = {(r["file_path"], r["element_no"]): expected_book(r["xml"]) for r in src}
    got = {(r.file_path, r.element_no): {k: v for k, v in r.asDict().items() if k not in ("file_path", "element_no")}
           for r in fields.read_xml_records(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    for k in expected:
        assert got[k] == expected[k], k


def test_book_acceptance(spark, odd):
    src = pq.read_table(f"{odd}/book_elements.parquet").to_pylist()
    def blank(v):
        return v is None or v.strip() == "" or v in ("NaN", "nan")

    want = set()
    for r in src:
        b = expected_book(r["xml"])
        authors = [a for a in b["authors"] if a is not None]
        author = ", ".join(authors) if authors else None
        if not any(blank(v) for v in (author, b["title"], b["publish_date"], b["description"])) \
                and r["file_path"].startswith("norvale/us/"):
            want.add((r["file_path"], r["element_no"]))
    got = {(r.file_path, r.element_no) for r in loads.load_book_catalog(spark, odd).collect()}
    assert got == want


def test_malformed_element_is_rejected_not_fatal(spark):
    from pyspark.sql import functions as F

    from sluice.sources.xml import parse_book
    # Made-up, deliberately broken elements for the test.
    df = spark.createDataFrame([('<book id="x"><title>T</title>',), ("not xml",), ('<book id="y"><title>&bad;</title></book>',)],
                               "xml string")
    rows = df.select(parse_book(F.col("xml")).alias("b")).select("b.*").collect()
    assert len(rows) == 3
    assert all(r.authors == [] for r in rows)
