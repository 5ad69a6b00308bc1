"""Column functions on small rows built here, including odd values."""

import pytest
from pyspark.sql import functions as F

from sluice import functions as S
from sluice.sources.delimited import split_record
from sluice.sources.fixed_width import slice_field


def one_col(spark, values, expr, t="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {t}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_is_blank(spark):
    vals = [None, "", "\t", "  　", "NaN", "nan", "NAN", "0", "None", " x "]
    assert one_col(spark, vals, S.is_blank) == [True] * 6 + [False] * 4


def test_to_int(spark):
    vals = ["3.9", "-3.9", "1e2", " 12 ", "１２", "1,234", "1d", "abc", None, "", "inf", "1e400",
            "99999999999999999999", "+7", ".5", "5."]
    assert one_col(spark, vals, S.to_int) == [3, -3, 100, 12, 12, None, None, None, None, None, None, None,
                                               None, 7, 0, 5]


def test_to_float(spark):
    vals = ["12.50", " 3 ", "n/a", "", None, "inf", "nan", "1e3", "0x1p3", "1d", "-.5"]
    assert one_col(spark, vals, S.to_float) == [12.5, 3.0, None, None, None, None, None, 1000.0, None, None, -0.5]


def test_to_bool(spark):
    vals = ["X", "Yes", "n", "t", " yes ", "1", "0", "FALSE", None]
    assert one_col(spark, vals, S.to_bool) == [True, True, False, None, None, True, False, False, None]


def test_localized_number(spark):
    assert one_col(spark, ["45,000", "45000", "45.0k", None, "1,234.5"], S.to_localized_number) == \
        [45000.0, 45000.0, None, None, 1234.5]
    assert one_col(spark, ["1.234,5"], lambda c: S.to_localized_number(c, group=".", decimal=",")) == [1234.5]


def test_clean_string(spark):
    assert one_col(spark, ["ID-ID-7kg", "kg", "x", None], lambda c: S.clean_string(c, "ID-", "kg")) == \
        ["ID-7", None, "x", None]
    assert one_col(spark, ["45,000 km", " km", "45 KM"], lambda c: S.clean_string(c, suffix=" km")) == \
        ["45,000", None, "45 KM"]


def test_pick_item(spark):
    vals = ["a;b;c"]
    assert one_col(spark, vals, lambda c: S.pick_item(c, ";", 1)) == ["b"]
    assert one_col(spark, vals, lambda c: S.pick_item(c, ";", -1)) == ["c"]
    assert one_col(spark, vals, lambda c: S.pick_item(c, ";", 5)) == [None]
    assert one_col(spark, vals, lambda c: S.rejoin_items(c, ";", ",")) == ["a,b,c"]


def test_split_list_keeps_first_seen_order(spark):
    assert one_col(spark, ["b;;a; b;b"], lambda c: S.split_list(c, ";", distinct=True)) == [["b", "a", " b"]]
    assert one_col(spark, [None], lambda c: S.split_list(c, ";", distinct=True)) == [None]


def test_join_list(spark):
    df = spark.createDataFrame([(["a", None, "b"],), ([None],), ([],)], "v array<string>")
    assert [r[0] for r in df.select(S.join_list("v")).collect()] == ["a, b", None, None]


def test_zip_lists_first_sets_length(spark):
    df = spark.createDataFrame([(["a", "b"], ["u"]), (["a", "b"], ["u", "v", "w"]), (None, ["x"]), (None, None)],
                               "a array<string>, b array<string>")
    out = [r[0] for r in df.select(S.zip_lists(F.col("a"), F.col("b"), ("n", "u"))).collect()]
    assert [[tuple(x) for x in o] if o is not None else None for o in out] == [
        [("a", "u"), ("b", None)], [("a", "u"), ("b", "v")], [(None, "x")], None]


def test_id_prefix():
    assert S.id_prefix("ca", "acme", "fr", True, "cmt") == "ca_fr_acme_cmt"
    assert S.id_prefix("ca", "acme", None, True, None) == "ca__acme_"
    assert S.id_prefix("au", "acme", None, None, None) == "au_acme_"


def test_fixed_width_slices(spark):
    vals = ["422576Marvikwen   19317.06", "766", "347282Bogope", "", "123456Ñame        00012.5\r"]
    assert one_col(spark, vals, lambda c: slice_field(c, 0, 6)) == ["422576", "766", "347282", None, "123456"]
    assert one_col(spark, vals, lambda c: slice_field(c, 6, 12)) == ["Marvikwen   ", None, "Bogope", None,
                                                                      "Ñame        "]
    assert one_col(spark, vals, lambda c: slice_field(c, 18, 8)) == ["19317.06", None, None, None, "00012.5\r"]


def python_split(record):
    """Brute-force splitter, one character at a time."""
    if record.endswith("\r"):
        record = record[:-1]
    fields, i, n = [], 0, len(record)
    while True:
        if i < n and record[i] == '"':
            i += 1
            buf = []
            while i < n:
                if record[i] == '"':
                    if i + 1 < n and record[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(record[i])
                i += 1
            j = record.find(",", i)
            j = n if j < 0 else j
            fields.append("".join(buf) + record[i:j])
            i = j
        else:
            j = record.find(",", i)
            j = n if j < 0 else j
            fields.append(record[i:j])
            i = j
        if i >= n:
            break
        i += 1
        if i == n:
            fields.append("")
            break
    na = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>", "#N/A", "#NA"}
    return [None if f in na else f for f in fields]


def test_split_record_matches_brute_force_splitter(spark):
    records = ['a,"b,""c",,"uncl, x', 'name,"he said ""hi"" then",3', ',', '"a"b,c', 'x,"multi\nline",y\r',
               '"', 'a,b,', '"",NA,n/a, sp ', 'é,"ü, 😀",#N/A', '"x""']
    got = [r[0] for r in spark.createDataFrame([(r,) for r in records], "v string")
           .select(split_record("v")).collect()]
    assert got == [python_split(r) for r in records]


def test_split_record_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    records = []

    @settings(max_examples=300, deadline=None)
    @given(st.text(alphabet='ab ,"\n\r', max_size=20))
    def collect(r):
        records.append(r)

    collect()
    got = [r[0] for r in spark.createDataFrame([(r,) for r in records], "v string").select(split_record("v")).collect()]
    assert got == [python_split(r) for r in records]


def test_conform_schema(spark):
    from pyspark.sql import types as T

    from sluice.operators.mapping import conform_schema
    df = spark.createDataFrame([(" 12 ", "1.5e3", " TRUE ", "x"), ("1.0", " 2", "yes", None), ("-7", "abc", "false", "y")],
                               "a string, b string, c string, d string")
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.DoubleType()),
                           T.StructField("c", T.BooleanType()), T.StructField("d", T.StringType()),
                           T.StructField("e", T.IntegerType())])
    got = [tuple(r) for r in conform_schema(df, schema).collect()]
    assert got == [(12, 1500.0, True, "x", None), (None, None, None, None, None), (-7, None, False, "y", None)]


def test_extract_path_maps_over_arrays(spark):
    from sluice.functions.text import extract_path
    df = spark.createDataFrame([({"a": {"b": "x"}, "list": [{"name": "p"}, {"name": "q"}]},)],
                               "r struct<a: struct<b: string>, list: array<struct<name: string>>>")
    row = df.select(extract_path(F.col("r"), "a.b"), extract_path(F.col("r"), "list.name")).first()
    assert tuple(row) == ("x", ["p", "q"])


def test_reader_registry(spark, tmp_path):
    from sluice.sources import READERS, read_feed_files, register_reader
    (tmp_path / "ledger.dat").write_text("ID    NAME\n123456Name\n")
    assert read_feed_files(spark, "fixed", str(tmp_path / "ledger.dat")).count() == 2
    register_reader("upper", lambda s, paths, **_: s.createDataFrame([("X",)], "v string"))
    try:
        assert read_feed_files(spark, "upper", "ignored").first().v == "X"
    finally:
        READERS.pop("upper")


def test_zip_nested_lists_keeps_positions(spark):
    df = spark.createDataFrame([(["a", "", "c"], ["u"])], "n array<string>, u array<string>")
    out = df.select(S.zip_nested_lists(F.col("n"), F.col("u"), ("name", "image"), "url")).first()[0]
    assert [(x.name, x.image.url) for x in out] == [("a", "u"), ("", None), ("c", None)]


def test_random_ids_option(spark):
    df = spark.range(3).select(S.document_id("p_", F.col("id"), random=True).alias("i"))
    ids = [r.i for r in df.collect()]
    assert len(set(ids)) == 3 and all(i.startswith("p_") for i in ids)


def test_routing_with_sparse_configuration(spark):
    from sluice.operators.routing import classify
    from sluice.plans.markets import Market
    bare = Market("m_x", ("x",), "x", "xx", "X", None, None, None, "x/xx/in/", "x/xx/_darkin/", (), ())
    notices = spark.createDataFrame([("x/xx/in/a.csv",), ("y/yy/in/b.csv",)], "path string")
    rows = {r.path: (r.market_id, r.feed_no, r.valid, r.job_name) for r in classify(notices, [], {"m_x": bare}).collect()}
    assert rows == {"x/xx/in/a.csv": ("m_x", None, False, None), "y/yy/in/b.csv": (None, None, False, None)}
    none = {r.path: r.market_id for r in classify(notices, [], {}).collect()}
    assert none == {"x/xx/in/a.csv": None, "y/yy/in/b.csv": None}


def python_to_int(s):
    """Brute-force integer conversion: decimal number with optional sign, fraction and exponent, truncated."""
    import re
    import unicodedata
    if s is None:
        return None
    t = "".join(str(unicodedata.digit(c)) if unicodedata.category(c) == "Nd" else c for c in s).strip()
    if re.fullmatch(r"[+-]?[0-9]+", t):
        v = int(t)
    elif re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        f = float(t)
        if f != f or f in (float("inf"), float("-inf")):
            return None
        v = int(f)
    else:
        return None
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def test_to_int_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    values = []

    @settings(max_examples=400, deadline=None)
    @given(st.text(alphabet="0123456789.eE+- １٣\t", max_size=12))
    def collect(v):
        values.append(v)

    collect()
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v string").select(S.to_int("v")).collect()]
    want = [python_to_int(v) for v in values]
    bad = [(v, g, w) for v, g, w in zip(values, got, want) if g != w]
    assert not bad, bad[:5]


def test_is_blank_property(spark):
    import sys

    from hypothesis import given, settings
    from hypothesis import strategies as st

    spaces = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())
    values = []

    @settings(max_examples=300, deadline=None)
    @given(st.one_of(st.none(), st.text(alphabet=spaces + "aN0n", max_size=6), st.sampled_from(["NaN", "nan", "NAN"])))
    def collect(v):
        values.append(v)

    collect()
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v string").select(S.is_blank("v")).collect()]
    want = [v is None or v.strip() == "" or v in ("NaN", "nan") for v in values]
    assert got == want


@pytest.mark.parametrize(("text", "value"), [
    ("12345678901234567.9", 12345678901234567), ("9223372036854775808.0", None), ("9223372036854775807.5", 2**63 - 1),
    ("1e2", 100), ("-3.9", -3), (".5", 0), ("-.5", 0), ("3.", 3), ("1e30", None), ("-1.5E1", -15), ("1e-20", 0),
    ("abc", None), ("+7.2", 7)])
def test_to_int_keeps_every_digit(spark, text, value):
    assert spark.createDataFrame([(text,)], "s string").select(S.to_int("s").alias("n")).first().n == value


def test_exponents_truncate_exactly(spark):
    from sluice.functions.numbers import to_int
    values = {"1.99999999999e0": 1, "-1.99999999999999999999999e0": -1, "1e2": 100, "123456e-3": 123, "9e-99999999999": 0, "0e99999999999": 0,
              "9.223372036854775807e18": 2**63 - 1, "9.223372036854775808e18": None, "1e19": None, "0.0012e3": 1, "1e99999999999": None,
              ".5e1": 5, "-0.004E3": -4, "5.e0": 5, "001e1": 10, "3.9": 3}
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", to_int("v").alias("n")).collect()
    assert {r.v: r.n for r in rows} == values
