"""Compare a DataFrame with a DuckDB query over the same Parquet tables."""

import math
import os

import duckdb


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return (v - v.utcoffset()).replace(tzinfo=None)
    return v


def rows_of(df):
    cols = df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def sql_rows(con, sql, cols):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return sorted((tuple(norm(dict(zip(names, r))[c]) for c in cols) for r in res.fetchall()), key=repr)


def assert_same(df, con, sql):
    got = rows_of(df)
    exp = sql_rows(con, sql, df.columns)
    if got != exp:
        only_got = [r for r in got if r not in set(exp)][:3]
        only_exp = [r for r in exp if r not in set(got)][:3]
        raise AssertionError(f"{len(got)} rows vs {len(exp)} expected\nonly query: {only_got}\nonly SQL: {only_exp}")
