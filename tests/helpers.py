"""Comparison helpers for tests: DuckDB over the landed tables, multiset equality."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["flights_legacy", "flights_modern", "flights_sample", "airlines", "airline_names",
          "airports", "coordinates", "weather_payloads", "posts", "comments", "reviews",
          "web_pages"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return str([norm(x) for x in v])
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return v


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same(df, con, sql):
    rel = con.sql(sql)
    expected = rel.fetchall()
    got = df.collect()
    assert df.columns == rel.columns
    diff_a = bag(got) - bag(expected)
    diff_b = bag(expected) - bag(got)
    assert not diff_a and not diff_b, (list(diff_a.items())[:3], list(diff_b.items())[:3])
