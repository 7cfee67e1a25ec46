"""Small builders and comparisons shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from sessionlake.schema import EVENT_SCHEMA

TABLES = ["shop_events", "export_lines", "export_files"]


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def events(spark, rows):
    """Event frame from ``(user_id, event_time)`` pairs or full event tuples."""
    full = []
    for r in rows:
        if len(r) == 2:
            u, t = r
            full.append((t if not isinstance(t, str) else ts(t), "view", 1, 2, None, None, 1.0, u, "s", "f"))
        else:
            full.append(r)
    return spark.createDataFrame(full, EVENT_SCHEMA)


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def multiset(records):
    out = [tuple(norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck(sf_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def assert_matches_sql(df, sql: str, sf_dir: str, check_order: bool = False):
    rel = duck(sf_dir).sql(sql)
    exp = rel.fetchall()
    assert df.columns == rel.columns
    got = [tuple(r) for r in df.collect()]
    if check_order:
        assert [tuple(norm(x) for x in r) for r in got] == [tuple(norm(x) for x in r) for r in exp]
    assert multiset(got) == multiset(exp)
