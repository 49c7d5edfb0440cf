"""Row-set comparison of a Spark result with a DuckDB result over the same Parquet tables."""

import datetime as dt
import math
import os

import duckdb

from pagefeed.operators.keyed import on_utc_inputs


def duck_rows(data_dir, sql, tables=("page_creations", "event_lines", "api_requests")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(on_utc_inputs(sql))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "asDict"):
        return tuple((k, _norm(v)) for k, v in zip(value.__fields__, value))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple((k, _norm(v)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, _norm(v)) for k, v in zip(value.__fields__, value))
    if isinstance(value, float) and math.isnan(value):
        return None
    return value


def spark_rows(df):
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def assert_same_rows(df, data_dir, sql):
    cols, expected = duck_rows(data_dir, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = sorted(spark_rows(df), key=repr)
    want = sorted((tuple(_norm(v) for v in row) for row in expected), key=repr)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
