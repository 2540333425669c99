"""The test tables, and comparing a Spark result with a DuckDB result (order-free, doubles to 6 places)."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of ``folder`` registered as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return str(v)
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def assert_same(spark_df, con, sql: str) -> None:
    got = rows(spark_df.collect())
    want = rows(con.execute(sql).fetchall())
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if got != want:
        got_set, want_set = set(got), set(want)
        missing = [r for r in want if r not in got_set][:3]
        extra = [r for r in got if r not in want_set][:3]
        raise AssertionError(f"missing {missing}; unexpected {extra}")
