"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("error_files", "raw_listing", "staged_errors", "storage_objects", "entity_index", "entity_docs")


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def normalise(rows) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in rows]


def sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def assert_same(spark_df, root: str, sql: str, ordered: bool = False) -> None:
    cols, expected = duck_rows(root, sql)
    got = spark_df.select(*cols).collect()
    got_n, exp_n = normalise(got), normalise(expected)
    if not ordered:
        got_n, exp_n = sorted(got_n, key=sort_key), sorted(exp_n, key=sort_key)
    assert len(got_n) == len(exp_n), f"row count {len(got_n)} != {len(exp_n)}"
    for g, e in zip(got_n, exp_n):
        assert g == e, f"{g} != {e}"
