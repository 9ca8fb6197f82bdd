"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

REL_TOL = 1e-9
ABS_TOL = 1e-9

# DuckDB type names and the Spark simple type names they correspond to.
DUCK_TO_SPARK = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "DATE": "date",
    "BOOLEAN": "boolean",
    "VARCHAR[]": "array<string>",
    "TIMESTAMP": "timestamp_ntz",
}


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str, check_types: bool = True) -> None:
    rel = con.sql(sql)
    assert spark_df.columns == rel.columns, (spark_df.columns, rel.columns)
    if check_types:
        spark_types = [f.dataType.simpleString() for f in spark_df.schema.fields]
        duck_types = [DUCK_TO_SPARK.get(str(t), str(t)) for t in rel.types]
        for name, s, d in zip(rel.columns, spark_types, duck_types):
            assert s == d or (s == "timestamp" and d == "timestamp_ntz"), f"{name}: spark {s} vs duckdb {d}"
    expected = sorted([tuple(_norm(v) for v in r) for r in rel.fetchall()], key=_sort_key)
    actual = sorted([tuple(_norm(v) for v in r) for r in spark_df.collect()], key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows from Spark, {len(expected)} from DuckDB"
    for a, e in zip(actual, expected):
        assert all(_close(x, y) for x, y in zip(a, e)), f"row differs:\n spark  {a}\n duckdb {e}"
