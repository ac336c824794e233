"""Order-insensitive comparison of a Spark result with DuckDB SQL stating the expected result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("leads", "lead_batches", "lead_scores", "model_runs", "feature_importances")


SPARK_TO_DUCKDB = {
    "double": "DOUBLE",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "string": "VARCHAR",
    "timestamp": "TIMESTAMP",
    "boolean": "BOOLEAN",
    "array<string>": "VARCHAR[]",
    "array<int>": "INTEGER[]",
    "array<double>": "DOUBLE[]",
}


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    rel = con.sql(sql)
    return rel.columns, [str(t) for t in rel.types], rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return int(v)
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, tables_dir: str, sql: str, name: str = "") -> None:
    names, types, expected = duck(tables_dir, sql)
    assert [n.lower() for n in spark_df.columns] == [n.lower() for n in names], (name, spark_df.columns, names)
    spark_types = [SPARK_TO_DUCKDB.get(f.dataType.simpleString(), f.dataType.simpleString()) for f in spark_df.schema.fields]
    assert spark_types == types, (name, spark_types, types)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(want), (name, len(got), len(want))
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), (name, g, w)
