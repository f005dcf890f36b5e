"""Run reference SQL in DuckDB over a table folder and compare its result
with a Spark DataFrame, row for row."""

from __future__ import annotations

import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REL_TOL = 1e-9
ABS_TOL = 1e-12


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = connect(folder)
    described = con.execute(f"DESCRIBE {sql}").fetchall()
    cols = []
    for name, kind, *_ in described:
        q = f'"{name}"'
        if kind.startswith("TIMESTAMP"):
            cols.append(f"epoch_us({q}) AS {q}")
        elif kind == "DATE":
            cols.append(f"CAST({q} AS VARCHAR) AS {q}")
        else:
            cols.append(q)
    rows = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    return [d[0] for d in described], rows


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = [tuple(r) for r in df.select(*cols).collect()]
    return df.columns, rows


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) or isinstance(b, (list, tuple)):
        a, b = list(a), list(b)
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return a == b


def _sort_key(row):
    return tuple((v is None, str(type(v)), repr(v) if isinstance(v, (list, tuple)) else v) for v in row)


def assert_same_rows(df: DataFrame, folder: str, sql: str, ordered: bool = False, key: list[str] | None = None) -> int:
    """Compare ``df`` with the rows of ``sql``; returns the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: {len(s_rows)} vs {len(d_rows)}"
    if not ordered:
        if key:
            idx = [s_cols.index(k) for k in key]
            s_rows = sorted(s_rows, key=lambda r: _sort_key([r[i] for i in idx]))
            d_rows = sorted(d_rows, key=lambda r: _sort_key([r[i] for i in idx]))
        else:
            s_rows = sorted(s_rows, key=_sort_key)
            d_rows = sorted(d_rows, key=_sort_key)
    for n, (a, b) in enumerate(zip(s_rows, d_rows)):
        for col, x, y in zip(s_cols, a, b):
            assert _same(x, y), f"row {n} column {col}: spark {x!r} vs reference {y!r}\n{a}\n{b}"
    return len(s_rows)
