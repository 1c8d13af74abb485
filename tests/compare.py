"""Compare a Spark result with a DuckDB oracle over the same Parquet tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = [
    "candidates", "landing_lines", "landing_files", "municipalities", "answer_keys",
    "registration_events",
]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, Decimal):
        return ("num", float(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo is not None else v
        return ("ts", v.isoformat())
    if hasattr(v, "isoformat"):
        try:
            if getattr(v, "tzinfo", None) is not None:
                v = v.replace(tzinfo=None)
        except TypeError:
            pass
        return ("ts", v.isoformat())
    return ("str", str(v))


def _rounded(v):
    """For sorting only: numbers that differ by rounding errors sort alike."""
    if v[0] == "num":
        return ("num", round(v[1], 6))
    return ("list", tuple(map(_rounded, v[1]))) if v[0] == "list" else v


def _rows(records) -> list[tuple]:
    rows = (tuple(_norm(v) for v in r) for r in records)
    return sorted(rows, key=lambda row: repr(tuple(map(_rounded, row))))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, _rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, _rows(rel.fetchall())


def close(a: tuple, b: tuple, rel: float = 1e-6) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x[0] == "num" and y[0] == "num":
            if not math.isclose(x[1], y[1], rel_tol=rel, abs_tol=1e-6):
                return False
        elif x[0] == "list" and y[0] == "list":
            if not close(x[1], y[1], rel):
                return False
        elif x != y:
            return False
    return True


def diff(spark_df, con, sql: str) -> str | None:
    """None when equal as multisets (floats to 1e-6), else a short description."""
    return _diff(spark_rows(spark_df), duck_rows(con, sql))


def diff_rows(spark_df, expected_df) -> str | None:
    """The same for two Spark results."""
    return _diff(spark_rows(spark_df), spark_rows(expected_df))


def _diff(actual: tuple, expected: tuple) -> str | None:
    (s_cols, s), (d_cols, d) = actual, expected
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} instead of {d_cols}"
    if len(s) != len(d):
        return f"row counts differ: {len(s)} instead of {len(d)}"
    for i, (x, y) in enumerate(zip(s, d)):
        if not close(x, y):
            return f"row {i} differs: {x} instead of {y}"
    return None
