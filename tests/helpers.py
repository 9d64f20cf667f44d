"""Comparison helpers: Spark results against DuckDB SQL over the same tables."""

from __future__ import annotations

import contextlib
import datetime as dt
import decimal
import io
import math
from pathlib import Path

import duckdb

from storeline.schemas import EXPORTS, TABLES


def duck(root: str | Path, tables=(*TABLES, *EXPORTS)) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in tables:
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, repr(v) if not isinstance(v, (int, float)) else v) for v in row)


def rows(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()), key=_key)


def same_rows(got: list[tuple], expected: list[tuple], rel: float = 1e-9) -> bool:
    if len(got) != len(expected):
        return False
    for a, b in zip(got, expected):
        if len(a) != len(b):
            return False
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (int, float)):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True


def assert_same(got: list[tuple], expected: list[tuple]) -> None:
    if not same_rows(got, expected):
        extra = [r for r in got if r not in expected][:5]
        missing = [r for r in expected if r not in got][:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; "
                             f"unexpected {extra}; missing {missing}")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()
