"""Comparing a Spark result with a DuckDB reference result, ignoring row order."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ["app_listings", "listing_lines", "export_files", "app_reviews"]


def duckdb_result(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` over views of the tables in ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def spark_result(df) -> tuple[list[str], list[tuple]]:
    """Column names and rows of a Spark DataFrame, nulls kept apart from NaN."""
    return df.columns, [tuple(r) for r in df.collect()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows: list[tuple]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def _sort_key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((3, 0.0, ""))
        elif isinstance(v, bool):
            out.append((1, float(v), ""))
        elif isinstance(v, (int, float)):
            out.append((0, round(float(v), 6) + 0.0, ""))
        elif v == "NaN":
            out.append((2, 0.0, ""))
        else:
            out.append((1, 0.0, str(v)))
    return tuple(out)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if a == "NaN" or b == "NaN":
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def compare(got: tuple[list[str], list[tuple]], want: tuple[list[str], list[tuple]], rel: float = 1e-9) -> list[str]:
    """Differences between two (columns, rows) results as messages; empty when they agree."""
    problems = []
    if list(got[0]) != list(want[0]):
        return [f"columns differ: {list(got[0])} vs {list(want[0])}"]
    a = sorted(_rows(got[1]), key=_sort_key)
    b = sorted(_rows(want[1]), key=_sort_key)
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    for i, (ra, rb) in enumerate(zip(a, b)):
        if not all(_close(x, y, rel) for x, y in zip(ra, rb)):
            problems.append(f"row {i}: {ra} vs {rb}")
            if len(problems) > 5:
                break
    return problems
