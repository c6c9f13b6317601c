"""Order-insensitive comparison of Spark results with expected rows."""

from __future__ import annotations

import datetime
import decimal
import math
from collections.abc import Iterable, Sequence

import duckdb

# Decimal results may round a midpoint either way; floats may differ in the
# last bits because engines add in different orders.
DECIMAL_TOLERANCE = 0.0100001
FLOAT_RELATIVE = 1e-9


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.datetime):
        return v.date() if v.time() == datetime.time(0) else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row: Sequence) -> str:
    parts = []
    for v in row:
        if isinstance(v, (float, decimal.Decimal)):
            parts.append(f"{round(float(v), 1):.1f}")
        else:
            parts.append(repr(v))
    return "|".join(parts)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return abs(float(a) - float(b)) <= DECIMAL_TOLERANCE
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=FLOAT_RELATIVE, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False) -> None:
    """Assert two row collections are equal as multisets (or lists when ``ordered``)."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    b = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(b), f"row counts differ: {len(a)} != {len(b)}"
    if not ordered:
        a.sort(key=_key)
        b.sort(key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)), f"row {i}: {x} != {y}"


def duckdb_rows(sql: str, data_dir: str, tables: Sequence[str] = ("stays", "hotel_weather", "hotels")) -> list:
    """Run ``sql`` with DuckDB over the sample tables of ``data_dir`` registered as views."""
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()
