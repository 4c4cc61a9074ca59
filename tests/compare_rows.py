"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def rows_match(spark_rows, duck_rows, rel=1e-9, abs_tol=1e-9):
    """Returns (ok, message) after sorting both sides on their normalized values."""
    left = sorted((_norm(tuple(r)) for r in spark_rows), key=_key)
    right = sorted((_norm(tuple(r)) for r in duck_rows), key=_key)
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        if not _close(a, b, rel, abs_tol):
            return False, f"row {i} differs:\n spark  {a}\n duckdb {b}"
    return True, ""
