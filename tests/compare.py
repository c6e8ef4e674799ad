"""Order-insensitive comparison of result rows, with a tolerance for doubles."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if v is not None and type(v).__name__ in ("NaTType",):
        return None
    try:
        if v != v:
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{v:.6g}"))
        elif isinstance(v, (int, bool)):
            key.append((1, f"{float(v):.6g}"))
        elif isinstance(v, (datetime, date)):
            key.append((2, v.isoformat()))
        else:
            key.append((3, str(v)))
    return key


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def normalize(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_sort_key)


def assert_same_rows(actual, expected, rel=1e-9):
    a = normalize(actual)
    e = normalize(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        assert all(_close(x, y, rel) for x, y in zip(ra, re_)), f"rows differ:\n{ra}\n{re_}"
