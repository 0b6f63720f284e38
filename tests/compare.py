"""Comparing a Spark result with a reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def rows(records) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def _sort_key(row):
    return tuple((v is None, str(type(v).__name__), v if v is not None else 0) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple], label: str = "") -> None:
    """Equal multisets of rows (floats compared with a small tolerance)."""
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    g = sorted(got, key=_sort_key)
    w = sorted(want, key=_sort_key)
    for i, (a, b) in enumerate(zip(g, w)):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            raise AssertionError(f"{label}: row {i} differs\n got  {a}\n want {b}")
