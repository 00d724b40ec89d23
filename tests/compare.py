"""Order-insensitive comparison of query results with a tolerance for floats."""

from __future__ import annotations

import datetime as dt
import math


def normalize(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return normalize(value.item())
    return value


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{round(v, 6):.6f}"))
        elif isinstance(v, int) and not isinstance(v, bool):
            key.append((1, f"{float(v):.6f}"))
        else:
            key.append((2, str(v)))
    return key


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual_rows, expected_rows, label: str = "") -> None:
    actual = sorted((tuple(normalize(v) for v in r) for r in actual_rows), key=_sort_key)
    expected = sorted((tuple(normalize(v) for v in r) for r in expected_rows), key=_sort_key)
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e) and all(_same(x, y) for x, y in zip(a, e)), f"{label}: row {i}: {a} != {e}"
