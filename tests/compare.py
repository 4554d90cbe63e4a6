"""Order-free comparison of result rows, with a tolerance for doubles."""

from __future__ import annotations

import math
from collections import Counter


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def as_multiset(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(actual, expected, digits: int = 6) -> None:
    """Rows equal as multisets; doubles compared after rounding to ``digits`` places."""
    a, e = as_multiset(actual, digits), as_multiset(expected, digits)
    missing, extra = e - a, a - e
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
