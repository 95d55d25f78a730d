"""Comparison helpers for tests."""

from __future__ import annotations

import decimal
import math


def _num(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(r):
    return repr(tuple(round(v, 4) if isinstance(v, float) else v for v in r))


def rows(records) -> list[tuple]:
    """Rows as tuples with decimals as floats, in a canonical order."""
    return sorted((tuple(_num(x) for x in r) for r in records), key=_key)


def same_rows(got, expected, tol: float = 1e-9) -> bool:
    """Equal row lists, floats compared with a small absolute and relative tolerance."""
    if len(got) != len(expected):
        return False
    for a, b in zip(got, expected):
        if len(a) != len(b):
            return False
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                if not math.isclose(x, float(y), rel_tol=tol, abs_tol=tol):
                    return False
            elif isinstance(y, float) and isinstance(x, int):
                if not math.isclose(float(x), y, rel_tol=tol, abs_tol=tol):
                    return False
            elif x != y:
                return False
    return True
