"""Multiset comparison of Spark rows with expected tuples, floats within tolerance."""

from __future__ import annotations

import math
from datetime import date, datetime

from brute import micros


def normalise(value):
    if isinstance(value, datetime):
        return micros(value)
    if isinstance(value, date):
        return value.toordinal()
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def rows_of(df, columns=None):
    columns = columns or df.columns
    return [tuple(normalise(r[c]) for c in columns) for r in df.select(*columns).collect()]


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def same_value(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(actual, expected, rel=1e-9):
    actual = sorted(actual, key=_key)
    expected = sorted(expected, key=_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert len(a) == len(e) and all(same_value(x, y, rel) for x, y in zip(a, e)), f"{a} != {e}"
