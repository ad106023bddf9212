"""Comparison helpers for tests."""

from __future__ import annotations

import datetime
import decimal
import math


def norm(value, digits: int = 6):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0.0:
            return "-0.0" if math.copysign(1.0, value) < 0 else 0.0
        return round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def rows(records, digits: int = 6) -> list:
    """Rows as sorted tuples of normalised values (NaN and -0.0 kept distinct)."""
    return sorted((tuple(norm(v, digits) for v in r) for r in records), key=_key)


def spark_rows(df, digits: int = 6) -> list:
    return rows(df.collect(), digits)


def _close(a, b, rel: float, abs_tol: float, signed_zero: bool) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if signed_zero and a == 0.0 and b == 0.0:
            return math.copysign(1.0, a) == math.copysign(1.0, b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _raw(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def same_rows(got, expected, rel: float = 1e-9, abs_tol: float = 1e-6, signed_zero: bool = True) -> bool:
    """Multiset equality of rows, floats compared with a tolerance (NaN equals NaN)."""
    def coarse(row):
        return tuple((v is None, str(type(v)), str(round(v, 2) if isinstance(v, float) and v == v else v))
                     for v in row)
    g = sorted((tuple(_raw(v) for v in r) for r in got), key=coarse)
    e = sorted((tuple(_raw(v) for v in r) for r in expected), key=coarse)
    return len(g) == len(e) and all(
        len(a) == len(b) and all(_close(x, y, rel, abs_tol, signed_zero) for x, y in zip(a, b)) for a, b in zip(g, e))
