"""A plain-Python statement of the message decoding rules, used to check the Spark decoder."""

from __future__ import annotations

import json
import math
from decimal import Decimal, InvalidOperation

FIELDS = ("deviceId", "latitude", "longitude", "timestamp")


class _Bad(Exception):
    pass


class _Fraction(Decimal):
    """A number with a fraction or exponent that remembers its text."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


def _reject_constant(name):
    raise ValueError(name)


def parse_object(text):
    """The members of one strict JSON object at the start of ``text``, else None."""
    if text is None:
        return None
    stripped = text.lstrip(" \t\r\n")
    if not stripped.startswith("{"):
        return None
    decoder = json.JSONDecoder(parse_float=_Fraction, parse_int=int, parse_constant=_reject_constant,
                               object_pairs_hook=dict)
    try:
        value, _ = decoder.raw_decode(stripped)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _number(v):
    return isinstance(v, (int, Decimal)) and not isinstance(v, bool)


def _to_double(v):
    if v is None or v == "":
        return None
    if _number(v):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v.strip())
        except ValueError:
            raise _Bad from None
    raise _Bad


def _to_long(v):
    if v is None or v == "":
        return None
    try:
        if isinstance(v, int) and not isinstance(v, bool):
            out = v
        elif isinstance(v, Decimal):
            out = int(v)
        elif isinstance(v, str):
            d = Decimal(v.strip())
            if not d.is_finite():
                raise _Bad
            out = int(d)
        else:
            raise _Bad
    except (InvalidOperation, ValueError):
        raise _Bad from None
    if not -(2 ** 63) <= out < 2 ** 63:
        raise _Bad
    return out


def _to_text(v):
    if v is None or v == "":
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, int) and not isinstance(v, bool):
        return str(v)
    if isinstance(v, _Fraction):
        return v.text
    raise _Bad


def decode(value: bytes | None):
    """(device_id, latitude, longitude, ts_ms, reason) of one message value."""
    text = None if value is None else value.decode("utf-8", "replace")
    obj = parse_object(text)
    if obj is None:
        return (None, None, None, None, "malformed")
    if any(k not in FIELDS for k in obj):
        return (None, None, None, None, "unknown_field")
    try:
        out = (_to_text(obj.get("deviceId")), _to_double(obj.get("latitude")),
               _to_double(obj.get("longitude")), _to_long(obj.get("timestamp")))
    except _Bad:
        return (None, None, None, None, "bad_value")
    return out + (None,)


def same(a, b):
    """Equality that treats NaN as equal to NaN."""
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b
