"""Exact double comparison as the acceptance rule defines it.

Two coordinates are the same when their 64-bit patterns are equal after every
NaN is mapped to one pattern: NaN equals NaN and 0.0 differs from -0.0. Spark's
``=`` and grouping both treat 0.0 and -0.0 as equal, so the Spark-side key adds
a sign flag for zeros.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bit pattern every NaN is mapped to (the canonical quiet NaN).
CANONICAL_NAN_BITS = 0x7FF8000000000000
# Stands for a null; no double has this pattern once every NaN is mapped to one.
NULL_BITS = CANONICAL_NAN_BITS + 1


def double_bits(arr: pa.Array) -> np.ndarray:
    """Bit patterns of a double Arrow array, :data:`NULL_BITS` for nulls."""
    values = (arr.fill_null(0.0) if arr.null_count else arr).to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    bits = values.view(np.int64).copy()
    bits[np.isnan(values)] = CANONICAL_NAN_BITS
    if arr.null_count:
        bits[arr.is_null().to_numpy(zero_copy_only=False)] = NULL_BITS
    return bits


def arrow_double_bits(arr: pa.Array) -> list:
    """Bit patterns of a double Arrow array as Python ints, None for nulls."""
    bits = double_bits(arr).tolist()
    return [None if b == NULL_BITS else b for b in bits] if arr.null_count else bits


def negative_zero(col: Column) -> Column:
    """True for -0.0, false for every other non-null value."""
    return F.when(col == F.lit(0.0), F.startswith(col.cast("string"), F.lit("-"))).otherwise(F.lit(False))


def exact_key(col: Column) -> Column:
    """Grouping key under which values match exactly: NaN with NaN, null with null, 0.0 apart from -0.0."""
    return F.struct(col.alias("v"), negative_zero(col).alias("neg0"))


def same_double(a: Column, b: Column) -> Column:
    """Null-safe exact equality: NaN equals NaN, 0.0 differs from -0.0, null equals only null."""
    return a.eqNullSafe(b) & negative_zero(a).eqNullSafe(negative_zero(b))
