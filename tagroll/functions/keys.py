"""Tag keys: null-safe comparison and packing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagroll.config import KEY


def key_equals(left: DataFrame, right: DataFrame, cols=KEY) -> Column:
    """Exact, null-safe equality of the key columns of two DataFrames.

    Keys are matched as the source matched their bytes: a null field equals a
    null field, and case, spaces and Unicode all count.
    """
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def key_struct(cols=KEY, prefix: str = "") -> Column:
    return F.struct(*[F.col(prefix + c).alias(c) for c in cols])
