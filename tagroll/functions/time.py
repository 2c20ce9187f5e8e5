"""Integer millisecond time arithmetic for epoch-aligned tumbling windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def floor_div(x, d) -> Column:
    """floor(x / d) on integers, correct for negative x as well."""
    x, d = _c(x), _c(d)
    return ((F.try_subtract(x, F.pmod(x, d))) / d).cast("bigint")


def ceil_div(x, d) -> Column:
    """ceil(x / d) on integers."""
    return -floor_div(-_c(x), d)


def window_start(t, d) -> Column:
    """Start of the epoch-aligned window [start, start + d) holding t; null where
    the start does not fit a 64-bit integer."""
    t = _c(t)
    return F.try_subtract(t, F.pmod(t, _c(d)))


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP column (microseconds truncated)."""
    return floor_div(F.unix_micros(ts), 1000)
