"""Measurement-name tests around the heartbeat marker."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagroll.config import HEARTBEAT_NAME


def is_heartbeat_name(name: Column, marker: str = HEARTBEAT_NAME) -> Column:
    """Exact, case-sensitive test; never null, so null names are readings."""
    return name.eqNullSafe(F.lit(marker))


def normalized_name(name: Column) -> Column:
    """Trimmed, lowercased, inner space runs turned into one underscore."""
    trimmed = F.regexp_replace(name, r"^\s+|\s+$", "")
    return F.regexp_replace(F.lower(trimmed), " +", "_")
