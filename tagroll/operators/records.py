"""Record-level steps: removing redelivered copies and heartbeat records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tagroll.config import HEARTBEAT_NAME
from tagroll.functions.names import is_heartbeat_name
from pyspark.sql import functions as F


def dedupe_records(df: DataFrame, cols=("part", "seq")) -> DataFrame:
    """One row per source record: copies stored twice under the same
    (part, seq) are identical, so any one serves. Producer retries carry a new
    seq and are kept."""
    return df.dropDuplicates(list(cols))


def drop_heartbeats(df: DataFrame, marker: str = HEARTBEAT_NAME, name_col: str = "name") -> DataFrame:
    """Remove device heartbeat records, whose name is exactly the marker.

    The test is case-, space- and Unicode-sensitive, so near misses such as
    'edge_heartbeat' stay. It runs before windowing, so heartbeat records
    neither join nor close a window.
    """
    return df.filter(~is_heartbeat_name(F.col(name_col), marker))
