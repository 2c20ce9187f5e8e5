"""Tumbling windows at one or several resolutions.

Each resolution becomes three columns, `resolution`, `_d` (length) and `_g`
(grace), so that one scan of the history feeds every resolution: rows are
fanned out once inside the scan stage and each resolution is then aggregated
independently, never one resolution from another's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagroll.config import validate_resolutions
from tagroll.functions.time import window_start

RES_COLS = ("resolution", "_d", "_g")


def with_resolutions(df: DataFrame, resolutions) -> DataFrame:
    res = validate_resolutions(resolutions)
    if len(res) == 1:
        r = res[0]
        return df.withColumns({
            "resolution": F.lit(r.name),
            "_d": F.lit(int(r.duration_ms)).cast("bigint"),
            "_g": F.lit(int(r.grace_ms)).cast("bigint"),
        })
    arr = F.array(*[
        F.struct(F.lit(r.name).alias("resolution"),
                 F.lit(int(r.duration_ms)).cast("bigint").alias("_d"),
                 F.lit(int(r.grace_ms)).cast("bigint").alias("_g"))
        for r in res
    ])
    return (df.withColumn("_res", F.explode(arr))
              .withColumns({c: F.col("_res." + c) for c in RES_COLS})
              .drop("_res"))


def tumbling_window(df: DataFrame, resolutions, time_col: str = "arrival_ms") -> DataFrame:
    """Assign each row to its epoch-aligned window [start, start + d) at every
    resolution; a time exactly at a window's end belongs to the next window."""
    out = with_resolutions(df, resolutions)
    start = window_start(F.col(time_col), F.col("_d"))
    return out.withColumns({"window_start_ms": start, "window_end_ms": F.try_add(start, F.col("_d"))})
