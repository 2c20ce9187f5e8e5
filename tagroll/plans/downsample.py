"""The downsampling job over stored history, at one or several resolutions.

For each tag and tumbling window it keeps the record that arrived last among
the records that were not late, emits the window once its partition's stream
time has passed its end plus grace, looks up the tag's heartbeat as the table
stood at that moment (now = window end + grace), and blanks the reading
unless the heartbeat was between zero and five minutes old.

Plan shape: one scan of telemetry (heartbeat records filtered in the scan),
a small per-(partition, window) side table for lateness and closing, a partial `max_by` aggregate that sends one row per
tag window and map task through the shuffle, and a running as-of lookup over
heartbeats pre-reduced to one row per key and window-length bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagroll.config import AGE_LIMIT_MS, HEARTBEAT_NAME, KEY, ONE_MINUTE, validate_resolutions
from tagroll.functions.freshness import heartbeat_age, heartbeat_is_fresh, heartbeat_state, mask_stale_value
from tagroll.operators.heartbeat import heartbeat_asof
from tagroll.operators.lateness import attach_close_state, close_table
from tagroll.operators.latest import latest_per_window
from tagroll.operators.records import dedupe_records, drop_heartbeats
from tagroll.operators.windows import tumbling_window

# Output row of one tag window, in publishing order, plus the window bounds.
OUTPUT_COLUMNS = ("tag_set", "name", "myclass", "ref_site_id", "asset_id", "site_date",
                  "value", "latest_value", "ts", "id", "window_start_ms", "window_end_ms")


# Where several tags share a heartbeat, a task looks up so many window lengths at a time.
WINDOWS_PER_BLOCK = 1024


def windowed_records(telemetry: DataFrame, resolutions=(ONE_MINUTE,), time_col: str = "arrival_ms",
                     marker: str = HEARTBEAT_NAME, dedupe: bool = False) -> DataFrame:
    """Readings with their window at every resolution, and `late` and `closed`
    flags. With event time, records without a time are ignored."""
    recs = drop_heartbeats(telemetry, marker)
    if time_col != "arrival_ms":
        recs = recs.filter(F.col(time_col).isNotNull())
    resolutions = validate_resolutions(resolutions)
    table = close_table(tumbling_window(recs, resolutions, time_col), time_col, all(r.grace_ms == 0 for r in resolutions))
    if dedupe:
        recs = dedupe_records(recs)
    return attach_close_state(tumbling_window(recs, resolutions, time_col), time_col, table)


def window_winners(telemetry: DataFrame, resolutions=(ONE_MINUTE,), time_col: str = "arrival_ms",
                   include_open: bool = False, marker: str = HEARTBEAT_NAME, dedupe: bool = False,
                   extra_aggs: dict | None = None, include_late: bool = False) -> DataFrame:
    """Last-arrived record per resolution, tag key and window; closed windows only
    unless include_open, and no late records unless include_late."""
    recs = windowed_records(telemetry, resolutions, time_col, marker, dedupe)
    keep = F.lit(True) if include_late else ~F.col("late")
    if not include_open:
        keep = keep & F.col("closed")
    return latest_per_window(recs.filter(keep), extra_aggs=extra_aggs)


def downsample_detail(telemetry: DataFrame, heartbeats: DataFrame, resolutions=(ONE_MINUTE,),
                      time_col: str = "arrival_ms", include_open: bool = False,
                      heartbeat_key=KEY, limit_ms: int = AGE_LIMIT_MS,
                      marker: str = HEARTBEAT_NAME, dedupe: bool = False,
                      extra_aggs: dict | None = None, include_late: bool = False) -> DataFrame:
    """Emitted window rows with the heartbeat used, its state and the masked
    reading. `value` is masked; `raw_value` keeps the winning reading."""
    resolutions = validate_resolutions(resolutions)
    winners = window_winners(telemetry, resolutions, time_col, include_open, marker, dedupe, extra_aggs,
                             include_late)
    return mask_windows(winners, heartbeats, resolutions, heartbeat_key, limit_ms)


def mask_windows(winners: DataFrame, heartbeats: DataFrame, resolutions, heartbeat_key=KEY,
                 limit_ms: int = AGE_LIMIT_MS) -> DataFrame:
    """Look up each emitted window's heartbeat as of window end + grace and
    mask its reading. `winners` carries the resolution columns, the key, the
    window bounds and the winning record's fields."""
    hb_cols = heartbeats.select(*heartbeat_key, "arrival_ms", "seq", "ts", "deleted")
    shared = None if tuple(heartbeat_key) == KEY else WINDOWS_PER_BLOCK
    joined = heartbeat_asof(winners, hb_cols, resolutions, heartbeat_key, shared)
    now = F.col("window_end_ms") + F.col("_g")
    hb = F.col("hb")
    present = hb.isNotNull()
    deleted = F.coalesce(hb["deleted"], F.lit(False))
    fresh = heartbeat_is_fresh(now, hb["ts"], hb["deleted"], limit_ms) & present
    live_ts = F.when(present & ~deleted, hb["ts"])
    cols = {
        "now_ms": now,
        "fresh": fresh,
        "state": heartbeat_state(present, deleted, now, hb["ts"], limit_ms),
        "age_ms": heartbeat_age(now, live_ts),
        "raw_value": F.col("value"),
        "value": mask_stale_value(F.col("value"), fresh),
    }
    if "_min_seq" in winners.columns:
        cols["several"] = F.col("_min_seq") < F.col("_max_seq")
    return joined.withColumns(cols)


def output_rows(detail: DataFrame, with_resolution: bool = False, keep=()) -> DataFrame:
    """The published shape: the ten output fields plus the window bounds, and the
    columns `keep` after them."""
    cols = [F.col(c) if c != "myclass" else F.col("clazz").alias("myclass") for c in OUTPUT_COLUMNS]
    if with_resolution:
        cols = [F.col("resolution")] + cols
    return detail.select(*cols, *keep)


def downsample(telemetry: DataFrame, heartbeats: DataFrame, resolution=ONE_MINUTE,
               time_col: str = "arrival_ms", include_open: bool = False, heartbeat_key=KEY,
               limit_ms: int = AGE_LIMIT_MS, marker: str = HEARTBEAT_NAME, include_late: bool = False) -> DataFrame:
    """One resolution of the replay, in the published shape."""
    return output_rows(downsample_detail(telemetry, heartbeats, (resolution,), time_col,
                                         include_open, heartbeat_key, limit_ms, marker,
                                         include_late=include_late))


def multi_resolution(telemetry: DataFrame, heartbeats: DataFrame, resolutions,
                     time_col: str = "arrival_ms", limit_ms: int = AGE_LIMIT_MS,
                     marker: str = HEARTBEAT_NAME) -> DataFrame:
    """Every resolution computed directly on the history, labelled by name.
    Lateness, closing and now apply per resolution."""
    return output_rows(downsample_detail(telemetry, heartbeats, resolutions, time_col,
                                         limit_ms=limit_ms, marker=marker), with_resolution=True)
