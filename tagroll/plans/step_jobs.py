"""Each step of the downsampling job run on its own, as a function of
(spark, folder), for inspection, auditing and reuse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagroll.config import AGE_LIMIT_MS, KEY, ONE_MINUTE, resolutions_from_table
from tagroll.functions.freshness import heartbeat_is_fresh as is_fresh
from tagroll.operators.heartbeat import heartbeat_asof, join_current_heartbeat, last_heartbeat_rows
from tagroll.operators.heartbeat import latest_heartbeat as current_heartbeats
from tagroll.operators.lateness import stream_time_before
from tagroll.operators.latest import latest_per_window as last_record_per_window
from tagroll.operators.records import dedupe_records
from tagroll.operators.records import drop_heartbeats as drop_heartbeat_records
from tagroll.operators.windows import tumbling_window as assign_windows
from tagroll.plans.downsample import window_winners
from tagroll.plans.replay_jobs import publish
from tagroll.sources import tables

# The instant the audit jobs look at: 2026-03-02T04:00:00Z.
AUDIT_INSTANT_MS = 1772424000000


def dedupe_redelivered(spark: SparkSession, folder: str) -> DataFrame:
    """Telemetry history with one row per source record (part, seq), written
    back as a table; producer retries under a new seq are kept."""
    return publish(dedupe_records(tables.telemetry(spark, folder)), "telemetry_deduplicated")


def drop_heartbeats(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct telemetry records without device heartbeats (exact name)."""
    return dedupe_records(drop_heartbeat_records(tables.telemetry(spark, folder)))


def passthrough(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct non-heartbeat reading, unwindowed and unmasked, in the
    output shape, written to the non-aggregate folder."""
    recs = dedupe_records(drop_heartbeat_records(tables.telemetry(spark, folder)))
    rows = recs.select("part", "seq", "tag_set", "name", F.col("clazz").alias("myclass"), "ref_site_id",
                       "asset_id", "site_date", "value", "latest_value", "ts", "id")
    return publish(rows, "passthrough")


def tumbling_window(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct non-heartbeat record's window at each resolution."""
    recs = dedupe_records(drop_heartbeat_records(tables.telemetry(spark, folder)))
    res = resolutions_from_table(tables.resolutions(spark, folder))
    return assign_windows(recs.select("part", "seq", "arrival_ms"), res).select(
        "part", "seq", "resolution", "window_start_ms", "window_end_ms")


def latest_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per tag and one-minute window, the whole last-arrived record and the
    number of records, ignoring lateness, closing and heartbeats."""
    recs = dedupe_records(drop_heartbeat_records(tables.telemetry(spark, folder)))
    recs = assign_windows(recs, (ONE_MINUTE,))
    out = last_record_per_window(recs, extra_aggs={"readings": F.count(F.lit(1))})
    return out.select(*KEY, "window_start_ms", "window_end_ms", "part", "seq", "ref_site_id", "asset_id",
                      "site_date", "value", "latest_value", "ts", "readings")


def drop_late(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct non-heartbeat record: its one-minute window end, the stream
    time of its partition before it, and whether it is late."""
    recs = drop_heartbeat_records(tables.telemetry(spark, folder))
    out = stream_time_before(recs.select("part", "seq", "arrival_ms"))
    end = F.col("arrival_ms") - F.pmod(F.col("arrival_ms"), F.lit(ONE_MINUTE.duration_ms)) + ONE_MINUTE.duration_ms
    return out.select("part", "seq", "arrival_ms", end.alias("window_end_ms"), "stream_time_ms",
                      F.coalesce(end + ONE_MINUTE.grace_ms <= F.col("stream_time_ms"), F.lit(False)).alias("late"))


def emit_on_close(spark: SparkSession, folder: str) -> DataFrame:
    """Closed tag windows with the part and seq of the record emitted for them."""
    w = window_winners(tables.telemetry(spark, folder), (ONE_MINUTE,))
    return w.select(*KEY, "window_start_ms", "window_end_ms", "part", "seq")


def latest_heartbeat(spark: SparkSession, folder: str) -> DataFrame:
    """The current heartbeat table, written as a new snapshot."""
    return publish(current_heartbeats(tables.heartbeats(spark, folder)), "heartbeat_snapshot")


def heartbeat_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The heartbeat changelog compacted to the last row per key, tombstones
    kept, written as a table."""
    last = last_heartbeat_rows(tables.heartbeats(spark, folder))
    return publish(last.select("part", "seq", "arrival_ms", *KEY, "ts", "deleted"), "heartbeats_compacted")


def heartbeat_table_as_of(spark: SparkSession, folder: str, at_ms: int = AUDIT_INSTANT_MS) -> DataFrame:
    """The heartbeat table as it stood at `at_ms`."""
    cur = current_heartbeats(tables.heartbeats(spark, folder), at_ms=at_ms)
    return cur.withColumn("at_ms", F.lit(at_ms).cast("bigint"))


def heartbeat_is_fresh(spark: SparkSession, folder: str, now_ms: int = AUDIT_INSTANT_MS) -> DataFrame:
    """For each key with a heartbeat by `now_ms`: is it 0 to 5 minutes old?"""
    last = last_heartbeat_rows(tables.heartbeats(spark, folder), at_ms=now_ms)
    live_ts = F.when(~F.col("deleted"), F.col("ts"))
    return last.select(*KEY, "deleted", F.try_subtract(F.lit(now_ms).cast("bigint"), live_ts).alias("age_ms"),
                       is_fresh(F.lit(now_ms), F.col("ts"), F.col("deleted"), AGE_LIMIT_MS)
                       .alias("fresh"))


def join_heartbeat(spark: SparkSession, folder: str) -> DataFrame:
    """Closed one-minute windows looked up in the current heartbeat table."""
    w = window_winners(tables.telemetry(spark, folder), (ONE_MINUTE,)).select(*KEY, "window_start_ms")
    cur = current_heartbeats(tables.heartbeats(spark, folder))
    return join_current_heartbeat(w, cur).select(*KEY, "window_start_ms", "heartbeat_ts", "matched")


def join_heartbeat_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Closed one-minute windows with the heartbeat row that was current when
    each window closed."""
    w = window_winners(tables.telemetry(spark, folder), (ONE_MINUTE,))
    hb = tables.heartbeats(spark, folder)
    j = heartbeat_asof(w.select("resolution", "_d", "_g", *KEY, "window_start_ms"), hb, (ONE_MINUTE,))
    return j.select(*KEY, "window_start_ms", F.col("hb.arrival_ms").alias("hb_arrival_ms"),
                    F.col("hb.ts").alias("hb_ts"), F.col("hb.deleted").alias("hb_deleted"))


__all__ = [
    "dedupe_redelivered", "drop_heartbeats", "drop_late", "emit_on_close", "heartbeat_compaction",
    "heartbeat_is_fresh", "heartbeat_table_as_of", "join_heartbeat", "join_heartbeat_asof",
    "latest_heartbeat", "latest_per_window", "passthrough", "tumbling_window",
]
