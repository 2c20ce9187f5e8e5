"""The continuous job: its final output equals the replay over the same
records, across micro-batch boundaries and a restart from the checkpoint.

The topic records below are made up for the test."""

from __future__ import annotations

import datetime
import json
import os
import time

from compare import assert_same_rows, with_json

from tagroll.config import ONE_MINUTE
from tagroll.plans.wire_jobs import wire_downsample
from tagroll.sources import tables
from tagroll.streaming import jobs
from tagroll.streaming.live import start_heartbeat_query

SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
T0 = 1704067200000


def _ts(ms):
    return datetime.datetime.fromtimestamp(ms / 1000, tz=datetime.timezone.utc)


def _record(part, offset, at, ident, value, ts, topic="t"):
    key = json.dumps({"tagSet": "s", "name": "temp", "clazz": "c", "id": ident}).encode()
    val = None if value == "delete" else json.dumps({"value": value, "ts": ts}).encode()
    return (key, val, topic, part, offset, _ts(T0 + at))


# Three batches of readings: the last window of each partition stays open.
BATCHES = [
    [_record(0, 1, 1_000, "a", 1.0, T0), _record(0, 2, 61_000, "a", 2.0, T0), _record(1, 3, 5_000, "b", 3.0, T0)],
    [_record(0, 4, 30_000, "b", 9.0, T0), _record(1, 5, 65_000, "b", 4.0, T0 + 60_000),
     _record(0, 6, 125_000, "a", 5.0, T0 + 120_000), _record(0, 6, 125_000, "a", 5.0, T0 + 120_000)],
    [_record(1, 7, 200_000, "b", 6.0, T0), _record(0, 8, 260_000, "a", 7.0, T0)],
]
BEATS = [_record(0, 1, 0, "a", None, T0, "h"), _record(0, 2, 60_000, "b", None, T0 + 60_000, "h"),
         _record(0, 3, 110_000, "a", "delete", None, "h"), _record(0, 4, 119_000, "a", None, T0 + 119_000, "h")]


def _stage(spark, rows_by_file, folder):
    for rows in rows_by_file:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)  # the file stream takes files in modification order


def test_live_job_equals_replay_on_stored_topics(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = jobs.downsample_live(spark, folder)
    want = wire_downsample(tables.telemetry_wire(spark, folder), tables.heartbeat_wire(spark, folder))
    assert_same_rows(with_json(got.collect(), got.columns), with_json(want.collect(), want.columns))


def test_live_job_equals_replay_when_files_are_out_of_order(spark, scratch, monkeypatch):
    _stage(spark, BATCHES[::-1], os.path.join(scratch, "telemetry_wire.parquet"))
    _stage(spark, [BEATS], os.path.join(scratch, "heartbeat_wire.parquet"))
    monkeypatch.setattr(jobs, "BATCH_BYTES", 1)  # every file is a batch
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = jobs.downsample_live(spark, scratch)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = wire_downsample(tables.telemetry_wire(spark, scratch), tables.heartbeat_wire(spark, scratch))
    assert_same_rows(with_json(got.collect(), got.columns), with_json(want.collect(), want.columns))
    assert got.count() == 5


def test_passthrough_stream_forwards_each_record_once(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = jobs.passthrough_stream(spark, folder)
    assert got.count() == got.select("part", "seq").distinct().count()
    assert got.filter("name = 'Edge_Heartbeat'").count() == 0


def test_event_time_live_equals_event_time_replay(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = jobs.downsample_event_time_live(spark, folder)
    want = wire_downsample(tables.telemetry_wire(spark, folder), tables.heartbeat_wire(spark, folder),
                           time_col="ts")
    assert_same_rows(with_json(got.collect(), got.columns), with_json(want.collect(), want.columns))


def test_replayed_micro_batch_recomputes_the_same_window_state(spark, scratch):
    from tagroll.sources.topics import classify_records, decoded_columns, topic_records
    from tagroll.streaming.live import advance_windows

    def readings(rows):
        c = classify_records(topic_records(spark.createDataFrame(rows, SCHEMA)), "telemetry")
        return c.filter("reason IS NULL").select(*decoded_columns("telemetry"))

    state = os.path.join(scratch, "state")
    closed = [advance_windows(readings(rows), i, state, (ONE_MINUTE,)) for i, rows in enumerate(BATCHES[:2])]
    first = [(r.part, r.id, r.window_start_ms, r.seq) for r in closed[0].collect()]
    second = [(r.part, r.id, r.window_start_ms, r.seq) for r in closed[1].collect()]
    assert sorted(first) == [(0, "a", T0, 1)]
    # b at 30 s is late in partition 0; the copy of offset 6 counts once
    assert sorted(second) == [(0, "a", T0 + 60_000, 2), (1, "b", T0, 3)]
    # a replay of batch 1, as after a failure before its output was committed
    again = advance_windows(readings(BATCHES[1]), 1, state, (ONE_MINUTE,))
    assert sorted((r.part, r.id, r.window_start_ms, r.seq) for r in again.collect()) == sorted(second)


def test_late_landing_heartbeat_is_seen_after_compaction(spark, scratch):
    """Made-up heartbeats: partition 1 lands after the hour of its records was
    compacted from partition 0."""
    from tagroll.streaming.live import heartbeats_for
    source, run = os.path.join(scratch, "h.parquet"), jobs.LiveRun(os.path.join(scratch, "run"))
    _stage(spark, [[_record(0, 1, 0, "a", None, T0), _record(0, 2, 100_000, "a", None, T0 + 100_000)],
                   [_record(1, 1, 10_000, "b", None, T0 + 10_000)]], source)
    start_heartbeat_query(jobs.table_stream(spark, scratch, "h", max_files=1), run.changelog, run.snapshots, run.hb_checkpoint,
                          horizon_dir=run.horizons, horizon_ms=20_000, margin_ms=0).awaitTermination()
    got = heartbeats_for(spark, run.changelog, run.horizons, T0 + 100_000, T0 + 100_000)
    assert {(r.id, r.ts) for r in got.collect()} >= {("b", T0 + 10_000), ("a", T0 + 100_000)}


def test_heartbeat_table_of_many_batches(spark, scratch, monkeypatch):
    """Made-up heartbeats: each batch writes its own keys, every third the whole table."""
    from tagroll.streaming import live
    monkeypatch.setattr(live, "COMPACT_EVERY", 3)
    source, run = os.path.join(scratch, "h.parquet"), jobs.LiveRun(os.path.join(scratch, "run"))
    ids = ["a", "b", "a", "c", "b", "d", "a", "e"]
    _stage(spark, [[_record(0, n, n * 1000, i, None, T0 + n)] for n, i in enumerate(ids)], source)
    start_heartbeat_query(jobs.table_stream(spark, scratch, "h", max_files=1), run.changelog, run.snapshots, run.hb_checkpoint).awaitTermination()
    table = lambda before: {r.id: r.ts - T0 for r in live.latest_snapshot(spark, run.snapshots, before).collect()}
    assert [table(n) for n in range(1, 9)] == [{i: k for k, i in enumerate(ids[:n])} for n in range(1, 9)]
    assert spark.read.parquet(f"{run.snapshots}/batch_id=7").count() == 1
    assert spark.read.parquet(f"{run.snapshots}-compacted/batch_id=5").count() == 4
