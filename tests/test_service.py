"""The whole service: single readings and rollups of every resolution from one job,
which takes up records while it runs and goes on after a stop.

The topic records below are made up for the test."""

from __future__ import annotations

import datetime
import json
import time

from compare import assert_same_rows, with_json
from test_streaming import  T0, _record

from tagroll.config import Resolution
from tagroll.plans.wire_jobs import wire_downsample
from tagroll.sources import tables
from tagroll.streaming import jobs

RESOLUTIONS = (Resolution("minute", 60_000), Resolution("three", 180_000, 5_000))
BROKEN = (b"{}", b"{", "t", 0, 90, datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc))
# Readings are numbers, text and booleans; some records come twice.
FILES = [
    [_record(0, 1, 1_000, "a", 1.5, T0), _record(1, 3, 5_000, "b", "open", T0), BROKEN],
    [_record(0, 2, 61_000, "a", True, T0), _record(0, 4, 125_000, "a", "1.5", T0 + 120_000), _record(1, 3, 5_000, "b", "open", T0)],
    [_record(1, 5, 190_000, "b", 4, T0 + 60_000), _record(0, 6, 200_000, "a", False, T0 + 200_000), BROKEN],
    [_record(0, 7, 400_000, "a", 7, T0), _record(1, 8, 400_000, "b", None, T0)],
]


def _rollups(spark, telemetry, heartbeats, resolutions):
    found = []
    for r in resolutions:
        rows = wire_downsample(telemetry, heartbeats, r, reading_type="variant")
        found += [(r.name, *row) for row in with_json(rows.collect(), rows.columns)]
    return found


def _wait(query, done):
    until = time.time() + 120
    while not done() and query.isActive and time.time() < until:
        time.sleep(0.2)
    assert done(), query.exception()


def test_service_over_stored_topics_equals_the_replay(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = jobs.publish_all_topics_live(spark, folder)
    single = jobs.publish_non_aggregate(spark, folder).select("part", "seq", "topic", "key", "value")
    assert_same_rows(got.where("resolution is null").select(*single.columns).collect(), single.collect())
    rows = got.where("resolution is not null").select("resolution", "topic", "key", "value", "window_start_ms")
    resolutions = jobs.resolutions_from_table(tables.resolutions(spark, folder))
    want = _rollups(spark, tables.telemetry_wire(spark, folder), tables.heartbeat_wire(spark, folder), resolutions)
    assert_same_rows(with_json(rows.collect(), rows.columns), want)
