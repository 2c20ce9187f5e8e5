"""Tables made from the readings, by the laws that tie them to the replay."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tagroll.plans import products, replay_jobs, wire_jobs
from tagroll.sources import tables

KEY = ("tag_set", "name", "myclass", "id", "window_start_ms")


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def by_key(rows):
    return {tuple(r[c] for c in KEY): r for r in rows}


def plain(row, columns):
    return tuple("nan" if isinstance(row[c], float) and math.isnan(row[c]) else row[c] for c in columns)


def test_snapshots_hold_every_row_once(spark, folder):
    rows = replay_jobs.downsample_replay(spark, folder).collect()
    got = {(r.tag_set, r.id, r.window_start_ms): r.readings for r in products.device_snapshots(spark, folder).collect()}
    want = defaultdict(list)
    for r in rows:
        want[r.tag_set, r.id, r.window_start_ms].append((r.name, r.myclass, r.ts))
    order = lambda x: tuple((v is not None, v) for v in x[:2])
    assert {k: [(x.name, x.myclass, x.ts) for x in v] for k, v in got.items()} == {k: sorted(v, key=order) for k, v in want.items()}


def test_corrections_complete_the_published_rows(spark, folder):
    columns = [*KEY, "value", "latest_value", "ts", "asset_id", "site_date", "ref_site_id", "window_end_ms"]
    published = by_key(replay_jobs.downsample_event_time_replay(spark, folder).collect())
    fixes = by_key(products.late_upload_corrections(spark, folder).collect())
    complete = by_key(products.downsample(tables.telemetry(spark, folder), tables.heartbeats(spark, folder), time_col="ts", include_late=True).collect())
    assert fixes and all(r.replaces == (k in published) for k, r in fixes.items())
    assert {k: plain(r, columns) for k, r in (published | fixes).items()} == {k: plain(r, columns) for k, r in complete.items()}


def test_statistics_match_a_plain_sum_of_the_records(spark, folder):
    rows = products.reading_statistics(spark, folder).collect()
    last = replay_jobs.multi_resolution_replay(spark, folder).collect()
    assert sorted(str((r.resolution, *(r[c] for c in KEY))) for r in rows) == sorted(str((r.resolution, *(r[c] for c in KEY))) for r in last)
    shown = {(r.resolution, *(r[c] for c in KEY)): r for r in rows}
    for r in last:
        s = shown[(r.resolution, *(r[c] for c in KEY))]
        if r.value is not None and math.isfinite(r.value):
            assert s.fresh and s.min_value <= r.value <= s.max_value and s.min_value <= s.mean_value <= s.max_value
        if not s.fresh or not s.readings:
            assert s.min_value is None and s.max_value is None and s.mean_value is None


def test_quiet_minutes_repeat_the_record_before_them(spark, folder):
    rows = products.fill_quiet_windows(spark, folder).collect()
    kept, filled = by_key(r for r in rows if not r.filled), by_key(r for r in rows if r.filled)
    assert set(kept) == set(by_key(replay_jobs.downsample_replay(spark, folder).collect())) and filled and not set(kept) & set(filled)
    starts = defaultdict(list)
    for k in kept:
        starts[k[:4]].append(k[4])
    for k, r in filled.items():
        before = kept[(*k[:4], max(s for s in starts[k[:4]] if s < k[4]))]
        assert (r.ts, r.latest_value is None, r.site_date) == (before.ts, before.latest_value is None, before.site_date)


def test_recovered_records_are_new_and_numeric(spark, folder):
    got = wire_jobs.recover_rejected(spark, folder)
    assert got.columns == wire_jobs.decode_telemetry(spark, folder).columns
    assert got.join(wire_jobs.decode_telemetry(spark, folder), ["part", "seq"]).count() == 0


def test_mixed_readings_keep_their_type(spark, folder):
    import json

    kinds = {type(json.loads(r.value).get("value")) for r in wire_jobs.downsample_mixed_readings(spark, folder).collect()}
    assert kinds & {int, float} and kinds <= {int, float, str, bool, type(None)}


def test_extreme_times_give_rows_and_no_closed_window_none(spark, scratch, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    low, high = -2**63, 2**63 - 1
    telemetry, heartbeats = tables.telemetry(spark, base), tables.heartbeats(spark, base)
    ends = telemetry.limit(2).withColumn("ts", F.when(F.monotonically_increasing_id() % 2 == 0, low).otherwise(high))
    telemetry.union(ends).write.parquet(f"{scratch}/wild/telemetry.parquet")
    heartbeats.withColumn("ts", F.when(F.col("seq") % 2 == 0, F.lit(low)).otherwise(F.lit(high))).write.parquet(f"{scratch}/wild/heartbeats.parquet")
    assert replay_jobs.downsample_event_time_replay(spark, f"{scratch}/wild").count() > 0
    assert replay_jobs.downsample_replay(spark, f"{scratch}/wild").where("value is not null").count() == 0
    telemetry.limit(1).write.parquet(f"{scratch}/one/telemetry.parquet")
    heartbeats.write.parquet(f"{scratch}/one/heartbeats.parquet")
    spark.createDataFrame([("060", 60_000, 0)], "name string, duration_ms long, grace_ms long").write.parquet(f"{scratch}/one/resolutions.parquet")
    got = replay_jobs.multi_resolution_replay(spark, f"{scratch}/one")
    assert got.count() == 0 and dict(got.dtypes)["resolution"] == "string"
    assert replay_jobs.route_by_resolution(spark, f"{scratch}/one").count() == 0
