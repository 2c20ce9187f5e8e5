"""Series and device reports against plain Python over the same records."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict
from statistics import median

import duckdb
import numpy as np
import pytest
from tagroll.plans import devices, products, replay_jobs

HEARTBEAT = "Edge_Heartbeat"
HOUR = 3_600_000


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def records(folder, table):
    """One dictionary for each distinct (part, seq)."""
    found = duckdb.sql(f"SELECT DISTINCT ON (part, seq) * FROM '{folder}/{table}.parquet'")
    return [dict(zip(found.columns, r)) for r in found.fetchall()]


def finite(x):
    return x is not None and math.isfinite(x)


def points(rows):
    """Per tag the readings in device time; the last to arrive counts."""
    found = defaultdict(dict)
    for r in sorted(rows, key=lambda r: r["seq"]):
        if r["name"] != HEARTBEAT and r["ts"] is not None and finite(r["value"]):
            found[r["tag_set"], r["name"], r["clazz"], r["id"]][r["ts"]] = r["value"]
    return {tag: sorted(p.items()) for tag, p in found.items()}


def same(found, wanted):
    order = lambda r: (str([x for x in r if not isinstance(x, float)]), [x for x in r if isinstance(x, float)])
    found, wanted = sorted(map(tuple, found), key=order), sorted(wanted, key=order)
    close = lambda a, b: math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6) if isinstance(a, float) and isinstance(b, float) else a == b
    different = [(a, b) for a, b in zip(found, wanted) if not all(map(close, a, b))]
    assert len(found) == len(wanted) and not different, (len(found), len(wanted), different[:2])


def test_uptime(spark, folder):
    beats = defaultdict(list)
    for r in records(folder, "heartbeats"):
        if not r["deleted"] and r["ts"] is not None and r["ts"] <= r["arrival_ms"]:
            beats[r["tag_set"], r["id"]].append(r["ts"])
    wanted = []
    for device, times in beats.items():
        times.sort()
        starts = [0] + [k for k in range(1, len(times)) if times[k] - times[k - 1] > 300_000] + [len(times)]
        wanted += [(*device, times[a], times[b - 1], b - a) for a, b in zip(starts, starts[1:])]
    same(devices.device_uptime(spark, folder).collect(), wanted)


def test_drift(spark, folder):
    found = defaultdict(list)
    for r in records(folder, "telemetry"):
        if r["ts"] is not None:
            found[r["tag_set"], r["id"]].append((r["arrival_ms"], r["ts"] - r["arrival_ms"]))
    wanted = []
    for device, rows in found.items():
        f, l = min(rows)[0], max(rows)[0]
        early, late = [r for r in rows if 3 * (r[0] - f) <= l - f], [r for r in rows if 3 * (l - r[0]) <= l - f]
        middle = lambda part, k: median(r[k] for r in part)
        drift = None if f == l else 3_600_000 * (middle(late, 1) - middle(early, 1)) / (middle(late, 0) - middle(early, 0))
        wanted.append((*device, len(rows), float(median(r[1] for r in rows)), drift))
    same(devices.clock_drift(spark, folder).collect(), wanted)


def charted(p, most):
    if len(p) <= most:
        return p
    n, inner = len(p), most - 2
    buckets = [p[b * (n - 2) // inner + 1:(b + 1) * (n - 2) // inner + 1] for b in range(inner)] + [p[-1:]]
    kept = [p[0]]
    for part, after in zip(buckets, buckets[1:]):
        (ax, ay), cx, cy = kept[-1], sum(t for t, _ in after) / len(after), sum(v for _, v in after) / len(after)
        areas = [abs((ax - cx) * (y - ay) - (ax - x) * (cy - ay)) for x, y in part]
        kept.append(part[next(k for k, a in enumerate(areas) if a >= max(areas) * (1 - 1e-9) - 1e-6)])
    return kept + [p[-1]]


def split(values, start=0):
    n = len(values)
    if len(set(values)) < 2:
        return []
    mean = math.fsum(values) / n
    spread = math.sqrt(math.fsum((v - mean) ** 2 for v in values) / n)
    sums = [abs(math.fsum(v - mean for v in values[:k])) for k in range(1, n)]
    k = next(i for i, s in enumerate(sums, 1) if s >= max(sums) * (1 - 1e-12))
    return split(values[:k], start) + [start + k] + split(values[k:], start + k) if sums[k - 1] > 1.36 * spread * math.sqrt(n) else []


def test_restored_readings(spark, folder):
    beats = defaultdict(list)
    for r in records(folder, "heartbeats"):
        beats[r["tag_set"], r["name"], r["clazz"], r["id"]].append(r)
    values = {}
    for r in records(folder, "telemetry"):
        values[r["tag_set"], r["name"], r["clazz"], r["id"], r["ts"], r["arrival_ms"] // 60_000 * 60_000, r["latest_value"]] = r["value"]
    wanted = []
    for r in replay_jobs.downsample_replay(spark, folder).collect():
        own, now = beats[r.tag_set, r.name, r.myclass, r.id], r.window_end_ms
        value = values[r.tag_set, r.name, r.myclass, r.id, r.ts, r.window_start_ms, r.latest_value] if not math.isnan(r.latest_value or 0) else None
        seen = max((b for b in own if b["arrival_ms"] <= now), key=lambda b: (b["arrival_ms"], b["seq"]), default=None)
        if r.value is None and value is not None and not (seen and seen["deleted"]) and any(
                not b["deleted"] and b["ts"] is not None and 0 <= now - b["ts"] <= 300_000 for b in own):
            wanted.append((*r[:6], value, *r[7:]))
    found = products.restore_blanked_readings(spark, folder).collect()
    assert found
    same(found, wanted)


def made_up_readings(spark, scratch):
    """2,000 readings of 50 tags, a second apart, made up for the test."""
    spark.range(2000).selectExpr(
        "0 part", "id seq", "id * 1000 arrival_ms", "'t' tag_set", "'n' name", "'c' clazz", "string(id % 50) id", "'s' ref_site_id", "'a' asset_id",
        "'d' site_date", "double(id) value", "double(id) latest_value", "id * 1000 ts").write.parquet(f"{scratch}/telemetry.parquet")
    spark.sql("select 'minute' name, 60000L duration_ms, 0L grace_ms").write.parquet(f"{scratch}/resolutions.parquet")
    return scratch
