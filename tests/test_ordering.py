"""Two-level ordered steps against brute force, with blocks small enough
that keys and partitions span many of them."""

from __future__ import annotations

import random

from compare import assert_same_rows

from tagroll.operators.lateness import stream_time_before
from tagroll.operators.ordering import previous_values


def _rows(n=300, seed=3):
    rnd = random.Random(seed)
    out, t = [], 0
    for seq in range(n):
        t += rnd.randint(-2000, 5000)
        key = rnd.choice(["hot", "hot", "hot", "x", None])
        site = rnd.choice(["s1", "s2", None])
        out.append((0 if key == "hot" else 1, seq * 7 + rnd.randint(0, 3), t, key, site))
    return out


def test_stream_time_before_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "part int, seq bigint, arrival_ms bigint, k string, site string")
    got = stream_time_before(df, rows_per_block=17).select("part", "seq", "stream_time_ms").collect()
    want = []
    for p, s, _, _, _ in rows:
        prior = [a for q, s2, a, _, _ in rows if q == p and s2 < s]
        want.append((p, s, max(prior) if prior else None))
    assert_same_rows(got, want)


def test_previous_values_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "part int, seq bigint, arrival_ms bigint, k string, site string")
    got = previous_values(df, ("k",), "seq", ("site",), rows_per_block=13).select(
        "seq", "prev_site", "has_prev").collect()
    want = []
    for _, s, _, k, _ in rows:
        prior = sorted((s2, site) for _, s2, _, k2, site in rows if k2 == k and s2 < s)
        want.append((s, prior[-1][1] if prior else None, bool(prior)))
    assert_same_rows(got, want)


def test_lookup_in_blocks_finds_the_same_heartbeats(spark, data_dir):
    from tagroll.config import DEFAULT_RESOLUTIONS
    from tagroll.operators.heartbeat import heartbeat_asof
    from tagroll.plans.downsample import window_winners
    from tagroll.sources import tables
    for folder in ("sf0.001", "odd"):
        heartbeats = tables.heartbeats(spark, f"{data_dir}/{folder}")
        windows = window_winners(tables.telemetry(spark, f"{data_dir}/{folder}"), DEFAULT_RESOLUTIONS).select(
            "resolution", "_d", "_g", "tag_set", "id", "name", "clazz", "window_start_ms")
        plain, blocked = (sorted(map(str, heartbeat_asof(windows, heartbeats, DEFAULT_RESOLUTIONS, ("tag_set", "id"), b).select(
            "resolution", "tag_set", "id", "name", "clazz", "window_start_ms", "hb").collect())) for b in (None, 7))
        assert plain == blocked and any("hb=Row" in r for r in plain)


def test_previous_values_deal_rows_out_by_their_number(spark, monkeypatch):
    """A task's memory follows the rows it gets, so their number decides, not that of the cores."""
    from tagroll.operators import ordering
    monkeypatch.setattr(ordering, "TASK_ROWS", 100)
    rows = spark.range(2000).selectExpr("id seq", "id % 50 tag", "id site")
    found = previous_values(rows, ["tag"], "seq", ("site",))
    assert found.rdd.getNumPartitions() == 21
    assert found.where("has_prev and prev_site = site - 50").count() == 1950
