"""The replay against a small record-at-a-time model of the job.

The model processes each partition's records in offset order, keeps the last
record per tag window, drops a record whose window end plus grace is at or
before the stream time so far, and emits every window the final stream time
has reached, looking the heartbeat up as of window end plus grace. Random
inputs include copies, null readings, null key fields, clock steps back,
tombstones and several resolutions with and without grace."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import assert_same_rows
from tagroll.config import Resolution
from tagroll.plans.downsample import multi_resolution

TEL = "part int, seq bigint, arrival_ms bigint, tag_set string, name string, clazz string, id string, " \
      "ref_site_id string, asset_id string, site_date string, value double, latest_value double, ts bigint"
HB = "part int, seq bigint, arrival_ms bigint, tag_set string, name string, clazz string, id string, " \
     "ts bigint, deleted boolean"
RESOLUTIONS = (Resolution("r10s", 10_000, 0), Resolution("r25s", 25_000, 3_000))
ZERO_GRACE = (Resolution("r10s", 10_000, 0), Resolution("r25s", 25_000, 0))
NAMES = ("temp", "Edge_Heartbeat", "edge_heartbeat")
IDS = ("a", "b", None)
PART_OF = {"a": 0, "b": 1, None: 1}


def model(tel, hb, res: Resolution):
    d, g = res.duration_ms, res.grace_ms
    seen, recs = set(), []
    for r in tel:
        if (r[0], r[1]) not in seen and r[4] != "Edge_Heartbeat":
            seen.add((r[0], r[1]))
            recs.append(r)
    out = []
    for part in {r[0] for r in recs}:
        stream_time, open_w = None, {}
        for r in sorted((r for r in recs if r[0] == part), key=lambda r: r[1]):
            t = r[2]
            ws = t - t % d
            if stream_time is not None and ws + d + g <= stream_time:
                continue
            k = (r[3], r[4], r[5], r[6], ws)
            if k not in open_w or open_w[k][1] < r[1]:
                open_w[k] = r
            stream_time = t if stream_time is None else max(stream_time, t)
        for (ts_, n, c, i, ws), r in open_w.items():
            if ws + d + g > stream_time:
                continue
            now = ws + d + g
            cands = [h for h in hb if (h[3], h[4], h[5], h[6]) == (ts_, n, c, i) and h[2] <= now]
            h = max(cands, key=lambda h: (h[2], h[1])) if cands else None
            fresh = h is not None and not h[8] and h[7] is not None and 0 <= now - h[7] <= 300_000
            out.append((res.name, r[3], r[4], r[5], r[7], r[8], r[9], r[10] if fresh else None, r[11], r[12],
                        r[6], ws, ws + d))
    return out


@st.composite
def histories(draw):
    n = draw(st.integers(1, 25))
    tel, t = [], 0
    for seq in range(n):
        t += draw(st.integers(-4_000, 9_000))
        name = draw(st.sampled_from(NAMES))
        i = draw(st.sampled_from(IDS))
        part = PART_OF[i]  # a tag key always stays in one partition
        v = draw(st.one_of(st.none(), st.floats(-5, 5, allow_nan=False)))
        rec = (part, seq, t, "s", name, "c", i, "site", "asset", "d", v, 1.0, t - 500)
        tel.append(rec)
        if draw(st.integers(0, 9)) == 0:
            tel.append(rec)  # a copy stored twice
    hb = []
    for seq in range(draw(st.integers(0, 12))):
        i = draw(st.sampled_from(IDS))
        arrival = draw(st.integers(-5_000, max(t, 0) + 5_000))
        deleted = draw(st.integers(0, 5)) == 0
        ts = None if deleted else arrival - draw(st.integers(-2_000, 400_000))
        hb.append((0, seq, arrival, "s", "temp", "c", i, ts, deleted))
    return tel, hb


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(histories())
def test_replay_matches_record_model(spark, history):
    tel, hb = history
    tdf = spark.createDataFrame(tel, TEL)
    hdf = spark.createDataFrame(hb, HB)
    for resolutions in (RESOLUTIONS, ZERO_GRACE):
        got = multi_resolution(tdf, hdf, resolutions).collect()
        want = [row for res in resolutions for row in model(tel, hb, res)]
        assert_same_rows(got, want)


def close_model(tel, res: Resolution):
    """Closed windows of each partition with the time of the first record, in
    offset order, whose time reaches the window end plus grace."""
    d, g = res.duration_ms, res.grace_ms
    recs = sorted({(r[0], r[1], r[2]) for r in tel if r[4] != "Edge_Heartbeat"}, key=lambda r: (r[0], r[1]))
    out = []
    for part, ws in {(r[0], r[2] - r[2] % d) for r in recs}:
        closers = [r[2] for r in recs if r[0] == part and r[2] >= ws + d + g]
        if closers:
            out.append((res.name, part, ws, closers[0]))
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(histories())
def test_close_table_names_the_closing_record(spark, history):
    from tagroll.operators.lateness import close_table
    from tagroll.operators.records import drop_heartbeats
    from tagroll.operators.windows import tumbling_window

    tel, _ = history
    tdf = drop_heartbeats(spark.createDataFrame(tel, TEL))
    for resolutions in (RESOLUTIONS, ZERO_GRACE):
        table = close_table(tumbling_window(tdf, resolutions),
                            zero_grace=all(r.grace_ms == 0 for r in resolutions))
        got = table.filter("closed").select("resolution", "part", "window_start_ms", "closed_by_ms").collect()
        assert_same_rows(got, [row for res in resolutions for row in close_model(tel, res)])
