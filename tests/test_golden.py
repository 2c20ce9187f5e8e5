"""Hand-derived rows at the boundaries of every rule of the replay.

One partition, one-minute windows on arrival time, grace 0. Times are offsets
from 2024-01-01T00:00:00Z. Each tag id names the rule it exercises."""

from __future__ import annotations

from compare import assert_same_rows

from tagroll.config import ONE_MINUTE
from tagroll.plans.downsample import downsample

T0 = 1704067200000
TEL = "part int, seq bigint, arrival_ms bigint, tag_set string, name string, clazz string, id string, " \
      "ref_site_id string, asset_id string, site_date string, value double, latest_value double, ts bigint"
HB = "part int, seq bigint, arrival_ms bigint, tag_set string, name string, clazz string, id string, " \
     "ts bigint, deleted boolean"

# (seq, arrival, id, name, value, latest_value, ts)
READINGS = [
    (0, 1000, "last", "temp", 1.0, 101.0, 900),
    (1, 2000, "last", "temp", 2.0, 102.0, 500),
    (2, 3000, "edge", "temp", 3.0, 103.0, 3000),
    (3, 4000, "stale", "temp", 4.0, 104.0, 4000),
    (4, 5000, "future", "temp", 5.0, 105.0, 5000),
    (5, 6000, "none", "temp", 6.0, 106.0, 6000),
    (6, 7000, "gone", "temp", 7.0, 107.0, 7000),
    (7, 8000, "device", "temp", 8.0, 108.0, 8000),
    (8, 9000, "blank", "temp", 9.0, 109.0, 9000),
    (9, 10000, "blank", "temp", None, 110.0, 10000),
    (10, 59999, "zero", "temp", 11.0, 111.0, 59999),
    (11, 60000, "last", "temp", 12.0, 112.0, 60000),
    (12, 130000, "last", "Edge_Heartbeat", 13.0, 113.0, 130000),
]
# (seq, arrival, id, name, ts, deleted)
BEATS = [
    (0, 0, "edge", "temp", -240000, False),
    (1, 0, "stale", "temp", 0, False),
    (2, 1000, "stale", "temp", -240001, False),
    (3, 30000, "last", "temp", 30000, False),
    (4, 30000, "future", "temp", 60001, False),
    (5, 30000, "gone", "temp", 30000, False),
    (6, 30000, "device", "Edge_Heartbeat", 30000, False),
    (7, 30000, "blank", "temp", 30000, False),
    (8, 40000, "gone", "temp", None, True),
    (9, 60000, "zero", "temp", 60000, False),
    (10, 60001, "none", "temp", 59000, False),
]
# (id, value, latest_value, ts)
EXPECTED = [
    ("last", 2.0, 102.0, 500),
    ("edge", 3.0, 103.0, 3000),
    ("stale", None, 104.0, 4000),
    ("future", None, 105.0, 5000),
    ("none", None, 106.0, 6000),
    ("gone", None, 107.0, 7000),
    ("device", None, 108.0, 8000),
    ("blank", None, 110.0, 10000),
    ("zero", 11.0, 111.0, 59999),
]


def _tables(spark):
    tel = spark.createDataFrame(
        [(0, s, T0 + a, "s", n, "c", i, "site", "asset", "2024-01-01", v, lv, T0 + ts)
         for s, a, i, n, v, lv, ts in READINGS], TEL)
    hb = spark.createDataFrame(
        [(0, s, T0 + a, "s", n, "c", i, None if ts is None else T0 + ts, d) for s, a, i, n, ts, d in BEATS], HB)
    return tel, hb


def test_golden_case(spark):
    tel, hb = _tables(spark)
    rows = downsample(tel, hb, ONE_MINUTE).collect()
    expected = [("s", "temp", "c", "site", "asset", "2024-01-01", v, lv, T0 + ts, i, T0, T0 + 60000)
                for i, v, lv, ts in EXPECTED]
    assert_same_rows(rows, expected)


def test_row_order_does_not_matter(spark):
    tel, hb = _tables(spark)
    a = downsample(tel, hb, ONE_MINUTE).collect()
    b = downsample(tel.repartition(5).orderBy("arrival_ms", ascending=False), hb.repartition(3),
                   ONE_MINUTE).collect()
    assert_same_rows(a, b)


def test_masking_changes_only_value(spark):
    tel, hb = _tables(spark)
    empty_hb = hb.limit(0)
    masked = {r["id"]: r for r in downsample(tel, empty_hb, ONE_MINUTE).collect()}
    fresh = {r["id"]: r for r in downsample(tel, hb, ONE_MINUTE).collect()}
    assert masked.keys() == fresh.keys()
    for k in masked:
        a, b = masked[k].asDict(), fresh[k].asDict()
        assert a["value"] is None
        a.pop("value"), b.pop("value")
        assert a == b
