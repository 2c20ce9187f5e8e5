"""Jobs whose result is approximate or has free-form columns, checked against
exact brute-force statements with the stated tolerance."""

from __future__ import annotations

import json
import math
import os

import duckdb
import pytest
from compare import assert_same_rows

from tagroll.plans import oracle, reports, wire_jobs

FOLDERS = ("sf0.001", "odd")


def _duck(folder):
    con = duckdb.connect()
    for t in ("telemetry", "heartbeats", "telemetry_wire", "heartbeat_wire", "resolutions"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("sub", FOLDERS)
def test_active_tags_within_five_percent(spark, data_dir, sub):
    folder = os.path.join(data_dir, sub)
    got = {r[0]: r[1] for r in reports.active_tags_approx(spark, folder).collect()}
    exact = dict(_duck(folder).execute(
        "SELECT (arrival_ms // 3600000) * 3600000, count(DISTINCT (tag_set, name, clazz, id)) FROM telemetry "
        "WHERE name IS DISTINCT FROM 'Edge_Heartbeat' GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    for h, n in exact.items():
        assert abs(got[h] - n) <= max(1, 0.05 * n)


@pytest.mark.parametrize("sub", FOLDERS)
def test_age_percentiles_within_rank_tolerance(spark, data_dir, sub):
    folder = os.path.join(data_dir, sub)
    got = {r["resolution"]: r for r in reports.heartbeat_age_percentiles(spark, folder).collect()}
    ages = {}
    for res, age in _duck(folder).execute(oracle.multi_replay_sql("resolution, age_ms")).fetchall():
        if age is not None:
            ages.setdefault(res, []).append(age)
    assert got.keys() == ages.keys()
    for res, values in ages.items():
        values.sort()
        n = len(values)
        assert got[res]["ages"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[res][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("sub", FOLDERS)
def test_quarantine_holds_exactly_the_rejected_records(spark, data_dir, sub):
    folder = os.path.join(data_dir, sub)
    df = wire_jobs.reject_malformed(spark, folder)
    assert df.filter("reason IS NULL").count() == 0
    got = df.drop("reason").collect()
    assert_same_rows(got, _duck(folder).execute(oracle.REJECT_MALFORMED_SQL).fetchall())


@pytest.mark.parametrize("sub", FOLDERS)
def test_variant_decode_keeps_json_types(spark, data_dir, sub):
    folder = os.path.join(data_dir, sub)
    df = wire_jobs.decode_telemetry_variant(spark, folder)
    from pyspark.sql import functions as F
    got = df.select("part", "seq", F.to_json("value").alias("v"), F.to_json("latest_value").alias("lv")).collect()
    sql = f"""SELECT "partition", "offset", json_extract(vs, '$.value')::VARCHAR, json_extract(vs, '$.latesValue')::VARCHAR
              FROM {oracle._classified('telemetry_wire', False, variant=True)} WHERE reason IS NULL"""
    want = _duck(folder).execute(sql).fetchall()

    def norm(rows):
        out = []
        for p, s, v, lv in rows:
            vals = []
            for x in (v, lv):
                x = None if x is None or x == "null" else json.loads(x)
                vals.append(round(x, 6) + 0.0 if isinstance(x, float) else x)
            out.append((p, s, *vals))
        return out
    assert_same_rows(norm(got), norm(want))


@pytest.mark.parametrize("sub", FOLDERS)
def test_quarantine_reasons_add_up(spark, data_dir, sub):
    folder = os.path.join(data_dir, sub)
    by_reason = wire_jobs.quarantine_reasons(spark, folder)
    total = by_reason.agg({"records": "sum"}).first()[0] or 0
    assert total == len(_duck(folder).execute(oracle.REJECT_MALFORMED_SQL).fetchall())
    assert by_reason.filter("reason IS NULL").count() == 0
