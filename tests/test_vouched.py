"""The alarm feed against plain Python over the decoded records."""

from __future__ import annotations

import os
from bisect import bisect_left
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tagroll.plans import wire_jobs
from tagroll.streaming import vouched
from tagroll.streaming.jobs import table_stream


def wanted(spark, folder):
    beats = defaultdict(list)
    for r in wire_jobs.decode_heartbeats(spark, folder).where("not deleted and ts is not null").collect():
        beats[r.tag_set, r.name, r.clazz, r.id].append((r.arrival_ms, r.ts))
    found = set()
    for rows in beats.values():
        rows.sort()
    for r in wire_jobs.decode_telemetry(spark, folder).where("name <> 'Edge_Heartbeat'").collect():
        own = beats[r.tag_set, r.name, r.clazz, r.id]
        k = bisect_left(own, (r.arrival_ms - 300_000, -2**63))
        while k < len(own) and own[k][0] <= r.arrival_ms:
            if 0 <= r.arrival_ms - own[k][1] <= 300_000:
                found.add((r.part, r.seq))
                break
            k += 1
    return found


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_each_vouched_reading_once(spark, data_dir, sub):
    folder = os.path.join(data_dir, sub)
    got = [(r.part, r.seq) for r in vouched.vouched_readings_live(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == wanted(spark, folder) and got


def test_a_busy_tag_is_not_paired_with_all_its_heartbeats(spark):
    """200,000 readings and as many heartbeats of one tag within minutes, made up for the test."""
    tag = ["'t' tag_set", "'n' name", "'c' clazz", "cast(null as string) id"]
    beats = spark.range(200_000).selectExpr("id arrival_ms", "id - 7 ts", "false deleted", *tag)
    readings = spark.range(200_000).selectExpr("id * 3 seq", "id * 3 arrival_ms", *tag)
    got = vouched.with_vouched(readings, vouched.live_spans(beats)).groupBy("vouched").agg(F.count("*"), F.max("arrival_ms")).collect()
    # The last heartbeat comes at 199,999 and is stamped 7 ms earlier.
    last = 199_992 + 300_000
    assert {r[0]: r[1] for r in got} == {True: last // 3 + 1, False: 200_000 - last // 3 - 1}
