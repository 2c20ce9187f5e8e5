"""Decoding topic records: malformed, mistyped, empty and deleted records.

The records below are made up for the test."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from tagroll.sources.topics import (classify_records, decode_heartbeats, decode_telemetry, encode_rows,
                                    heartbeat_changelog, reading_types, topic_records, with_clock)

KEY = b'{"tagSet":"s","name":"temp","clazz":"c","id":"7"}'
GOOD = b'{"refSiteId":"site-1","assetId":"asset-7","siteDate":"2024-01-01","value":2.0,"latesValue":102.0,' \
       b'"ts":1704067200500}'
SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
T = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)

# (offset, key, value, accepted as telemetry)
CASES = [
    (0, KEY, GOOD, True),
    (1, KEY, b'{"value":1,', False),
    (2, KEY, b'{"value":true,"ts":"x"}', False),
    (3, KEY, b"null", False),
    (4, KEY, b"", False),
    (5, KEY, None, False),
    (6, KEY, b"{}", True),
    (7, KEY, b'{"assetId":7,"value":1.50,"ts":5}', True),
    (8, KEY, b'{"assetId":"a","value":"1.5","ts":5}', False),
    (9, KEY, b'{"value":null,"ts":1,"z":1}', True),
    (10, None, GOOD, False),
    (11, b"", GOOD, False),
    (12, b'{"tagSet":"s","clazz":"c","id":"7"}', GOOD, False),
    (13, b'{ "id":"7", "clazz":"c", "name":"temp", "tagSet":"s" }', GOOD, True),
    (14, KEY, b'{"value":[1],"ts":1}', False),
    (15, KEY, b'{"value":1,"ts":1.5}', False),
    (16, KEY, b'{"value":NaN,"ts":1}', False),
]


def _raw(spark, topic="plant.telemetry.active.json"):
    return spark.createDataFrame([(k, v, topic, 0, o, T) for o, k, v, _ in CASES], SCHEMA)


def test_telemetry_accepts_exactly_the_clean_records(spark):
    got = {r["seq"] for r in decode_telemetry(topic_records(_raw(spark))).collect()}
    assert got == {o for o, _, _, ok in CASES if ok}


def test_decoded_fields(spark):
    rows = {r["seq"]: r for r in decode_telemetry(topic_records(_raw(spark))).collect()}
    r = rows[0]
    assert (r.tag_set, r.name, r.clazz, r.id) == ("s", "temp", "c", "7")
    assert (r.ref_site_id, r.asset_id, r.site_date, r.value, r.latest_value, r.ts) == \
        ("site-1", "asset-7", "2024-01-01", 2.0, 102.0, 1704067200500)
    assert rows[7].asset_id == "7" and rows[7].value == 1.5
    assert rows[6].value is None and rows[6].ts is None and rows[6].ref_site_id is None
    assert rows[9].value is None and rows[9].ts == 1
    assert rows[0].arrival_ms == 1704067200000


def test_heartbeat_null_value_is_a_tombstone(spark):
    raw = _raw(spark, "plant.telemetry.heartbeat.json")
    rows = {r["seq"]: r for r in decode_heartbeats(heartbeat_changelog(raw)).collect()}
    assert rows[5].deleted is True and rows[5].ts is None
    assert 4 not in rows and 3 not in rows  # empty text and the text null are rejected, not deletes
    assert rows[0].deleted is False and rows[0].ts == 1704067200500


def test_every_record_is_accepted_or_rejected_once(spark):
    c = classify_records(topic_records(_raw(spark)), "telemetry")
    assert c.count() == len(CASES)
    assert c.filter(F.col("reason").isNotNull()).count() == sum(1 for *_, ok in CASES if not ok)


def test_variant_readings_keep_their_json_type(spark):
    raw = _raw(spark)
    rows = {r["seq"]: r for r in decode_telemetry(topic_records(raw), reading_type="variant")
            .select("seq", F.to_json("value").alias("v")).collect()}
    assert rows[8]["v"] == '"1.5"'
    assert rows[9]["v"] is None
    assert 14 not in rows


def test_reading_type_profile(spark):
    raw = topic_records(_raw(spark))
    got = {r["value_type"]: r["n"] for r in reading_types(raw).groupBy("value_type").agg(F.count("*").alias("n")).collect()}
    assert got["unparsed"] == 5 and got["string"] == 1 and got["other"] == 1 and got["absent"] == 1


def test_encoding_leaves_out_nulls_and_nan(spark):
    rows = spark.createDataFrame(
        [("s", "temp", "c", None, "a", "d", float("nan"), None, 5, "7")],
        "tag_set string, name string, myclass string, ref_site_id string, asset_id string, site_date string, "
        "value double, latest_value double, ts bigint, id string")
    r = encode_rows(rows).select("key", "value").first()
    assert r.key == '{"tagSet":"s","name":"temp","clazz":"c","id":"7"}'
    assert r.value == '{"tagSet":"s","name":"temp","myclass":"c","assetId":"a","siteDate":"d","ts":5,"id":"7"}'


def test_only_one_json_object_in_utf8_is_accepted(spark):
    """Made-up payloads with invalid bytes or something after the value."""
    from tagroll.sources.topics import classify_records
    key, value = b'{"name":"n"}', b'{"value":1}'
    rows = [(1, key, value), (2, b'{"name":"n\xff"}', value), (3, key, value + b" trailing"), (4, key, value + b'{"value":2}'),
            (5, key, b"[" + value), (6, key, b" " + value + b"\n"), (7, key, value + b"] x"), (8, key, value + b",1")]
    got = classify_records(spark.createDataFrame(rows, "seq int, key binary, value binary")).where("reason is null")
    assert sorted(r.seq for r in got.collect()) == [1, 6]


def test_consumption_clock_stamps_streamed_records_when_read(spark, tmp_path):
    _raw(spark).write.parquet(str(tmp_path / "in"))
    start = datetime.datetime.now()
    stream = spark.readStream.schema(SCHEMA).parquet(str(tmp_path / "in"))
    for clock in ("record", "consumption"):
        with_clock(stream, clock).writeStream.trigger(availableNow=True).option(
            "checkpointLocation", str(tmp_path / f"{clock}-checkpoint")).start(str(tmp_path / clock), "parquet").awaitTermination()
    times = {c: [r.timestamp for r in spark.read.parquet(str(tmp_path / c)).collect()] for c in ("record", "consumption")}
    assert len(times["consumption"]) == len(CASES) == len(times["record"])
    assert max(times["record"]) < start - datetime.timedelta(days=1)
    assert len(set(times["consumption"])) == 1 and min(times["consumption"]) >= start - datetime.timedelta(seconds=1)


def test_numbers_used_as_text_keep_their_written_form(spark):
    """Made-up ids that are equal as numbers and not as text."""
    ids = ["7.50", "7.5", "1.0", "-0.0", "12345678901234567890123", "1e2", "100", '"7.50"', '"a: 1.0"']
    rows = [(f'{{"x": {{"z": 1.0}}, "id" : {i}, "name":"temp"}}'.encode(), f'{{"assetId":{i},"value":1.50}}'.encode(), "t", 0, n, T) for n, i in enumerate(ids)]
    got = decode_telemetry(topic_records(spark.createDataFrame(rows, SCHEMA))).orderBy("seq").collect()
    assert [r.id for r in got] == [r.asset_id for r in got] == [i.strip('"') for i in ids]


def test_only_whole_numbers_are_recovered(spark, scratch):
    """Made-up readings sent as quoted text."""
    from tagroll.plans.wire_jobs import recover_rejected
    texts = ["12", "-1.5e3", "12\\n", " 12", "012", "NaN", "", "1."]
    rows = [(KEY, f'{{"value":"{t}","ts":5}}'.encode(), "t", 0, n, T) for n, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/telemetry_wire.parquet")
    assert sorted((r.seq, r.value) for r in recover_rejected(spark, scratch).collect()) == [(0, 12.0), (1, -1500.0)]
