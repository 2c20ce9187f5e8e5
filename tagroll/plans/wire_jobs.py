"""Jobs over raw topic records: reading, decoding, quarantine, data-quality
reports and the whole downsampling job from bytes to encoded output."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tagroll.config import KEY, ONE_MINUTE, TOPIC_PREFIX, Resolution
from tagroll.functions.time import floor_div
from tagroll.plans.downsample import downsample
from tagroll.plans.replay_jobs import publish
from tagroll.session import stored, work_dir
from tagroll.sources import tables
from tagroll.sources.topics import (KEY_FIELDS, _is_object, _parse, _reading_ok, _text, _ts_ok, _type, classify_records, decoded_columns,
                                    encode_rows, heartbeat_changelog, reading_types, rejected_records,
                                    topic_records)
from tagroll.sources.topics import decode_heartbeats as decode_heartbeat_records
from tagroll.sources.topics import decode_telemetry as decode_telemetry_records

QUARANTINE_COLUMNS = ("topic", "part", "seq", "arrival_ms", "key", "value", "reason")

log = logging.getLogger("tagroll.quarantine")


def read_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """The telemetry topic from its earliest record, one row per record, raw
    key and value bytes and record time kept."""
    return topic_records(tables.telemetry_wire(spark, folder), dedupe=True).select(
        "topic", "part", "seq", "arrival_ms", "key", "value")


def read_heartbeats(spark: SparkSession, folder: str) -> DataFrame:
    """The heartbeat topic as a changelog: a record without value bytes is a
    delete, marked before any parsing."""
    return heartbeat_changelog(tables.heartbeat_wire(spark, folder), dedupe=True).select(
        "part", "seq", "arrival_ms", "key", "value", "deleted")


def decode_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Telemetry records decoded into typed columns; malformed ones dropped."""
    return decode_telemetry_records(topic_records(tables.telemetry_wire(spark, folder), dedupe=True))


def decode_telemetry_variant(spark: SparkSession, folder: str) -> DataFrame:
    """Telemetry decoded for feeds of mixed reading types: readings stay VARIANT
    with their JSON type."""
    return decode_telemetry_records(topic_records(tables.telemetry_wire(spark, folder), dedupe=True),
                                    reading_type="variant")


def decode_heartbeats(spark: SparkSession, folder: str) -> DataFrame:
    """Heartbeat records decoded into changelog rows; records without value
    bytes become tombstones, malformed ones are dropped."""
    return decode_heartbeat_records(heartbeat_changelog(tables.heartbeat_wire(spark, folder), dedupe=True))


def quarantine(telemetry_raw: DataFrame, heartbeat_raw: DataFrame, reading_type: str = "double") -> DataFrame:
    """Every record of either topic that cannot be decoded, once, with its raw
    bytes and a reason."""
    t = rejected_records(topic_records(telemetry_raw), "telemetry", reading_type)
    h = rejected_records(heartbeat_changelog(heartbeat_raw).drop("deleted"), "heartbeat", reading_type)
    return t.unionByName(h).dropDuplicates(["topic", "part", "seq"])


def reject_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the undecodable records of both topics to a folder and
    return them; the job metric is their count."""
    q = quarantine(tables.telemetry_wire(spark, folder), tables.heartbeat_wire(spark, folder))
    obs = Observation("quarantine")
    out = publish(q.observe(obs, F.count(F.lit(1)).alias("rejected")), "quarantine")
    log.info("quarantined %d undecodable records", obs.get.get("rejected", 0))
    return out


def reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records, rejections and tombstones per topic, partition and hour."""
    t = classify_records(topic_records(tables.telemetry_wire(spark, folder)), "telemetry")
    t = t.withColumn("deleted", F.lit(False))
    h = classify_records(heartbeat_changelog(tables.heartbeat_wire(spark, folder)), "heartbeat")
    both = (t.select("topic", "part", "seq", "arrival_ms", "reason", "deleted")
             .unionByName(h.select("topic", "part", "seq", "arrival_ms", "reason", "deleted"))
             .dropDuplicates(["topic", "part", "seq"]))
    hour = floor_div(F.col("arrival_ms"), 3_600_000) * 3_600_000
    return (both.groupBy("topic", "part", hour.alias("hour_start_ms"))
                .agg(F.count(F.lit(1)).alias("records"),
                     F.count(F.col("reason")).alias("rejected"),
                     F.count(F.when(F.col("deleted") & F.col("reason").isNull(), 1)).alias("tombstones")))


def reading_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How many telemetry records carry each JSON type of reading."""
    recs = topic_records(tables.telemetry_wire(spark, folder), dedupe=True)
    return (reading_types(recs)
                .groupBy("value_type").agg(F.count(F.lit(1)).alias("records")))


def key_encoding_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Tags whose records arrive under more than one key byte string."""
    recs = topic_records(tables.telemetry_wire(spark, folder), dedupe=True)
    parsed = recs.select("key", F.inline(F.array(F.struct(_parse(F.col("key")).alias("_k")))))
    ok = parsed.filter(_is_object(F.col("_k")) & _text(F.col("_k"), "name").isNotNull())
    logical = ok.select("key", *[_text(F.col("_k"), prop).alias(name) for prop, name in KEY_FIELDS])
    return (logical.groupBy(*KEY)
                   .agg(F.count_distinct("key").alias("variants"), F.count(F.lit(1)).alias("records"))
                   .filter(F.col("variants") > 1))


def decoded_once(records: DataFrame, kind: str, reading_type: str) -> DataFrame:
    """Decoded rows written to the shared folder, so that every payload is parsed
    once however often the rows are read. A record that cannot be decoded carries
    its raw form and the reason in `rejected`."""
    raw = F.when(F.col("reason").isNotNull(), F.struct(*QUARANTINE_COLUMNS)).alias("rejected")
    return stored(classify_records(records, kind, reading_type).select(*decoded_columns(kind, reading_type), raw), f"decoded-{kind}")


def wire_downsample(telemetry_raw: DataFrame, heartbeat_raw: DataFrame, resolution: Resolution = ONE_MINUTE,
                    prefix: str = TOPIC_PREFIX, quarantine_dir: str | None = None,
                    time_col: str = "arrival_ms", reading_type: str = "double") -> DataFrame:
    """The whole job from topic records: decode both topics, downsample with
    heartbeat masking and encode the output key and value JSON. Redelivered
    copies need no removal: they cannot change the last-arrived record or the
    last heartbeat. Rejected records go to `quarantine_dir`, once each, and their
    number to the log."""
    telemetry = decoded_once(topic_records(telemetry_raw), "telemetry", reading_type)
    heartbeats = decoded_once(heartbeat_changelog(heartbeat_raw), "heartbeat", reading_type)
    if quarantine_dir is not None:
        rejected = telemetry.select("rejected.*").unionByName(heartbeats.select("rejected.*")).where("reason is not null")
        obs = Observation("quarantine")
        rejected.dropDuplicates(["topic", "part", "seq"]).observe(obs, F.count(F.lit(1)).alias("rejected")).write.parquet(quarantine_dir)
        log.info("quarantined %d undecodable records", obs.get.get("rejected", 0))
    sound = F.col("rejected").isNull()
    rows = downsample(telemetry.where(sound), heartbeats.where(sound), resolution, time_col=time_col)
    return encode_rows(rows).select(F.lit(resolution.topic(prefix)).alias("topic"), "key", "value",
                                    "window_start_ms")


def downsample_wire_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Raw topic records to encoded one-minute output: the rows go to the
    one-minute topic folder, undecodable records to a quarantine folder."""
    rows = wire_downsample(tables.telemetry_wire(spark, folder), tables.heartbeat_wire(spark, folder), ONE_MINUTE,
                           quarantine_dir=work_dir(spark, "quarantine"))
    return publish(rows, ONE_MINUTE.topic())


def downsample_mixed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The job over raw topic records for feeds that mix numbers, text and
    booleans: each published reading keeps its JSON type."""
    rows = wire_downsample(tables.telemetry_wire(spark, folder), tables.heartbeat_wire(spark, folder), ONE_MINUTE,
                           quarantine_dir=work_dir(spark, "quarantine"), reading_type="variant")
    return publish(rows, "mixed-readings")


# What a text has to look like to be a JSON number, and a JSON integer.
_JSON_INTEGER = r"\A-?(0|[1-9][0-9]*)\z"
_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def recover_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Telemetry records that were rejected only because numbers came as quoted
    text, decoded. The others stay in quarantine with their raw bytes."""
    records = classify_records(topic_records(tables.telemetry_wire(spark, folder), dedupe=True), "telemetry").where("reason is not null")
    v = F.col("_v")
    quoted = {prop: F.coalesce(_type(v, prop) == "STRING", F.lit(False)) for prop in ("value", "latesValue", "ts")}
    number = lambda prop: F.try_variant_get(v, f"$.{prop}", "string")
    mended = {p: F.when(quoted[p], number(p).rlike(_JSON_NUMBER)).otherwise(_reading_ok(v, p, "double")) for p in ("value", "latesValue")}
    mended["ts"] = F.when(quoted["ts"], number("ts").rlike(_JSON_INTEGER) & number("ts").try_cast("bigint").isNotNull()).otherwise(_ts_ok(v))
    sound = _is_object(F.col("_k")) & _text(F.col("_k"), "name").isNotNull() & _is_object(v)
    fixed = {"value": F.when(quoted["value"], number("value").try_cast("double")), "ts": F.when(quoted["ts"], number("ts").try_cast("bigint")),
             "latest_value": F.when(quoted["latesValue"], number("latesValue").try_cast("double"))}
    tried = records.withColumn("recovered", F.coalesce(sound & mended["value"] & mended["latesValue"] & mended["ts"], F.lit(False)))
    obs = Observation("recovery")
    tried.where(~F.col("recovered")).select("topic", "part", "seq", "arrival_ms", "key", "value", "reason").observe(
        obs, F.count(F.lit(1)).alias("left")).write.parquet(work_dir(spark, "still-rejected"))
    found = Observation("recovered")
    rows = tried.where("recovered").select(*decoded_columns("telemetry"), *[c.alias(f"_{name}") for name, c in fixed.items()])
    rows = rows.withColumns({name: F.coalesce(f"_{name}", name) for name in fixed}).drop(*[f"_{name}" for name in fixed])
    rows = publish(rows.observe(found, F.count(F.lit(1)).alias("rows")), "recovered")
    log.info("recovered %d records, %d stay rejected", found.get["rows"], obs.get["left"])
    return rows


__all__ = [
    "decode_heartbeats", "decode_telemetry", "decode_telemetry_variant", "downsample_wire_replay",
    "key_encoding_variants", "read_heartbeats", "read_telemetry", "reading_type_profile",
    "reject_counts", "reject_malformed", "wire_downsample", "QUARANTINE_COLUMNS",
]


def quarantine_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Undecodable records per topic, partition and reason, to route fixes to
    the producers that need them."""
    q = quarantine(tables.telemetry_wire(spark, folder), tables.heartbeat_wire(spark, folder))
    return q.groupBy("topic", "part", "reason").agg(F.count(F.lit(1)).alias("records"))
