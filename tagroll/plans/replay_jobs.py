"""Replay jobs over stored history, each a function of (spark, folder).

`folder` holds the tables as `<name>.parquet`. Jobs that publish write their
rows under the session's shared checkpoint folder and return the written
result, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagroll.config import ONE_MINUTE, TOPIC_PREFIX, TOPIC_SUFFIX, resolutions_from_table
from tagroll.config import window_configurations as expand_resolutions
from tagroll.plans.downsample import downsample, multi_resolution
from tagroll.session import work_dir
from tagroll.sources import tables
from tagroll.sources.sinks import merge_into_table, read_batches, write_batch_once, write_by_topic
from tagroll.sources.topics import encode_rows

OUTPUT_KEY = ("tag_set", "name", "myclass", "id", "window_start_ms")


def _inputs(spark: SparkSession, folder: str):
    return tables.telemetry(spark, folder), tables.heartbeats(spark, folder)


def _resolutions(spark: SparkSession, folder: str):
    return resolutions_from_table(tables.resolutions(spark, folder))


def publish(df: DataFrame, name: str, partition_by=None, fmt: str = "parquet") -> DataFrame:
    """Write a job's rows to a new folder under the shared checkpoint folder
    and return them read back from it."""
    spark = df.sparkSession
    out = work_dir(spark, name)
    w = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(out)
    return spark.read.format(fmt).schema(df.schema).load(out).select(*df.columns)


def downsample_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Each tag's last reading per closed one-minute window, blanked unless the
    tag's heartbeat was 0 to 5 minutes old at close; written to the
    one-minute output folder."""
    return publish(downsample(*_inputs(spark, folder), ONE_MINUTE), "one_minute_telem")


def multi_resolution_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The replay at every configured resolution, each directly on the raw
    history, labelled with the resolution; one output folder per resolution."""
    rows = multi_resolution(*_inputs(spark, folder), _resolutions(spark, folder))
    return publish(rows, "multi_resolution", partition_by=["resolution"])


def route_by_resolution(spark: SparkSession, folder: str, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Multi-resolution rows with their destination topic, prefix + resolution
    + '.json', written to one folder per topic."""
    rows = multi_resolution(*_inputs(spark, folder), _resolutions(spark, folder))
    routed = rows.select(F.concat(F.lit(prefix), F.col("resolution"), F.lit(TOPIC_SUFFIX)).alias("topic"),
                         *rows.columns)
    out = work_dir(spark, "routed")
    write_by_topic(routed, out, fmt="parquet")
    return spark.read.schema(routed.schema).parquet(out).select(*routed.columns)


def backfill_with_open_windows(spark: SparkSession, folder: str) -> DataFrame:
    """As the replay, but every window holding a non-late record is emitted,
    including each partition's still-open last windows."""
    return downsample(*_inputs(spark, folder), ONE_MINUTE, include_open=True)


def downsample_event_time_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The replay with windows, lateness and closing on the device's payload
    time; records without a payload time are ignored."""
    return downsample(*_inputs(spark, folder), ONE_MINUTE, time_col="ts")


def downsample_device_heartbeat(spark: SparkSession, folder: str) -> DataFrame:
    """The replay where liveness comes from any heartbeat of the tag's device,
    matched on tag set and device id only."""
    return downsample(*_inputs(spark, folder), ONE_MINUTE, heartbeat_key=("tag_set", "id"))


def encode_records(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute rows serialised to the output wire format."""
    rows = downsample(*_inputs(spark, folder), ONE_MINUTE)
    return encode_rows(rows).select("key", "value", "window_start_ms")


def write_results_idempotent(spark: SparkSession, folder: str, batch_id: int = 0) -> DataFrame:
    """Write the one-minute rollup as batch `batch_id`, then write the same
    batch again as a retry would; the folder holds each row once."""
    rows = downsample(*_inputs(spark, folder), ONE_MINUTE)
    out = work_dir(spark, "one_minute_batches")
    write_batch_once(rows, out, batch_id)
    write_batch_once(rows, out, batch_id)
    return read_batches(spark, out).select(*rows.columns)


def upsert_rollup_table(spark: SparkSession, folder: str) -> DataFrame:
    """Merge multi-resolution rollup rows into one keyed table: first a run
    over an early part of the history, then the whole history twice. The
    table ends with one current row per resolution, tag and window."""
    telemetry, heartbeats = _inputs(spark, folder)
    res = _resolutions(spark, folder)
    table = work_dir(spark, "rollup_table")
    key = ("resolution",) + OUTPUT_KEY

    def run(t: DataFrame, h: DataFrame) -> None:
        rows = multi_resolution(t, h, res)
        rows = rows.withColumn("day", F.date_format(F.timestamp_millis("window_start_ms"), "yyyy-MM-dd"))
        merge_into_table(rows, table, key)

    # An earlier run sees what had been consumed by then: a prefix of every
    # partition in offset order, and the heartbeats that had arrived by the
    # latest record time of that prefix.
    span = telemetry.agg(F.min("seq"), F.max("seq")).first()
    if span[0] is not None:
        cut = (int(span[0]) + int(span[1])) // 2
        early = telemetry.filter(F.col("seq") <= cut)
        until = early.agg(F.max("arrival_ms")).first()[0]
        run(early, heartbeats.filter(F.col("arrival_ms") <= until))
    run(telemetry, heartbeats)
    run(telemetry, heartbeats)
    cols = ["resolution", "tag_set", "name", "myclass", "ref_site_id", "asset_id", "site_date", "value",
            "latest_value", "ts", "id", "window_start_ms", "window_end_ms"]
    rows = multi_resolution(telemetry, heartbeats, res).select(*cols)
    return rows if span[0] is None else spark.read.schema(rows.schema).parquet(table).select(*cols)


def window_configurations(spark: SparkSession, folder: str) -> DataFrame:
    """Per-resolution settings: duration, zero grace, store name and topic;
    fails on an empty set or a non-positive duration."""
    return expand_resolutions(tables.resolutions(spark, folder))


__all__ = [
    "backfill_with_open_windows", "downsample_device_heartbeat", "downsample_event_time_replay",
    "downsample_replay", "encode_records", "multi_resolution_replay", "route_by_resolution",
    "upsert_rollup_table", "window_configurations", "write_results_idempotent",
]
