"""Tables made from the downsampled readings: device snapshots, statistics,
filled quiet minutes and corrections for late uploads. Each job is a function of
(spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagroll.config import AGE_LIMIT_MS, KEY, ONE_MINUTE, resolutions_from_table
from tagroll.functions.time import ceil_div, floor_div
from tagroll.operators.records import drop_heartbeats
from tagroll.plans.downsample import OUTPUT_COLUMNS, downsample, downsample_detail, mask_windows, output_rows
from tagroll.sources import tables

ROW_KEY = ("tag_set", "name", "myclass", "id", "window_start_ms")


def device_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """One row per device and minute with the rows of all its tags, ordered by
    name and class."""
    rows = downsample(tables.telemetry(spark, folder), tables.heartbeats(spark, folder), ONE_MINUTE)
    return rows.groupBy("tag_set", "id", "window_start_ms").agg(
        F.sort_array(F.collect_list(F.struct("name", "myclass", "value", "ts"))).alias("readings"))


def reading_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Least, greatest and mean finite reading per tag and window at every
    resolution; null unless the tag's heartbeat was fresh at close."""
    reading = F.when(~F.isnan("value") & (F.abs("value") < float("inf")), F.col("value"))
    extra = {"readings": F.count(reading), "least": F.min(reading), "greatest": F.max(reading), "mean": F.avg(reading)}
    detail = downsample_detail(tables.telemetry(spark, folder), tables.heartbeats(spark, folder),
                               resolutions_from_table(tables.resolutions(spark, folder)), dedupe=True, extra_aggs=extra)
    shown = lambda c: F.when(F.col("fresh"), F.col(c))
    return detail.select("resolution", "tag_set", "name", F.col("clazz").alias("myclass"), "id", "window_start_ms", "readings", "fresh",
                         shown("least").alias("min_value"), shown("greatest").alias("max_value"), shown("mean").alias("mean_value"))


def fill_quiet_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The one-minute rows, and a row for each closed minute in which a tag was
    silent but its heartbeat fresh, with the last record before it.

    Quiet minutes are made from the heartbeats, each of which keeps at most the few
    minutes after it fresh, so a tag that is silent for a year costs nothing."""
    telemetry, heartbeats = tables.telemetry(spark, folder), tables.heartbeats(spark, folder)
    step = ONE_MINUTE.duration_ms
    until = F.try_add("ts", F.lit(AGE_LIMIT_MS))
    first, last = ceil_div(F.greatest("arrival_ms", "ts"), F.lit(step)), floor_div(until, F.lit(step))
    ends = heartbeats.where(~F.col("deleted") & (F.col("arrival_ms") <= until) & (first <= last)).select(
        *KEY, F.explode(F.sequence(first, last)).alias("end")).distinct()
    vouched = ends.select(
        F.lit(ONE_MINUTE.name).alias("resolution"), F.lit(step).cast("long").alias("_d"), F.lit(0).cast("long").alias("_g"), *KEY,
        ((F.col("end") - 1) * step).alias("window_start_ms"), (F.col("end") * step).alias("window_end_ms"), F.lit(None).cast("double").alias("value"))
    vouched = mask_windows(vouched, heartbeats, (ONE_MINUTE,)).where("fresh").select(*KEY, "window_start_ms", "window_end_ms", F.lit(True).alias("filled"))
    rows = downsample_detail(telemetry, heartbeats, (ONE_MINUTE,)).withColumn("filled", F.lit(False)).unionByName(vouched, allowMissingColumns=True)
    copied = ["ref_site_id", "asset_id", "site_date", "latest_value", "ts"]
    record = F.struct("part", F.col("window_start_ms").alias("at"), F.col("raw_value").alias("value"), *copied)
    upto = Window.partitionBy(*KEY).orderBy("window_start_ms", "filled")
    rows = rows.withColumn("before", F.last(F.when(~F.col("filled"), record), ignorenulls=True).over(upto)).where(
        "not filled or before.at < window_start_ms")
    # One row for each source partition.
    reached = drop_heartbeats(telemetry).groupBy("part").agg(F.max("arrival_ms").alias("reached"))
    rows = rows.withColumn("part", F.col("before.part")).join(F.broadcast(reached), "part").where("not filled or window_end_ms <= reached")
    rows = rows.withColumns({c: F.when(F.col("filled"), F.col(f"before.{c}")).otherwise(F.col(c)) for c in ["value", *copied]})
    return output_rows(rows, keep=("filled",))


def late_upload_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Rows by device time that differ once late uploads count, or that only they
    bring; `replaces` tells whether a published row has the same tag and minute."""
    telemetry, heartbeats = tables.telemetry(spark, folder), tables.heartbeats(spark, folder)
    published = downsample(telemetry, heartbeats, ONE_MINUTE, time_col="ts")
    complete = downsample(telemetry, heartbeats, ONE_MINUTE, time_col="ts", include_late=True)
    old = published.select(F.struct(*OUTPUT_COLUMNS).alias("old"))
    same_key = [F.col(c).eqNullSafe(F.col(f"old.{c}")) for c in ROW_KEY]
    joined = complete.join(old, same_key, "left")
    return joined.where(~F.struct(*OUTPUT_COLUMNS).eqNullSafe(F.col("old"))).select(
        *OUTPUT_COLUMNS, F.col("old").isNotNull().alias("replaces"))


def restore_blanked_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute rows whose reading was blanked although some heartbeat of the tag,
    whenever it arrived, was fresh by the device's clock when the window closed; with
    their reading. Rows of tags that had been removed by then stay blanked.

    Each heartbeat names the few window ends it vouches for, so no window is compared
    with a tag's whole heartbeat history."""
    telemetry, heartbeats = tables.telemetry(spark, folder), tables.heartbeats(spark, folder)
    step = F.lit(ONE_MINUTE.duration_ms)
    first, last = ceil_div(F.col("ts"), step), floor_div(F.try_add("ts", F.lit(AGE_LIMIT_MS)), step)
    vouched = heartbeats.where(~F.col("deleted") & (first <= last)).select(
        F.struct(*KEY).alias("tag"), F.explode(F.transform(F.sequence(first, last), lambda end: end * step)).alias("window_end_ms")).distinct()
    blanked = downsample_detail(telemetry, heartbeats, (ONE_MINUTE,)).where("value is null and raw_value is not null").where(
        ~F.coalesce(F.col("hb.deleted"), F.lit(False)))
    restored = blanked.withColumns({"tag": F.struct(*KEY), "value": F.col("raw_value")}).join(vouched, ["tag", "window_end_ms"], "left_semi")
    return output_rows(restored)
