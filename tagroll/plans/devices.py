"""Reports on devices: when they were alive and how their clocks run. A device is a
tag set and a device id. Each job is a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagroll.config import AGE_LIMIT_MS
from tagroll.functions.time import floor_div
from tagroll.operators.medians import exact_medians
from tagroll.operators.records import dedupe_records
from tagroll.operators.sizing import spread
from tagroll.session import stored
from tagroll.sources import tables

HOUR_MS = 3_600_000


def device_uptime(spark: SparkSession, folder: str, gap_ms: int = AGE_LIMIT_MS) -> DataFrame:
    """The periods in which a device sent heartbeats at most `gap_ms` apart, by its own
    clock. Heartbeats stamped later than they arrived prove nothing.

    Heartbeats within one stretch of `gap_ms` always belong together, so they are
    reduced to one row per device and stretch before any are put in order.
    """
    beats = dedupe_records(tables.heartbeats(spark, folder)).where("not deleted and ts <= arrival_ms")
    stretches = beats.groupBy("tag_set", "id", floor_div(F.col("ts"), F.lit(gap_ms)).alias("stretch")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("held"))
    device = Window.partitionBy("tag_set", "id").orderBy("stretch")
    apart = F.coalesce(F.try_subtract("first", F.lag("last").over(device)) > gap_ms, F.lit(True))
    periods = stretches.withColumn("apart", apart).withColumn("period", F.sum(F.col("apart").cast("int")).over(device))
    return periods.groupBy("tag_set", "id", "period").agg(
        F.min("first").alias("start_ms"), F.max("last").alias("end_ms"), F.sum("held").alias("heartbeats")).drop("period")


def clock_numbers(telemetry: DataFrame) -> DataFrame:
    """The numbers (`number`) whose medians tell how a device's clock runs, `of` a device
    and `what`: all its offsets, and the offsets and arrivals of the first and last third
    of its history."""
    records = dedupe_records(spread(telemetry, telemetry, "part", "seq")).where("ts is not null").select(
        F.struct("tag_set", "id").alias("device"), "arrival_ms", F.try_subtract("ts", "arrival_ms").alias("offset")).where("offset is not null")
    spans = records.groupBy("device").agg(F.min("arrival_ms").alias("first"), F.max("arrival_ms").alias("last"))
    placed = records.join(stored(spans, "device-spans"), "device")
    early, late = F.expr("3 * (arrival_ms - first) <= last - first"), F.expr("3 * (last - arrival_ms) <= last - first")
    entry = lambda what, value, when: F.when(when, F.struct(F.lit(what).alias("what"), F.col(value).alias("number")))
    entries = F.array_compact(F.array(
        entry("offset", "offset", F.lit(True)), entry("early", "offset", early), entry("late", "offset", late),
        entry("early_at", "arrival_ms", early), entry("late_at", "arrival_ms", late)))
    numbers = placed.select("device", F.inline(entries)).select(F.struct("device", "what").alias("of"), "number")
    return spread(numbers, telemetry, "of", "number")


def clock_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each device's clock is off, and how much that changes in an hour.

    The offset is the median of device time less arrival; the drift compares the
    medians of the first and last third of the device's history. So uploads that come
    hours late and single stray stamps count for nothing.
    """
    numbers = clock_numbers(tables.telemetry(spark, folder))
    medians = exact_medians(numbers, "of", "number")
    pick = lambda what, column="median": F.max(F.when(F.col("of.what") == what, F.col(column)))
    found = medians.groupBy("of.device").agg(pick("offset", "rows").alias("records"), pick("offset").alias("offset_ms"), *[
        pick(what).alias(what) for what in ("early", "late", "early_at", "late_at")])
    elapsed = F.nullif(F.col("late_at") - F.col("early_at"), F.lit(0.0))
    return found.select("device.tag_set", "device.id", "records", "offset_ms",
                        (HOUR_MS * (F.col("late") - F.col("early")) / elapsed).alias("drift_ms_per_hour"))
