"""Single readings for alarms: each is passed on by itself, as soon as its tag is known to
have sent a heartbeat in the minutes before.

A live heartbeat vouches for the readings of its tag that arrive in a certain span of time.
Spans and readings are put in one order and each reading looks at the latest end of the
spans begun before it, so no reading is ever paired with all heartbeats of its tag. Both
topics are one stream, and it does not matter which of them is read faster: spans, and
readings that nothing has vouched for yet, are kept beside the checkpoint, and a batch
reads only those of its own time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagroll.config import AGE_LIMIT_MS, KEY
from tagroll.functions.time import floor_div
from tagroll.operators.records import drop_heartbeats
from tagroll.session import work_dir
from tagroll.sources.sinks import batch_committed, read_batches, write_batch_once
from tagroll.sources.topics import classify_records, decoded_columns, heartbeat_changelog, topic_records
from tagroll.streaming.jobs import table_stream
from tagroll.streaming.live import FORWARDED_COLUMNS, REJECTED_COLUMNS, _held, _read_or_empty, new_records, quarantine_new


def live_spans(heartbeats: DataFrame, limit_ms: int = AGE_LIMIT_MS) -> DataFrame:
    """When each heartbeat vouches for readings of its tag: from `since` to `until`, while
    both its arrival and its own time lie at most `limit_ms` back. Tombstones never do."""
    near = F.try_subtract("arrival_ms", "ts").between(-limit_ms, limit_ms)
    return heartbeats.where(~F.col("deleted") & near).select(
        F.struct(*KEY).alias("tag"), F.greatest("arrival_ms", "ts").alias("since"), (F.least("arrival_ms", "ts") + limit_ms).alias("until"))


def with_vouched(readings: DataFrame, spans: DataFrame, limit_ms: int = AGE_LIMIT_MS) -> DataFrame:
    """Add `vouched`: whether a reading arrived within a span of its tag. No span is longer
    than `limit_ms`, so each lies in at most two blocks of that length."""
    block = lambda at: floor_div(F.col(at), F.lit(limit_ms))
    pieces = spans.select("tag", F.explode(F.array_distinct(F.array(block("since"), block("until")))).alias("block"),
                          F.col("since").alias("at"), "until")
    rows = readings.select("*", F.struct(*KEY).alias("tag"), block("arrival_ms").alias("block"), F.col("arrival_ms").alias("at"),
                           F.lit(True).alias("is_reading"))
    begun = Window.partitionBy("tag", "block").orderBy("at", F.col("is_reading").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    both = rows.unionByName(pieces, allowMissingColumns=True).withColumn("latest", F.max("until").over(begun))
    return both.where("is_reading").select(*readings.columns, F.coalesce(F.col("latest") >= F.col("at"), F.lit(False)).alias("vouched"))


def _decoded(records: DataFrame, kind: str) -> DataFrame:
    """Accepted records as a struct named after their kind, rejected ones with their raw bytes."""
    rejected = F.col("reason").isNotNull()
    raw = [F.when(rejected, F.col(c)).alias(c) if c in ("key", "value") else F.col(c) for c in REJECTED_COLUMNS]
    return classify_records(records, kind).select(*raw, F.when(~rejected, F.struct(*decoded_columns(kind))).alias(kind))


def start_vouched_query(telemetry_raw: DataFrame, heartbeat_raw: DataFrame, out_dir: str, checkpoint: str,
                        trigger: dict | None = None, limit_ms: int = AGE_LIMIT_MS, quarantine_dir: str | None = None):
    """Publish each vouched reading once, whatever is delivered or run again. Records of
    both topics that cannot be decoded go to `quarantine_dir`."""
    state_dir = checkpoint.rstrip("/") + "-state"
    spans_dir, waiting_dir = f"{state_dir}/spans", f"{state_dir}/waiting"
    number = T.StructField("batch_id", T.LongType())

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_committed(spark, out_dir, batch_id):
            return
        with _held(batch) as records:
            if quarantine_dir:
                quarantine_new(records, quarantine_dir, batch_id)
            spans = live_spans(records.select("heartbeat.*"), limit_ms)
            write_batch_once(spans, spans_dir, batch_id)
            spans = _read_or_empty(spark, spans_dir, T.StructType([*spans.schema.fields, number]))
            since, until = spans.where(F.col("batch_id") == batch_id).agg(F.min("since"), F.max("until")).first()
            readings = drop_heartbeats(records.where("telemetry is not null").select("telemetry.*"))
            first, last = readings.agg(F.min("arrival_ms"), F.max("arrival_ms")).first()

            # Heartbeats of this batch may vouch for readings of earlier ones.
            earlier = _read_or_empty(spark, waiting_dir, T.StructType([*readings.schema.fields, number])).where(
                (F.col("batch_id") < batch_id) & F.col("arrival_ms").between(F.lit(since), F.lit(until)))
            rows = readings.withColumn("is_new", F.lit(True)).unionByName(earlier.drop("batch_id").withColumn("is_new", F.lit(False)))
            begin = min((t for t in (first, since) if t is not None), default=None)
            end = max((t for t in (last, until) if t is not None), default=None)
            near = spans.where((F.col("batch_id") <= batch_id) & (F.col("until") >= F.lit(begin)) & (F.col("since") <= F.lit(end)))
            with _held(with_vouched(rows, near.drop("batch_id"), limit_ms)) as checked:
                write_batch_once(checked.where("is_new and not vouched").select(*readings.columns), waiting_dir, batch_id)
                found = checked.where("vouched").withColumn("myclass", F.col("clazz")).select(*FORWARDED_COLUMNS)
                lowest, highest = found.agg(F.min("seq"), F.max("seq")).first()
                write_batch_once(new_records(found, out_dir, batch_id, lowest, highest), out_dir, batch_id)

    both = _decoded(topic_records(telemetry_raw), "telemetry").unionByName(
        _decoded(heartbeat_changelog(heartbeat_raw), "heartbeat"), allowMissingColumns=True)
    return (both.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def vouched_readings_live(spark: SparkSession, folder: str) -> DataFrame:
    """The alarm feed over both stored topics, read to their end."""
    root = work_dir(spark, "vouched")
    start_vouched_query(table_stream(spark, folder, "telemetry_wire"), table_stream(spark, folder, "heartbeat_wire"),
                        f"{root}/output", f"{root}/checkpoints/readings", quarantine_dir=f"{root}/quarantine").awaitTermination()
    return read_batches(spark, f"{root}/output").select(*FORWARDED_COLUMNS)
