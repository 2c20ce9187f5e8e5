"""Continuous downsampling over the telemetry and heartbeat topics.

Two streaming queries cooperate:

* the heartbeat query decodes the heartbeat changelog and, per micro-batch,
  appends the accepted records to a changelog folder and publishes the last record of
  each key in the batch (tombstones kept) as a new version of the heartbeat table. The
  whole table is compacted once in COMPACT_EVERY batches;
* the telemetry query decodes readings and hands each micro-batch to
  `foreachBatch`, which advances the window state with the same DataFrame
  operators as the replay. The state is two versioned tables in the shared
  folder: per (resolution, source partition) the stream time, highest offset
  and number of late records seen, and one row per open (resolution, partition, tag, window)
  holding its last-arrived record. A record is late when its window end
  plus grace is at or before the stream time of the records before it; a
  window is emitted once its partition's stream time reaches its end plus
  grace. This is the per-partition stream time of the replay, which a
  global watermark cannot express.

Every step is a distributed join or aggregate keyed by partition and tag, so
no task holds a whole source partition, and a hot partition or tag is split
by the partial aggregates and adaptive execution like any other key. The
emitted windows are masked by the heartbeat of each tag as of window end +
grace, looked up in the changelog folder, then key and value are encoded
and the rows are written once per batch identity, so a replayed micro-batch
or a restart from the checkpoint publishes nothing twice.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagroll.config import (AGE_LIMIT_MS, HEARTBEAT_NAME, KEY, PASSTHROUGH_TOPIC, TOPIC_PREFIX, TOPIC_SUFFIX,
                            validate_resolutions)
from tagroll.operators.heartbeat import last_heartbeat_rows
from tagroll.operators.lateness import attach_close_state
from tagroll.operators.latest import PAYLOAD, latest_per_window
from tagroll.operators.records import drop_heartbeats
from tagroll.operators.sizing import broadcast_if_small
from tagroll.operators.windows import tumbling_window
from tagroll.plans.downsample import mask_windows, output_rows
from tagroll.sources.sinks import batch_committed, write_batch_once, write_kafka
from tagroll.sources.topics import classify_records, decoded_columns, encode_rows, heartbeat_changelog, topic_records

log = logging.getLogger(__name__)

RECORD_FIELDS = ("part", "seq", "arrival_ms", "tag_set", "name", "clazz", "id", "ref_site_id", "asset_id",
                 "site_date", "value", "latest_value", "ts")

# Columns of a quarantined topic record: where it came from, its raw bytes
# and why it was rejected.
REJECTED_COLUMNS = ("topic", "part", "seq", "arrival_ms", "key", "value", "reason")

# Columns of one open window in the state table: resolution, partition, tag
# key and window, with the whole last-arrived record.
WINDOW_COLUMNS = ("resolution", "_d", "_g", "part", "tag_set", "name", "clazz", "id", "window_start_ms",
                  "window_end_ms", *[c for c in PAYLOAD if c != "part"])


@contextmanager
def _held(batch: DataFrame) -> Iterator[DataFrame]:
    """Keep a batch at hand inside the block, unless the caller does so already."""
    if batch.is_cached:
        yield batch
        return
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield batch
    finally:
        batch.unpersist()


# ------------------------------------------------------- window state ---

def _newest_before(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    """The newest version written for a batch before `batch_id`, or None."""
    versions = [v for v in _versions(spark, folder) if v < batch_id]
    if not versions:
        return None
    return spark.read.parquet(f"{folder.rstrip('/')}/batch_id={versions[-1]}")


def advance_windows(readings: DataFrame, batch_id: int, state_dir: str, resolutions,
                    time_col: str = "arrival_ms", marker: str = HEARTBEAT_NAME) -> DataFrame:
    """Advance the window state by one micro-batch of decoded readings and
    return the windows it closes, each with its last-arrived non-late record.

    State version `batch_id` is computed from the newest versions before it
    and the batch, and written once to `<state_dir>/progress` (per resolution
    and partition: stream time, highest offset) and `<state_dir>/windows`
    (every window touched, with `closed`). A replayed batch recomputes the
    same version from the same inputs, so a crash between the writes leaves
    nothing to repair. Records may come in any order of offsets: a copy cannot
    change the last-arrived record, and one whose window has been published is
    late. `late_records` in the progress table counts those."""
    spark = readings.sparkSession
    resolutions = validate_resolutions(resolutions)
    zero_grace = all(r.grace_ms == 0 for r in resolutions)
    progress_dir, windows_dir = f"{state_dir.rstrip('/')}/progress", f"{state_dir.rstrip('/')}/windows"
    t = F.col(time_col)

    recs = drop_heartbeats(readings, marker)
    if time_col != "arrival_ms":
        recs = recs.filter(t.isNotNull())
    recs = tumbling_window(recs.select(*RECORD_FIELDS), resolutions, time_col)
    held = []  # side tables persisted for this batch only
    progress = _newest_before(spark, progress_dir, batch_id)
    if progress is None:
        recs = recs.withColumn("_prev_time", F.lit(None).cast("bigint"))
    else:
        prev = progress.select("resolution", "part", F.col("stream_time_ms").alias("_prev_time"))
        recs = recs.join(broadcast_if_small(prev, held), ["resolution", "part"], "left")
    recs = recs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Lateness inside the batch comes from the batch's own close table;
        # a window the previous stream time already passed takes no record.
        flagged = attach_close_state(recs, time_col, zero_grace=zero_grace, held=held)
        passed = F.coalesce(F.try_add("window_end_ms", "_g") <= F.col("_prev_time"), F.lit(False))
        kept = flagged.filter(~(F.col("late") | passed))

        batch_progress = flagged.groupBy("resolution", "part").agg(
            F.max(t).alias("stream_time_ms"), F.max("seq").alias("max_seq"),
            F.count(F.when(F.col("late") | passed, 1)).alias("late_records"))
        if progress is not None:
            batch_progress = (batch_progress.unionByName(progress.select(*batch_progress.columns))
                                            .groupBy("resolution", "part")
                                            .agg(F.max("stream_time_ms").alias("stream_time_ms"),
                                                 F.max("max_seq").alias("max_seq"),
                                                 F.sum("late_records").alias("late_records")))
        write_batch_once(batch_progress, progress_dir, batch_id)
        now_progress = spark.read.parquet(f"{progress_dir}/batch_id={int(batch_id)}")
        log.info("batch %d: %d late records so far", batch_id, now_progress.agg(F.sum("late_records")).first()[0] or 0)

        pool = kept.select(*WINDOW_COLUMNS)
        previous = _newest_before(spark, windows_dir, batch_id)
        if previous is not None:
            pool = previous.filter(~F.col("closed")).select(*WINDOW_COLUMNS).unionByName(pool)
        payload = [c for c in PAYLOAD if c != "part"]
        winners = latest_per_window(pool, key=("part", *KEY), payload=payload).drop("_min_seq", "_max_seq")
        times = now_progress.select("resolution", "part", F.col("stream_time_ms").alias("_now"))
        state = (winners.join(broadcast_if_small(times, held), ["resolution", "part"], "left")
                        .withColumn("closed", F.coalesce(F.try_add("window_end_ms", "_g") <= F.col("_now"),
                                                         F.lit(False)))
                        .select(*WINDOW_COLUMNS, "closed"))
        write_batch_once(state, windows_dir, batch_id)
    finally:
        recs.unpersist()
        for side in held:
            side.unpersist()
    out = spark.read.parquet(f"{windows_dir}/batch_id={int(batch_id)}")
    return out.filter(F.col("closed")).drop("closed")


# ------------------------------------------------------------- sinks ---

def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    from tagroll.sources.sinks import _fs
    fs, p = _fs(spark, path)
    if fs.exists(p):
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    return spark.createDataFrame([], schema)


HEARTBEAT_SCHEMA = T.StructType([
    T.StructField("part", T.IntegerType()), T.StructField("seq", T.LongType()),
    T.StructField("arrival_ms", T.LongType()),
    *[T.StructField(c, T.StringType()) for c in KEY],
    T.StructField("ts", T.LongType()), T.StructField("deleted", T.BooleanType()),
])


# The heartbeat table is written whole once in so many batches.
COMPACT_EVERY = 32
CHANGELOG_SCHEMA = T.StructType([*HEARTBEAT_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
HORIZON_SCHEMA = T.StructType([*HEARTBEAT_SCHEMA.fields, T.StructField("held_batch", T.LongType())])


def heartbeat_batch_writer(changelog_dir: str, snapshot_dir: str, quarantine_dir: str | None = None,
                           horizon_dir: str | None = None, horizon_ms: int = 3_600_000,
                           margin_ms: int = 600_000):
    """foreachBatch function of the heartbeat query: append the batch to the
    changelog and publish what it changes in the heartbeat table, both once per
    batch identity. Work follows the batch's own keys; only every COMPACT_EVERY-th
    batch writes the whole table.

    With horizon_dir it also keeps compacted tables at hour boundaries: the
    table at boundary H holds the last record per key among those that
    arrived before H (tombstones kept). A boundary is compacted once the
    heartbeat stream has reached H + margin_ms, and each one is built from the
    previous one plus the changelog between them, so a lookup as of any
    instant reads one compacted table and a short changelog tail. A table names
    the last changelog batch it holds, so that a heartbeat which lands later, from
    a slow partition, is read from the changelog whatever its arrival time."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_committed(spark, snapshot_dir, batch_id):
            return
        accepted = batch.filter(F.col("reason").isNull()).select(*decoded_columns("heartbeat"))
        if quarantine_dir:
            quarantine_new(batch, quarantine_dir, batch_id)
        write_batch_once(accepted, changelog_dir, batch_id)
        accepted = spark.read.schema(HEARTBEAT_SCHEMA).parquet(f"{changelog_dir.rstrip('/')}/batch_id={batch_id}")
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            whole = last_heartbeat_rows(latest_snapshot(spark, snapshot_dir, before=batch_id).unionByName(accepted))
            write_batch_once(whole.select(*HEARTBEAT_SCHEMA.fieldNames()), _compacted(snapshot_dir), batch_id)
        write_batch_once(last_heartbeat_rows(accepted).select(*HEARTBEAT_SCHEMA.fieldNames()), snapshot_dir, batch_id)
        if horizon_dir:
            reached = accepted.agg(F.max("arrival_ms")).first()[0]
            if reached is not None:
                _advance_horizon(spark, changelog_dir, horizon_dir, reached - margin_ms, horizon_ms, batch_id)
    return write


def _compacted(snapshot_dir: str) -> str:
    return snapshot_dir.rstrip("/") + "-compacted"


def _versions(spark: SparkSession, folder: str) -> list[int]:
    from tagroll.sources.sinks import _fs
    fs, p = _fs(spark, folder)
    out = []
    if fs.exists(p):
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("batch_id="):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _after_horizon(log_rows: DataFrame, base: DataFrame, boundary_ms: int) -> DataFrame:
    """Changelog rows that the compacted table `base` of a boundary lacks."""
    held = base.agg(F.max("held_batch")).first()[0]
    return log_rows.filter((F.col("arrival_ms") >= boundary_ms) | (F.col("batch_id") > (-1 if held is None else held)))


def _advance_horizon(spark: SparkSession, changelog_dir: str, horizon_dir: str, safe_ms: int,
                     horizon_ms: int, batch_id: int) -> None:
    """Compact the heartbeat changelog up to the newest hour boundary at or
    before safe_ms, starting from the previous boundary's table."""
    target = safe_ms - safe_ms % horizon_ms
    done = _versions(spark, horizon_dir)
    if done and done[-1] >= target:
        return
    fields = HEARTBEAT_SCHEMA.fieldNames()
    rows = spark.read.schema(CHANGELOG_SCHEMA).parquet(changelog_dir).filter(
        (F.col("arrival_ms") < target) & (F.col("batch_id") <= batch_id))
    if done:
        base = spark.read.schema(HORIZON_SCHEMA).parquet(f"{horizon_dir.rstrip('/')}/batch_id={done[-1]}")
        rows = base.select(*fields).unionByName(_after_horizon(rows, base, done[-1]).select(*fields))
    compacted = last_heartbeat_rows(rows.select(*fields)).select(*fields, F.lit(batch_id).cast("bigint").alias("held_batch"))
    write_batch_once(compacted, horizon_dir, target)


def heartbeats_for(spark: SparkSession, changelog_dir: str, horizon_dir: str | None, lo_ms: int,
                   hi_ms: int) -> DataFrame:
    """Heartbeat rows enough to answer every as-of lookup for instants in
    [lo_ms, hi_ms]: the compacted table of the newest boundary at or before
    lo_ms plus the changelog rows up to hi_ms that this table lacks."""
    fields = HEARTBEAT_SCHEMA.fieldNames()
    rows = _read_or_empty(spark, changelog_dir, CHANGELOG_SCHEMA).filter(F.col("arrival_ms") <= hi_ms)
    usable = [v for v in (_versions(spark, horizon_dir) if horizon_dir else []) if v <= lo_ms]
    if not usable:
        return rows.select(*fields)
    base = spark.read.schema(HORIZON_SCHEMA).parquet(f"{horizon_dir.rstrip('/')}/batch_id={usable[-1]}")
    return base.select(*fields).unionByName(_after_horizon(rows, base, usable[-1]).select(*fields))


def latest_snapshot(spark: SparkSession, snapshot_dir: str, before: int | None = None) -> DataFrame:
    """The heartbeat table after the newest batch, or the newest one `before` a batch:
    the last row per key, tombstones kept. It is the newest compacted table with the
    changes of the batches since."""
    published = [v for v in _versions(spark, snapshot_dir) if before is None or v < before]
    if not published:
        return spark.createDataFrame([], HEARTBEAT_SCHEMA)
    whole = [v for v in _versions(spark, _compacted(snapshot_dir)) if v <= published[-1]][-1:]
    paths = [f"{_compacted(snapshot_dir)}/batch_id={v}" for v in whole]
    paths += [f"{snapshot_dir.rstrip('/')}/batch_id={v}" for v in published if not whole or v > whole[0]]
    rows = spark.read.schema(HEARTBEAT_SCHEMA).parquet(*paths)
    return rows if len(paths) == 1 else last_heartbeat_rows(rows).select(*HEARTBEAT_SCHEMA.fieldNames())


def window_batch_writer(changelog_dir: str, out_dir: str, state_dir: str, resolutions,
                        time_col: str = "arrival_ms", prefix: str = TOPIC_PREFIX,
                        limit_ms: int = AGE_LIMIT_MS, horizon_dir: str | None = None,
                        kafka_options: dict | None = None, quarantine_dir: str | None = None,
                        before_batch: Callable[[], None] | None = None, reading_type: str = "double"):
    """foreachBatch function of the telemetry query. `before_batch` runs first,
    to bring the heartbeat table up to date. The batch holds the
    topic records classified once (`reason` is null for records that
    decode): rejected records go to quarantine, and the decoded readings
    advance the window state; the windows they close are masked by the
    heartbeat as of their close, encoded and published once per batch. The
    topic is read and parsed once for both outputs.

    With kafka_options the rows also go to each resolution's topic, before
    the batch folder is committed: a batch replayed after a failure between
    the two publishes to the topics again (at least once there), while the
    folder keeps every row exactly once."""
    resolutions = validate_resolutions(resolutions)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_committed(spark, out_dir, batch_id):
            return
        if before_batch:
            before_batch()
        with _held(batch) as classified:
            if quarantine_dir:
                quarantine_new(classified, quarantine_dir, batch_id)
            readings = classified.filter(F.col("reason").isNull()).select(*decoded_columns("telemetry", reading_type))
            closed = advance_windows(readings, batch_id, state_dir, resolutions, time_col)
        with _held(closed) as batch:
            now = F.col("window_end_ms") + F.col("_g")
            lo, hi = batch.agg(F.min(now), F.max(now)).first()
            if lo is None:
                heartbeats = spark.createDataFrame([], HEARTBEAT_SCHEMA)
            else:
                heartbeats = heartbeats_for(spark, changelog_dir, horizon_dir, lo, hi)
            detail = mask_windows(batch, heartbeats, resolutions, KEY, limit_ms)
            rows = output_rows(detail, with_resolution=True, keep=("part", "seq"))
            encoded = encode_rows(rows).select(
                "resolution", F.concat(F.lit(prefix), F.col("resolution"), F.lit(TOPIC_SUFFIX)).alias("topic"),
                "part", "seq", "key", "value", "window_start_ms")
            if kafka_options:
                write_kafka(encoded, kafka_options)
            write_batch_once(encoded, out_dir, batch_id)
    return write


# ----------------------------------------------------------- starting ---

def start_heartbeat_query(raw_stream: DataFrame, changelog_dir: str, snapshot_dir: str, checkpoint: str,
                          quarantine_dir: str | None = None, trigger: dict | None = None,
                          horizon_dir: str | None = None, horizon_ms: int = 3_600_000, margin_ms: int = 600_000,
                          reading_type: str = "double"):
    """Start the heartbeat query; run it to the end of the topic (trigger
    availableNow) before the telemetry query starts, then keep it running."""
    c = classify_records(heartbeat_changelog(raw_stream), "heartbeat", reading_type)
    w = (c.writeStream.foreachBatch(heartbeat_batch_writer(changelog_dir, snapshot_dir, quarantine_dir,
                                                           horizon_dir, horizon_ms, margin_ms))
          .option("checkpointLocation", checkpoint))
    return w.trigger(**(trigger or {"availableNow": True})).start()


def start_window_query(raw_stream: DataFrame, changelog_dir: str, out_dir: str, checkpoint: str, resolutions,
                       time_col: str = "arrival_ms", prefix: str = TOPIC_PREFIX,
                       quarantine_dir: str | None = None, trigger: dict | None = None,
                       horizon_dir: str | None = None, kafka_options: dict | None = None,
                       state_dir: str | None = None, before_batch: Callable[[], None] | None = None,
                       reading_type: str = "double", readings_dir: str | None = None):
    """Start the telemetry query: decode, advance the window state, mask and
    publish once per batch. Rejected records go to quarantine from the same
    query. `before_batch` runs at the start of each batch. The window state lives in `state_dir`, by default beside the checkpoint, and a
    restart from the same checkpoint continues from it.

    With `readings_dir` each batch first forwards its single readings, unmasked, to
    the non-aggregate topic. Both outputs share one parse of the topic."""
    state_dir = state_dir or checkpoint.rstrip("/") + "-state"
    classified = classify_records(topic_records(raw_stream), "telemetry", reading_type)
    publish_windows = window_batch_writer(changelog_dir, out_dir, state_dir, resolutions, time_col, prefix, horizon_dir=horizon_dir,
                                          kafka_options=kafka_options, quarantine_dir=quarantine_dir, before_batch=before_batch,
                                          reading_type=reading_type)
    publish_readings = readings_dir and passthrough_batch_writer(readings_dir, reading_type=reading_type, topic=PASSTHROUGH_TOPIC,
                                                                 kafka_options=kafka_options)

    def publish(batch: DataFrame, batch_id: int) -> None:
        with _held(batch):
            if publish_readings:
                publish_readings(batch, batch_id)
            publish_windows(batch, batch_id)

    return (classified.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


FORWARDED_COLUMNS = ("part", "seq", "tag_set", "name", "myclass", "ref_site_id", "asset_id", "site_date", "value",
                     "latest_value", "ts", "id")


def passthrough_batch_writer(out_dir: str, quarantine_dir: str | None = None, marker: str = HEARTBEAT_NAME,
                             reading_type: str = "double", topic: str | None = None, kafka_options: dict | None = None):
    """foreachBatch function that forwards each decoded non-heartbeat reading
    once, however late or out of order it comes.

    A batch is compared with the records forwarded before it, of which only
    those in its range of offsets are read. With `topic`, rows are encoded for that
    topic and stamped with the time of their consumption."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_committed(spark, out_dir, batch_id):
            return
        with _held(batch) as classified:
            if quarantine_dir:
                quarantine_new(classified, quarantine_dir, batch_id)
            readings = drop_heartbeats(classified.filter(F.col("reason").isNull()).select(
                *decoded_columns("telemetry", reading_type)), marker)
            lowest, highest = readings.agg(F.min("seq"), F.max("seq")).first()
            rows = new_records(readings, out_dir, batch_id, lowest, highest).withColumn("myclass", F.col("clazz"))
            if topic:
                rows = encode_rows(rows).select("part", "seq", F.lit(topic).alias("topic"), "key", "value",
                                                F.current_timestamp().alias("timestamp"))
                if kafka_options:
                    write_kafka(rows, kafka_options)
            else:
                rows = rows.select(*FORWARDED_COLUMNS)
            write_batch_once(rows, out_dir, batch_id)
    return write


def new_records(records: DataFrame, out_dir: str, batch_id: int, lowest: int | None, highest: int | None,
                key: tuple = ("part", "seq")) -> DataFrame:
    """One copy of each record that no earlier batch in `out_dir` holds."""
    records = records.dropDuplicates(list(key))
    if lowest is None or not any(v < batch_id for v in _versions(records.sparkSession, out_dir)):
        return records
    schema = T.StructType([records.schema[c] for c in key] + [T.StructField("batch_id", T.LongType())])
    before = records.sparkSession.read.schema(schema).parquet(out_dir).filter(
        (F.col("batch_id") < batch_id) & F.col("seq").between(lowest, highest))
    return records.join(before.select(*key), list(key), "left_anti")


def quarantine_new(classified: DataFrame, quarantine_dir: str, batch_id: int) -> None:
    """Keep one copy of each rejected record with its raw bytes, and report how
    many this batch adds."""
    rejected = classified.filter(F.col("reason").isNotNull()).select(*REJECTED_COLUMNS)
    lowest, highest = rejected.agg(F.min("seq"), F.max("seq")).first()
    seen = Observation("quarantine")
    fresh = new_records(rejected, quarantine_dir, batch_id, lowest, highest, ("topic", "part", "seq"))
    if write_batch_once(fresh.observe(seen, F.count(F.lit(1)).alias("rejected")), quarantine_dir, batch_id):
        log.info("batch %d: quarantined %d records", batch_id, seen.get["rejected"])


def start_passthrough_query(raw_stream: DataFrame, out_dir: str, checkpoint: str,
                            quarantine_dir: str | None = None, marker: str = HEARTBEAT_NAME,
                            trigger: dict | None = None, reading_type: str = "double", topic: str | None = None,
                            kafka_options: dict | None = None):
    """Forward each decoded non-heartbeat reading, unmasked, to the
    non-aggregate folder, and to `topic` if Kafka options are given."""
    c = classify_records(topic_records(raw_stream), "telemetry", reading_type)
    write = passthrough_batch_writer(out_dir, quarantine_dir, marker, reading_type, topic, kafka_options)
    return (c.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"availableNow": True})).start())
