"""The continuous jobs run over stored topic captures, as functions of
(spark, folder): each table is read as a file stream to its end
(trigger availableNow), and the result is read back from the job's output.
On a cluster the same start functions take Kafka streams instead
(`tagroll.sources.topics.kafka_stream`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagroll.config import DEFAULT_RESOLUTIONS, KEY, ONE_MINUTE, PASSTHROUGH_TOPIC, resolutions_from_table
from tagroll.session import work_dir
from tagroll.sources import tables
from tagroll.sources.sinks import date_files_in_order, is_folder, read_batches
from tagroll.sources.tables import WIRE_COLUMNS
from tagroll.streaming.live import (FORWARDED_COLUMNS, latest_snapshot, start_heartbeat_query, start_passthrough_query,
                                    start_window_query)


# A micro-batch reads about this much of a stored topic.
BATCH_BYTES = 1 << 30


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stored table, one file or a folder of files, read as a file stream in
    batches of bounded size."""
    schema = tables.read_table(spark, folder, name).select(*WIRE_COLUMNS).schema
    r = spark.readStream.schema(schema)
    r = r.option("maxFilesPerTrigger", max_files) if max_files else r.option("maxBytesPerTrigger", BATCH_BYTES)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    return r.parquet(path) if is_folder(spark, path) else r.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def ordered_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored topic as a file stream whose batches follow the offsets, as those
    of the topic itself do, in whatever order the table's files were written. The
    window query needs this: a record that comes after its window closed is late."""
    raw = tables.read_table(spark, folder, name).select(*WIRE_COLUMNS)
    path = work_dir(spark, name)
    raw.orderBy("offset").write.parquet(path)
    date_files_in_order(spark, path)
    return spark.readStream.schema(raw.schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(path)


class LiveRun:
    """Folders of one run of the continuous job: heartbeat changelog and
    snapshots, output, quarantine and checkpoints, all under one root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.changelog = f"{self.root}/heartbeat_changelog"
        self.snapshots = f"{self.root}/heartbeat_snapshots"
        self.horizons = f"{self.root}/heartbeat_hourly"
        self.output = f"{self.root}/output"
        self.readings = f"{self.root}/readings"
        self.quarantine = f"{self.root}/quarantine"
        self.hb_checkpoint = f"{self.root}/checkpoints/heartbeats"
        self.checkpoint = f"{self.root}/checkpoints/windows"


def start_live(heartbeat_raw: DataFrame, telemetry_raw: DataFrame, run: LiveRun, resolutions,
               time_col: str = "arrival_ms", trigger: dict | None = None, reading_type: str = "double",
               with_readings: bool = False, kafka_options: dict | None = None) -> StreamingQuery:
    """Start the continuous job and return its query. It runs to the end of the
    telemetry topic, or until it is stopped if it has a `trigger` such as
    {"processingTime": "10 seconds"}. Each batch first reads the heartbeat topic to its
    present end. A later start with the same `run` goes on where this one stopped.

    `with_readings` also publishes each single reading, unmasked. With the
    `reading_type` variant, readings may be any JSON scalar and keep their type."""
    def read_heartbeats() -> None:
        start_heartbeat_query(heartbeat_raw, run.changelog, run.snapshots, run.hb_checkpoint, run.quarantine + "/heartbeats",
                              horizon_dir=run.horizons, reading_type=reading_type).awaitTermination()

    return start_window_query(telemetry_raw, run.changelog, run.output, run.checkpoint, resolutions, time_col,
                              quarantine_dir=run.quarantine + "/telemetry", horizon_dir=run.horizons,
                              before_batch=read_heartbeats, trigger=trigger, reading_type=reading_type,
                              readings_dir=run.readings if with_readings else None, kafka_options=kafka_options)


def run_live(heartbeat_raw: DataFrame, telemetry_raw: DataFrame, run: LiveRun, resolutions,
             time_col: str = "arrival_ms", **options) -> None:
    """start_live(), waiting until the job ends."""
    start_live(heartbeat_raw, telemetry_raw, run, resolutions, time_col, **options).awaitTermination()


def start_service(heartbeat_raw: DataFrame, telemetry_raw: DataFrame, run: LiveRun, resolutions=DEFAULT_RESOLUTIONS,
                  trigger: dict | None = None, kafka_options: dict | None = None) -> StreamingQuery:
    """The whole service: single readings and the rollups of all resolutions, each to
    its own topic, until the returned query is stopped."""
    return start_live(heartbeat_raw, telemetry_raw, run, resolutions, trigger=trigger or {"processingTime": "10 seconds"},
                      reading_type="variant", with_readings=True, kafka_options=kafka_options)


def published(spark: SparkSession, run: LiveRun) -> DataFrame:
    """All that a service has published so far. Single readings have no resolution or window."""
    columns = ("resolution", "topic", "part", "seq", "key", "value", "window_start_ms")
    single = read_batches(spark, run.readings).withColumns(
        {"resolution": F.lit(None).cast("string"), "window_start_ms": F.lit(None).cast("bigint")})
    return single.select(*columns).unionByName(read_batches(spark, run.output).select(*columns))


def _live(spark: SparkSession, folder: str, resolutions, time_col: str = "arrival_ms") -> DataFrame:
    run = LiveRun(work_dir(spark, "live"))
    run_live(table_stream(spark, folder, "heartbeat_wire"), ordered_stream(spark, folder, "telemetry_wire"),
             run, resolutions, time_col)
    return read_batches(spark, run.output)


def downsample_live(spark: SparkSession, folder: str) -> DataFrame:
    """The continuous one-minute job over both topics, read to their end."""
    return _live(spark, folder, (ONE_MINUTE,)).select("topic", "key", "value", "window_start_ms")


def multi_resolution_live(spark: SparkSession, folder: str) -> DataFrame:
    """The continuous job at every configured resolution, one topic each,
    state of all resolutions in one checkpoint."""
    res = resolutions_from_table(tables.resolutions(spark, folder))
    return _live(spark, folder, res).select("resolution", "topic", "key", "value", "window_start_ms")


def downsample_event_time_live(spark: SparkSession, folder: str) -> DataFrame:
    """The continuous one-minute job with windows on the device's payload
    time; records late for their window (per partition, zero grace) are
    dropped, and readings without a payload time are ignored."""
    return _live(spark, folder, (ONE_MINUTE,), time_col="ts").select("topic", "key", "value", "window_start_ms")


def publish_all_topics_live(spark: SparkSession, folder: str) -> DataFrame:
    """The whole service over both stored topics, stopped at their end."""
    run = LiveRun(work_dir(spark, "service"))
    start_service(table_stream(spark, folder, "heartbeat_wire"), ordered_stream(spark, folder, "telemetry_wire"), run,
                  resolutions_from_table(tables.resolutions(spark, folder)), trigger={"availableNow": True}).awaitTermination()
    return published(spark, run)


def passthrough_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every decoded non-heartbeat reading forwarded unmasked, once per
    record, to the non-aggregate folder."""
    root = work_dir(spark, "passthrough")
    start_passthrough_query(table_stream(spark, folder, "telemetry_wire"), f"{root}/output",
                            f"{root}/checkpoints/passthrough", f"{root}/quarantine").awaitTermination()
    return read_batches(spark, f"{root}/output").select(*FORWARDED_COLUMNS)


def publish_non_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Every decoded non-heartbeat reading of any JSON type, encoded for the
    non-aggregate topic, once per record."""
    root = work_dir(spark, "non-aggregate")
    start_passthrough_query(table_stream(spark, folder, "telemetry_wire"), f"{root}/output", f"{root}/checkpoints/passthrough",
                            f"{root}/quarantine", reading_type="variant", topic=PASSTHROUGH_TOPIC).awaitTermination()
    return read_batches(spark, f"{root}/output").select("part", "seq", "topic", "key", "value", "timestamp")


def heartbeat_snapshot_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The current heartbeat table maintained from the heartbeat stream, as
    the newest published snapshot version."""
    run = LiveRun(work_dir(spark, "heartbeats"))
    q = start_heartbeat_query(table_stream(spark, folder, "heartbeat_wire"), run.changelog, run.snapshots,
                              run.hb_checkpoint, run.quarantine)
    q.awaitTermination()
    snap = latest_snapshot(spark, run.snapshots)
    return snap.filter(~F.col("deleted")).select(*KEY, "ts", "arrival_ms", "seq")
