"""Spark session settings and the shared work folder of the jobs."""

from __future__ import annotations

import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Where the tables lie that stored() wrote in this process.
_STORED: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def build_session(app_name: str = "tagroll", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session configured for the downsampling jobs.

    Adaptive execution is on, so Spark coalesces small shuffle partitions,
    splits skewed ones (the hot tag) and turns joins with small measured sides
    into broadcast joins at run time. All times are UTC.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def cluster_settings(total_cores: int, input_bytes: int) -> dict:
    """Settings for a run over `input_bytes` of history on `total_cores`
    executor cores.

    Scans read 256 MiB splits. The largest shuffle carries the partially
    aggregated winners, well under the input, so the shuffle starts with one
    partition per 2 GiB of input (at least three waves of tasks, at most
    50,000 to keep map output bookkeeping small); AQE then coalesces small
    partitions and splits skewed ones, such as the windows of a hot tag. Side tables up to 64 MiB broadcast. The
    streaming deduplication state lives in RocksDB with changelog
    checkpointing, so a restart reloads only what changed.
    """
    split = 256 << 20
    partitions = min(max(3 * total_cores, input_bytes // (2 << 30), 200), 50_000)
    return {
        "spark.sql.files.maxPartitionBytes": str(split),
        "spark.sql.shuffle.partitions": str(int(partitions)),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(split),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    It is read from the session. Only a local session without one gets a
    fresh folder of its own; on a cluster a missing setting is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for this job")
        path = tempfile.mkdtemp(prefix="tagroll-checkpoint-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder, unique to this call, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/tagroll-work/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table as Parquet under the shared checkpoint folder and read it
    back. This cuts the lineage: a lost executor costs no more than the step
    that was running, a table used twice is computed once, and Spark knows its
    size when it chooses how to join it. The shuffle files of the write go with its
    end; otherwise they would stay until the driver happens to collect garbage."""
    path = work_dir(df.sparkSession, name)
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP_CONF, None)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.unset(SHUFFLE_CLEANUP_CONF) if before is None else conf.set(SHUFFLE_CLEANUP_CONF, before)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _STORED[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that stored() wrote in this process, once nothing will read them
    again. Large intermediate tables would otherwise fill the shared folder."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_STORED.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
