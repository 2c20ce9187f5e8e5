"""Stored tables: one Parquet dataset per table name under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TELEMETRY_COLUMNS = ("part", "seq", "arrival_ms", "tag_set", "name", "clazz", "id", "ref_site_id",
                     "asset_id", "site_date", "value", "latest_value", "ts")
HEARTBEAT_COLUMNS = ("part", "seq", "arrival_ms", "tag_set", "name", "clazz", "id", "ts", "deleted")
WIRE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`. Filters and projections applied later
    are pushed into the Parquet scan by Spark."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def telemetry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "telemetry").select(*TELEMETRY_COLUMNS)


def heartbeats(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "heartbeats").select(*HEARTBEAT_COLUMNS)


def telemetry_wire(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "telemetry_wire").select(*WIRE_COLUMNS)


def heartbeat_wire(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "heartbeat_wire").select(*WIRE_COLUMNS)


def resolutions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "resolutions")
