"""Settings of the downsampling job: resolutions, heartbeat rules and names.

Every job takes these settings as arguments, so a caller can change any of
them without touching the code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The tag key: plant path, measurement name, class and device id.
KEY = ("tag_set", "name", "clazz", "id")

# Telemetry records with exactly this name are device heartbeats, not readings.
HEARTBEAT_NAME = "Edge_Heartbeat"

# A heartbeat is fresh when it is between 0 and this many milliseconds old.
AGE_LIMIT_MS = 300_000

# Output topics are named TOPIC_PREFIX + resolution name + TOPIC_SUFFIX.
TOPIC_PREFIX = "aggregation."
TOPIC_SUFFIX = ".json"

# Name of the passthrough (non-aggregate) topic.
PASSTHROUGH_TOPIC = TOPIC_PREFIX + "telemetry" + TOPIC_SUFFIX

# Window state of a resolution is kept under STORE_PREFIX + resolution name.
STORE_PREFIX = "telemetry-window-aggregation-store-"

# Default resolutions: name and window length in milliseconds.
DEFAULT_DURATIONS_MS = {
    "one_minute_telem": 60_000,
    "fifteen_minute_telem": 900_000,
    "one_hour_telem": 3_600_000,
}


@dataclass(frozen=True)
class Resolution:
    """One tumbling-window resolution: its name, length and grace, in ms."""

    name: str
    duration_ms: int
    grace_ms: int = 0

    def __post_init__(self) -> None:
        if not self.name:
            raise ValueError("a resolution needs a name")
        if self.duration_ms is None or int(self.duration_ms) <= 0:
            raise ValueError(f"resolution {self.name!r}: duration must be positive")
        if self.grace_ms is None or int(self.grace_ms) < 0:
            raise ValueError(f"resolution {self.name!r}: grace must not be negative")

    @property
    def store_name(self) -> str:
        return STORE_PREFIX + self.name

    def topic(self, prefix: str = TOPIC_PREFIX) -> str:
        return prefix + self.name + TOPIC_SUFFIX


ONE_MINUTE = Resolution("one_minute_telem", 60_000, 0)
DEFAULT_RESOLUTIONS = tuple(Resolution(n, d, 0) for n, d in DEFAULT_DURATIONS_MS.items())


def validate_resolutions(resolutions) -> tuple[Resolution, ...]:
    """Check a set of resolutions before any window job starts."""
    res = tuple(resolutions)
    if not res:
        raise ValueError("no resolutions configured")
    names = [r.name for r in res]
    if len(set(names)) != len(names):
        raise ValueError(f"resolution names repeat: {names}")
    return res


def resolutions_from_table(df: DataFrame) -> tuple[Resolution, ...]:
    """Load the resolution configuration table (name, duration_ms, grace_ms).

    The table is configuration, a handful of rows, so it is read to the
    driver, validated, and turned into literals of the job plans.
    """
    rows = df.select("name", "duration_ms", "grace_ms").limit(10_001).collect()
    if len(rows) > 10_000:
        raise ValueError("the resolution table is not a configuration table")
    return validate_resolutions(
        Resolution(r["name"], r["duration_ms"], r["grace_ms"] if r["grace_ms"] is not None else 0)
        for r in rows
    )


def window_configurations(df: DataFrame, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Expand the resolution table into per-resolution settings.

    Fails, producing nothing, when the table is empty or a duration is null or
    not positive. Tumbling windows get grace 0.
    """
    bad = df.filter(F.col("duration_ms").isNull() | (F.col("duration_ms") <= 0)).limit(1).count()
    if bad:
        raise ValueError("a resolution has a null or non-positive duration")
    if df.limit(1).count() == 0:
        raise ValueError("no resolutions configured")
    return df.select(
        F.col("name"),
        F.col("duration_ms").cast("bigint").alias("duration_ms"),
        F.lit(0).cast("bigint").alias("grace_ms"),
        F.concat(F.lit(STORE_PREFIX), F.col("name")).alias("store_name"),
        F.concat(F.lit(prefix), F.col("name"), F.lit(TOPIC_SUFFIX)).alias("topic"),
    )
