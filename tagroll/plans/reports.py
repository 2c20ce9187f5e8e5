"""Operational reports around the downsampling job: heartbeat health, data
quality, partition progress and hot keys. Each is a function of
(spark, folder) built on the same operators as the job itself."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tagroll.config import AGE_LIMIT_MS, HEARTBEAT_NAME, KEY, ONE_MINUTE, resolutions_from_table
from tagroll.functions.names import normalized_name
from tagroll.functions.time import floor_div
from tagroll.operators.latest import PAYLOAD, latest_per_window
from tagroll.operators.lateness import close_table
from tagroll.operators.ordering import previous_values
from tagroll.operators.records import dedupe_records, drop_heartbeats
from tagroll.operators.windows import tumbling_window
from tagroll.plans.downsample import downsample, downsample_detail, windowed_records
from tagroll.plans.replay_jobs import publish
from tagroll.sources import tables

log = logging.getLogger(__name__)

OUT_KEY = ("tag_set", "name", "myclass", "id")
HOUR_MS = 3_600_000


def _telemetry(spark, folder, readings_only=True, dedupe=True) -> DataFrame:
    t = tables.telemetry(spark, folder)
    if readings_only:
        t = drop_heartbeats(t)
    return dedupe_records(t) if dedupe else t


def _one_minute_rows(spark, folder) -> DataFrame:
    return downsample(tables.telemetry(spark, folder), tables.heartbeats(spark, folder), ONE_MINUTE)


def _one_minute_states(spark, folder) -> DataFrame:
    d = downsample_detail(tables.telemetry(spark, folder), tables.heartbeats(spark, folder), (ONE_MINUTE,))
    return d.select(*KEY, F.col("clazz").alias("myclass"), "window_start_ms", "state", "age_ms", "fresh")


# ----------------------------------------------------------- heartbeats ---

def future_heartbeats(spark: SparkSession, folder: str) -> DataFrame:
    """Live heartbeats stamped later than their own arrival."""
    hb = dedupe_records(tables.heartbeats(spark, folder))
    return (hb.filter(~F.col("deleted") & F.col("ts").isNotNull() & (F.col("ts") > F.col("arrival_ms")))
              .select("part", "seq", *KEY, "arrival_ms", "ts",
                      (F.col("ts") - F.col("arrival_ms")).alias("ahead_ms")))


def heartbeat_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Periods longer than five minutes in which a key got no live heartbeat.

    A gap longer than the limit can only separate the last arrival of one
    limit-sized bucket from the first arrival of the next non-empty bucket, so
    heartbeats are first reduced to (key, bucket) minima and maxima; the
    ordered step then runs over at most one row per key and bucket.
    """
    hb = tables.heartbeats(spark, folder).filter(~F.col("deleted"))
    b = floor_div(F.col("arrival_ms"), AGE_LIMIT_MS)
    buckets = hb.groupBy(*KEY, b.alias("_b")).agg(F.min("arrival_ms").alias("_first"),
                                                  F.max("arrival_ms").alias("_last"))
    prev = F.lag("_last").over(Window.partitionBy(*KEY).orderBy("_b"))
    steps = buckets.withColumn("gap_start_ms", prev)
    return (steps.filter(F.col("_first") - F.col("gap_start_ms") > AGE_LIMIT_MS)
                 .select(*KEY, "gap_start_ms", F.col("_first").alias("gap_end_ms"),
                         (F.col("_first") - F.col("gap_start_ms")).alias("gap_ms")))


def orphan_heartbeats(spark: SparkSession, folder: str) -> DataFrame:
    """Heartbeat keys that vouch for no telemetry tag (any telemetry name)."""
    hb = dedupe_records(tables.heartbeats(spark, folder))
    keys = hb.groupBy(*KEY).agg(F.count(F.lit(1)).alias("heartbeat_rows"),
                                F.max("arrival_ms").alias("last_arrival_ms"))
    tags = tables.telemetry(spark, folder).select(*KEY).distinct()
    cond = None
    for c in KEY:
        e = keys[c].eqNullSafe(tags[c])
        cond = e if cond is None else cond & e
    return keys.join(tags, cond, "left_anti")


def tags_without_heartbeat(spark: SparkSession, folder: str) -> DataFrame:
    """Telemetry tags with no heartbeat row of their own key at all."""
    tags = _telemetry(spark, folder).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("records"), F.min("arrival_ms").alias("first_arrival_ms"),
        F.max("arrival_ms").alias("last_arrival_ms"))
    hb = tables.heartbeats(spark, folder).select(*KEY).distinct()
    cond = None
    for c in KEY:
        e = tags[c].eqNullSafe(hb[c])
        cond = e if cond is None else cond & e
    return tags.join(hb, cond, "left_anti")


def heartbeat_age_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90 and p99 of the age at close of the live heartbeats
    used by each resolution's rows."""
    res = resolutions_from_table(tables.resolutions(spark, folder))
    d = downsample_detail(tables.telemetry(spark, folder), tables.heartbeats(spark, folder), res)
    ages = d.filter(F.col("age_ms").isNotNull())
    pct = F.percentile_approx("age_ms", [0.5, 0.9, 0.99], 10_000)
    return (ages.groupBy("resolution").agg(F.count(F.lit(1)).alias("ages"), pct.alias("_p"))
                .select("resolution", "ages", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"),
                        F.col("_p")[2].alias("p99")))


# ------------------------------------------------------ emitted windows ---

def window_heartbeat_state(spark: SparkSession, folder: str) -> DataFrame:
    """Why each emitted one-minute row was or was not masked."""
    return _one_minute_states(spark, folder).select(*OUT_KEY, "window_start_ms", "state", "age_ms")


def heartbeat_state_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per resolution: rows emitted, rows from several readings and rows per
    heartbeat state (every configured resolution appears)."""
    res = resolutions_from_table(tables.resolutions(spark, folder))
    d = downsample_detail(tables.telemetry(spark, folder), tables.heartbeats(spark, folder), res)
    states = ("fresh", "stale", "future", "deleted", "unknown", "none")
    counts = d.groupBy("resolution").agg(
        F.count(F.lit(1)).alias("output_rows"), F.count(F.when(F.col("several"), 1)).alias("from_several"),
        *[F.count(F.when(F.col("state") == s, 1)).alias(s) for s in states])
    names = spark.createDataFrame([(r.name,) for r in res], "resolution string")
    out = names.join(counts, "resolution", "left")
    return out.select("resolution", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                      for c in ("output_rows", "from_several") + states])


def site_window_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and one-minute window: tags reported and tags whose reading
    survived the heartbeat check."""
    rows = _one_minute_rows(spark, folder)
    return rows.groupBy("ref_site_id", "window_start_ms").agg(
        F.count(F.lit(1)).alias("tags"), F.count("value").alias("valued"))


def last_fresh_value(spark: SparkSession, folder: str) -> DataFrame:
    """The last reading per tag that passed the heartbeat check."""
    rows = _one_minute_rows(spark, folder).filter(F.col("value").isNotNull())
    rec = F.struct("window_start_ms", "value", "latest_value", "ts")
    return (rows.groupBy(*OUT_KEY).agg(F.max_by(rec, F.col("window_start_ms")).alias("_r"))
                .select(*OUT_KEY, "_r.window_start_ms", "_r.value", "_r.latest_value", "_r.ts"))


def tag_freshness_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per tag and hour, the share of emitted windows that kept their reading."""
    s = _one_minute_states(spark, folder)
    hour = floor_div(F.col("window_start_ms"), HOUR_MS) * HOUR_MS
    return (s.groupBy(*OUT_KEY, hour.alias("hour_start_ms"))
             .agg(F.count(F.lit(1)).alias("windows"), F.count(F.when(F.col("fresh"), 1)).alias("fresh_windows"))
             .withColumn("fresh_ratio", F.col("fresh_windows") / F.col("windows")))


def never_fresh_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tags whose every emitted row was blanked, with their commonest state."""
    s = _one_minute_states(spark, folder)
    per_state = s.groupBy(*OUT_KEY, "state").agg(F.count(F.lit(1)).alias("_n"))
    return (per_state.groupBy(*OUT_KEY)
                     .agg(F.sum("_n").cast("bigint").alias("windows"),
                          F.sum(F.when(F.col("state") == "fresh", F.col("_n")).otherwise(0)).alias("_fresh"),
                          F.min_by("state", F.struct(-F.col("_n"), F.col("state"))).alias("most_common_state"))
                     .filter(F.col("_fresh") == 0)
                     .drop("_fresh"))


def freshness_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Emitted windows where a tag's readings start or stop being blanked.
    The ordered step runs over one row per tag and window."""
    s = _one_minute_states(spark, folder)
    w = Window.partitionBy(*OUT_KEY).orderBy("window_start_ms")
    s = s.withColumns({"prev_window_start_ms": F.lag("window_start_ms").over(w),
                       "_prev_fresh": F.lag("fresh").over(w)})
    return (s.filter(F.col("_prev_fresh").isNotNull() & (F.col("_prev_fresh") != F.col("fresh")))
             .select(*OUT_KEY, "window_start_ms", "prev_window_start_ms", F.col("fresh").alias("to_fresh"),
                     "state"))


def out_of_order_winners(spark: SparkSession, folder: str) -> DataFrame:
    """Emitted windows whose last-arrived record is older, by device time,
    than another record of the same window."""
    d = downsample_detail(tables.telemetry(spark, folder), tables.heartbeats(spark, folder), (ONE_MINUTE,),
                          dedupe=True, extra_aggs={"max_ts": F.max("ts"), "readings": F.count(F.lit(1))})
    return (d.filter(F.col("ts").isNotNull() & (F.col("ts") < F.col("max_ts")))
             .select(*KEY[:2], F.col("clazz").alias("myclass"), "id", "window_start_ms",
                     F.col("ts").alias("winner_ts"), "max_ts", "readings"))


# ------------------------------------------------------------ telemetry ---

def heartbeat_name_near_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Names that look like the heartbeat marker but escape the exact filter."""
    t = _telemetry(spark, folder, readings_only=False)
    near = t.filter(~F.col("name").eqNullSafe(F.lit(HEARTBEAT_NAME))
                    & (normalized_name(F.col("name")) == HEARTBEAT_NAME.lower()))
    return near.groupBy("name").agg(F.count(F.lit(1)).alias("records"),
                                    F.count_distinct(F.struct(*KEY)).alias("tags"))


def tag_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every telemetry tag with its activity span, record count, partition
    and current site and asset."""
    t = _telemetry(spark, folder)
    cur = F.max_by(F.struct("ref_site_id", "asset_id"), F.col("seq"))
    return (t.groupBy(*KEY).agg(F.max("part").alias("part"), F.count(F.lit(1)).alias("records"),
                                F.min("arrival_ms").alias("first_arrival_ms"),
                                F.max("arrival_ms").alias("last_arrival_ms"), cur.alias("_cur"))
             .select(*KEY, "part", "records", "first_arrival_ms", "last_arrival_ms",
                     "_cur.ref_site_id", "_cur.asset_id"))


def tag_attribute_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose site or asset differs from the previous record of the
    same tag, in offset order, including changes to or from null."""
    t = _telemetry(spark, folder, readings_only=False, dedupe=False).select("part", "seq", *KEY, "ref_site_id", "asset_id")
    p = previous_values(t, KEY, "seq", ("ref_site_id", "asset_id"))
    changed = ~F.col("prev_ref_site_id").eqNullSafe(F.col("ref_site_id")) | \
        ~F.col("prev_asset_id").eqNullSafe(F.col("asset_id"))
    return p.filter(F.col("has_prev") & changed).select(
        "part", "seq", *KEY, "prev_ref_site_id", "ref_site_id", "prev_asset_id", "asset_id")


def missing_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Each tag's runs of empty one-minute windows between its first and last
    reading. Records are reduced to one row per tag and window first."""
    d = ONE_MINUTE.duration_ms
    t = tables.telemetry(spark, folder)
    t = drop_heartbeats(t)
    wins = t.select(*KEY, (F.col("arrival_ms") - F.pmod(F.col("arrival_ms"), F.lit(d))).alias("w")).distinct()
    prev = F.lag("w").over(Window.partitionBy(*KEY).orderBy("w"))
    steps = wins.withColumn("_prev", prev)
    gaps = steps.filter(F.col("w") - F.col("_prev") > d)
    return gaps.select(*KEY, (F.col("_prev") + d).alias("gap_start_ms"), F.col("w").alias("gap_end_ms"),
                       ((F.col("w") - F.col("_prev")) / d - 1).cast("bigint").alias("missing"))


def ingest_lag_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition, how far arrival trails the device time of readings."""
    t = _telemetry(spark, folder).filter(F.col("ts").isNotNull())
    lag = F.try_subtract("arrival_ms", "ts")
    return t.groupBy("part").agg(
        F.count(F.lit(1)).alias("records"), F.min(lag).alias("min_lag_ms"), F.max(lag).alias("max_lag_ms"),
        F.avg(lag).alias("avg_lag_ms"), F.count(F.when(lag > AGE_LIMIT_MS, 1)).alias("over_5_min"),
        F.count(F.when(lag < 0, 1)).alias("ahead"))


def active_tags_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct tags reporting per hour (HyperLogLog++), one pass.
    Null fields add nothing to a hash, so each field comes with a null flag."""
    t = drop_heartbeats(tables.telemetry(spark, folder))
    hour = floor_div(F.col("arrival_ms"), HOUR_MS) * HOUR_MS
    return t.groupBy(hour.alias("hour_start_ms")).agg(
        F.approx_count_distinct(F.struct(*[x for c in KEY for x in (F.isnull(c), F.col(c))]), 0.01).alias("active_tags"))


def top_tags_by_records(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ten busiest tags per partition; counts are partially aggregated
    before the shuffle and ranking runs over one row per tag."""
    t = _telemetry(spark, folder, readings_only=False)
    counts = t.groupBy("part", *KEY).agg(F.count(F.lit(1)).alias("records"))
    w = Window.partitionBy("part").orderBy(F.col("records").desc(), *[F.col(c).asc_nulls_first() for c in KEY])
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
                  .select("part", "rank", *KEY, "records"))


def producer_retry_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Records repeating an earlier record's whole payload under a new offset.

    Groups of equal payload (null-safe; NaN equals NaN, -0.0 equals 0.0, as in
    Spark grouping) are reduced to their original, the lowest (part, seq),
    and joined back; a large group is split by adaptive skew handling rather
    than sorted in one task.
    """
    payload = (*KEY, "ref_site_id", "asset_id", "site_date", "value", "latest_value", "ts")
    t = _telemetry(spark, folder, readings_only=False)
    origin = (t.groupBy(*payload)
               .agg(F.min_by(F.struct("part", "seq", "arrival_ms"), F.struct("part", "seq")).alias("_o"),
                    F.count(F.lit(1)).alias("_n"))
               .filter(F.col("_n") > 1)
               .select(*[F.col(c).alias("_g_" + c) for c in payload], "_o"))
    cond = None
    for c in payload:
        e = F.col(c).eqNullSafe(F.col("_g_" + c))
        cond = e if cond is None else cond & e
    j = t.join(origin, cond, "inner")
    is_origin = (F.col("part") == F.col("_o.part")) & (F.col("seq") == F.col("_o.seq"))
    return j.filter(~is_origin).select("part", "seq", F.col("_o.seq").alias("orig_seq"),
                                       (F.col("arrival_ms") - F.col("_o.arrival_ms")).alias("delay_ms"))


# ----------------------------------------------------- stream progress ---

def late_record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition and resolution, records and records dropped as late.
    The total of late records is also reported as a job metric."""
    res = resolutions_from_table(tables.resolutions(spark, folder))
    recs = windowed_records(tables.telemetry(spark, folder), res, dedupe=True)
    obs = Observation("late_records")
    out = (recs.groupBy("part", "resolution")
               .agg(F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("late"), 1)).alias("late")))
    counts = publish(out.observe(obs, F.sum("late").alias("late_total")), "late_record_counts")
    log.info("dropped %d late records", obs.get["late_total"] or 0)
    return counts


def open_window_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The one-minute windows still open at the end of the history: per tag
    window not yet passed by its partition's stream time, the record that
    would be emitted for it so far, with that stream time. This is what an
    idle partition holds back. Stored copies need no removal: they cannot
    change the last-arrived record or a partition's stream time."""
    recs = windowed_records(tables.telemetry(spark, folder), (ONE_MINUTE,))
    held = latest_per_window(recs.filter(~F.col("late") & ~F.col("closed")),
                             payload=(*PAYLOAD, "stream_time_ms"))
    return held.select("part", "tag_set", "name", F.col("clazz").alias("myclass"), "id", "window_start_ms",
                       "window_end_ms", "seq", "arrival_ms", "value", "latest_value", "ts", "stream_time_ms")


def window_close_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Per resolution and partition, how long after a window's end plus grace
    the partition's stream time passed it: the time of the first record (in
    offset order) that reached it, minus that instant. This is the emission
    delay of the continuous job, to size alerting; an idle partition shows
    long delays. Only windows holding records and already passed count.

    Built on the job's own close table (one row per partition and window),
    so the work is two small aggregates and no pass over raw records."""
    res = resolutions_from_table(tables.resolutions(spark, folder))
    # Stored copies share (part, seq, arrival_ms) and cannot change a minimum
    # seq, so no deduplication shuffle is needed.
    recs = tumbling_window(_telemetry(spark, folder, dedupe=False).select("part", "seq", "arrival_ms"), res)
    table = close_table(recs, zero_grace=all(r.grace_ms == 0 for r in res))
    bounds = {r.name: r.duration_ms + r.grace_ms for r in res}
    after = F.lit(None).cast("bigint")
    for name, span in bounds.items():
        after = F.when(F.col("resolution") == name, F.lit(int(span))).otherwise(after)
    delay = F.col("closed_by_ms") - (F.col("window_start_ms") + after)
    return (table.filter(F.col("closed"))
                 .groupBy("resolution", "part")
                 .agg(F.count(F.lit(1)).alias("windows_closed"), F.min(delay).alias("min_delay_ms"),
                      F.avg(delay).alias("avg_delay_ms"), F.max(delay).alias("max_delay_ms")))


def partition_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: stream time, records, and tag windows still open or
    already closed."""
    recs = windowed_records(tables.telemetry(spark, folder), (ONE_MINUTE,), dedupe=True)
    per_part = recs.groupBy("part").agg(F.max("arrival_ms").alias("stream_time_ms"),
                                        F.count(F.lit(1)).alias("records"))
    wins = (recs.filter(~F.col("late")).groupBy("part", *KEY, "window_start_ms")
                .agg(F.max(F.col("closed").cast("int")).alias("_closed")))
    state = wins.groupBy("part").agg(F.count(F.when(F.col("_closed") == 0, 1)).alias("open_windows"),
                                     F.count(F.when(F.col("_closed") == 1, 1)).alias("closed_windows"))
    return (per_part.join(state, "part", "left")
                    .select("part", "stream_time_ms", "records",
                            F.coalesce("open_windows", F.lit(0)).alias("open_windows"),
                            F.coalesce("closed_windows", F.lit(0)).alias("closed_windows")))


# ------------------------------------------------------ data quality ---

def clock_step_backs(spark: SparkSession, folder: str) -> DataFrame:
    """Records stamped earlier than the record before them in their
    partition: a consumer with a slow clock. Such steps make stream time
    stand still and can turn later records late. The previous record is found
    in two levels, so a hot partition is not sorted in one task."""
    t = _telemetry(spark, folder, readings_only=False, dedupe=False).select("part", "seq", "arrival_ms")
    p = previous_values(t, ("part",), "seq", ("seq", "arrival_ms"))
    return (p.filter(F.col("has_prev") & (F.col("arrival_ms") < F.col("prev_arrival_ms")))
             .select("part", "seq", "arrival_ms", "prev_seq", "prev_arrival_ms",
                     (F.col("prev_arrival_ms") - F.col("arrival_ms")).alias("step_back_ms")))


# A reading of exactly this value is a device's "no data" sentinel.
SENTINEL_READING = 1e9


def reading_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    """Per tag, readings that carry no measurement: null, NaN, negative zero
    or the 1e9 sentinel. Only tags with at least one such reading appear."""
    t = _telemetry(spark, folder)
    v = F.col("value")
    out = t.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(v.isNull(), 1)).alias("null_values"),
        F.count(F.when(F.isnan(v), 1)).alias("nan_values"),
        F.count(F.when(v.cast("string") == "-0.0", 1)).alias("negative_zero_values"),
        F.count(F.when(v == F.lit(SENTINEL_READING), 1)).alias("sentinel_values"))
    return out.filter((F.col("null_values") + F.col("nan_values") + F.col("negative_zero_values")
                       + F.col("sentinel_values")) > 0)


def stale_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per tag, each maximal run of consecutive emitted one-minute rows whose
    reading was blanked (gaps between emitted windows do not break a run):
    first and last window start and the number of rows. Runs are found with
    a running count of fresh rows over one row per tag and window."""
    s = _one_minute_states(spark, folder)
    order = Window.partitionBy(*OUT_KEY).orderBy("window_start_ms")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = s.withColumn("_run", F.sum(F.col("fresh").cast("int")).over(running))
    return (s.filter(~F.col("fresh"))
             .groupBy(*OUT_KEY, "_run")
             .agg(F.min("window_start_ms").alias("first_window_start_ms"),
                  F.max("window_start_ms").alias("last_window_start_ms"),
                  F.count(F.lit(1)).alias("windows"))
             .drop("_run"))
