"""The heartbeat table: current state, state as of an instant, and lookups.

The heartbeat topic is a changelog keyed by tag key. The record that arrived
last (highest arrival_ms, then seq) is the key's current heartbeat, whatever
its ts; a tombstone removes the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagroll.config import KEY
from tagroll.functions.time import ceil_div, floor_div
from tagroll.operators.windows import with_resolutions
from tagroll.session import stored

HB_FIELDS = ("arrival_ms", "seq", "ts", "deleted")


def _order() -> F.Column:
    return F.struct(F.col("arrival_ms"), F.col("seq"))


def last_heartbeat_rows(heartbeats: DataFrame, at_ms: int | None = None, key=KEY,
                        fields=("part", "seq", "arrival_ms", "ts", "deleted")) -> DataFrame:
    """Per key, the whole last-arrived row (tombstones included), optionally
    only among rows that arrived at or before at_ms. Computed as a partial
    maximum of a struct led by (arrival_ms, seq), so a hot key costs one row
    per map task in the shuffle."""
    hb = heartbeats if at_ms is None else heartbeats.filter(F.col("arrival_ms") <= F.lit(at_ms))
    rec = F.struct(_order().alias("_order"), *[F.col(c) for c in fields])
    return (hb.groupBy(*key).agg(F.max(rec).alias("_r"))
              .select(*key, *[F.col("_r." + c).alias(c) for c in fields]))


def latest_heartbeat(heartbeats: DataFrame, at_ms: int | None = None, key=KEY) -> DataFrame:
    """The current heartbeat table: one row per key whose last record is live,
    with its ts (possibly null), arrival_ms and seq."""
    last = last_heartbeat_rows(heartbeats, at_ms, key)
    return last.filter(~F.col("deleted")).select(*key, "ts", "arrival_ms", "seq")


def _carried(windows: DataFrame, buckets: DataFrame, by: list, block: int) -> DataFrame:
    """For each block of windows, the last heartbeat of its key before the block."""
    last = buckets.groupBy(*by, "_block").agg(F.max(F.struct("_pos", "hb")).alias("_last"))
    blocks = last.unionByName(windows.select(*by, "_block").distinct(), allowMissingColumns=True).groupBy(*by, "_block").agg(
        F.first("_last", ignorenulls=True).alias("_last"))
    earlier = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.withColumn("hb", F.last("_last", ignorenulls=True).over(earlier)["hb"]).where("hb is not null").select(
        *by, "_block", "hb", (F.col("_block") * block).alias("_pos"), F.lit(-1).alias("_side"))


def heartbeat_asof(windows: DataFrame, heartbeats: DataFrame, resolutions, key=KEY, block: int | None = None) -> DataFrame:
    """Attach to each window row the heartbeat of its key as the table stood
    when the window closed: the last-arrived heartbeat with
    arrival_ms <= window end + grace, tombstone or not, as struct `hb`
    (null when there is none).

    Heartbeats are first reduced to the last one per key and window-length
    bucket of their arrival, so the lookup touches at most one heartbeat row
    per key and window length whatever the heartbeat rate. The lookup itself
    is a running `last(..., ignorenulls)` over the union of both sides, ordered
    by bucket; there is no range join and no pairing of windows with
    heartbeats. `windows` carries the resolution columns and window_start_ms.

    A task holds all windows of a key. Where many tags share one, give `block`: the
    lookup then runs in blocks of so many window lengths, each of which begins with
    the last heartbeat before it. `windows` is written once for that.
    """
    hb = with_resolutions(heartbeats.select(*key, *HB_FIELDS), resolutions)
    # A heartbeat counts for every window whose end index W satisfies
    # arrival <= W * d + g, i.e. W >= ceil((arrival - g) / d).
    pos = ceil_div(F.col("arrival_ms") - F.col("_g"), F.col("_d"))
    rec = F.struct(*[F.col(c) for c in HB_FIELDS])  # arrival_ms, then seq, lead the ordering
    buckets = (hb.groupBy("resolution", *key, pos.alias("_pos"))
                 .agg(F.max(rec).alias("hb"))
                 .withColumn("_side", F.lit(0)))
    win = windows.withColumns({"_pos": floor_div(F.col("window_start_ms"), F.col("_d")) + 1,
                               "_side": F.lit(1)})
    both = win.unionByName(buckets, allowMissingColumns=True)
    by = ["resolution", *key]
    if block:
        in_block = floor_div(F.col("_pos"), F.lit(block))
        win, buckets = stored(win.withColumn("_block", in_block), "windows"), buckets.withColumn("_block", in_block)
        both = win.unionByName(buckets, allowMissingColumns=True).unionByName(_carried(win, buckets, by, block), allowMissingColumns=True)
        by = [*by, "_block"]
    running = (Window.partitionBy(*by).orderBy("_pos", "_side")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (both.withColumn("hb", F.last("hb", ignorenulls=True).over(running))
                .filter(F.col("_side") == 1)
                .drop("_pos", "_side", "_block"))


def join_current_heartbeat(windows: DataFrame, current: DataFrame, key=KEY) -> DataFrame:
    """Left join of window rows with the current heartbeat table on the whole
    key, exactly and null-safely; windows without a heartbeat are kept.
    Spark chooses broadcast or shuffle from the measured size of the table."""
    cur = current.select(*[F.col(c).alias("_hb_" + c) for c in key], F.col("ts").alias("heartbeat_ts"),
                         F.lit(True).alias("matched"))
    cond = None
    for c in key:
        e = F.col(c).eqNullSafe(F.col("_hb_" + c))
        cond = e if cond is None else cond & e
    out = windows.join(cur, cond, "left")
    return (out.withColumn("matched", F.coalesce(F.col("matched"), F.lit(False)))
               .drop(*["_hb_" + c for c in key]))
