"""Stream time, lateness and window closing, computed over stored history.

A partition's stream time is the highest record time it has seen so far. A
record is late, and dropped, when its window end plus grace is at or before
the stream time of the records before it in its partition; a window is closed,
and emitted, once the stream time of its partition reaches its end plus grace.

Both tests depend only on the (partition, window) a record falls in and on its
seq, so they are answered from a side table with one row per partition,
resolution and window holding data. That table grows with the time span and
the partition count, not with the record volume. It is written to the shared
folder, so Spark knows its size and broadcasts it only while it is small. No step
sorts a whole partition in one task. Copies of a record cannot change a minimum
or maximum, so side tables are computed from records with their copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagroll.functions.time import floor_div, window_start
from tagroll.operators.sizing import broadcast_if_small
from tagroll.session import stored

PART_WINDOW = ("resolution", "part", "window_start_ms")


def close_table(records: DataFrame, time_col: str = "arrival_ms", zero_grace: bool = False) -> DataFrame:
    """Per (resolution, part, window): the lowest seq of any record of the part
    whose time reaches the window's end plus grace (`late_after_seq`; records
    with a higher seq are late), that record's time (`closed_by_ms`, the
    moment the partition's stream time passed the window), and whether the
    window is closed.

    `records` carries `resolution`, `_d`, `_g`, `part`, `seq` and the time column.
    With zero grace a record reaches a window's end exactly when it falls in
    a later window, so one aggregate and one running minimum suffice.
    """
    if zero_grace:
        return _close_table_zero_grace(records, time_col)
    t = F.col(time_col)
    d, g = F.col("_d"), F.col("_g")
    # One partial aggregate per (part, window, shifted bucket); with grace 0 the
    # shifted bucket is the window itself.
    base = (records
            .select("resolution", "_d", "_g", "part", "seq", t.alias("_t"))
            .groupBy("resolution", "_d", "_g", "part",
                     window_start(F.col("_t"), d).alias("window_start_ms"),
                     floor_div(F.try_subtract(F.col("_t"), g), d).alias("_pos"))
            .agg(F.min("seq").alias("_minseq"), F.max("_t").alias("_maxt"),
                 F.min_by("_t", "seq").alias("_firstt")))
    # Data points: records whose time t satisfies floor((t - g) / d) >= pos
    # reach every window whose end index is at most pos.
    data = (base.groupBy("resolution", "_d", "_g", "part", "_pos")
                .agg(F.min("_minseq").alias("_minseq"), F.max("_maxt").alias("_maxt"),
                     F.min_by("_firstt", "_minseq").alias("_firstt"))
                .withColumn("_side", F.lit(0))
                .withColumn("window_start_ms", F.lit(None).cast("bigint")))
    # Query points: each window holding data asks for its end index.
    query = (base.select("resolution", "_d", "_g", "part", "window_start_ms").distinct()
                 .withColumn("_pos", floor_div(F.col("window_start_ms"), F.col("_d")) + 1)
                 .withColumn("_side", F.lit(1))
                 .withColumn("_minseq", F.lit(None).cast("bigint"))
                 .withColumn("_maxt", F.lit(None).cast("bigint"))
                 .withColumn("_firstt", F.lit(None).cast("bigint")))
    both = data.unionByName(query)
    by_part = Window.partitionBy("resolution", "part")
    suffix = by_part.orderBy(F.col("_pos").desc(), F.col("_side")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    first = F.when(F.col("_side") == 0, F.struct("_minseq", "_firstt"))
    return (both
            .withColumn("late_after_seq", F.min("_minseq").over(suffix))
            .withColumn("closed_by_ms", F.min(first).over(suffix)["_firstt"])
            .withColumn("stream_time_ms", F.max("_maxt").over(by_part))
            .filter(F.col("_side") == 1)
            .select("resolution", "part", "window_start_ms", "late_after_seq", "closed_by_ms", "stream_time_ms",
                    (F.try_add(F.try_add("window_start_ms", "_d"), F.col("_g")) <= F.col("stream_time_ms"))
                    .alias("closed")))


def _close_table_zero_grace(records: DataFrame, time_col: str) -> DataFrame:
    t = F.col(time_col)
    base = (records.groupBy("resolution", "_d", "part", window_start(t, F.col("_d")).alias("window_start_ms"))
                   .agg(F.min("seq").alias("_minseq"), F.max(t).alias("_maxt"),
                        F.min_by(t, "seq").alias("_firstt")))
    by_part = Window.partitionBy("resolution", "part")
    later = by_part.orderBy(F.col("window_start_ms").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return (base
            .withColumn("late_after_seq", F.min("_minseq").over(later))
            .withColumn("closed_by_ms", F.min(F.struct("_minseq", "_firstt")).over(later)["_firstt"])
            .withColumn("stream_time_ms", F.max("_maxt").over(by_part))
            .select("resolution", "part", "window_start_ms", "late_after_seq", "closed_by_ms", "stream_time_ms",
                    (F.try_add("window_start_ms", "_d") <= F.col("stream_time_ms")).alias("closed")))


def attach_close_state(records: DataFrame, time_col: str = "arrival_ms",
                       table: DataFrame | None = None, zero_grace: bool = False,
                       held: list | None = None) -> DataFrame:
    """Add `late` and `closed` to each record (which must carry the resolution
    columns and `window_start_ms`). Pass zero_grace when every resolution has
    grace 0. A continuous job passes `held`, which receives the side table it
    persists for the micro-batch (see broadcast_if_small)."""
    if table is None:
        table = close_table(records, time_col, zero_grace)
    table = table.select(*[F.col(c).alias("_c_" + c) for c in PART_WINDOW], "late_after_seq", "stream_time_ms", "closed")
    table = stored(table, "window-closing") if held is None else broadcast_if_small(table, held)
    cond = None
    for c in PART_WINDOW:
        e = F.col(c).eqNullSafe(F.col("_c_" + c))
        cond = e if cond is None else cond & e
    out = records.join(table, cond, "left").drop(*["_c_" + c for c in PART_WINDOW])
    late = F.coalesce(F.col("late_after_seq") < F.col("seq"), F.lit(False))
    return out.withColumn("late", late).drop("late_after_seq")


def stream_time_before(records: DataFrame, time_col: str = "arrival_ms",
                       rows_per_block: int = 1_000_000) -> DataFrame:
    """One row per (part, seq) with `stream_time_ms`: the highest time among
    records of the same part with a lower seq (null for a part's first record).
    `records` may hold copies.

    The running maximum is taken in two levels so that no task holds a whole
    partition: seq ranges are cut into blocks of about `rows_per_block`
    records, each block's maximum is carried forward over the block table,
    and a bounded window inside each block finishes the job.
    """
    t = F.col(time_col)
    stats = records.groupBy("part").agg(
        F.min("seq").alias("_lo"), F.max("seq").alias("_hi"), F.count(F.lit(1)).alias("_n"))
    stats = stats.withColumn(
        "_width",
        F.greatest(F.lit(1).cast("decimal(38,0)"),
                   F.ceil((F.col("_hi").cast("decimal(38,0)") - F.col("_lo") + 1)
                          / F.ceil(F.col("_n") / F.lit(rows_per_block)))))
    r = records.join(stored(stats.select("part", "_lo", "_width"), "offset-ranges"), "part")
    r = r.withColumn("_blk", ((F.col("seq").cast("decimal(38,0)") - F.col("_lo")) / F.col("_width"))
                     .cast("bigint")).drop("_lo", "_width")
    blocks = r.groupBy("part", "_blk").agg(F.max(t).alias("_bmax"))
    before = Window.partitionBy("part").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("part", "_blk", F.max("_bmax").over(before).alias("_prev"))
    r = r.join(stored(blocks, "offset-blocks"), ["part", "_blk"], "left")
    # Copies lie in one block, so one shuffle serves their removal and the window.
    r = r.repartition("part", "_blk").dropDuplicates(["part", "_blk", "seq"])
    inside = Window.partitionBy("part", "_blk").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    return (r.withColumn("stream_time_ms", F.greatest(F.col("_prev"), F.max(t).over(inside)))
             .drop("_blk", "_prev"))
