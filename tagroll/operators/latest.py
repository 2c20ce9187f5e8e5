"""The last-arrived record of each tag and window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagroll.config import KEY

# Fields a telemetry record carries besides its key; the winner keeps them whole.
PAYLOAD = ("part", "seq", "arrival_ms", "ref_site_id", "asset_id", "site_date",
           "value", "latest_value", "ts")


def latest_per_window(records: DataFrame, key=KEY, payload=PAYLOAD,
                      extra_aggs: dict | None = None) -> DataFrame:
    """Group by resolution, tag key and window and keep the whole record with
    the highest seq, even if its ts is older or its reading null.

    Choosing one struct by its seq keeps the fields of one record
    together (seq is unique per record; stored copies are identical). It is
    computed partially before the shuffle, so each map task sends one row per
    tag window. `_min_seq` and `_max_seq` tell whether a window held more than
    one distinct record (copies share their seq).
    """
    rec = F.struct(*[F.col(c) for c in payload])
    aggs = [F.max_by(rec, "seq").alias("rec"),
            F.min("seq").alias("_min_seq"), F.max("seq").alias("_max_seq")]
    for name, col in (extra_aggs or {}).items():
        aggs.append(col.alias(name))
    out = (records.groupBy("resolution", "_d", "_g", *key, "window_start_ms").agg(*aggs)
                  .withColumn("window_end_ms", F.try_add("window_start_ms", "_d")))
    return out.select("resolution", "_d", "_g", *key, "window_start_ms", "window_end_ms",
                      *[F.col("rec." + c).alias(c) for c in payload],
                      "_min_seq", "_max_seq", *(extra_aggs or {}).keys())
