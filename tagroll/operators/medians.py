"""Exact medians of very large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagroll.operators.sizing import spread
from tagroll.session import stored

RANGES = 1024


def exact_medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Columns `key`, `rows` (how many) and `median` of the whole numbers in `value`.

    Equal values are counted first. The values of a key are then cut into RANGES ranges,
    and only the range that holds the middle is sorted, so a key with a third of all
    rows is no single task. `key` may be a struct, whose null fields equal each other.
    """
    counts = stored(rows.groupBy(F.col(key).alias("key"), F.col(value).alias("value")).agg(F.count("*").alias("held")), "value-counts")
    spans = counts.groupBy("key").agg(F.min("value").alias("least"), F.max("value").alias("most"), F.sum("held").alias("rows"))
    width = F.expr(f"(most - least) div {RANGES} + 1")
    placed = spread(counts.join(stored(spans.select("key", "least", "rows", width.alias("width")), "value-spans"), "key").withColumn(
        "range", F.expr("(value - least) div width")), counts, "key", "range")
    ranges = spread(placed.groupBy("key", "range", "rows").agg(F.sum("held").alias("held")), counts, "key")
    before = F.sum("held").over(Window.partitionBy("key").orderBy("range")) - F.col("held")
    middle = ranges.withColumn("before", before).where("before < rows div 2 + 1 and before + held >= (rows + 1) div 2").select("key", "range", "before")
    reached = F.col("before") + F.sum("held").over(Window.partitionBy("key", "range").orderBy("value"))
    found = placed.join(middle, ["key", "range"]).withColumn("reached", reached)
    return found.groupBy("key", "rows").agg(
        F.min(F.expr("case when reached >= (rows + 1) div 2 then value end")).alias("low"),
        F.min(F.expr("case when reached >= rows div 2 + 1 then value end")).alias("high")).select(
        F.col("key").alias(key), "rows", ((F.col("low") + F.col("high")) / 2).alias("median"))
