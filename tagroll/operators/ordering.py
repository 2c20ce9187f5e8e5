"""The previous row of a key in a given order, without one task per key.

A plain `lag` over `Window.partitionBy(key)` sends all rows of a key to one
task, and a hot tag may hold a third of the history. Here the order column is
cut into global ranges (blocks) of about `rows_per_block` rows; `lag` runs
inside each (key, block), and the first row of a block takes the last row of
the key's previous non-empty block, found over the small per-(key, block)
table. Key columns are compared null-safely through (is-null, value) pairs, so
the join and the window share one hash partitioning and one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagroll.operators.sizing import TASK_ROWS


def _safe_key(cols) -> dict:
    out = {}
    for i, c in enumerate(cols):
        out[f"_kn{i}"] = F.col(c).isNull()
        out[f"_kv{i}"] = F.coalesce(F.col(c).cast("string"), F.lit(""))
    return out


def previous_values(df: DataFrame, key_cols, order_col: str, value_cols,
                    rows_per_block: int = 2_000_000) -> DataFrame:
    """Add `prev_<c>` for each value column and `has_prev`: the values of the
    row with the next lower `order_col` of the same key. The order column
    identifies a row within its key; of several copies one is returned."""
    stats = df.agg(F.min(order_col), F.max(order_col), F.count(F.lit(1))).first()
    if stats[2] == 0:
        return df.withColumns({**{f"prev_{c}": F.lit(None).cast(df.schema[c].dataType) for c in value_cols},
                               "has_prev": F.lit(False)})
    lo, hi, n = int(stats[0]), int(stats[1]), int(stats[2])
    blocks = max(1, -(-n // rows_per_block))
    width = max(1, -(-(hi - lo + 1) // blocks))
    sk = _safe_key(key_cols)
    kcols = list(sk.keys())
    rec = F.struct(F.col(order_col).alias("_o"), *[F.col(c).alias(c) for c in value_cols])
    d = df.withColumns({**sk, "_blk": ((F.col(order_col) - F.lit(lo)) / F.lit(width)).cast("bigint")})
    last = d.groupBy(*kcols, "_blk").agg(F.max(rec).alias("_last"))
    prev_block = last.select(*kcols, "_blk", F.lag("_last").over(
        Window.partitionBy(*kcols).orderBy("_blk")).alias("_carry"))
    # As many tasks as the rows need, whatever partition sizes Spark would choose.
    d = d.repartition(1 + n // TASK_ROWS, *kcols, "_blk")
    joined = d.join(prev_block, kcols + ["_blk"], "inner").dropDuplicates([*kcols, "_blk", order_col])
    inside = F.lag(rec).over(Window.partitionBy(*kcols, "_blk").orderBy(order_col))
    prev = F.coalesce(inside, F.col("_carry"))
    out = joined.withColumn("_prev", prev)
    out = out.withColumns({**{f"prev_{c}": F.col("_prev." + c) for c in value_cols},
                           "has_prev": F.col("_prev").isNotNull()})
    return out.drop(*kcols, "_blk", "_carry", "_prev")
