"""Size-checked broadcasts within a micro-batch.

A side is broadcast only after its row count has been measured; above the
limit the join stays a shuffle join, so nothing that grows with the data is
ever copied to every executor unchecked.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a side table that may be broadcast. Side tables here are a few
# longs per row, so this stays well under a hundred megabytes.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Rows that a task gets to sort or group: some hundred MB with their keys.
TASK_ROWS = 100_000


def spread(df: DataFrame, source: DataFrame, *cols: str) -> DataFrame:
    """Deal rows out by `cols` to as many tasks as the stored table `source` needs, so that
    a task's memory stays the same however large the table is. Left to itself, Spark
    makes partitions larger until there is one for each core."""
    return df.repartition(1 + source.count() // TASK_ROWS, *cols)


def broadcast_if_small(df: DataFrame, held: list, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Materialise a derived side table, count it, and mark it for broadcast
    when it holds at most max_rows rows. The persisted copy is rebuilt from
    lineage if an executor holding it is lost. It is added to `held`, so that the
    caller can release it once the micro-batch is done."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    held.append(df)
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
