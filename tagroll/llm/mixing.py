"""Mixing of sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent, normalised.
At 1 every source is read once; smaller exponents favour small sources, which are
then read more than once. The exponent is found by bisection: the smallest that
keeps every source within the repetition limit, or the largest that reaches the
target entropy, whichever is larger.

The budget reads the largest source exactly once, so no document is left out.
Each source's documents lie in blocks. A pass over a source is a permutation of
its blocks; the last pass stops at the budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagroll.session import stored
from tagroll.llm.tokens import encoder, vocabulary_path
from tagroll.llm.words import runs
from tagroll.sources.tables import read_table

MAX_REPEATS = 1.5
BLOCKS = 128
SEED = 17


def temperature_weights(tokens: np.ndarray, exponent: float) -> np.ndarray:
    powered = (tokens / tokens.sum()) ** exponent
    return powered / powered.sum()


def choose_exponent(tokens: np.ndarray, max_repeats: float = MAX_REPEATS, target_entropy: float | None = None) -> float:
    """The exponent between 0 (all sources alike) and 1 (as they are).

    With `target_entropy` (in nats) the weights are made as even as that and no
    more; the repetition limit holds in any case.
    """
    def too_even(exponent: float) -> bool:
        weights = temperature_weights(tokens, exponent)
        passes = weights / tokens
        entropy = -(weights * np.log(weights)).sum()
        return passes.max() / passes.min() > max_repeats or target_entropy is not None and entropy > target_entropy

    low, high = 0.0, 1.0
    if not too_even(low):
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if too_even(middle) else (low, middle)
    return high


def _token_counts(path: str):
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        np.seterr(over="ignore")
        coder = encoder(path)
        for batch in batches:
            for a, b in runs(batch["text"]):
                _, first = coder.encode(batch["text"][a:b])
                yield pa.RecordBatch.from_arrays([batch["source"][a:b], batch["block"][a:b], pa.array(np.diff(first))],
                                                 names=["source", "block", "tokens"])

    return counts


def mixing_plan(docs: DataFrame, source_col: str = "source", text_col: str = "text", id_col: str = "doc_id",
                vocabulary: str | None = None, max_repeats: float = MAX_REPEATS,
                target_entropy: float | None = None, seed: int = SEED) -> DataFrame:
    """For every source and block, each pass that reads it: columns `source`,
    `block`, `pass` (from 0) and `position` (0 to 1, its place in the schedule).

    One row per source comes to the driver; at most BLOCKS rows per source and
    pass make the plan.
    """
    sized = docs.select(F.col(source_col).cast("string").alias("source"), _block(id_col).alias("block"),
                        F.col(text_col).cast("string").alias("text")).mapInArrow(
        _token_counts(vocabulary_path(vocabulary)), "source string, block int, tokens long")
    blocks = stored(sized.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")), "source-blocks")
    totals = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")).toPandas()
    tokens = np.maximum(totals["tokens"].to_numpy(float), 1)
    repeats = np.ones(len(tokens))
    if len(tokens):
        passes = temperature_weights(tokens, choose_exponent(tokens, max_repeats, target_entropy)) / tokens
        repeats = passes / passes.min()
    wanted = docs.sparkSession.createDataFrame(
        [(s if isinstance(s, str) else None, float(r), float(t)) for s, r, t in zip(totals["source"], repeats, tokens)],
        "name string, repeats double, total double")
    every = blocks.join(wanted, blocks.source.eqNullSafe(wanted.name)).withColumn(
        "pass", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("repeats") - 1e-9), F.lit(1)).cast("int") - 1)))
    shuffled = Window.partitionBy("source", "pass").orderBy(F.xxhash64(F.lit(seed), "source", "pass", "block"), "block")
    before = F.coalesce(F.sum("tokens").over(shuffled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # A block belongs to the budget if its middle does.
    reached = F.col("pass") + (before + F.col("tokens") / 2) / F.col("total")
    return every.withColumn("position", reached / F.col("repeats")).where(
        (F.col("pass") == 0) | (F.col("position") <= 1)).select("source", "block", "pass", "position")


def _block(id_col: str):
    return F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(BLOCKS)).cast("int")


def mix_sources(docs: DataFrame, source_col: str = "source", text_col: str = "text", id_col: str = "doc_id", **options) -> DataFrame:
    """`docs` with every row as often as its source's weight asks for, and the
    columns `mix_pass` and `mix_position`; sorting by the latter gives a schedule
    that holds the weights throughout.

    Every row is kept at least once. A null source is a source of its own. Null and
    empty texts have no tokens and go where their block goes. Columns of `docs`
    named like the new ones are replaced.
    """
    plan = mixing_plan(docs, source_col, text_col, id_col, **options).toDF("_mix_source", "_mix_block", "mix_pass", "mix_position")
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("mix_pass", "mix_position")])
    same = F.col(f"`{source_col}`").cast("string").eqNullSafe(F.col("_mix_source")) & (_block(id_col) == F.col("_mix_block"))
    return docs.join(plan, same).drop("_mix_source", "_mix_block")


def mixed_documents(spark, folder: str) -> DataFrame:
    """The schedule of all `documents`: which are read, how often and when."""
    return mix_sources(read_table(spark, folder, "documents")).select("doc_id", "source", "mix_pass", "mix_position")
