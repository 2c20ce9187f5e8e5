"""How text filters interact: what each removes, alone and after the others, in every
order they could run in.

Each document is read once, for the set of filters it fails and a digest of its text.
Whether a text repeats an earlier one is settled in two steps. A counting Bloom filter
over all digests clears the texts that are certainly unique: one of their cells counts a
single text. Only the digests of the rest are brought together for the least id of each
text. Documents are then counted by the set of filters they fail, and all figures of all
orders are sums of these counts.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagroll.session import stored
from tagroll.sources.tables import read_table

# A block of the Bloom filter: so many cells for so many texts on average, of which each
# has three. The filter of a block is a bitmap of the cells that count two or more.
CELLS = 1 << 15
TEXTS_PER_BLOCK = 1 << 12
# Up to this size the filter goes to every executor; a larger one is joined by block.
MOST_BROADCAST_BYTES = 64 << 20

REPEATED = "E"


def text_filters(text: Column, words: Column) -> dict[str, Column]:
    """When a text fails: too short, repetitive, many capital letters, odd symbols."""
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang",
                   filters=text_filters) -> DataFrame:
    """Columns `id`, `part`, `digest` of the text, and `fails`, the letters of the
    filters it fails. A null text is empty, a null part the empty string."""
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{part_col}`").cast("string"), F.lit("")).alias("part"), text.alias("text"))
    rows = rows.withColumn("words", F.filter(F.split("text", r"[ \t-\r]+"), lambda w: w != ""))
    letters = [F.when(fails, letter).otherwise("") for letter, fails in filters(F.col("text"), F.col("words")).items()]
    return rows.select("id", "part", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"), F.concat(*letters).alias("fails"))


def _cells() -> Column:
    return F.array(*[F.pmod(F.xxhash64("digest", F.lit(k)), F.lit(CELLS)).cast("int") for k in range(3)])


def possible_repeats(rows: DataFrame) -> DataFrame:
    """`rows` with `repeats`: false if no other row has the same `digest`, true for all
    that have one and a few that have none."""
    blocks = rows.count() // TEXTS_PER_BLOCK + 1
    placed = rows.withColumn("block", F.pmod(F.xxhash64("digest"), F.lit(blocks)))
    # Tasks count on their own first, so a text with very many copies sends a few rows.
    often = placed.select("block", F.explode(_cells()).alias("cell")).groupBy("block", "cell").count().where("count > 1")
    bitmaps = stored(often.groupBy("block").agg(F.bitmap_construct_agg("cell").alias("bits")), "repeat-sketch")
    if blocks * CELLS // 8 <= MOST_BROADCAST_BYTES:
        bitmaps = F.broadcast(bitmaps)

    def counted(cell: Column) -> Column:
        byte = F.conv(F.hex(F.substring("bits", F.floor(cell / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.getbit(byte, cell % 8) == 1

    return placed.join(bitmaps, "block", "left").withColumn("repeats", F.coalesce(F.forall(_cells(), counted), F.lit(False))).drop("bits", "block")


def with_repeats(rows: DataFrame) -> DataFrame:
    """`rows` with REPEATED added to `fails` where a row with a smaller id has the same
    text. Rows with the same id or a null one are no evidence."""
    marked = possible_repeats(rows)
    unclear = marked.where("repeats")
    first = stored(unclear.groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where(
        "first_id < last_id").drop("last_id"), "first-copies")
    fails = F.concat("fails", F.when(F.col("id") > F.col("first_id"), REPEATED).otherwise(""))
    settled = unclear.join(first, "digest", "left").withColumn("fails", fails)
    return marked.where("not repeats").select(*rows.columns).unionByName(settled.select(*rows.columns))


def audit_orders(counts: DataFrame, letters: str) -> DataFrame:
    """The figures of every order of the filters `letters`, from `counts`: one row per
    `part` and set of failed filters `fails`, with `documents`, `good` and `toxic`.

    One row per part, `filter_order` and `step` (from 1), for the filter at that place:
    documents `kept` so far, `removed` here, `redundant` (they fail it, but an earlier
    filter removed them), `unique_fails` (they fail no other filter), `good_lost` and
    `toxic_lost` (removed here), and `shapley`, what the filter removes in all orders
    together.
    """
    orders = F.array(*[F.lit("".join(order)) for order in permutations(letters)])
    steps = counts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
    here = F.col("fails").contains(F.substring("filter_order", F.col("step"), F.lit(1)))
    earlier = F.expr("translate(substring(filter_order, 1, step - 1), fails, '') <> substring(filter_order, 1, step - 1)")
    # Of several failed filters each comes first in an equal share of all orders.
    steps = steps.withColumns({"here": here, "earlier": earlier, "share": F.expr(f"documents * {factorial(len(letters))} div greatest(length(fails), 1)")})

    def total(rows: str, column: str = "documents") -> Column:
        return F.coalesce(F.sum(F.when(F.expr(rows), F.col(column))), F.lit(0)).cast("long")

    removed = "here and not earlier"
    return steps.groupBy("part", "filter_order", "step").agg(
        total("not here and not earlier").alias("kept"), total(removed).alias("removed"), total("here and earlier").alias("redundant"),
        total("here and length(fails) = 1").alias("unique_fails"), total(removed, "good").alias("good_lost"),
        total(removed, "toxic").alias("toxic_lost"), total("here", "share").alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """audit_orders() for `docs`, by the filters of text_filters() and REPEATED.

    `labels` has `id_col`, `quality` and `toxic`; a document is good or toxic if a
    label says 1. Repeated rows are documents of their own. An empty table has no
    parts and gives no rows.
    """
    rows = with_repeats(stored(failed_filters(docs, id_col, **options), "failed-filters"))
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.when(F.col("quality") == 1, 1)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic"))
    counts = rows.join(marks, "id", "left").groupBy("part", "fails").agg(
        F.count("*").alias("documents"), F.count("good").alias("good"), F.count("toxic").alias("toxic"))
    return audit_orders(stored(counts, "failed-sets"), "ABCD" + REPEATED)


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all `documents`, by language."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
