"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, sf_dir), where `docs` is what the stage
before it kept and `sf_dir` the folder with the stored tables. run() writes every
stage's result as Parquet in the shared checkpoint folder and reads it back for
the next one, so a lost executor costs at most the stage that was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagroll.llm.mixing import mix_sources
from tagroll.llm.ngram_join import near_duplicate_components
from tagroll.llm.packing import pack_sequences
from tagroll.llm.passages import remove_passages, repeated_passages
from tagroll.llm.quality import held_out, score_quality, train_quality_model
from tagroll.session import stored
from tagroll.sources.tables import read_table

# More rows than a file of mixed documents has.
FILE_ROWS = 1 << 24


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    return score_quality(docs, model).where("quality_accepted").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicate documents, the one with the least id. Rows
    that repeat this id stay together, as do rows without an id."""
    first = near_duplicate_components(docs).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(first, "doc_id", "left_semi").select(*docs.columns)
    return named.union(docs.where("doc_id is null"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document already has."""
    kept = remove_passages(docs, stored(repeated_passages(docs), "passages"))
    return kept.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weight of their source asks for, in the order of
    the schedule. Those of one block share a place in it and follow by hash."""
    return mix_sources(docs).orderBy("mix_position", F.xxhash64("doc_id", "text")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in packed sequences, whose ids follow the schedule: that is the order
    of the mixed files by name and of the rows in them."""
    if not docs.inputFiles():
        return pack_sequences(docs)
    place = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long") * FILE_ROWS + F.col("_metadata.row_index")
    return pack_sequences(docs.withColumn("schedule_place", place), place_col="schedule_place")


STAGES = [
    ("quality classifier", keep_good_text),
    ("n-gram Jaccard join", keep_one_of_each),
    ("substring dedup", drop_repeated_passages),
    ("mixing sources to target weights", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
