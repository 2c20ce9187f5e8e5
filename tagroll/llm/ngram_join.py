"""Near-duplicate documents by an exact Jaccard join on word n-grams.

1. Every document's distinct 5-word shingles are hashed, and each shingle is
   counted over all documents. Shingles travel in packed blocks, one per run of
   documents and hash range, so the shuffle carries eight bytes for each.
2. Only shingles that occur again somewhere can be shared. A document keeps
   those, rarest first; if they are fewer than the similarity needs, it can link
   with nothing.
3. Documents with equal sets form a class, of which one member goes on.
4. Two sets that are similar enough share one of their first few shingles in the
   global order. All documents with such a shingle in common meet in one place,
   where a prefix tree joins them (`prefix_tree`).
5. Links between class members give the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagroll.llm.components import components
from tagroll.llm.prefix_tree import linked_groups
from tagroll.session import stored
from tagroll.llm.words import BLOCK_BYTES, SHINGLE_WORDS, mix, runs, shingle_sets
from tagroll.sources.tables import read_table

SIMILARITY_PERCENT = 75
# A prefix tree holds about this many shingles at most; a larger meeting place is
# cut into parts, and every two parts meet in a task of their own.
TREE_SHINGLES = 1_000_000

_LOW48 = np.uint64((1 << 48) - 1)
_MANY = np.uint64(0xFFFF)
_BLOCKS = "bucket int, chunk long, keys binary, counts binary, docs binary, repeats binary"
_PROFILE = "id long, n_shingles long, digest_a long, digest_b long, shingles array<long>"


def _count_blocks(bits: int, size: int):
    """Packed shingles of each run of documents by hash range. A shingle is 48
    bits of its hash over the 16-bit number of its document; one that several
    documents of the run hold is sent once, with their number."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        np.seterr(over="ignore")
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = np.asarray(batch["id"].fill_null(-1), np.int64)
            known = np.asarray(batch["id"].is_valid())
            for a, b in runs(batch["text"], BLOCK_BYTES):
                grams, first = shingle_sets(batch["text"][a:b], size)
                counts = np.diff(first)
                docs = np.zeros((5, b - a), np.int64)
                docs[0], docs[1], docs[4] = ids[a:b], counts, known[a:b]
                some = first[:-1][counts > 0]
                if len(some):
                    for row, salt in ((2, 0x5851F42D4C957F2D), (3, 0x14057B7EF767814F)):
                        docs[row, counts > 0] = np.add.reduceat(mix(grams ^ np.uint64(salt)), some).view(np.int64)
                owner = np.repeat(np.arange(b - a, dtype=np.uint64), counts)
                order = np.argsort(grams)
                token = (grams >> np.uint64(64 - bits) << np.uint64(48) | grams & _LOW48)[order]
                owner = owner[order]
                start = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]])) if len(token) else order
                times = np.diff(np.append(start, len(token)))
                one = np.where(times == 1, owner[start], _MANY) if len(token) else owner
                bucket = token[start] >> np.uint64(48)
                keys = token[start] << np.uint64(16) | one
                cut = np.searchsorted(bucket, np.arange((1 << bits) + 1, dtype=np.uint64))
                again = np.repeat(times > 1, times)
                rows = [(-1 - chunk, None, None, docs.tobytes(), np.concatenate([token[again], owner[again]]).tobytes())]
                for k in np.flatnonzero(np.diff(cut)):
                    part = slice(cut[k], cut[k + 1])
                    many = times[part]
                    rows.append((int(k), keys[part].tobytes(), many[many > 1].astype(np.uint32).tobytes(), None, None))
                where = [r[0] if r[0] >= 0 else -1 - chunk % (1 << 31) for r in rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(where, pa.int32()), pa.array([chunk] * len(rows), pa.int64()),
                     *(pa.array([r[i] for r in rows], pa.binary()) for i in (1, 2, 3, 4))],
                    ["bucket", "chunk", "keys", "counts", "docs", "repeats"])
                chunk += 1

    return blocks


def _repeated(table: pa.Table) -> pa.Table:
    """Of one hash range, the shingles that occur more than once, with their
    document frequency, back to the runs they came from."""
    if table["docs"].null_count < len(table):
        return table
    keys = [np.frombuffer(x, np.uint64) for x in table["keys"].to_pylist()]
    run = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
    keys = np.concatenate(keys)
    weight = np.ones(len(keys), np.int64)
    weight[keys & _MANY == _MANY] = np.concatenate([np.frombuffer(x, np.uint32) for x in table["counts"].to_pylist()])
    order = np.argsort(keys >> np.uint64(16), kind="stable")
    token = keys[order] >> np.uint64(16)
    start = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
    total = np.add.reduceat(weight[order], start)
    found = np.empty(len(keys), np.int64)
    found[order] = np.repeat(total, np.diff(np.append(start, len(token))))
    keep = found > 1
    keys, run, found = keys[keep], run[keep], np.minimum(found[keep], 2**32 - 1).astype(np.uint32)
    cut = np.searchsorted(run, np.arange(len(table) + 1))
    rows = np.flatnonzero(np.diff(cut))
    nothing = pa.nulls(len(rows), pa.binary())
    return pa.table([table["bucket"].take(rows), table["chunk"].take(rows),
                     pa.array([keys[cut[r]:cut[r + 1]].tobytes() for r in rows], pa.binary()),
                     pa.array([found[cut[r]:cut[r + 1]].tobytes() for r in rows], pa.binary()), nothing, nothing],
                    names=table.column_names)


def _profiles(percent: int):
    """Put the repeated shingles of a run back to its documents, rarest first."""

    def profiles(table: pa.Table) -> pa.Table:
        head = table.filter(table["docs"].is_valid())
        ids, counts, digest_a, digest_b, known = np.frombuffer(head["docs"][0].as_py(), np.int64).reshape(5, -1)
        token, owner = np.frombuffer(head["repeats"][0].as_py(), np.uint64).reshape(2, -1)
        rest = table.filter(table["docs"].is_null())
        sent = [np.frombuffer(x, np.uint64) for x in rest["keys"].to_pylist()] or [np.empty(0, np.uint64)]
        spot = np.repeat(np.asarray(rest["bucket"], np.uint64), [len(x) for x in sent][:len(rest)])
        sent = np.concatenate(sent)
        times = np.concatenate([np.frombuffer(x, np.uint32) for x in rest["counts"].to_pylist()] or [np.empty(0, np.uint32)])
        number, sent = sent & _MANY, spot << np.uint64(48) | sent >> np.uint64(16)
        many = number == _MANY
        order = np.argsort(sent[many])
        if len(token):
            at = np.searchsorted(sent[many][order], token)
            frequency = times[many][order][at]
        else:
            frequency = np.empty(0, np.uint32)
        token, owner = np.concatenate([sent[~many], token]), np.concatenate([number[~many], owner]).astype(np.int64)
        frequency = np.concatenate([times[~many], frequency])
        shared = np.bincount(owner, minlength=len(ids))
        enough = (counts > 0) & (100 * shared >= percent * counts)
        keep = enough[owner]
        token, owner, frequency = token[keep], owner[keep], frequency[keep]
        order = np.lexsort((token, frequency, owner))
        offsets = np.concatenate([[0], np.cumsum(np.where(enough, shared, 0))]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(token[order].view(np.int64)),
                                         mask=pa.array(~enough))
        return pa.table([pa.array(ids, mask=known == 0), pa.array(counts), pa.array(digest_a), pa.array(digest_b), lists],
                        names=["id", "n_shingles", "digest_a", "digest_b", "shingles"])

    return profiles


def shingle_profiles(docs: DataFrame, id_col: str, text_col: str, size: int = SHINGLE_WORDS,
                     percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per document: the size and a digest of its shingle set, and, if
    enough of them occur in other documents too, those shingles, rarest first."""
    ranges = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = min(max(ranges - 1, 63).bit_length(), 15)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return (rows.mapInArrow(_count_blocks(bits, size), _BLOCKS)
            .groupBy("bucket").applyInArrow(_repeated, _BLOCKS)
            .groupBy("chunk").applyInArrow(_profiles(percent), _PROFILE))


def _tree_links(percent: int):
    def links(table: pa.Table) -> pa.Table:
        table = table.sort_by([("place", "ascending"), ("id", "ascending")]).combine_chunks()
        ids, sizes, place = (np.asarray(table[c]) for c in ("id", "n_shingles", "place"))
        grams = table["shingles"].chunk(0) if len(table) else pa.array([], pa.list_(pa.int64()))
        flat, at = np.asarray(grams.values), np.asarray(grams.offsets)
        start = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        label = np.arange(len(ids))
        for a, b in zip(start, np.append(start[1:], len(ids))):
            label[a:b] = a + linked_groups([flat[at[k]:at[k + 1]] for k in range(a, b)], sizes[a:b], percent)
        other = np.flatnonzero(label != np.arange(len(ids)))
        return pa.table([pa.array(ids[other]), pa.array(ids[label[other]])], names=["a", "b"])

    return links


def links_in_places(visits: DataFrame, sets: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Join sets that meet in a place: pairs `a`, `b` that hang all linked sets of
    the place together, not all pairs.

    `visits` has distinct rows of `place` and `id`; `sets` has `id`, `n_shingles`
    and `shingles`, in one global order. Places with the same visitors count once.
    A task takes as many small places as fill a tree; a place with too many
    shingles for one tree is cut into parts, and every two parts meet in a task.
    """
    visits = stored(visits.join(sets.select("id", F.size("shingles").alias("weight")), "id"), "tree-visits")
    places = visits.groupBy("place").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("visitors"),
        F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("who")).where("visitors > 1")
    places = stored(places.groupBy("visitors", "who").agg(F.min("place").alias("place"), F.first("weight").alias("weight")), "places")
    tasks = 1 + (places.agg(F.sum("weight")).first()[0] or 0) // TREE_SHINGLES
    parts = places.select("place", F.ceil(F.col("weight") / F.lit(TREE_SHINGLES)).cast("int").alias("parts"))
    one = F.col("parts") <= 1
    meetings = visits.join(parts, "place").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.greatest(F.col("parts"), F.lit(1)) - 1))).select(
        "place", "id", F.least("part", "other").alias("part"), F.greatest("part", "other").alias("other"),
        F.when(one, F.pmod(F.xxhash64("place"), F.lit(4 * tasks))).otherwise(F.col("place")).alias("task"))
    return meetings.join(sets, "id").groupBy("task", "part", "other").applyInArrow(_tree_links(percent), "a long, b long")


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              percent: int = SIMILARITY_PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """Columns `id_col`, `n_shingles` and `component_id`, one row per document.

    Two documents link when 100 * |A and B| >= percent * |A or B| for their sets
    of distinct `size`-word shingles; a document with fewer words has its whole
    sequence as its only shingle. `component_id` is the smallest id that links
    reach. A null text, or one without words, has no shingles and links with
    nothing. Rows that repeat an id are returned as often as they come. A null id
    gets a null component and links nothing. Other columns are not read.
    """
    every = stored(shingle_profiles(docs, id_col, text_col, size, percent), "shingle-profiles")
    digest = ["digest_a", "digest_b"]
    classes = every.where("n_shingles > 0 and id is not null").groupBy(*digest).agg(F.min("id").alias("first_id"))
    sets = stored(every.where("shingles is not null and id is not null").groupBy(*digest).agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.min_by("shingles", "id").alias("shingles"))
        .drop(*digest), "shingle-sets")
    first = sets.select("id", F.element_at("shingles", -1).alias("commonest"), F.explode(F.expr(
        f"slice(shingles, 1, size(shingles) - cast(ceil(n_shingles * {percent} / 100) as int) + 1)")).alias("shingle"))
    place = first.groupBy("shingle").agg(F.max("commonest").alias("place"), F.min("id").alias("least"),
                                         F.max("id").alias("most")).where("least < most").select("shingle", "place")
    links = links_in_places(first.join(place, "shingle").select("place", "id").distinct(), sets, percent)
    merged = components(links)
    found = classes.join(merged, classes.first_id == merged.id, "left").select(
        *digest, F.coalesce("component", "first_id").alias("component"))
    return every.select("id", "n_shingles", *digest).join(found, digest, "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("id").isNotNull(), F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")))
        .alias("component_id"))


def near_duplicate_documents(spark, folder: str) -> DataFrame:
    """Near-duplicate component of every document of the `documents` table."""
    return near_duplicate_components(read_table(spark, folder, "documents"))
