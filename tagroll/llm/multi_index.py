"""Near-duplicate vectors by an inverted multi-index.

Vectors are cut in halves, each half has its own codebook, and a pair of centroids
is a cell. A vector is stored in one cell. As a query it visits cells by growing
distance, found by going through the two sorted lists of centroids together, until
the target recall is reached; there its cosine with every stored vector is taken.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagroll.llm.components import components
from tagroll.session import stored
from tagroll.sources.tables import read_table

SIMILARITY = 0.95
TARGET_RECALL = 0.999
# Codebooks and the stopping distance are fitted to at most this many vectors.
SAMPLE = 20_000
CELL_VECTORS = 1000
MOST_CENTROIDS = 512
# A task compares at most this many queries with as many stored vectors.
BLOCK = 4096


@dataclass
class MultiIndex:
    """Two codebooks, and the distance up to which cells are visited."""

    books: tuple[np.ndarray, np.ndarray]
    reach: float

    def excess(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Per half, how far each vector is from the border of each centroid's
        region, squared; 0 for its own."""
        out = []
        for half, book in zip(np.split(vectors, 2, axis=1), self.books):
            distance = (half**2).sum(1)[:, None] - 2 * half @ book.T + (book**2).sum(1)
            own = distance.argmin(1)
            size = (book**2).sum(1)
            apart = np.sqrt(np.maximum(size[own][:, None] - 2 * book[own] @ book.T + size, 1e-12))
            out.append(np.maximum((distance - distance[np.arange(len(half)), own][:, None]) / (2 * apart), 0) ** 2)
        return out

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell where each vector is stored."""
        first, second = (e.argmin(1) for e in self.excess(vectors))
        return first * len(self.books[1]) + second

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and cells of all visits. The nearest cells come from the
        two lists in order: a centroid of the first half goes with those of the
        second until their sum is out of reach."""
        first, second = self.excess(vectors)
        order_a, order_b = first.argsort(1), second.argsort(1)
        first, second = np.take_along_axis(first, order_a, 1), np.take_along_axis(second, order_b, 1)
        rows, cells = [], []
        for i in range(first.shape[1]):
            near = np.flatnonzero(first[:, i] <= self.reach)
            if not len(near):
                break
            row, j = np.nonzero(first[near, i][:, None] + second[near] <= self.reach)
            rows.append(near[row])
            cells.append(order_a[near[row], i] * len(self.books[1]) + order_b[near[row], j])
        return np.concatenate(rows), np.concatenate(cells)


def _codebook(points: np.ndarray, count: int, random: np.random.Generator) -> np.ndarray:
    centres = points[random.choice(len(points), min(count, len(points)), replace=False)].copy()
    for _ in range(12):
        own = ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)
        size = np.bincount(own, minlength=len(centres))
        for k in np.flatnonzero(size):
            centres[k] = points[own == k].mean(0)
    return centres


def fit_index(sample: np.ndarray, total: int, similarity: float = SIMILARITY, recall: float = TARGET_RECALL) -> MultiIndex:
    """Codebooks for `total` vectors, learned from unit vectors. The reach is
    what finds this share of neighbours that are just similar enough: each
    sampled vector gets one, in a random direction."""
    random = np.random.default_rng(7)
    count = int(np.clip(round((total / CELL_VECTORS) ** 0.5), 2, MOST_CENTROIDS))
    index = MultiIndex(tuple(_codebook(half, count, random) for half in np.split(sample, 2, axis=1)), 0.0)
    noise = random.normal(size=sample.shape)
    noise -= (noise * sample).sum(1, keepdims=True) * sample
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
    near = similarity * sample + (1 - similarity**2) ** 0.5 * noise
    cells = index.cells(near)
    first, second = index.excess(sample)
    width, rows = len(index.books[1]), np.arange(len(sample))
    needed = first[rows, cells // width] + second[rows, cells % width]
    index.reach = float(np.quantile(needed, recall)) + 1e-9
    return index


def _vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors in double precision, with a zero column added to odd widths."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = pa.concat_arrays(flat.chunks) if isinstance(flat, pa.ChunkedArray) else flat
    rows = np.asarray(flat.flatten(), np.float64).reshape(len(flat), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    return np.pad(rows, ((0, 0), (0, rows.shape[1] % 2)))


def _dealt(index: MultiIndex):
    def dealt(batches):
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                vectors = _vectors(part["embedding"])
                home = index.cells(vectors)
                row, cell = index.visits(vectors)
                rows, query = np.concatenate([np.arange(len(part)), row]), np.repeat([False, True], [len(part), len(row)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([home, cell])), pa.array(query), *(part[c].take(pa.array(rows)) for c in ("id", "copies", "embedding"))],
                    names=["cell", "query", "id", "copies", "embedding"])

    return dealt


def _linked(similarity: float):
    """Links of the queries of a block with its stored vectors: how many each has,
    and pairs that hang all linked vectors together."""

    def linked(table: pa.Table) -> pa.Table:
        query = np.asarray(table["query"])
        ids, copies, vectors = np.asarray(table["id"]), np.asarray(table["copies"]), _vectors(table["embedding"])
        ask, kept = np.flatnonzero(query), np.flatnonzero(~query)
        names, place = np.unique(ids, return_inverse=True)
        label = np.arange(len(names))
        found = np.zeros(len(ask), np.int64)
        out_a, out_b = [], []
        for start in range(0, len(ask), 1024):
            rows = ask[start:start + 1024]
            close = vectors[rows] @ vectors[kept].T >= similarity
            close &= ids[rows][:, None] != ids[kept]
            found[start:start + 1024] = close @ copies[kept]
            x, y = np.nonzero(close)
            x, y = place[rows[x]], place[kept[y]]
            before = label.copy()
            while len(x):
                least = np.minimum(label[x], label[y])
                if (label[x] == least).all() and (label[y] == least).all():
                    break
                np.minimum.at(label, x, least)
                np.minimum.at(label, y, least)
            moved = np.flatnonzero(label != before)
            out_a.append(names[moved])
            out_b.append(names[label[moved]])
        links = np.flatnonzero(found)
        a = np.concatenate([ids[ask[links]], *out_a]).astype(np.int64)
        b = np.concatenate([np.full(len(links), -1), *out_b]).astype(np.int64)
        counted = np.concatenate([found[links], *(np.zeros(len(x), np.int64) for x in out_a)])
        return pa.table([pa.array(a), pa.array(b, mask=np.arange(len(b)) < len(links)), pa.array(counted)], names=["a", "b", "links"])

    return linked


def near_duplicate_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           similarity: float = SIMILARITY, recall: float = TARGET_RECALL) -> DataFrame:
    """Columns `id_col`, `n_links` (other vectors with a cosine of at least
    `similarity`), `component_id` (the least id that links reach) and `kept` (true
    for that id), one row per input row.

    A vector that is null, empty or all zero, or holds a null, NaN or infinite
    component, links with nothing, nor does a null id. Vectors link only with those
    of the same length. Equal vectors are compared once and counted as often as they
    come. All links found are real; `recall` is the share found of those that are
    just similar enough, and closer ones are found more surely.
    """
    every = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("embedding"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    classes = stored(every.where(F.col("id").isNotNull() & F.coalesce(sound, F.lit(False))).groupBy("embedding").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    found = None
    for row in classes.groupBy(F.size("embedding").alias("width")).count().collect():
        same = classes.where(F.size("embedding") == row["width"])
        sample = _vectors(same.orderBy(F.xxhash64("id")).limit(SAMPLE).select("embedding").toArrow()["embedding"])
        dealt = stored(same.mapInArrow(_dealt(fit_index(sample, row["count"], similarity, recall)),
                                       "cell long, query boolean, id long, copies long, embedding array<double>"), "cells")
        sizes = dealt.groupBy("cell").agg(*(F.ceil(F.count(F.when(F.col("query") == q, 1)) / BLOCK).cast("int").alias(n)
                                            for q, n in ((True, "asking"), (False, "holding")))).where("asking > 0 and holding > 0")
        # A crowded cell is cut into blocks, and each block of queries meets each block of vectors.
        own = lambda n: F.array(F.pmod(F.xxhash64("id"), F.col(n)).cast("int"))
        others = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
        blocks = dealt.join(sizes, "cell").withColumn("ask", F.explode(F.when(F.col("query"), own("asking")).otherwise(others("asking")))).withColumn(
            "hold", F.explode(F.when(F.col("query"), others("holding")).otherwise(own("holding"))))
        part = blocks.groupBy("cell", "ask", "hold").applyInArrow(_linked(similarity), "a long, b long, links long")
        found = part if found is None else found.union(part)
    if found is None:
        return every.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"),
                            F.col("id").isNotNull().alias("kept"))
    found = stored(found, "vector-links")
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    merged = components(found.where("b is not null"))
    result = classes.join(counts, "id", "left").join(merged, "id", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    usable = F.when(F.col("id").isNotNull(), F.col("embedding"))
    return every.withColumn("embedding", usable).join(result, "embedding", "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(False)).alias("kept"))


def embedding_duplicates(spark, folder: str) -> DataFrame:
    """Near-duplicate links of all `embeddings`."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
