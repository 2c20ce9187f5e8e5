"""Repeated passages: text that several documents share, found by paragraph, by
sentence and by word.

A paragraph is a line of at least LEAST_WORDS words. MinHash bands of its 5-word
shingles bring similar paragraphs together, an exact Jaccard join checks them,
and components of the links make clusters. A passage inside a longer line is
found by its sentences: those of all paragraphs that no cluster removes are
compared as they are. A passage is a run of neighbouring sentences that occur
elsewhere; only one of MIN_PASSAGE_WORDS words or more counts, so short common
lines stay where they are. The first document with a passage, by id, keeps it.

Equal text that begins or ends within a sentence is found by windows of
MIN_PASSAGE_WORDS words. In each window the word n-gram with the least hash is its
anchor, so equal windows have equal anchors wherever they lie. Only windows around
an anchor that several documents have are compared, all of them; those that several
documents share join to passages with their true ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tagroll.llm.components import components
from tagroll.llm.ngram_join import SIMILARITY_PERCENT, links_in_places
from tagroll.session import discard, stored
from tagroll.llm.words import SHINGLE_WORDS, distinct_per_row, mix, runs, shingle_hashes, text_bytes, window_hashes, word_hashes
from tagroll.sources.tables import read_table

LEAST_WORDS = SHINGLE_WORDS
MIN_PASSAGE_WORDS = 50
BAND_ROWS = 2
RECALL = 0.98

_SENTENCE = pa.struct([("number", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("words", pa.int32()), ("sentence", pa.int64())])
_STOP = np.zeros(256, bool)
_STOP[list(b".!?")] = True
# How a sentence of a passage was found: in a line like another, in a copy of the
# first such line, or by itself.
_SIMILAR, _COPIED, _EQUAL = range(3)
_PARAGRAPH = ("id long, line int, digest long, bands array<long>, "
              "sentences array<struct<number int, start int, end int, words int, sentence long>>")


def band_count(similarity: float = SIMILARITY_PERCENT / 100, rows: int = BAND_ROWS, recall: float = RECALL) -> int:
    """The fewest bands with which two sets of this similarity share one with
    probability `recall`. More similar sets meet more surely."""
    return ceil(log(1 - recall) / log(1 - similarity**rows))


class _Paragraphs:
    """All paragraphs of some texts: `owner` (text number), `line`, `count` of
    words, and the shingles with the first of each paragraph."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = text_bytes(texts)
        words, first, start, end = word_hashes(self.data, self.offsets)
        breaks = np.concatenate([[0], np.cumsum(self.data == 10)])
        owner = np.repeat(np.arange(len(texts)), np.diff(first))
        line = breaks[start] - breaks[self.offsets[:-1]][owner]
        begin = np.flatnonzero(np.concatenate([[True], (line[1:] != line[:-1]) | (owner[1:] != owner[:-1])])) if len(words) else start
        count = np.diff(np.append(begin, len(words)))
        long_enough = count >= LEAST_WORDS
        inside = np.repeat(long_enough, count)
        self.words, self.start, self.end = words[inside], start[inside], end[inside]
        begin, self.count = begin[long_enough], count[long_enough]
        self.owner, self.line = owner[begin], line[begin]
        self.grams, self.at = shingle_hashes(self.words, np.concatenate([[0], np.cumsum(self.count)]))

    def digests(self) -> np.ndarray:
        """A value for each paragraph that tells its shingles and length."""
        if not len(self.owner):
            return np.empty(0, np.int64)
        return mix(np.add.reduceat(mix(self.grams), self.at[:-1]) + self.count.astype(np.uint64)).view(np.int64)

    def sentences(self) -> pa.ListArray:
        """The sentences of each paragraph, with their place in the text in bytes.

        A sentence ends with a word that ends in one of `.!?`. One of fewer than
        LEAST_WORDS words belongs to the next, or at the end of a line to the one before.
        """
        last = np.zeros(len(self.words), bool)
        last[np.cumsum(self.count) - 1] = True
        ends = np.flatnonzero(last | _STOP[self.data[self.end - 1]])
        ends = ends[(np.diff(ends, prepend=-1) >= LEAST_WORDS) | last[ends]]
        ends = np.delete(ends, np.flatnonzero(np.diff(ends, prepend=-1) < LEAST_WORDS) - 1)
        begin = np.concatenate([[0], ends[:-1] + 1])
        size = ends - begin + 1
        place = np.arange(len(self.words), dtype=np.uint64) - np.repeat(begin, size).astype(np.uint64)
        digest = mix(np.add.reduceat(mix(self.words ^ mix(place + np.uint64(1))), begin))
        first = np.searchsorted(begin, np.concatenate([[0], np.cumsum(self.count)]))
        owner = np.repeat(self.owner, np.diff(first))
        number = np.arange(len(begin)) - np.searchsorted(owner, owner)
        offset = self.offsets[owner]
        columns = [number, self.start[begin] - offset, self.end[ends] - offset, size]
        return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.StructArray.from_arrays(
            [pa.array(c.astype(np.int32)) for c in columns] + [pa.array(digest.view(np.int64))], fields=list(_SENTENCE)))


def _banded(bands: int, rows: int):
    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        np.seterr(over="ignore")
        salts = mix(np.arange(1, bands * rows + 1, dtype=np.uint64))
        for batch in batches:
            for a, b in runs(batch["text"]):
                found = _Paragraphs(batch["text"][a:b])
                total = len(found.owner)
                if not total:
                    continue
                keys = np.zeros((total, bands), np.uint64)
                for k, salt in enumerate(salts):
                    least = np.minimum.reduceat(mix(found.grams ^ salt), found.at[:-1])
                    keys[:, k // rows] = mix(keys[:, k // rows] ^ least + salt)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(total + 1, dtype=np.int32) * bands),
                                                 pa.array(keys.view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"][a:b].take(pa.array(found.owner)), pa.array(found.line.astype(np.int32)),
                     pa.array(found.digests()), lists, found.sentences()],
                    names=["id", "line", "digest", "bands", "sentences"])

    return banded


def _chosen_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle sets of the paragraphs whose digests are `chosen` for a text's
    id. Another text with the same id may lack them."""
    np.seterr(over="ignore")
    for batch in batches:
        for a, b in runs(batch["text"]):
            every = _Paragraphs(batch["text"][a:b])
            values, first = distinct_per_row(every.grams, every.at)
            place = {key: k for k, key in enumerate(zip(every.owner.tolist(), every.digests().tolist()))}
            found = [(digest, place[t, digest]) for t, row in enumerate(batch["chosen"][a:b].to_pylist()) for digest in row
                     if (t, digest) in place]
            sets = [values[first[k]:first[k + 1]].view(np.int64) for _, k in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array([d for d, _ in found], pa.int64()), pa.array([len(x) for x in sets], pa.int64()),
                 pa.array(sets, pa.list_(pa.int64()))], names=["id", "n_shingles", "shingles"])


def _one_text(first: np.ndarray, size: int) -> np.ndarray:
    """The words with which `size` words of one text begin."""
    count = np.maximum(np.diff(first) - size + 1, 0)
    return np.arange(count.sum()) + np.repeat(first[:-1] - np.cumsum(count) + count, count)


def _anchors(size: int):
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        np.seterr(over="ignore")
        gram = (size + 1) // 2
        for batch in batches:
            for a, b in runs(batch["text"]):
                words, first, _, _ = word_hashes(*text_bytes(batch["text"][a:b]))
                begin = _one_text(first, size)
                if not len(begin):
                    continue
                grams = window_hashes(words, gram)
                least = np.lib.stride_tricks.sliding_window_view(grams, size - gram + 1).argmin(axis=1)
                at = np.unique(begin + least[begin])
                owner = np.searchsorted(first, at, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch["id"][a:b].take(pa.array(owner)), pa.array((at - first[owner]).astype(np.int32)),
                     pa.array(grams[at].view(np.int64))], names=["id", "at", "anchor"])

    return anchors


def _windows(size: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The windows around the words `near` that do not lie in a line that goes.

        Words of a line that goes because it is like another are kept nowhere as
        they are. A window with some of them comes twice: as it is, but not
        to be kept for others, and with these words marked, so that it is equal to
        windows that lose the same words."""
        np.seterr(over="ignore")
        reach = size - (size + 1) // 2 + 1
        for batch in batches:
            for a, b in runs(batch["text"]):
                data, offsets = text_bytes(batch["text"][a:b])
                words, first, start, end = word_hashes(data, offsets)
                begin = _one_text(first, size)
                if not len(begin):
                    continue
                near, similar, copied = (np.zeros(len(words) + 1, np.int64) for _ in range(3))
                cluster = np.zeros(len(words), np.int64)
                for t, (places, gone) in enumerate(zip(batch["near"][a:b], batch["gone"][a:b].to_pylist())):
                    at = places.values.to_numpy() + first[t]
                    near[at[at < first[t + 1]] + 1] = 1
                    for span in gone or ():
                        i, j = np.searchsorted(start, np.minimum(offsets[t] + [span["start"], span["end"]], offsets[t + 1]))
                        (similar if span["how"] == _SIMILAR else copied)[i + 1:j + 1] = 1
                        cluster[i:j] = span["component_id"]
                marked = np.where(similar[1:] > 0, ~words, words)
                near, similar, copied = map(np.cumsum, (near, similar, copied))
                last = begin + size
                inside = (copied[last] - copied[begin] == size) & (cluster[begin] == cluster[last - 1])
                begin = begin[(near[begin + reach] > near[begin]) & (similar[last] - similar[begin] < size) & ~inside]
                lossy = begin[similar[begin + size] > similar[begin]]
                digest = np.concatenate([window_hashes(marked, size)[begin], window_hashes(words, size)[lossy]])
                keeps = np.arange(len(digest)) < len(begin)
                begin = np.concatenate([begin, lossy])
                owner = np.searchsorted(first, begin, side="right") - 1
                places = [begin - first[owner], start[begin] - offsets[owner], end[begin + size - 1] - offsets[owner]]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"][a:b].take(pa.array(owner)), *[pa.array(p.astype(np.int32)) for p in places],
                     pa.array(digest.view(np.int64)), pa.array(keeps)], names=["id", "at", "start", "end", "window", "keeps"])

    return windows


def _in_several(table: DataFrame, key: str) -> DataFrame:
    """The values of `key` that several ids have, with the least id that `keeps` one."""
    return stored(table.groupBy(key).agg(F.min(F.when(F.col("keeps"), F.col("id"))).alias("first_id"), F.max("id").alias("last_id")).where(
        "first_id < last_id").drop("last_id"), f"shared-{key}s")


def _equal_stretches(rows: DataFrame, found: DataFrame, size: int) -> DataFrame:
    """The longest stretches of at least `size` words that an id's text shares with
    the first id that has them, in what the sentences `found` leave."""
    anchors = stored(rows.mapInArrow(_anchors(size), "id long, at int, anchor long"), "anchors")
    several = _in_several(anchors.withColumn("keeps", F.lit(True)), "anchor")
    near = anchors.join(several, "anchor", "left_semi").groupBy("id").agg(F.collect_set("at").alias("near"))
    gone = found.where(F.col("removable") & (F.col("how") != _EQUAL)).groupBy("id").agg(
        F.collect_list(F.struct("start", "end", "component_id", "how")).alias("gone"))
    around = stored(near.join(gone, "id", "left"), "anchored-texts")
    discard(anchors)
    windows = stored(rows.join(around, "id").mapInArrow(
        _windows(size), "id long, at int, start int, end int, window long, keeps boolean"), "windows")
    discard(around)
    shared = windows.join(_in_several(windows, "window"), "window").where("keeps or id > first_id")
    place = F.dense_rank().over(Window.partitionBy("id", "first_id").orderBy("at"))
    return shared.withColumn("run", F.col("at") - place).groupBy("id", "first_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), (F.max("at") - F.min("at") + size).alias("words"),
        F.min("window").alias("component_id")).withColumn("removable", F.expr("id > first_id"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = MIN_PASSAGE_WORDS) -> DataFrame:
    """One row for each sentence of a passage that occurs elsewhere too, and one for
    each stretch of at least `min_words` words that is equal to one elsewhere. Their
    places may overlap.

    Columns: `id_col`, `start` and `end` (its place in the text, in bytes of
    UTF-8), `words`, `component_id` (names the cluster of similar paragraphs, equal
    sentences or equal stretches), `first_id` (the least id with the cluster) and `removable`
    (false where the cluster is first). Documents without such passages have no
    row. Null and empty texts, and rows with a null id, have no paragraphs. A row
    that is repeated counts once.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")
    every = stored(rows.mapInArrow(_banded(band_count(), BAND_ROWS), _PARAGRAPH), "paragraphs")
    # Equal paragraphs are one set from here on; bands only bring different ones together.
    keys = every.select(F.explode("bands").alias("place"), "digest")
    shared = keys.groupBy("place").agg(F.min("digest").alias("least"), F.max("digest").alias("most")).where("least < most")
    visits = stored(keys.join(shared, "place").select("place", F.col("digest").alias("id")).distinct(), "band-visits")
    # A common line is reduced to one row before it meets anything.
    example = every.groupBy("digest").agg(F.min("id").alias("id")).join(
        visits.select(F.col("id").alias("digest")).distinct(), "digest", "left_semi")
    chosen = example.groupBy("id").agg(F.collect_list("digest").alias("chosen"))
    sets = stored(rows.join(chosen, "id").select("text", "chosen").mapInArrow(
        _chosen_sets, "id long, n_shingles long, shingles array<long>").dropDuplicates(["id"]), "paragraph-sets")
    merged = stored(components(links_in_places(visits, sets)), "paragraph-components")
    discard(visits, sets)
    classes = every.groupBy("digest").agg(F.min(F.struct("id", "line")).alias("first"), F.max(F.struct("id", "line")).alias("last"))
    classes = classes.join(merged, classes.digest == merged.id, "left").select(
        "digest", F.coalesce("component", "digest").alias("component_id"), "first", "last")
    clusters = classes.groupBy("component_id").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.min_by("digest", "first").alias("model")).where("first < last")
    where = classes.select("digest", "component_id").join(clusters.drop("last"), "component_id")
    lines = stored(every.join(where, "digest", "left").select(
        "id", "sentences", "component_id", F.col("first.id").alias("first_id"),
        F.when(F.col("digest") == F.col("model"), _COPIED).otherwise(_SIMILAR).alias("how"),
        F.coalesce(F.struct("id", "line") != F.col("first"), F.lit(False)).alias("removable")), "paragraph-clusters")
    discard(every)
    similar = lines.where("component_id is not null").select("id", "component_id", "first_id", "removable", "how", F.inline("sentences"))
    # What a cluster removes is no evidence against the same sentence elsewhere.
    staying = lines.where("not removable").select("id", F.inline("sentences"))
    shared = staying.groupBy("sentence").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id")
    equal = staying.join(shared, "sentence").withColumn("component_id", F.col("sentence")).withColumn(
        "removable", F.expr("id > first_id")).withColumn("how", F.lit(_EQUAL))
    found = F.struct("removable", "first_id", "component_id", "start", "end", "words", "how")
    repeated = similar.unionByName(equal.select(*similar.columns)).groupBy("id", "number").agg(F.max(found).alias("found")).select(
        "id", "number", "found.*")
    run = repeated.withColumn("run", F.col("number") - F.row_number().over(Window.partitionBy("id").orderBy("number")))
    total = F.sum("words").over(Window.partitionBy("id", "run"))
    columns = ["id", "start", "end", "words", "component_id", "first_id", "removable"]
    sentences = stored(run.withColumn("total", total).where(F.col("total") >= min_words).select(*columns, "how"), "passage-sentences")
    discard(lines)
    stretches = _equal_stretches(rows, sentences, min_words)
    return sentences.select(*columns).union(stretches.select(*columns)).withColumnRenamed("id", id_col)


def cut(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """`text` without the byte ranges `spans`, which may overlap, and the white space they leave over."""
    apart: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if apart and start < apart[-1][1]:
            start, end = apart[-1][0], max(end, apart.pop()[1])
        apart.append((start, end))
    spans = apart
    kept = bytearray(text[:spans[0][0]])
    for (_, end), (start, _) in zip(spans, [*spans[1:], (len(text), 0)]):
        rest = text[end:start]
        if not kept or kept.endswith(b"\n"):
            rest = rest.lstrip()
        elif kept[-1:].isspace():
            rest = rest.lstrip(b" ")
        kept += rest
    return bytes(kept)


@F.arrow_udf(StringType())
def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array([t.as_py() if not s.is_valid or not t.is_valid else
                     cut(t.as_py().encode(), [(x["start"], x["end"]) for x in s.as_py()]).decode()
                     for t, s in zip(texts, spans)], pa.string())


# Spark would cut the texts once for a filter on the result and again for the result
# itself, with two Python workers a task, if it were free to repeat the function.
_without = _without.asNondeterministic()


def remove_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without the removable sentences of `passages`. A document of which
    nothing but white space would be left goes; the others keep all columns.
    Where rows with one id hold different texts, nothing tells which of them a
    passage lies in, so they stay as they are."""
    key, text = F.col(id_col).cast("long"), F.col(text_col)
    versions = F.xxhash64(text)
    single = docs.groupBy(key.alias("_passage_id")).agg(F.min(versions).alias("least"), F.max(versions).alias("most")).where("least = most")
    spans = passages.where("removable").groupBy(F.col(id_col).alias("_passage_id")).agg(
        F.collect_set(F.struct("start", "end")).alias("_passage_spans")).join(single.select("_passage_id"), "_passage_id", "left_semi")
    joined = docs.join(spans, key == F.col("_passage_id"), "left")
    return joined.withColumn(text_col, _without(text, "_passage_spans")).where(
        F.col("_passage_spans").isNull() | text.rlike(r"\S")).select(*docs.columns)


def document_passages(spark, folder: str) -> DataFrame:
    """Passages that several `documents` share."""
    return repeated_passages(read_table(spark, folder, "documents"))
