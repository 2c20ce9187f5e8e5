"""Quality scores of documents by an additive model over features of the text.

The features are counts and shares over the whole text: characters by kind,
words and their lengths, repetition, and the worst stretch of the text, so that a
document with one bad part differs from a clean one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagroll.llm.additive_model import fit
from tagroll.llm.words import runs, text_bytes, word_hashes
from tagroll.sources.tables import read_table

# The model learns from at most this many labelled documents, those with the
# smallest hash of their id. Both labels are as frequent among them as in the whole
# table, so a score means the same whatever the table's size.
TRAINING_DOCUMENTS = 20_000
ACCEPTED_SCORE = 0.3
STRETCH_WORDS = 16

_KINDS = np.zeros((6, 256), bool)  # upper case, other ASCII letter, digit, sentence mark, symbol, line break
_KINDS[0, 65:91] = _KINDS[1, 97:123] = _KINDS[2, 48:58] = True
_KINDS[3, list(b".,;:?'\"-()")] = True
_KINDS[4, 33:127] = ~_KINDS[:4, 33:127].any(axis=0)
_KINDS[5, 10] = True

FEATURES = ("log_words", "mean_word", "upper", "digits", "marks", "symbols", "wide", "line_words", "repeated_next",
            "distinct_words", "distinct_pairs", "worst_upper", "worst_symbols", "worst_repeated", "worst_marks", "longest_word")


def _totals(values: np.ndarray) -> np.ndarray:
    """Sums of all values before each one. They count bytes of texts, of which Arrow
    hands over less than 2 GB at once."""
    total = np.zeros(len(values) + 1, np.int32)
    np.cumsum(values, dtype=np.int32, out=total[1:])
    return total


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = _totals(values)
    return (total[first[1:]] - total[first[:-1]]).astype(np.int64)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES per text; zeros for a text without words."""
    data, offsets = text_bytes(texts)
    out = np.zeros((len(texts), len(FEATURES)), np.float32)
    if not len(data):
        return out
    words, first, start, end = word_hashes(data, offsets)
    count = np.diff(first)
    full = np.flatnonzero(count)
    if not len(full):
        return out
    owner = np.repeat(np.arange(len(texts)), count)
    upper, lower, digits, marks, symbols, lines = (_sums(k[data], offsets) for k in _KINDS)
    size = np.maximum(np.diff(offsets), 1)
    wide = _sums(data >= 0xC0, offsets)
    letters = np.maximum(upper + lower + wide, 1)
    length = end - start
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    pairs = words.copy()
    pairs[1:] += words[:-1] * np.uint64(0x2545F4914F6CDD1D)

    def distinct(values):
        kinds = [len(np.unique(values[first[t]:first[t + 1]])) for t in full]
        return np.array(kinds) / count[full] ** 0.9

    upper_chars, symbol_chars, mark_chars = (c[end] - c[start] for c in (_totals(_KINDS[k][data]) for k in (0, 4, 3)))
    per_word = upper_chars / np.maximum(length, 1), symbol_chars, mark_chars
    # Stretches of STRETCH_WORDS words in a row; a shorter text is one stretch.
    block = np.arange(len(words)) - np.repeat(first[:-1], count)
    begin = np.flatnonzero(block % STRETCH_WORDS == 0)
    held = np.diff(np.append(begin, len(words)))
    of = owner[begin]
    of_first = np.searchsorted(of, full)

    def worst(values):
        means = np.add.reduceat(values.astype(np.float64), begin) / (held + 2)
        return np.maximum.reduceat(means, of_first)

    rows = np.stack([np.log1p(count), _sums(length, first) / np.maximum(count, 1), upper / letters, digits / size,
                     marks / size, symbols / size, wide / letters, count / (lines + 1), _sums(again, first) / np.maximum(count, 1)], axis=1)
    out[:, :9] = np.where(count[:, None] > 0, rows, 0)
    out[full, 9], out[full, 10] = distinct(words), distinct(pairs)
    out[full, 11], out[full, 12] = worst(per_word[0]), worst(per_word[1])
    out[full, 13], out[full, 14] = worst(again), worst(per_word[2])
    out[full, 15] = np.log1p(np.maximum.reduceat(length, first[:-1][full]))
    return out


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    np.seterr(over="ignore")
    for batch in batches:
        for a, b in runs(batch["text"]):
            rows = text_features(batch["text"][a:b])
            flat = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), len(FEATURES)).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch["id"][a:b], batch["quality"][a:b], flat], names=["id", "quality", "features"])


def train_quality_model(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS,
                        id_col: str = "doc_id", text_col: str = "text"):
    """Fit the model to the texts of at most `most` documents that `labels`
    (columns `id_col` and `quality`) marks 0 or 1. Other labels are left out. An id
    with several labels has the highest, and of documents that repeat an id one counts."""
    known = labels.where("quality in (0, 1)").groupBy(id_col).agg(F.max("quality").cast("int").alias("quality"))
    chosen = known.orderBy(F.xxhash64(id_col)).limit(most)
    # At most `most` rows of an id and a label go to every executor.
    sample = docs.select(id_col, F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen), id_col)
    found = sample.select(F.col(id_col).cast("string").alias("id"), "text", "quality").mapInArrow(
        _features, "id string, quality int, features array<float>").groupBy("id").agg(
        F.min(F.struct("features", "quality")).alias("row")).orderBy("id").select("row.*").toArrow()
    rows = np.array(found["features"].to_pylist(), np.float32).reshape(-1, len(FEATURES))
    return fit(rows, np.asarray(found["quality"], np.float64))


def score_quality(docs: DataFrame, model, text_col: str = "text") -> DataFrame:
    """All columns of `docs`, with `quality_score` (0 to 1, higher for better
    text) and `quality_accepted` after them. A column that already has one of
    those names, in any case, is replaced. A null or empty text is scored as a text
    without words."""
    taken = {"quality_score", "quality_accepted"}
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in taken])

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        np.seterr(over="ignore")
        return pa.array(np.concatenate([model.score(text_features(texts[a:b])) for a, b in runs(texts)] or [np.empty(0)]))

    return docs.withColumn("quality_score", score(F.col(f"`{text_col}`").cast("string"))).withColumn(
        "quality_accepted", F.col("quality_score") >= ACCEPTED_SCORE)


def held_out(id_col: str = "doc_id"):
    """One document in five, by the checksum of its id, never serves to learn."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_quality(spark, folder: str) -> DataFrame:
    """Quality of all `documents`, learned from `labels`."""
    docs = read_table(spark, folder, "documents")
    model = train_quality_model(docs, read_table(spark, folder, "labels").where(~held_out()))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
        F.col("quality_accepted").cast("int").alias("predicted"))
