"""Language identification with a string kernel.

A text is the set of letter n-grams of one to three bytes that it holds anywhere.
The kernel of two texts is the mean, over the three lengths, of their normalised
overlap. Landmark texts stand for the whole kernel (Nyström), a ridge regression
per language learns from the similarities to them, and a batch of texts is scored
by matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagroll.llm.quality import held_out
from tagroll.llm.words import runs, text_bytes
from tagroll.sources.tables import read_table

# The model learns from at most this many texts of each language, of which some
# are landmarks.
TEXTS_PER_LANGUAGE = 600
LANDMARKS_PER_LANGUAGE = 32
RIDGE = 1e-3
WIDTHS = (1 << 8, 1 << 12, 1 << 13)
UNDETERMINED = "und"
RUN_BYTES, RUN_TEXTS = 2 << 20, 512

# Letters in lower case; every other ASCII byte is a gap between words.
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[:65] = _FOLD[91:97] = _FOLD[123:128] = 32


def gram_bits(texts: pa.Array) -> np.ndarray:
    """For each text a row of zeros and ones that tells which n-grams it holds."""
    data, offsets = text_bytes(texts)
    out = np.zeros((len(texts), sum(WIDTHS)), np.uint8)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    value, column = _FOLD[data], 0
    code = np.zeros(len(data), np.uint32)
    for n, width in enumerate(WIDTHS, 1):
        code = code[:len(data) - n + 1] * np.uint32(256) + value[n - 1:] if len(data) >= n else code[:0]
        whole = owner[:len(code)] == owner[n - 1:] if len(code) else np.zeros(0, bool)
        place = code[whole] if n == 1 else (code[whole] * np.uint32(0x9E3779B1)) >> np.uint32(33 - width.bit_length())
        out[owner[:len(code)][whole], column + place] = 1
        column += width
    return out


def presence(bits: np.ndarray) -> np.ndarray:
    """Rows of gram_bits(), scaled so that the product of two is their kernel."""
    out, column = bits.astype(np.float32), 0
    for width in WIDTHS:
        part = out[:, column:column + width]
        part /= np.sqrt(np.maximum(part.sum(axis=1, keepdims=True), 1) * len(WIDTHS))
        column += width
    return out


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return (rows @ self.landmarks.T) @ self.weights


def fit(bits: np.ndarray, languages: list[str]) -> LanguageModel:
    """One ridge regression for each language against the rest, from the gram_bits() of
    texts. The first LANDMARKS_PER_LANGUAGE texts of each language are landmarks."""
    names = sorted(set(languages))
    label = np.array([names.index(x) for x in languages], np.int64)
    chosen = np.concatenate([np.flatnonzero(label == k)[:LANDMARKS_PER_LANGUAGE] for k in range(len(names))] or [label])
    landmarks = presence(bits[chosen])
    alike = np.concatenate([presence(bits[i:i + RUN_TEXTS]) @ landmarks.T for i in range(0, len(bits), RUN_TEXTS)] or [np.zeros((0, 0), np.float32)])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64)) if len(chosen) else (np.ones(0), np.zeros((0, 0)))
    root = vectors / np.sqrt(np.maximum(values, 1e-6))
    mapped = alike @ root
    target = np.where(label[:, None] == np.arange(len(names)), 1.0, 0.0)
    inner = np.linalg.solve(mapped.T @ mapped + RIDGE * max(len(bits), 1) * np.eye(len(chosen)), mapped.T @ target)
    return LanguageModel(names, landmarks, (root @ inner).astype(np.float32))


def _packed_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in _runs(batch["text"]):
            packed = np.packbits(gram_bits(batch["text"][a:b]), axis=1)
            yield pa.RecordBatch.from_arrays([batch["id"][a:b], batch["lang"][a:b], pa.array([row.tobytes() for row in packed], pa.binary())],
                                             names=["id", "lang", "bits"])


def train_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit the model to at most TEXTS_PER_LANGUAGE texts of each language in `docs`.
    Rows without a text or language say nothing, and of rows that repeat an id and
    language one counts. What texts hold is found on the executors: a row of
    1.5 KB per text comes to the driver, however long it is."""
    rows = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(id_col).cast("string").alias("id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
    # Ids come in the order of their hash. So that no task ranks more of them as the
    # table grows, only hashes low enough to hold some two samples are ranked.
    hashed = F.xxhash64("id")
    share = F.least(F.lit(1.0), 2.0 * TEXTS_PER_LANGUAGE / F.greatest(F.approx_count_distinct("id"), F.lit(1)))
    shares = rows.groupBy("lang").agg(share.alias("share"))
    low = rows.select("id", "lang").join(F.broadcast(shares), "lang").where(hashed.cast("double") <= (F.col("share") * 2 - 1) * 2.0 ** 63)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(hashed, "id"))
    # A bounded number of ids goes to every executor.
    chosen = low.select("id", "lang").distinct().withColumn("rank", rank).where(F.col("rank") <= TEXTS_PER_LANGUAGE)
    sample = rows.join(F.broadcast(chosen.select("id", "lang")), ["id", "lang"], "left_semi")
    found = sample.mapInArrow(_packed_bits, "id string, lang string, bits binary").groupBy("lang", "id").agg(F.min("bits").alias("bits")).orderBy(
        "lang", F.xxhash64("id"), "id").select("lang", "bits").toArrow()
    bits = np.frombuffer(b"".join(found["bits"].to_pylist()), np.uint8).reshape(len(found), -1 if len(found) else sum(WIDTHS) // 8)
    return fit(np.unpackbits(bits, axis=1), found["lang"].to_pylist())


def _runs(texts: pa.Array) -> Iterator[tuple[int, int]]:
    for a, b in runs(texts, RUN_BYTES):
        for start in range(a, b, RUN_TEXTS):
            yield start, min(start + RUN_TEXTS, b)


def language(model: LanguageModel, text_col: str = "text"):
    """A column with `lang` and `score` (0 to 1). A text that is null or has no
    letter is `und` with score 0, as is any text for a model of no language."""

    def identify(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for a, b in _runs(texts):
            part = texts[a:b]
            found = model.scores(presence(gram_bits(part))) if model.languages else np.zeros((len(part), 1))
            for text, k, score in zip(part.to_pylist(), found.argmax(axis=1).tolist(), np.clip(found.max(axis=1), 0, 1).tolist()):
                known = bool(model.languages) and text is not None and any(map(str.isalpha, text))
                names.append(model.languages[k] if known else UNDETERMINED)
                scores.append(score if known else 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    kind = StructType().add("lang", "string").add("score", "double")
    return F.arrow_udf(identify, kind)(F.col(text_col).cast("string"))


def document_languages(spark, folder: str) -> DataFrame:
    """Language of all `documents`, learned from those that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = train_language_model(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), language(model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
