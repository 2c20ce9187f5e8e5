"""Token files: the ids of all documents, in order, compressed by a grammar.

The documents are cut into shards by ranges of their id, and a shard into blocks.
In every block the most frequent pairs of neighbouring symbols are replaced by
new symbols, again and again (Re-Pair). A block is one row of a Parquet folder
and can be read alone:

- `doc_ids`, `counts`: its documents in ascending order and their id counts;
- `base`: the first new symbol; the symbols below it are token ids;
- `rules`: for each new symbol the pair it stands for, 32-bit;
- `rule_lengths`: how many ids each new symbol expands to, 32-bit;
- `symbols`: the compressed sequence, 16-bit, or 32-bit if `wide`;
- `marks`: the ids before every MARK-th symbol, 32-bit, from which a reader
  finds the symbols of any range of ids without expanding the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagroll.llm.tokens import encoder, vocabulary_path
from tagroll.llm.words import BLOCK_BYTES, runs
from tagroll.session import work_dir
from tagroll.sources.tables import read_table

DOCUMENT_END_ID = 2
RULES_PER_ROUND = 3500
# A rule costs eight bytes and a pair replaced saves two.
LEAST_COUNT = 8
MARK = 1024

_BLOCK = ("shard long, block long, doc_ids array<long>, counts array<long>, n_ids long, base int, rules binary, "
          "rule_lengths binary, wide boolean, symbols binary, marks binary")


def compress(ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs: the first new symbol, the rules as pairs, the
    number of ids each stands for, and the remaining sequence.

    Each round counts all pairs and replaces the most frequent ones together,
    from the left where occurrences overlap, until no pair is frequent. Where the
    symbols then need 32 bits and take more room than the last 16-bit ones, these stay.
    """
    base = int(ids.max()) + 1 if len(ids) else 0
    sequence, rules, lengths = ids.astype(np.uint32), np.empty((0, 2), np.uint32), np.ones(0, np.uint32)
    narrow = rules, lengths, sequence
    while True:
        if base + len(rules) <= 1 << 16:
            narrow = rules, lengths, sequence.copy()
        # Pairs of 16-bit symbols take half the room and sort faster.
        number, bits = (np.uint32, 32) if base + len(rules) < 1 << 16 else (np.uint64, 64)
        pairs = sequence[:-1].astype(number) << number(bits // 2) | sequence[1:]
        kinds, counts = np.unique(pairs, return_counts=True)
        often = np.flatnonzero(counts >= LEAST_COUNT)
        if not len(often):
            break
        often = often[np.argsort(-counts[often], kind="stable")[:RULES_PER_ROUND]]
        chosen = kinds[often]
        # One place per pair by its hash: a pair whose place is taken waits for the next round.
        place = lambda x: x * number(0x9E3779B97F4A7C15 >> 64 - bits) >> number(bits - 16)
        slots, kept = np.unique(place(chosen), return_index=True)
        chosen = chosen[kept]
        table, new = np.full(1 << 16, number(2**bits - 1)), np.zeros(1 << 16, np.uint32)
        table[slots] = chosen
        new[slots] = base + len(rules) + np.arange(len(chosen), dtype=np.uint32)
        at = place(pairs)
        match = np.flatnonzero(table[at] == pairs)
        if len(match):
            run = np.flatnonzero(np.concatenate([[True], np.diff(match) > 1]))
            first = np.repeat(match[run], np.diff(np.append(run, len(match))))
            match = match[(match - first) % 2 == 0]
        sequence[match] = new[at[match]]
        keep = np.ones(len(sequence), bool)
        keep[match + 1] = False
        sequence = sequence[keep]
        pair = np.stack([chosen >> number(bits // 2), chosen & number(2**(bits // 2) - 1)], axis=1).astype(np.uint32)
        known = lambda s: np.where(s < base, 1, lengths[np.maximum(s.astype(np.int64) - base, 0)] if len(lengths) else 1)
        lengths = np.concatenate([lengths, (known(pair[:, 0]) + known(pair[:, 1])).astype(np.uint32)])
        rules = np.concatenate([rules, pair])
    # A rule takes twelve bytes with its length.
    if base + len(rules) > 1 << 16 >= base and 12 * len(rules) + 4 * len(sequence) > 12 * len(narrow[0]) + 2 * len(narrow[2]):
        rules, lengths, sequence = narrow
    return base, rules, lengths, sequence


def expand(symbols: np.ndarray, base: int, rules: np.ndarray) -> np.ndarray:
    """The ids that a sequence of symbols stands for."""
    while len(symbols) and symbols.max() >= base:
        twice = symbols >= base
        count = 1 + twice
        at = np.cumsum(count) - count
        out = np.empty(count.sum(), np.uint32)
        out[at] = symbols
        pair = rules[symbols[twice] - base]
        out[at[twice]], out[at[twice] + 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols


def decode_block(row: dict) -> np.ndarray:
    """All ids of a block."""
    symbols = np.frombuffer(row["symbols"], np.uint32 if row["wide"] else np.uint16).astype(np.uint32)
    return expand(symbols, row["base"], np.frombuffer(row["rules"], np.uint32).reshape(-1, 2))


def decode_range(row: dict, start: int, end: int) -> np.ndarray:
    """The ids [start, end) of a block; only the symbols around them are read."""
    marks = np.frombuffer(row["marks"], np.uint32)
    if start >= end or not len(marks):
        return np.empty(0, np.uint32)
    a = int(np.searchsorted(marks, start, side="right")) - 1
    b = int(np.searchsorted(marks, end, side="left"))
    part = np.frombuffer(row["symbols"], np.uint32 if row["wide"] else np.uint16)[a * MARK:b * MARK].astype(np.uint32)
    ids = expand(part, row["base"], np.frombuffer(row["rules"], np.uint32).reshape(-1, 2))
    return ids[start - int(marks[a]):end - int(marks[a])]


def _encode(path: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        np.seterr(over="ignore")
        coder, shard, block = encoder(path), TaskContext.get().partitionId(), 0
        for batch in batches:
            for a, b in runs(batch["text"], BLOCK_BYTES):
                ids, first = coder.encode(batch["text"][a:b], end_id)
                base, rules, lengths, symbols = compress(ids)
                size = np.ones(len(symbols), np.int64)
                size[symbols >= base] = lengths[symbols[symbols >= base] - base]
                marks = (np.cumsum(size) - size)[::MARK].astype(np.uint32)
                wide = base + len(rules) > 1 << 16
                yield pa.RecordBatch.from_pylist([{
                    "shard": shard, "block": block, "doc_ids": batch["id"][a:b].to_pylist(), "counts": np.diff(first).tolist(),
                    "n_ids": len(ids), "base": base, "rules": rules.tobytes(), "rule_lengths": lengths.tobytes(),
                    "wide": wide, "symbols": symbols.astype(np.uint32 if wide else np.uint16).tobytes(),
                    "marks": marks.tobytes()}], schema=_ARROW_BLOCK)
                block += 1

    return encode


_ARROW_BLOCK = pa.schema([
    ("shard", pa.int64()), ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())),
    ("n_ids", pa.int64()), ("base", pa.int32()), ("rules", pa.binary()), ("rule_lengths", pa.binary()),
    ("wide", pa.bool_()), ("symbols", pa.binary()), ("marks", pa.binary())])


def write_token_files(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                      vocabulary: str | None = None, end_id: int = DOCUMENT_END_ID) -> None:
    """Write the ids of every text, each followed by `end_id`, to a new folder in
    ascending order of `id_col`; null ids come first.

    A null text is empty and gives its end id alone. Repeated rows are written as
    often as they come. An empty table gives a folder without blocks.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartitionByRange(shards, "id").sortWithinPartitions("id")
     .mapInArrow(_encode(vocabulary_path(vocabulary), end_id), _BLOCK).write.parquet(path))


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, end = decode_block(row), np.cumsum(row["counts"])
            at = np.concatenate([[0], end]).astype(np.int64)
            data = pa.BinaryArray.from_buffers(pa.binary(), len(end), [None, pa.py_buffer((at * 4).astype(np.int32)),
                                                                       pa.py_buffer(np.ascontiguousarray(ids, "<u4"))])
            yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + at[:-1]), data],
                                             names=["id", "start", "ids"])


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Columns `id_col`, `start` (ids of all documents before it) and `ids`
    (little-endian 32-bit) of every document in the folder."""
    blocks = spark.read.schema(_BLOCK).parquet(path)
    totals = sorted((r["shard"], r["n"]) for r in blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).collect())
    before = np.cumsum([0, *(n for _, n in totals)]).tolist()
    shards = spark.createDataFrame([(s, b) for (s, _), b in zip(totals, before)], "shard long, shard_before long")
    inside = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (blocks.select("shard", "block", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)).alias("earlier"))
              .join(F.broadcast(shards), "shard").select("shard", "block", (F.col("earlier") + F.col("shard_before")).alias("before")))
    return (blocks.join(starts, ["shard", "block"])
            .select("doc_ids", "counts", "base", "rules", "wide", "symbols", "before")
            .mapInArrow(_decode, "id long, start long, ids binary").withColumnRenamed("id", id_col))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all `documents` to token files, read them back, and return where
    each document's ids begin, how many there are, and their checksum."""
    path = work_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
