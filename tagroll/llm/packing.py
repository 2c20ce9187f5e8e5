"""Packing of examples into training sequences under several limits at once.

A sequence has room for so many tokens, segments (pieces of examples) and tokens
that bear loss. The example whose needs point the same way as the room that is
left goes in next: the one with the largest dot product of needs and room, both
as shares of the limits. Where none fits whole, one is cut to fill the sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagroll.llm.tokens import encoder, vocabulary_path
from tagroll.llm.words import runs
from tagroll.sources.tables import read_table

MAX_TOKENS = 2048
MAX_SEGMENTS = 64
# Sequence ids that each place in a schedule has for itself, on average.
SEQUENCE_BITS = 15
DOCUMENT_END_ID = 1

_PIECES = "id long, start long, ids binary, loss_tokens long, doc_tokens long, sequence_id long, offset long"


def fill(tokens: np.ndarray, prompt: np.ndarray, limits: tuple[int, int, int]) -> list[list[tuple[int, int, int]]]:
    """Place examples of `tokens` tokens, of which the first `prompt` bear no
    loss, into sequences of (example, start, length). All but the last are full,
    or closed by one of the other two limits.

    Examples with the same needs are one kind, so the time follows the number of
    different needs and not that of examples."""
    most = np.array(limits, float)
    needs, kind = np.unique(np.stack([tokens, tokens - prompt]), axis=1, return_inverse=True)
    kind = kind.ravel()
    groups = np.split(np.argsort(kind, kind="stable"), np.cumsum(np.bincount(kind))[:-1])
    waiting = [[(i, 0) for i in group[::-1].tolist()] for group in groups]
    left, loss = needs.copy()
    free: list[int] = []  # kinds without examples
    sequences, now, room = [], [], most.copy()
    while left.any():
        value = np.where(left > 0, left * (room[0] / most[0] ** 2) + loss * (room[2] / most[2] ** 2), -1.0)
        whole = np.where((left <= room[0]) & (loss <= room[2]), value, -1.0)
        k = int(whole.argmax())
        if whole[k] > 0:
            take = int(left[k])
        else:
            k = int(value.argmax())
            take = int(min(left[k], room[0], left[k] - loss[k] + room[2]))
        if take > 0:
            i, start = waiting[k].pop()
            bearing = int(max(0, take - (left[k] - loss[k])))
            now.append((i, start, take))
            room -= (take, 1, bearing)
            if take < left[k]:
                # What is left of an example is a kind of its own.
                if not free:
                    free += range(len(left), 2 * len(left))
                    waiting += [[] for _ in free]
                    left, loss = (np.append(x, np.zeros_like(x)) for x in (left, loss))
                rest = free.pop()
                left[rest], loss[rest] = left[k] - take, loss[k] - bearing
                waiting[rest].append((i, start + take))
            if not waiting[k]:
                left[k] = loss[k] = 0
                free.append(k)
        if take == 0 or room[0] < 1 or room[1] < 1:
            sequences.append(now)
            now, room = [], most.copy()
    return sequences + [now] if now else sequences


def powers_of_two(pieces: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """Cut the pieces of a short sequence into sequences whose lengths are powers
    of two, the longest first, so that none needs padding."""
    total = sum(length for _, _, length in pieces)
    queue = pieces[::-1]
    for size in (1 << k for k in range(total.bit_length() - 1, -1, -1) if total >> k & 1):
        part = []
        while size:
            i, start, length = queue.pop()
            take = min(size, length)
            part.append((i, start, take))
            if take < length:
                queue.append((i, start + take, length - take))
            size -= take
        yield part


def unpadded(pieces: list[tuple[int, int, int]], full: int) -> Iterator[list[tuple[int, int, int]]]:
    """A sequence of `full` tokens as it is, a shorter one without need of padding."""
    return iter([pieces]) if sum(length for _, _, length in pieces) == full else powers_of_two(pieces)


def _stretches(batch: pa.RecordBatch, before: int | None) -> Iterator[tuple[int, int, bool]]:
    """runs() of the texts of a batch, cut where the places of the rows do not go on
    from each other, and whether one begins anew there. Without places all go on."""
    place = np.asarray(batch["place"].fill_null(0))
    anew = (np.diff(place, prepend=place[0] - 1 if before is None else before) != 1) & (batch["place"].null_count == 0)
    for a, b in runs(batch["text"]):
        edges = [a, *(a + 1 + np.flatnonzero(anew[a + 1:b])).tolist(), b]
        yield from ((c, d, bool(anew[c])) for c, d in zip(edges, edges[1:]))


def _pack(path: str, end_id: int, limits: tuple[int, int, int]):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        np.seterr(over="ignore")
        coder = encoder(path)
        sequence, before = TaskContext.get().partitionId() << 32, None

        def rows(sequences, held):
            nonlocal sequence
            out = []
            for pieces in sequences:
                offset = 0
                for i, start, length in pieces:
                    key, ids, prompt, before, total = held[i]
                    bearing = max(0, start + length - max(start, prompt))
                    out.append((key, before + start, ids[start:start + length].tobytes(), bearing, total, sequence, offset))
                    offset += length
                sequence += 1
            kinds = [pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
            names = ["id", "start", "ids", "loss_tokens", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

        carried = []  # examples of the last, unfinished sequence: key, ids, prompt length, ids before, total
        for batch in batches:
            if not len(batch):
                continue
            for a, b, anew in _stretches(batch, before):
                if carried and anew:
                    yield rows(powers_of_two([(i, 0, len(h[1])) for i, h in enumerate(carried)]), carried)
                    carried = []
                if batch["place"][a].is_valid and (anew or before is None):
                    sequence = batch["place"][a].as_py() << SEQUENCE_BITS
                before = batch["place"][b - 1].as_py()
                ids, first = coder.encode(batch["text"][a:b], end_id)
                prompts, at = coder.encode(batch["prompt"][a:b])
                held = carried
                for k, key in enumerate(batch["id"][a:b].to_pylist()):
                    own, lead = ids[first[k]:first[k + 1]], prompts[at[k]:at[k + 1]]
                    own = np.concatenate([lead, own]) if len(lead) else own
                    held.append((key, own, len(lead), 0, len(own)))
                sequences = fill(np.array([len(h[1]) for h in held]), np.array([h[2] for h in held]), limits)
                last = sequences.pop()
                if sequences:
                    yield rows((part for pieces in sequences for part in unpadded(pieces, limits[0])), held)
                carried = [(held[i][0], held[i][1][s:s + n], max(0, min(n, held[i][2] - s)), held[i][3] + s, held[i][4])
                           for i, s, n in last]
        if carried:
            yield rows(powers_of_two([(i, 0, len(h[1])) for i, h in enumerate(carried)]), carried)

    return pack


def pack_sequences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prompt_col: str | None = None,
                   place_col: str | None = None, vocabulary: str | None = None, end_id: int = DOCUMENT_END_ID, max_tokens: int = MAX_TOKENS,
                   max_segments: int = MAX_SEGMENTS, max_loss_tokens: int = MAX_TOKENS) -> DataFrame:
    """Token ids of every text, then `end_id`, in sequences of at most
    `max_tokens` ids, `max_segments` pieces and `max_loss_tokens` loss-bearing ids.

    One row per piece: `id_col`, `start` (ids of its example before it), `ids`
    (little-endian 32-bit), `loss_tokens`, `doc_tokens` (ids of the example),
    `sequence_id` and `offset` in it, without gaps from 0. The ids of `prompt_col`
    come first and bear no loss. Each id lies in one piece. The last ids of each input
    partition, and sequences that the other limits close early, are cut into sequences
    of power-of-two lengths, so that nothing needs padding.

    `place_col` numbers the rows in a schedule, one by one within each stretch of it that
    a task reads; sequence ids then follow the schedule.

    A null text or prompt is empty, so it still gives its end id. Repeated rows are
    packed as often as they come, a null id stays null. Nothing is shuffled, and
    a task holds the ids of a few MB of text at a time.
    """
    prompt = F.col(prompt_col).cast("string") if prompt_col else F.lit(None).cast("string")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"),
                       prompt.alias("prompt"), (F.col(place_col) if place_col else F.lit(None)).cast("long").alias("place"))
    return rows.mapInArrow(_pack(vocabulary_path(vocabulary), end_id, (max_tokens, max_segments, max_loss_tokens)),
                           _PIECES).withColumnRenamed("id", id_col)


def packed_documents(spark, folder: str) -> DataFrame:
    """The pieces of all `documents` in packed sequences, with a checksum in
    place of the ids."""
    pieces = pack_sequences(read_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "loss_tokens")
