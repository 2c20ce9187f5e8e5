"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash of seven bytes cuts a text into chunks wherever it hits a value
that comes once in `block size` bytes; each chunk gives one character. An edit
changes only the characters near it. The block size follows the text's length, so
a signature has some 32 to 64 characters however long the text is. A text that
repeats itself has few different values: its block size is halved until there are
enough chunks, of which the 64th takes all that is left. A fingerprint
`size:signature:signature` also has the signature at twice the block size, so
texts whose sizes differ by a factor of two can still be compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from tagroll.llm.words import EXACT, mix, runs, span_hashes, text_bytes

WINDOW = 7
LEAST_BLOCK = 4
MOST_CHARACTERS, LEAST_CHARACTERS = 64, 32
# Two signatures that share no run of this many characters, or of a third of the
# shorter one, are taken as unlike.
COMMON_RUN = 7

_ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def fingerprints(texts: pa.Array) -> list[str]:
    """The fingerprint of every text; a null text has that of an empty one."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return [f"{LEAST_BLOCK}::"] * len(texts)
    rolling = np.zeros(len(data), np.uint64)
    value = EXACT[data]
    for k in range(min(WINDOW, len(data))):
        rolling[k:] += value[:len(data) - k] * np.uint64(pow(5, k))
    for k in range(1, WINDOW):  # take out what lies before a text's own beginning
        for near in range(k):
            at = offsets[:-1] + near
            at = at[(at < offsets[1:]) & (at >= k)]
            rolling[at] -= value[at - k] * np.uint64(pow(5, k))
    rolling = mix(rolling)
    length = np.diff(offsets)
    fit = np.ceil(np.log2(np.maximum(length / (LEAST_BLOCK * MOST_CHARACTERS), 1))).astype(np.int64)
    # Trailing zero bits make a trigger: those of a block size are among those of half that size.
    finest = np.maximum(fit - 1, 0) + LEAST_BLOCK.bit_length() - 1
    bits = np.repeat(finest.astype(np.uint64), length)
    trigger = np.flatnonzero(rolling & ((np.uint64(1) << bits) - np.uint64(1)) == 0)
    owner = np.searchsorted(offsets, trigger, side="right") - 1
    zeros = rolling[trigger] >> finest[owner].astype(np.uint64)
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    out = []
    starts, ends, spans = [], [], []
    for t in range(len(texts)):
        at, rest = trigger[first[t]:first[t + 1]] + 1, zeros[first[t]:first[t + 1]]
        size = int(fit[t])
        if size > 0:
            coarse = rest & np.uint64(1) == 0
            if coarse.sum() >= LEAST_CHARACTERS:
                at, rest = at[coarse], rest[coarse] >> np.uint64(1)
            else:
                size -= 1
        most = None
        while size > 0 and len(at) < LEAST_CHARACTERS - 1:
            size -= 1
            most = MOST_CHARACTERS - 1
            own, low = rolling[offsets[t]:offsets[t + 1]], np.uint64(size + LEAST_BLOCK.bit_length() - 1)
            at = np.flatnonzero(own & ((np.uint64(1) << low) - np.uint64(1)) == 0)
            at, rest = at + offsets[t] + 1, own[at] >> low
        for cut in (at[:most], at[rest & np.uint64(1) == 0][:most]):
            edge = np.concatenate([offsets[t:t + 1], cut, offsets[t + 1:t + 2]])
            edge = edge[np.concatenate([[True], edge[1:] > edge[:-1]])]
            starts.append(edge[:-1])
            ends.append(edge[1:])
            spans.append(len(edge) - 1)
        out.append(LEAST_BLOCK << size)
    letters = _ALPHABET[span_hashes(data, np.concatenate(starts), np.concatenate(ends), EXACT) >> np.uint64(58)].tobytes().decode()
    at = np.concatenate([[0], np.cumsum(spans)]).tolist()
    return [f"{size}:{letters[at[2 * t]:at[2 * t + 1]]}:{letters[at[2 * t + 1]:at[2 * t + 2]]}" for t, size in enumerate(out)]


def _alike(a: str, b: str) -> float:
    """One less the share of characters to insert and delete between signatures."""
    if a == b:
        return 1.0
    run = min(COMMON_RUN, -(-min(len(a), len(b)) // 3))
    if not run or not {a[i:i + run] for i in range(len(a) - run + 1)} & {b[i:i + run] for i in range(len(b) - run + 1)}:
        return 0.0
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full = (1 << len(a)) - 1
    open_ = full  # one zero bit for each character of the longest common subsequence
    for c in b:
        hit = open_ & places.get(c, 0)
        open_ = (open_ + hit | open_ - hit) & full
    return 2 * (len(a) - open_.bit_count()) / (len(a) + len(b))


def compare(a: str | None, b: str | None) -> float | None:
    """Likeness of two fingerprints from 0 to 1; null if one is null. Block sizes
    more than a factor of two apart give 0."""
    if a is None or b is None:
        return None
    size_a, *signs_a = a.split(":")
    size_b, *signs_b = b.split(":")
    if size_a == size_b:
        return max(map(_alike, signs_a, signs_b)) if signs_a[0] and signs_b[0] else float(a == b)
    if int(size_a) == 2 * int(size_b):
        return _alike(signs_a[0], signs_b[1])
    return _alike(signs_a[1], signs_b[0]) if int(size_b) == 2 * int(size_a) else 0.0


def _fingerprint(texts: pa.Array) -> pa.Array:
    np.seterr(over="ignore")
    return pa.array([x for a, b in runs(texts) for x in fingerprints(texts[a:b])], pa.string())


def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array(map(compare, a.to_pylist(), b.to_pylist()), pa.float64())


def fingerprint(text: str | Column) -> Column:
    """Fingerprint of a text column. Equal texts have equal ones."""
    return F.arrow_udf(_fingerprint, StringType())((F.col(text) if isinstance(text, str) else text).cast("string"))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Likeness, from 0 to 1, of two columns of fingerprints."""
    return F.arrow_udf(_likeness, DoubleType())(a, b)
