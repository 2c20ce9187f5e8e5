"""Words and word n-grams of whole texts as 64-bit hashes, with numpy.

A word is a run of characters other than space and the ASCII white space
characters 0x09 to 0x0D; A to Z count as a to z. All separators are single
bytes in UTF-8, so the functions work on the bytes of a whole batch of texts at
once: a running polynomial sum gives the hash of every word by one subtraction,
and five shifted copies of the word hashes give every 5-word shingle.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
# Texts are handled in runs of about this many bytes, whatever the batch size
# Spark sends. A longer text is a run of its own. What is stored or sent by run is made
# from larger ones.
RUN_BYTES, BLOCK_BYTES = 1 << 20, 2 << 20
RUN_ROWS = 60_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


# A value for every byte; FOLDED gives A to Z those of a to z.
EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
FOLDED = EXACT.copy()
FOLDED[65:91] = EXACT[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the offsets of each text
    in it. A null text is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def give_back_memory() -> None:
    """Return free memory to the system. Python workers live on between tasks, and
    would keep the most that any task has taken."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def runs(texts: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts of about `run_bytes` bytes each, of at most
    RUN_ROWS texts."""
    offsets = text_bytes(texts)[1]
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + run_bytes, side="right")) - 1
        end = min(max(end, start + 1), start + RUN_ROWS, len(texts))
        yield start, end
        start = end
    give_back_memory()


def _powers(base: int, count: int) -> np.ndarray:
    power = np.full(count, base % (1 << 64), np.uint64)
    power[:1] = 1
    return np.multiply.accumulate(power)


# Sums are made in slices of so many bytes, whose temporary arrays fit a processor's cache.
_SLICE = 1 << 15
_NEAR, _NEAR_INVERSE = _powers(int(_BASE), _SLICE), _powers(int(_BASE_INVERSE), _SLICE)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Hash of each byte range of `data`; `letters` gives every byte's value."""
    n = len(data)
    far, far_inverse = (_powers(pow(int(b), _SLICE, 1 << 64), n // _SLICE + 1) for b in (_BASE, _BASE_INVERSE))
    total = np.zeros(n + 1, np.uint64)
    for k, a in enumerate(range(0, n, _SLICE)):
        values = letters[data[a:a + _SLICE]]
        values *= _NEAR[:len(values)]
        values *= far[k]
        values[:1] += total[a:a + 1]
        np.cumsum(values, out=total[a + 1:a + 1 + len(values)])
    hashes = total[end]
    hashes -= total[start]
    hashes *= _NEAR_INVERSE[start % _SLICE]
    hashes *= far_inverse[start // _SLICE]
    hashes += (end - start).astype(np.uint64)
    return mix(hashes)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words in order, the first word of each text (with the
    total at the end), and the byte range of each word in `data`."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    starts_word = inside[1:-1] & ~inside[:-2]
    ends_word = inside[1:-1] & ~inside[2:]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts_word[begins] = inside[1:-1][begins]
    lasts = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends_word[lasts] = inside[1:-1][lasts]
    start, end = np.flatnonzero(starts_word), np.flatnonzero(ends_word) + 1
    return span_hashes(data, start, end, FOLDED), np.searchsorted(start, offsets), start, end


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word n-grams of each text in order, repeats included, and
    the first n-gram of each text. A text with fewer words than `size` has one:
    its whole sequence; a text without words has none."""
    counts = np.diff(first)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_first = np.concatenate([[0], np.cumsum(made)])
    if len(words) == 0:
        return np.empty(0, np.uint64), out_first
    padded = np.concatenate([words, np.zeros(size - 1, np.uint64)])
    grams = np.zeros(len(words), np.uint64)
    for k in range(size):
        grams = grams * np.uint64(0x2545F4914F6CDD1D) + padded[k:k + len(words)]
    grams = mix(grams)
    for t in np.flatnonzero((counts > 0) & (counts < size)):
        value = np.uint64(counts[t])
        for word in words[first[t]:first[t + 1]]:
            value = mix(np.array([value ^ word]))[0] * np.uint64(0x2545F4914F6CDD1D)
        grams[first[t]] = value
    take = np.arange(out_first[-1]) + np.repeat(first[:-1] - out_first[:-1], made)
    return grams[take], out_first


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every `size` words in a row, also where they run from one text into the next."""
    n = max(len(words) - size + 1, 0)
    power = np.full(len(words) + 1, _BASE, np.uint64)
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * power[:-1], out=total[1:])
    power[1:] = _BASE_INVERSE
    np.multiply.accumulate(power, out=power)
    return mix((total[size:] - total[:n]) * power[:n]) if n else np.empty(0, np.uint64)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text, ascending, and the first of each text."""
    data, offsets = text_bytes(texts)
    words, first, _, _ = word_hashes(data, offsets)
    grams, first = shingle_hashes(words, first, size)
    return distinct_per_row(grams, first)


def distinct_per_row(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the values of each row and drop repeats."""
    values = values.copy()
    for a, b in zip(first[:-1], first[1:]):
        values[a:b].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    keep[first[:-1][first[:-1] < first[1:]]] = True
    return values[keep], np.concatenate([[0], np.cumsum(keep)])[first]
