"""Token ids of whole texts, by the tokenizers library.

A byte-level BPE vocabulary never merges across the boundary between a word and
the space before the next one. So each text is cut at such places, every
different piece is encoded once per worker, and the ids are put together with
numpy. The result is what encoding the whole text gives.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from tagroll.llm.words import EXACT, span_hashes, text_bytes

VOCABULARY_FILE = "byte_bpe_50k.json"
# A worker remembers the ids of about this many pieces, then starts afresh.
REMEMBERED_PIECES = 600_000
PLACE_BITS = 22

# New words are encoded in strings of so many, one word a line.
WORDS_AT_ONCE = 4096

# Visible ASCII characters that are no letters.
_SIGN = np.zeros(256, bool)
_SIGN[[b for b in range(0x21, 0x7F) if not chr(b).isalpha()]] = True


def vocabulary_path(path: str | None = None) -> str:
    """The vocabulary file given, or the one in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All positions of several ranges, one range after the other."""
    return np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count)


def latin_letters(data: np.ndarray) -> np.ndarray:
    """Whether a Latin letter, of ASCII or Latin-1, ends at each byte."""
    letter = (data | 0x20) - np.uint8(0x61) < 26
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    return letter


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces that can be encoded on their own begin: at each text, at a
    space between two words, before and after a line break between two words, and
    at a digit or punctuation mark after a Latin letter.

    A neighbour that is or may be white space, Unicode's included, makes no
    boundary: those have the lead bytes 0xC2 and 0xE1 to 0xE3.
    """
    n = len(data)
    wide = (data == 0xC2) | (data >= 0xE1) & (data <= 0xE3)
    visible = data > 0x20
    begins = np.zeros(n + 3, bool)  # a visible character begins here
    begins[:n] = visible & ~wide
    ends = visible.copy()  # a visible character ends here
    ends[1:] &= ~(data[:-1] == 0xC2)
    ends[2:] &= ~((data[:-2] >= 0xE1) & (data[:-2] <= 0xE3))
    cut = np.zeros(n + 3, bool)
    between = ends[:-2] & begins[2:n] if n > 2 else np.zeros(0, bool)
    inner = data[1:-1]
    cut[1:1 + len(between)] = between & ((inner == 0x20) | (inner == 0x0A))
    cut[2:2 + len(between)] |= between & (inner == 0x0A)
    cut = cut[:n]
    cut[1:] |= latin_letters(data)[:-1] & _SIGN[data[1:]]
    texts = offsets[:-1][offsets[:-1] < offsets[1:]]
    # Bytes of another text say nothing about a boundary next to it.
    for near in (-1, 0, 1, 2):
        at = texts + near
        cut[at[(at >= 0) & (at < n)]] = False
    cut[texts] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes texts with one vocabulary and remembers the pieces it has seen, in
    a table with one place per hash value: a newer piece takes an older one's."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, Split

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.lines = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = self.lines.encode_special_tokens = True
        # Takes each line as one word and drops the line breaks.
        self.lines.pre_tokenizer = Sequence([Split("\n", "removed"), ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.id_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.id_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.place = np.zeros(1 << PLACE_BITS, np.int32)
        self._forget()

    def _forget(self) -> None:
        self.place[:] = 0
        self.known = 1  # entry 0 stands for a free place
        self.keys = np.zeros(1 << 16, np.uint64)
        self.first, self.count = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self.ids, self.filled = np.empty(1 << 18, np.uint32), 0

    def _encode_words(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words, many at a time, and how many each has. The bytes that
        the ids stand for tell where a word ends."""
        ids, counts = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for k in range(0, len(start), WORDS_AT_ONCE):
            first, size = start[k:k + WORDS_AT_ONCE], (end - start)[k:k + WORDS_AT_ONCE]
            text = np.full(size.sum() + len(size), 0x0A, np.uint8)
            text[spread(np.cumsum(size + 1) - size - 1, size)] = data[spread(first, size)]
            found = self.lines.encode_batch_fast([text.tobytes().decode()], add_special_tokens=False)[0].ids
            ids.append(np.array(found, np.uint32))
            counts.append(np.diff(np.searchsorted(np.cumsum(self.id_bytes[ids[-1]]), np.cumsum(size)) + 1, prepend=0))
        return np.concatenate(ids), np.concatenate(counts)

    def _encode_pieces(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of any pieces, and how many each has."""
        raw = data.tobytes()
        pieces = [raw[a:b].decode() for a, b in zip(start.tolist(), end.tolist())]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        count = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, count.sum()), count

    def _learn(self, keys: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        # A word is Latin letters, after a space or not; the tokenizer would not cut it.
        others = np.concatenate([[0], np.cumsum(~latin_letters(data) & (data != 0xC3))])
        letters = start + (data[start] == 0x20)
        word = (others[end] == others[letters]) & (letters < end)
        a, b = self.known, self.known + len(keys)
        if b > len(self.keys):
            self.keys, self.first, self.count = (np.resize(x, 2 * b) for x in (self.keys, self.first, self.count))
        self.keys[a:b] = keys
        for encode, which in ((self._encode_words, np.flatnonzero(word)), (self._encode_pieces, np.flatnonzero(~word))):
            ids, count = encode(data, start[which], end[which])
            if self.filled + len(ids) > len(self.ids):
                self.ids = np.resize(self.ids, 2 * (self.filled + len(ids)))
            self.ids[self.filled:self.filled + len(ids)] = ids
            self.first[a + which], self.count[a + which] = self.filled + np.cumsum(count) - count, count
            self.filled += len(ids)
        self.place[keys >> np.uint64(64 - PLACE_BITS)] = np.arange(a, b)
        self.known = b

    def _entries(self, keys: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        if self.known > REMEMBERED_PIECES:
            self._forget()
        entry = self.place[keys >> np.uint64(64 - PLACE_BITS)].astype(np.int64)
        new = np.flatnonzero(self.keys[entry] != keys)
        if len(new):
            fresh, example, which = np.unique(keys[new], return_index=True, return_inverse=True)
            self._learn(fresh, data, start[new[example]], end[new[example]])
            entry[new] = self.known - len(fresh) + which
        return entry

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and where each text's ids begin, with
        the total at the end. A null text is empty. `end_id` follows each text."""
        data, offsets = text_bytes(texts)
        start = piece_starts(data, offsets)
        end = np.append(start[1:], len(data)) if len(start) else start
        entry = self._entries(span_hashes(data, start, end, EXACT), data, start, end)
        count = self.count[entry]
        first = np.concatenate([[0], np.cumsum(count)])[np.searchsorted(start, offsets)]
        ids = self.ids[spread(self.first[entry], count)]
        if end_id is None:
            return ids, first
        moved = first + np.arange(len(first))
        out = np.full(moved[-1], end_id, np.uint32)
        out[np.arange(len(ids)) + np.repeat(np.arange(len(texts)), np.diff(first))] = ids
        return out, moved


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The worker's encoder of a vocabulary, loaded once."""
    return PieceEncoder(path)


def ids_crc32(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))
