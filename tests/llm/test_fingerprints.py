"""Fingerprints of texts that repeat themselves."""

from __future__ import annotations

import random

import pyarrow as pa

from tagroll.llm.fingerprints import compare, fingerprints


def test_repeated_lines_have_full_signatures():
    pick = random.Random(4)
    lines = ["".join(pick.choices("abcdefghij ", k=60)) + "\n" for _ in range(20)]
    found = fingerprints(pa.array([line * 200 for line in lines]))
    assert min(len(f.split(":")[1]) for f in found) >= 32
    edited = fingerprints(pa.array([line * 150 + "the end\n" + line * 49 for line in lines]))
    assert min(map(compare, found, edited)) > 0.5


def test_a_batch_of_a_few_bytes():
    for text in ("a", "abc", "abcdef"):
        alone, = fingerprints(pa.array([text]))
        assert alone == fingerprints(pa.array(["", text, "another text that is longer"]))[1]
