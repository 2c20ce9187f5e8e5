"""Token ids, packed sequences, token files and source mixing."""

from __future__ import annotations

import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagroll.llm import token_files
from tagroll.llm.mixing import choose_exponent, mix_sources, temperature_weights
from tagroll.llm.packing import fill, pack_sequences, powers_of_two, unpadded
from tagroll.llm.tokens import PieceEncoder, encoder, vocabulary_path
from tagroll.session import work_dir

ROWS = [(5, "Some words, and more.\nA new line"), (2, None), (9, ""), (7, "word " * 5000), (7, "again"), (None, "no id"), (1, "é日本 <|endoftext|>")]


def ids_of(text):
    return encoder(vocabulary_path()).tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.lists(st.none() | st.text(alphabet=" \n\t'aé  b1.,日sS\x85🙂\x1f|<>", max_size=40), max_size=6))
def test_pieces_give_the_ids_of_whole_texts(texts):
    with np.errstate(over="ignore"):
        ids, first = encoder(vocabulary_path()).encode(pa.array(texts, pa.string()), 3)
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [ids_of(t) + [3] for t in texts]


def test_new_words_are_encoded_together():
    coder, alone = PieceEncoder(vocabulary_path()), []

    class Watched:
        def encode_batch_fast(self, pieces, **options):
            alone.extend(pieces)
            return whole.encode_batch_fast(pieces, **options)

    whole, coder.tokenizer = coder.tokenizer, Watched()
    letters = np.random.default_rng(3).choice(list("aeinorstéñßÀ"), (9000, 7))
    text = " ".join(map("".join, letters)) + " It's 7x, (ok)"
    with np.errstate(over="ignore"):
        ids, _ = coder.encode(pa.array([text]))
    assert ids.tolist() == ids_of(text) and len(alone) < 10


def test_packed_pieces_join_to_the_ids(texts):
    got = pack_sequences(texts(ROWS), max_segments=3).toPandas()
    parts = lambda key, total: got[(got.doc_id == key) & (got.doc_tokens == total)].sort_values("start")
    for key, text in ROWS:
        if key is not None:
            want = ids_of(text) + [1]
            assert np.frombuffer(b"".join(parts(key, len(want)).ids), "<u4").tolist() == want
    got["length"] = got.ids.map(len) // 4
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() <= 2048 and len(sequence) <= 3
    assert pack_sequences(texts([])).count() == 0


def test_prompts_bear_no_loss(spark):
    rows = spark.createDataFrame([(1, "a question", "an answer"), (2, None, "text")], "doc_id long, ask string, text string")
    got = {r.doc_id: r.loss_tokens for r in pack_sequences(rows, prompt_col="ask").groupBy("doc_id").sum("loss_tokens")
           .withColumnRenamed("sum(loss_tokens)", "loss_tokens").collect()}
    assert got == {1: len(ids_of("an answer")) + 1, 2: len(ids_of("text")) + 1}


@given(st.lists(st.tuples(st.integers(1, 60), st.integers(0, 60)), min_size=1, max_size=25))
@settings(deadline=None)
def test_sequences_keep_all_limits_and_lose_nothing(examples):
    tokens = np.array([t for t, _ in examples])
    prompt = np.minimum(tokens, [p for _, p in examples])
    made = fill(tokens, prompt, (32, 4, 20))
    seen = sorted((i, s, n) for sequence in made for i, s, n in sequence)
    for i in range(len(tokens)):
        at = 0
        for _, start, length in (x for x in seen if x[0] == i):
            assert start == at
            at += length
        assert at == tokens[i]
    for sequence in made:
        assert sum(n for *_, n in sequence) <= 32 and len(sequence) <= 4
        assert sum(max(0, s + n - max(s, prompt[i])) for i, s, n in sequence) <= 20
    assert all((n := sum(p[2] for p in part)) & (n - 1) == 0 for part in powers_of_two(made[-1]))


@given(st.lists(st.integers(0, 5), max_size=400))
@settings(deadline=None)
def test_compressed_ids_expand_again(ids):
    base, rules, lengths, symbols = token_files.compress(np.array(ids, np.uint32))
    assert token_files.expand(symbols, base, rules).tolist() == ids
    assert [len(token_files.expand(np.array([base + k], np.uint32), base, rules)) for k in range(len(rules))] == lengths.tolist()


def test_long_repeats_become_few_symbols():
    ids = np.tile(np.arange(100, dtype=np.uint32), 640)
    base, rules, _, symbols = token_files.compress(ids)
    _, counts = np.unique(np.stack([symbols[:-1], symbols[1:]]), axis=1, return_counts=True)
    assert counts.max() < token_files.LEAST_COUNT and token_files.expand(symbols, base, rules).tolist() == ids.tolist()


def test_ids_never_take_more_room_for_wide_symbols():
    ids = np.random.default_rng(1).zipf(1.3, 600_000).clip(max=60_000).astype(np.uint32)
    base, rules, _, symbols = token_files.compress(ids)
    assert base + len(rules) <= 1 << 16 and token_files.expand(symbols, base, rules).tolist() == ids.tolist()


def test_token_files_keep_order_and_read_ranges(spark, texts):
    path = work_dir(spark, "test-token-files")
    token_files.write_token_files(texts(ROWS), path)
    got = token_files.read_token_files(spark, path).toPandas().sort_values("start")
    assert got.doc_id.tolist()[1:] == [1, 2, 5, 7, 7, 9] and np.isnan(got.doc_id.tolist()[0])
    assert got.start.tolist() == [0, *(got.ids.map(len) // 4).cumsum()[:-1]]
    texts_by_id = {i: t for i, t in ROWS if i != 7}
    for row in got[got.doc_id.isin(texts_by_id)].itertuples():
        assert np.frombuffer(row.ids, "<u4").tolist() == ids_of(texts_by_id[row.doc_id]) + [2]
    for block in spark.read.parquet(path).collect():
        whole = token_files.decode_block(block.asDict())
        for a, b in ((0, 0), (0, 5), (3, len(whole)), (len(whole) // 2, len(whole) // 2 + 9)):
            assert token_files.decode_range(block.asDict(), a, b).tolist() == whole[a:b].tolist()


def test_exponent_meets_repetition_limit_and_entropy():
    tokens = np.array([1000.0, 100.0, 10.0])
    passes = temperature_weights(tokens, choose_exponent(tokens, 3.0)) / tokens
    assert passes.max() / passes.min() == pytest.approx(3.0, rel=1e-6)
    weights = temperature_weights(tokens, choose_exponent(tokens, 1e9, 0.8))
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.8, rel=1e-6)


def test_every_row_is_mixed_in_and_small_sources_come_again(spark):
    rows = [(i, f"some text {i}", "big" if i % 5 else None, 0) for i in range(300)] + [(None, None, "empty", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, MIX_PASS int")
    got = mix_sources(docs, max_repeats=2.0).toPandas()
    assert set(got.doc_id.dropna()) == set(range(300)) and (got.source == "empty").any()
    assert (got.source == "big").sum() == 240 and 60 < got.source.isna().sum() <= 120
    assert got.mix_position.between(0, 1).all() and got.columns.tolist() == ["doc_id", "text", "source", "mix_pass", "mix_position"]
    assert mix_sources(docs.limit(0)).count() == 0


def test_many_short_texts_are_packed_in_no_time():
    started = time.monotonic()
    made = fill(np.full(60_000, 12), np.zeros(60_000, int), (2048, 64, 2048))
    parts = [part for pieces in made for part in unpadded(pieces, 2048)]
    assert time.monotonic() - started < 5
    sizes = [sum(n for *_, n in part) for part in parts]
    assert sum(sizes) == 720_000 and all(n & (n - 1) == 0 for n in sizes) and max(map(len, parts)) <= 64

