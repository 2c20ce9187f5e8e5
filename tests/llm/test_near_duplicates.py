"""Near-duplicate documents, passages and vectors against brute force."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np

from tagroll.llm.components import components
from tagroll.llm.multi_index import near_duplicate_vectors
from tagroll.llm.ngram_join import near_duplicate_components
from tagroll.llm.passages import cut, remove_passages, repeated_passages
from tagroll.llm.words import EXACT, span_hashes


def group(ids, linked):
    """Least reachable id of every id, by trying all pairs."""
    least = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if linked(a, b):
                    least[a] = least[b] = min(least[a], least[b])
    return least


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def made_up_texts():
    """Copies with more and more words changed, short, empty and odd texts."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abcdé", k=6))
    rows, base = [], [word() for _ in range(150)]
    for changes in (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 12):
        copy = base.copy()
        for _ in range(changes):
            copy[pick.randrange(150)] = word()
        rows.append(" ".join(copy))
    rows += [rows[0].upper().replace("É", "é"), None, "", " \n\t", "one two", "One\ttwo", "one two three", "a b c d e", "word " * 40, "word " * 3000]
    return list(enumerate(rows, 3))


def test_document_components_match_all_pairs(texts):
    rows = made_up_texts()
    sets = {i: shingles(t) for i, t in rows}
    want = group(list(sets), lambda a, b: sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    got = near_duplicate_components(texts(rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), want[i]) for i in sets}


def test_repeated_rows_null_ids_and_an_empty_table(texts):
    got = near_duplicate_components(texts([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f")])).collect()
    assert sorted((r.doc_id is None, r.component_id) for r in got if r.doc_id) == [(False, 1), (False, 1)]
    assert [r.component_id for r in got if r.doc_id is None] == [None]
    assert near_duplicate_components(texts([])).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(5, 5), (None, 3), (100, 90)], "a long, b long")
    assert {r.id: r.component for r in components(links).collect()} == {**{i: 10 for i in range(10, 61)}, 90: 90, 100: 90}


def test_long_shared_passages_go_and_short_lines_stay(texts):
    passage = " ".join(f"w{i}" for i in range(60))
    line = "all rights are reserved by us"
    docs = texts([(1, f"first\n{passage}\n{line}"), (2, f"second own words\n{passage}\n{line}"), (3, None), (4, ""), (5, line), (6, passage)])
    found = repeated_passages(docs)
    assert {(r.doc_id, r.first_id, r.removable) for r in found.collect() if r.words == 60} == {(1, 1, False), (2, 1, True), (6, 1, True)}
    left = {r.doc_id: r for r in remove_passages(docs, found).collect()}
    assert set(left) == {1, 2, 3, 4, 5} and passage in left[1].text and passage not in left[2].text
    assert left[2].text.startswith("second own words") and left[5].text == line and left[3].text is None
    assert repeated_passages(texts([])).count() == 0


def test_a_passage_inside_longer_lines_goes(texts):
    sentences = [" ".join(f"é{k}w{i}" for i in range(12)) + "." for k in range(6)]
    passage = " ".join(sentences)
    own = lambda name: " ".join(f"{name}{i}" for i in range(150)) + "."
    docs = texts([(4, f"{own('a')} {passage} {own('b')}\nlast line"), (7, f"Oh no. {own('c')} {passage} Yes, they all said so.\n{own('d')}"),
                  (8, f"{own('e')} {' '.join(sentences[:3])}"), (9, f"{own('f')}\n{passage}\n{own('g')}"), (9, "another text")])
    found = repeated_passages(docs)
    assert {(r.doc_id, r.first_id, r.removable) for r in found.collect()} == {(4, 4, False), (7, 4, True), (9, 4, True)}
    left = {(r.doc_id, r.text) for r in remove_passages(docs, found).collect()}
    shorter = (7, f"Oh no. {own('c')} Yes, they all said so.\n{own('d')}")
    assert shorter in left and left - {shorter} == {(r.doc_id, r.text) for r in docs.where("doc_id <> 7").collect()}


def test_a_passage_without_sentence_borders_goes_to_its_true_ends(texts):
    own = lambda name, n=150: " ".join(f"{name}{i}" for i in range(n))
    passage, ragged = own("p", 55), f"{own('q', 24)}. {own('r', 30)}"
    docs = texts([(4, f"{own('a')} {passage} {own('b')}"), (7, f"{own('c')} {passage} {own('d')}\n{own('e')} {ragged} {own('f')}"),
                  (8, f"{own('g')} {ragged} {own('h')}"), (9, f"{own('i')} {own('p', 49)} {own('j')}")])
    found = repeated_passages(docs)
    assert {(r.doc_id, r.first_id, r.words, r.removable) for r in found.collect()} == {
        (4, 4, 55, False), (7, 4, 55, True), (7, 7, 54, False), (8, 7, 54, True)}
    left = {r.doc_id: r.text for r in remove_passages(docs, found).collect()}
    assert left[7] == f"{own('c')} {own('d')}\n{own('e')} {ragged} {own('f')}" and left[8] == f"{own('g')} {own('h')}"
    assert [left[k] for k in (4, 9)] == [r.text for r in docs.where("doc_id in (4, 9)").orderBy("doc_id").collect()]


def test_texts_are_cut_once(spark, texts):
    docs = texts([(1, "one two"), (2, "three")])
    passages = spark.createDataFrame([(1, 0, 3, True), (2, 0, 5, True)], "doc_id long, start int, end int, removable boolean")
    kept = remove_passages(docs, passages).selectExpr("doc_id", "text", "length(text) as n")
    assert [tuple(r) for r in kept.collect()] == [(1, "two", 3)]
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_cutting_leaves_no_double_white_space():
    assert cut(b"a bb cc d", [(2, 7), (5, 7), (2, 4)]) == b"a d"
    assert cut(b"a\nbb cc\nd", [(5, 7), (2, 4)]) == b"a\nd"
    assert cut(b"a bb c", [(2, 4)]) == b"a c" and cut(b"bb\n\nc", [(0, 2)]) == b"c" and cut(b"bb", [(0, 2)]) == b""


def test_vector_links_match_all_pairs(spark):
    random = np.random.default_rng(3)
    base = random.normal(size=(40, 16))
    rows = np.concatenate([base, base[:20] + 0.05 * random.normal(size=(20, 16)), base[:3], 4 * base[:2]]).tolist()
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [None] + [1.0] * 15]
    table = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<double>")
    unit = np.array(rows) / np.linalg.norm(rows, axis=1)[:, None]
    close = unit @ unit.T >= 0.95
    want = group(range(len(rows)), lambda a, b: close[a, b]) | {i: i for i in range(len(rows), len(rows) + len(odd))}
    got = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert [got[i].n_links for i in range(len(rows))] == (close.sum(1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(rows), len(got)))
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_hashing_needs_little_memory_beside_the_text():
    data = np.frombuffer(b"some words " * 100_000, np.uint8)
    start = np.array([0, 11, 99_000, 0, 11 * 40_000])
    end = start + np.array([4, 4, 4, 440_000, 440_000])
    tracemalloc.start()
    found = span_hashes(data, start, end, EXACT)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[0] == found[1] == found[2] and found[3] == found[4] != found[0]
    assert peak < 12 * len(data)
