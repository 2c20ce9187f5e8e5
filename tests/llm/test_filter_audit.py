"""The audit against filters that are applied one after the other."""

from __future__ import annotations

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from tagroll.llm.filter_audit import audit_filters, possible_repeats

DOCUMENTS = "doc_id long, text string, lang string, part int, id string, fails string"
LABELS = "doc_id long, quality int, toxic int, part int"


def fails(letter, doc, docs):
    i, text, _ = doc
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": any(o[0] is not None and i is not None and o[0] < i and (o[1] or "") == text for o in docs)}[letter]


def audit(docs, labels):
    failed = [{x for x in "ABCDE" if fails(x, d, docs)} for d in docs]
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, mark in labels if mark == 1}
    shares, rows = {}, []
    for part in {d[2] or "" for d in docs}:
        for order in permutations("ABCDE"):
            left = [k for k, d in enumerate(docs) if (d[2] or "") == part]
            gone = []
            for step, x in enumerate(order, 1):
                out = [k for k in left if x in failed[k]]
                shares[part, x] = shares.get((part, x), 0) + len(out)
                alone = sum(failed[k] == {x} for k in left + gone)
                redundant = sum(x in failed[k] for k in gone)
                left, gone = [k for k in left if k not in out], gone + out
                rows.append((part, "".join(order), step, len(left), len(out), redundant, alone,
                             sum(docs[k][0] in good for k in out), sum(docs[k][0] in toxic for k in out)))
    return sorted((*r, shares[r[0], r[1][r[2] - 1]]) for r in rows)


def random_documents(count):
    pick = random.Random(7)
    def text():
        words = [pick.choice(["word", "Wort", "MOT", "palabra", "é" * 3, "x#"][:pick.choice([1, 4, 6])]) + str(pick.randrange(pick.choice([3, 500]))) for _ in range(pick.choice([5, 99, 100, 130]))]
        return pick.choice([" ", "\n", "\x0b\t"]).join(words)
    texts = [text() for _ in range(count // 2)] + [None, "", " ", "A" * 50_000, " ", "a b"]
    return [(i, pick.choice(texts), pick.choice(["en", "de", "", None])) for i in range(count)]


def check(spark, docs, labels):
    table = spark.createDataFrame([(*d, 1, "x", "AB") for d in docs], DOCUMENTS)
    found = audit_filters(table, spark.createDataFrame([(*x, 0) for x in labels], LABELS))
    assert sorted(map(tuple, found.collect())) == audit(docs, labels)


def test_every_order_matches_filters_in_turn(spark):
    docs = random_documents(150)
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 150, 2)] + [(4, 1, 1), (4, 0, 0), (3, None, None), (None, 1, 1), (10**6, 1, 1)]
    check(spark, docs, labels)


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    check(spark, [(1, "one", "en")] * 3 + [(None, "one", "en"), (None, None, None), (2, "one", "de"), (-3, "one", "en"), (5, None, "en"), (4, "", "en")], [(1, 1, 0)])
    check(spark, [], [])


def test_the_sketch_clears_unique_texts_only(spark):
    rows = spark.range(60_000).select(F.col("id"), F.sha2(F.greatest("id", F.lit(2_000)).cast("string").cast("binary"), 256).alias("digest"))
    found = possible_repeats(rows)
    assert found.where("id <= 2000 and not repeats").count() == 0
    assert found.where("id > 2000 and repeats").count() < 58_000 * 0.08
