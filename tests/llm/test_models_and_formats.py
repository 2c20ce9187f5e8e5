"""Quality and language models on held-out texts, fingerprints, chat logs."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

from tagroll.llm.chat import fold_events, format_conversations, read_conversations
from tagroll.llm.fingerprints import fingerprint, likeness
from tagroll.llm.language import language, train_language_model
from tagroll.llm.quality import score_quality, train_quality_model
from tagroll.sources.tables import read_table


def test_quality_of_held_out_documents(spark, data_dir):
    docs, labels = (read_table(spark, f"{data_dir}/sf0.01", t) for t in ("documents", "labels"))
    model = train_quality_model(docs, labels.where("doc_id % 3 <> 0"))
    scored = score_quality(docs.withColumn("Quality_Score", F.lit("old")), model).join(labels.where("doc_id % 3 = 0 and quality is not null"), "doc_id")
    right, total = scored.select(F.sum((F.col("quality_accepted") == (F.col("quality") == 1)).cast("int")), F.count("*")).first()
    assert total > 80 and right / total > 0.95


def test_quality_of_odd_texts_and_without_labels(texts):
    docs = texts([(1, None), (2, ""), (3, " \n"), (4, "x" * 200_000), (4, "ok then")])
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("quality"))
    got = score_quality(docs, train_quality_model(docs, labels)).collect()
    assert len(got) == 5 and {r.quality_score for r in got} == {0.5}


def test_a_bounded_sample_keeps_the_share_of_each_label(texts):
    docs = texts([(i, f"some text {i}") for i in range(1000)])
    labels = docs.select("doc_id", F.expr("int(doc_id % 10 > 0)").alias("quality"))
    # Nine in ten are good: log-odds of 2.2.
    assert 1.7 < train_quality_model(docs, labels, most=200).intercept < 2.8


def test_languages_of_held_out_documents(spark, data_dir):
    docs = read_table(spark, f"{data_dir}/sf0.01", "documents")
    model = train_language_model(docs.where("doc_id % 3 <> 0"))
    found = docs.where("doc_id % 3 = 0 and lang is not null").select("lang", language(model).alias("found"))
    right, total = found.select(F.sum((F.col("found.lang") == F.col("lang")).cast("int")), F.count("*")).first()
    assert total > 80 and right / total > 0.95


def test_language_sample_is_full_for_rare_and_common_languages(texts, monkeypatch):
    from tagroll.llm import language as module
    monkeypatch.setattr(module, "TEXTS_PER_LANGUAGE", 20)
    monkeypatch.setattr(module, "fit", lambda bits, languages: languages)
    # Made-up rows: ids repeat, one language has fewer texts than the sample, one text has no id.
    docs = texts([(i % 1500, f"text {i}") for i in range(3000)] + [(None, "text")]).withColumn(
        "lang", F.expr("case when doc_id is null then 'none' when doc_id < 7 then 'rare' else 'common' end"))
    assert train_language_model(docs) == ["common"] * 20 + ["rare"] * 7


def test_texts_without_letters_have_no_language(texts):
    docs = texts([(1, None), (2, ""), (3, "12 __ !"), (4, "a"), (5, "12 é"), (6, "½ 12² Ⅷ ①")]).withColumn("lang", F.lit("xx"))
    model = train_language_model(docs)
    assert {r.doc_id: r.found.lang for r in docs.select("doc_id", language(model).alias("found")).collect()} == {1: "und", 2: "und", 3: "und", 4: "xx", 5: "xx", 6: "und"}
    empty = train_language_model(docs.limit(0))
    assert {r.found.lang for r in docs.select(language(empty).alias("found")).collect()} == {"und"}


def test_fingerprints_follow_edits(spark):
    pick = random.Random(2)
    made = lambda n: " ".join("".join(pick.choices("abcdefghij", k=7)) for _ in range(n))
    rows = []
    for words in (0, 3, 40, 400, 4000):
        text = made(words)
        rows.append((words, text, text[:len(text) * 2 // 3] + made(words)[:len(text) // 3], made(words)))
    rows.append((-1, None, "", made(30)))
    got = spark.createDataFrame(rows, "words int, text string, edited string, other string").select(
        "words", fingerprint("text").alias("own"), fingerprint("edited").alias("edited"), fingerprint("other").alias("other")).select(
        "*", likeness("own", "edited").alias("near"), likeness("own", "other").alias("far"), likeness("own", "own").alias("same")).collect()
    for r in got:
        assert r.same == 1.0
        if r.words >= 40:
            assert r.near > 0.4 and r.far < 0.2
    assert [r.near for r in got if r.words == -1] == [1.0]


def test_events_fold_into_final_messages(spark):
    # Made-up chat events.
    log = [(1, 0, "message", "user", "hi"), (1, 1, "message", "assistant", ""), (1, 2, "delta", None, "Hel"), (1, 3, "delta", None, "lo"),
           (1, 4, "regenerate", None, None), (1, 5, "delta", None, "Good "), (1, 6, "delta", None, "day"), (1, 7, "message", "user", "typo"),
           (1, 8, "edit", None, "fixed"), (2, None, "delta", None, "lost start"), (2, 1, "message", None, None)]
    events = spark.createDataFrame(log, "conv_id long, seq long, kind string, role string, text string").withColumn("at", F.lit("x"))
    got = {(r.conv_id, r.message): (r.role, r.text) for r in fold_events(events).collect()}
    assert got == {(1, 1): ("user", "hi"), (1, 2): ("assistant", "Good day"), (1, 3): ("user", "fixed"), (2, 0): (None, "lost start"), (2, 1): (None, "")}


def test_formatted_conversations_read_back(spark):
    # Made-up texts that hold the markup itself.
    hard = ["### user", "</turn>", "\n</turn>\n", r"\</turn>", "\\\\### a\\", "####", "", "é\n\n", "$1 \\$", None]
    rows = [(1, k, "assistant" if k % 2 else ("user", "a\nb %0A%", "### \\")[k % 3], t) for k, t in enumerate(hard)]
    messages = spark.createDataFrame(rows, "conv_id long, message long, role string, text string")
    got = read_conversations(format_conversations(messages)).first()
    assert [(t.role, t.text) for t in got.turns] == [(r, t or "") for _, _, r, t in rows]
    assert got.loss_text == "".join(t or "" for _, _, r, t in rows if r == "assistant")
    assert format_conversations(messages.limit(0)).count() == 0


def test_long_runs_of_backslashes_take_no_time(spark):
    text = "\\" * 1_000_000
    messages = spark.createDataFrame([(1, 1, "assistant", text + "###"), (1, 2, "user", text)], "conv_id long, message long, role string, text string")
    started = time.monotonic()
    got = read_conversations(format_conversations(messages)).first()
    assert time.monotonic() - started < 20 and [len(t.text) for t in got.turns] == [1_000_003, 1_000_000]


def test_repeated_training_rows_change_no_model(texts):
    rows = [(i, f"{'abc' if i % 2 else 'xyz'} {i} text") for i in range(60)]
    lang = F.when(F.col("doc_id") % 2 == 0, "x").otherwise("a")
    once, often = (train_language_model(texts(r).withColumn("lang", lang)) for r in (rows, rows * 5))
    assert (once.weights == often.weights).all() and once.languages == often.languages
    labels = texts(rows).select("doc_id", F.expr("int(doc_id % 2)").alias("quality"))
    once, often = (train_quality_model(texts(r), labels.union(labels)) for r in (rows, rows * 5))
    assert once.intercept == often.intercept
