"""The stages from raw documents to training sequences."""

from __future__ import annotations

from pathlib import Path

import corpus_pipeline
from tagroll.llm.mixing import mix_sources
from tagroll.session import stored


def test_mixed_documents_are_written_in_the_order_of_the_schedule(spark):
    rows = [(i, f"some text {i}", "big" if i % 5 else "small") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    places = {}
    for r in mix_sources(docs).orderBy("mix_position").collect():
        places.setdefault(r.doc_id, []).append(r.mix_position)
    assert max(map(len, places.values())) == 2
    written = stored(corpus_pipeline.mix(spark, docs, ""), "mixed")
    files = sorted(written.inputFiles())
    order = [places[r.doc_id].pop(0) for f in files for r in spark.read.parquet(f).collect()]
    assert order == sorted(order) and not any(places.values())


def test_sequence_ids_follow_the_schedule_over_files_of_any_size(spark, scratch):
    """Spark reads large files first; the sequences keep the order of the schedule."""
    sizes, file_of = [1, 50, 300, 5, 120], {}
    for k, size in enumerate(sizes):
        rows = [(1000 * k + i, f"a text of file {k} with words {i} " * 40, "s") for i in range(size)]
        file_of |= {r[0]: k for r in rows}
        spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1).write.parquet(f"{scratch}/{k}")
        name = next(Path(scratch, str(k)).glob("part-*.parquet"))
        Path(scratch, "all").mkdir(exist_ok=True)
        Path(scratch, "all", f"part-{k:05d}.parquet").write_bytes(name.read_bytes())
    got = corpus_pipeline.pack(spark, spark.read.parquet(f"{scratch}/all"), "").toPandas()
    got["file"] = got.doc_id.map(file_of)
    assert got.groupby("sequence_id").file.nunique().max() == 1 and got.start.eq(0).sum() == sum(sizes)
    assert got.sort_values("sequence_id").file.is_monotonic_increasing
    assert (got.ids.map(len).groupby(got.sequence_id).sum() // 4).map(lambda n: n & (n - 1) == 0).all()


def test_every_stage_and_the_whole_run(spark, data_dir):
    """Each stage but the last keeps the columns of documents and only drops or shortens
    them; the last holds every id of what it was given once."""
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, texts = docs.columns, {r.doc_id: r.text for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stored(stage(spark, docs, folder), "stage")
        ids = [r.doc_id for r in after.collect()]
        assert after.columns == columns and ids and set(ids) <= {r.doc_id for r in docs.collect()}
        if name != "mixing sources to target weights":
            assert len(ids) == len(set(ids))
        if name in ("quality classifier", "n-gram Jaccard join"):
            assert all(r.text == texts[r.doc_id] for r in after.collect())
        docs = after
    pieces = corpus_pipeline.run(spark, folder).toPandas()
    assert len(pieces[pieces.start == 0]) == docs.count()
    length = pieces.ids.map(len) // 4
    assert length.sum() == pieces[pieces.start == 0].doc_tokens.sum()
