"""The stages on a small made-up corpus with odd rows, one after the other."""

from __future__ import annotations

import os

import corpus_pipeline
from hypemeter.plans.scratch import scratch_path

LONG = " ".join(f"word{i}" for i in range(60))
LEAK = " ".join(f"quiz{i}" for i in range(30))


def _tables(spark, docs):
    folder = scratch_path(spark, "corpus")
    columns = "doc_id long, text string, lang string, source string, n_chars long, toxicity string"
    frame = spark.createDataFrame([(i, t, None, "s", None, "x") for i, t in docs], columns)
    frame.write.parquet(os.path.join(folder, "documents.parquet"))
    labels = [(i, 0, int("nastyword" in (t or ""))) for i, t in docs]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    items = [(1, LEAK), (2, None), (3, "")] if docs else []
    spark.createDataFrame(items, "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    return folder


def test_stages_take_effect(spark):
    docs = [(i, f"plain{i} text{i} about{i} matter{i} number{i} end") for i in range(100)]
    docs += [(200 + i, f"you{i} are a{i} nastyword{i % 3}x really{i}") for i in range(60)]
    docs += [(300, LONG), (301, LONG), (302, LONG + " more"), (303, None), (304, ""), (305, None), (305, None)]
    docs += [(400, "before it " + LEAK + " after"), (500, "write to someone@mail.example.com today")]
    folder = _tables(spark, docs)
    frame, kept = spark.read.parquet(folder + "/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        frame = stage(spark, frame, folder)
        assert frame.columns == corpus_pipeline.COLUMNS
        kept.append({r.doc_id: r.text for r in frame.collect()})
    clean = {*range(100), 300, 303, 304, 305, 500}
    assert set(kept[0]) == clean | {301, 302, 400}
    assert set(kept[1]) == clean | {400}
    assert set(kept[2]) == set(kept[3]) == clean
    assert kept[3][500] == "write to [email] today"
    packed = corpus_pipeline.STAGES[-1][1](spark, frame, folder).collect()
    assert sorted(r.doc_id for r in packed) == sorted(clean)


def test_empty_corpus(spark):
    assert corpus_pipeline.run(spark, _tables(spark, [])).count() == 0


def test_missing_and_repeated_ids(spark):
    own = [" ".join(f"own{i}x{k}" for k in range(20)) for i in range(4)]
    docs = [(None, own[0]), (None, own[1]), (7, own[2]), (7, own[3]), (None, None), (8, None)]
    copies = [(None, LONG), (7, LONG + " more"), (3, LONG), (3, LONG)]
    leaks = [(None, "before " + LEAK), (7, "other " + LEAK + " words that follow it here and go on for long enough")]
    folder = _tables(spark, docs + copies + leaks)
    frame = spark.read.parquet(folder + "/documents.parquet")
    for stage, kept in (
        (corpus_pipeline.drop_near_duplicates, [*docs, (3, LONG), *leaks]),
        (corpus_pipeline.drop_benchmark_leaks, [*docs, (3, LONG)]),
    ):
        frame = stage(spark, frame, folder)
        assert sorted(map(str, kept)) == sorted(str((r.doc_id, r.text)) for r in frame.collect())
