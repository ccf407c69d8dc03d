"""The corpus pipeline from documents to packed sequences, over a small folder of made-up tables."""

from __future__ import annotations

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder, documents):
    rng = random.Random(1)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))
    passage, text = prose(40), prose(120)
    texts = {1: text, 2: text, 3: f"{text} end", 4: passage, 5: "too short", 6: None, 7: f"{prose(60)} call 212-555-0123", 8: "buy now " * 50}
    rows = [(i, text, "en", "web", len(text or "")) for i, text in texts.items() if documents]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return texts


def test_each_stage_takes_effect(spark, tmp_path):
    texts = write_tables(spark, tmp_path, documents=True)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append((name, sorted(row["doc_id"] for row in docs.collect())))
    assert kept == [("quality", [1, 2, 3, 4, 7]), ("near_duplicates", [1, 4, 7]), ("decontamination", [1, 7]), ("personal_data", [1, 7])]
    changed = {row["doc_id"]: row["text"] for row in docs.collect()}
    assert changed[1] == texts[1] and changed[7] != texts[7] and changed[7][:300] == texts[7][:300]
    assert {row["doc_id"] for row in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {1, 7}


def test_a_corpus_without_documents(spark, tmp_path):
    write_tables(spark, tmp_path, documents=False)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
