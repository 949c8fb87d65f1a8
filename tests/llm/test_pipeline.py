"""The way from raw documents to a training mix. All texts and personal data are made up for the test."""

from __future__ import annotations

import corpus_pipeline


def test_the_mix_holds_the_masked_texts(spark, tmp_path):
    words = lambda start: " ".join(f"word{start + i}" for i in range(100))
    # Documents 7 share their id, source and size, and differ in their texts.
    texts = [(i, f"{words(1000 * i)} write to person{i}@mail.example today", "ab"[i % 2]) for i in range(6)]
    texts += [(7, f"{words(1000 * i)} write to other{i}@mail.example today", "a") for i in (7, 8)]
    docs = spark.createDataFrame([(i, t, "en", s, len(t)) for i, t, s in texts], "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, words(3000))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mix = corpus_pipeline.run(spark, str(tmp_path))
    assert mix.columns == [*docs.columns, "size", "source_size", "target", "taken"]
    rows = mix.collect()
    want = {(i, f"{t.split(' write')[0]} write to <email> today", s) for i, t, s in texts if i != 3}
    assert {(r.doc_id, r.text, r.source) for r in rows} == want and len(rows) == 7
    assert all(r.n_chars == len(r.text) and r.size == 104 and 0 < r.taken <= 2 * r.size for r in rows)
