"""The corpus pipeline on a small table of made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    rnd = random.Random(8)

    def prose():
        return " ".join(f"word{rnd.randrange(10**6)}" for _ in range(120)) + "."

    clean = [prose() for _ in range(6)]
    rows = [(i, text) for i, text in enumerate(clean)] + [(20, clean[0]), (21, None), (22, ""), (23, "home | " * 90)]
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # A copy loses all its lines to the first document; what is left of it is the end mark alone.
    assert {p.id for p in pieces if p.doc_tokens > 1} == set(range(6))
    assert {p.id for p in pieces if p.doc_tokens == 1} <= {20}
