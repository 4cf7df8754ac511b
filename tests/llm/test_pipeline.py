"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_named_like_their_results(spark, workdir):
    passage = " ".join(f"w{i}" for i in range(20))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    rows = [(1, "password=hunter22 here", "a", 5, "x"), (2, None, "b", 6, None), (3, "", None, None, "y"), (4, passage, "d", 8, "z")]  # made up
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, n_words int, item_ids string")
    clean = corpus_pipeline.drop_contaminated(spark, docs, workdir)
    assert clean.schema == docs.schema and sorted(map(tuple, clean.collect())) == rows[:3]
    safe = corpus_pipeline.redact_secrets(spark, docs, workdir)
    assert safe.columns == docs.columns
    assert sorted(map(tuple, safe.collect())) == [(1, "[secret] here", *rows[0][2:]), *rows[1:]]
