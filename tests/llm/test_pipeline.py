"""The corpus pipeline, stage by stage on the stored tables."""

from __future__ import annotations

import corpus_pipeline
from churnlab.llm import decontamination, neardup, quality


def test_stages_keep_columns_and_take_effect(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    benchmark = spark.read.parquet(f"{sf0001}/benchmark.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    before = set(texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001).persist()
        assert kept.columns == docs.columns, name
        ids = {r.doc_id for r in kept.select("doc_id").collect()}
        assert ids <= before, name
        docs, before = kept, ids
    assert 0 < len(before) < len(texts)
    assert quality.keep_good(docs).count() == len(before)
    assert neardup.one_of_each(docs).count() == len(before)
    assert decontamination.leaks(docs, benchmark).count() == 0


def test_the_mix_is_as_large_as_what_it_is_made_of(spark, sf0001):
    mixed = corpus_pipeline.run(spark, sf0001)
    again = corpus_pipeline.run(spark, sf0001)
    assert sorted(map(tuple, mixed.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    assert all(len(r.text.split()) == r.n_words for r in mixed.collect())
