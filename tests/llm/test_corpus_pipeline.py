"""The stages of the corpus pipeline, one after the other, on small tables."""

from __future__ import annotations

import corpus_pipeline
from scorelens.llm.steps import stored
from tests.llm.rows import documents, odd_documents, sentences


def test_stages_keep_clean_documents(spark):
    # The password is made up for the test.
    rows = [(i, sentences(i, 80), "xx", "web", 1) for i in range(100, 130)]
    rows += [(i + 100, t, *rest) for i, t, *rest in rows[:10]] + [(300, "password: hunter22 " + sentences(300, 80), "xx", "web", 1)]
    docs = documents(spark, odd_documents() + rows)
    at = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = at[name] = stored(stage(spark, docs, ""), name)
        assert name == "packing" or docs.columns == columns
    ids = lambda name: sorted(r.doc_id for r in at[name].filter("doc_id >= 100").collect())
    assert ids("language") == sorted(r[0] for r in rows)
    assert ids("near_duplicates") == ids("secrets") == [*range(100, 130), 300]
    assert at["language"].filter("text is null or trim(text) = ''").isEmpty()
    assert at["secrets"].filter("doc_id = 300").first().text.startswith("[secret] ")
    assert not at["packing"].isEmpty()


def test_stages_on_no_documents(spark):
    docs = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), "none")
        assert docs.isEmpty()


def test_documents_without_any_language_label_are_kept(spark):
    texts = [sentences(1, 80), "né", None, " ", "123"]
    docs = documents(spark, [(i, t, None, "web", 1) for i, t in enumerate(texts)])
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1]
