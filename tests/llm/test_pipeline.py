"""Stages of the corpus pipeline that drop copies, on small made-up documents."""

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept_id int"    # the last clashes by name
TEXT = "one two three four five six seven eight nine ten"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", None, 1, 0) for i, t in rows], SCHEMA)


def test_one_document_of_each_group_of_copies_goes_on(spark):
    docs = table(spark, [(3, TEXT), (1, TEXT), (1, TEXT), (2, "other"), (4, None), (5, ""), (None, "no id")])
    kept = corpus_pipeline.without_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == [(0, "no id"), (1, TEXT), (2, "other"), (4, None)]
    kept = corpus_pipeline.without_near_copies(spark, docs.where("doc_id <> 1"), "")
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {2, 3, 4}


def test_no_documents(spark):
    none = table(spark, [])
    assert corpus_pipeline.without_copies(spark, none, "").collect() == []
    assert corpus_pipeline.without_near_copies(spark, none, "").collect() == []
