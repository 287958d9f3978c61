"""Stages of the corpus pipeline."""

from __future__ import annotations

import corpus_pipeline
from ledgerlink.llm import jobs


def test_documents_stay_when_no_language_can_be_learned(spark):
    rows = [(i, "some words of text", None) for i in range(20)] + [(20, "1 2 3", None), (21, None, None), (22, "\u6587\u5b57", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r["doc_id"]: r["lang"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {i: "und" for i in [*range(20), 22]}


def test_labels_of_the_held_out_part_alone_keep_all_documents(spark):
    rows = spark.createDataFrame([(i, "some words of text") for i in range(40)], "doc_id long, text string").select("*", jobs.held_out().alias("unseen"))
    docs = rows.selectExpr("doc_id", "text", "if(unseen, 'en', null) AS lang")
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 40
