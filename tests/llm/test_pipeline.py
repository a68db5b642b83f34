"""The corpus pipeline on the smallest tables, stage by stage."""

from __future__ import annotations

import os

import sentencepiece

import corpus_pipeline
from toxtrend.llm import jobs


def test_stages_hand_on_documents_and_end_in_token_ids(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    docs = jobs.documents(spark, tables)
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        folder = f"{scratch}/{name.replace(' ', '-')}"
        stage(spark, docs, tables).write.parquet(folder)
        docs = spark.read.parquet(folder)
        assert docs.columns == columns
        if name != "mixing":
            assert 0 < docs.count() <= before
            before = docs.count()
    texts = sorted((r["doc_id"], r["text"] or "") for r in docs.select("doc_id", "text").collect())
    found = sorted((r["doc_id"], r["ids"]) for r in corpus_pipeline.STAGES[-1][1](spark, docs, tables).collect())
    library = sentencepiece.SentencePieceProcessor(model_proto=jobs.piece_model())
    assert found == [(i, library.encode(text)) for i, text in texts]
