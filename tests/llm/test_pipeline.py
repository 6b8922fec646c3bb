"""All stages of the corpus pipeline on documents with nulls, repeated rows and odd texts."""

from __future__ import annotations

import corpus_pipeline


def test_all_stages(spark, odd_dir):
    docs = {}
    for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect():
        docs.setdefault(r["doc_id"], []).append(r["text"])
    encoded = corpus_pipeline.run(spark, odd_dir).collect()
    assert encoded and {r["doc_id"] for r in encoded} <= set(docs)
    assert all(r["n_ids"] == len(r["ids"]) > 0 for r in encoded)
    assert all(any(c.isalpha() for text in docs[r["doc_id"]] for c in text or "") for r in encoded)
    # A text comes more than once only under the id that was kept for it.
    owners = {}
    for r in encoded:
        assert owners.setdefault(tuple(r["ids"]), r["doc_id"]) == r["doc_id"]
