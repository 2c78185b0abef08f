"""The corpus pipeline on documents with every oddity, and on none."""

from __future__ import annotations

import os

import corpus_pipeline


def test_pipeline_of_odd_and_no_documents(spark, odd_docs, no_docs, scratch):
    clear = [(100 + i, f"The {w} cat sat on the mat and looked at the old dog by the door.", "en", "a", 7, "x") for i, w in enumerate(["red", "big", "shy"])]
    docs = odd_docs.unionByName(spark.createDataFrame(clear, odd_docs.schema)).withColumn("n_chars", odd_docs["shard"].cast("long"))
    for name, rows in (("odd", docs), ("none", docs.limit(0))):
        folder = os.path.join(scratch, name)
        rows.write.parquet(os.path.join(folder, "documents.parquet"))
        result = corpus_pipeline.run(spark, folder)
        found = result.collect()
        assert {"doc_id", "n_tokens", "ids", "decoded"} <= set(result.columns)
        assert all(r.n_tokens == len(r.ids) // 4 for r in found)
        assert bool(found) == (name == "odd")
