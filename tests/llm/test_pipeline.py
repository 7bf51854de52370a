"""The corpus pipeline from documents to tokens."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import documents, prose


def test_stages_keep_clean_documents(spark, scratch):
    # The insult is a made-up word.
    texts = [t + "\nsubscribe now\n" + t[:20] for t in prose(60, 21, 60)]
    texts += [f"{t} blorkish fool" for t in prose(20, 22)]
    docs = documents(spark, texts)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 60)) for i in range(80)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    stages = dict(corpus_pipeline.STAGES)
    harmless = stages["toxicity"](spark, docs, scratch)
    assert harmless.columns == docs.columns and {r.doc_id for r in harmless.collect()} == set(range(60))
    lines = stages["line dedup"](spark, harmless, scratch)
    assert lines.columns == docs.columns and not [r for r in lines.collect() if "subscribe" in r.text]
    assert corpus_pipeline.run(spark, scratch).filter("n_tokens > 0").count() > 30
