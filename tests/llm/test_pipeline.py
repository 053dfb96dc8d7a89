"""The corpus pipeline on made-up documents, odd rows included."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def run_on(spark, docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_pipeline(spark, odd_docs, tmp_path):
    personal = "write to jane.doe@example.com about the river and the old stone bridges in the hills"
    repeated = odd_docs.orderBy(F.desc("doc_id")).first().text
    rows = [(900, personal, "en", "s1"), (901, repeated, "en", "s1"), (901, repeated, "en", "s1")]
    docs = odd_docs.select("doc_id", "text", "lang", "source").union(spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string")).withColumn("n_chars", F.length("text").cast("long"))
    mixed = run_on(spark, docs, tmp_path).collect()
    assert mixed and all(r.text and r.n_tokens > 0 for r in mixed)
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert not {r.doc_id for r in mixed} & {i for i, t in texts.items() if not (t or "").strip()}
    copies = [i for i, t in texts.items() if t == repeated]
    assert len({r.doc_id for r in mixed} & set(copies)) <= 1
    assert not any("jane.doe@example.com" in r.text for r in mixed)


def test_pipeline_of_no_documents(spark, odd_docs, tmp_path):
    empty = odd_docs.select("doc_id", "text", "lang", "source", F.lit(1).cast("long").alias("n_chars")).limit(0)
    assert run_on(spark, empty, tmp_path).count() == 0
