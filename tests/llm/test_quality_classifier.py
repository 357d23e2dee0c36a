from __future__ import annotations

from pyspark.sql import functions as F

from courtcast.llm.quality_classifier import fit_quality_model, score_quality


def test_words_alone_tell_quality(spark):
    # Made up: all texts have the same shape, and only their words differ.
    def text(i):
        words = "pill loan free spin gold" if i % 2 else "tree road book city rain"
        return " ".join(words.split()[(i + k * k) % 5] + "es"[(i // 5 + k) % 2] for k in range(60)) + "."

    docs = spark.createDataFrame([(i, text(i)) for i in range(200)], "doc_id long, text string")
    labels = docs.select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    scored = score_quality(docs, fit_quality_model(docs, labels)).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in scored)
