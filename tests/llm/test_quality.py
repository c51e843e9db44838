"""Accuracy on documents that the model never saw."""

from __future__ import annotations

import random

from carechain.llm import quality
from tests.llm.conftest import prose


def test_held_out_accuracy(spark, data_root):
    base = str(data_root / "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    scored = quality.score_documents(spark.read.parquet(f"{base}/documents.parquet"), labels)
    rows = scored.where("held_out").join(labels, "doc_id").where("quality is not null").select("predicted", "quality").collect()
    right = {q: [r.predicted == q for r in rows if r.quality == q] for q in (0, 1)}
    assert min(len(r) for r in right.values()) > 50
    assert sum(right[1]) / len(right[1]) > 0.95 and sum(right[0]) / len(right[0]) > 0.85


def test_the_end_of_a_long_text_counts(spark):
    """Made-up junk: the same words in capitals with signs behind them."""
    junk = lambda seed, n: " ".join(w.upper() + random.Random(seed).choice(["!!", "%%%"]) for w in prose(seed, n).split())
    docs = [(i, prose(i, 100)) for i in range(200)] + [(i, junk(i, 100)) for i in range(200, 400)]
    labels = spark.createDataFrame([(i, int(i < 200), 0) for i in range(400)], "doc_id long, quality int, toxic int")
    docs += [(1000, prose(5000, 2000) + junk(5001, 20_000)), (1001, prose(5002, 20_000))]
    scores = {r.doc_id: r for r in quality.score_documents(spark.createDataFrame(docs, "doc_id long, text string"), labels).collect()}
    assert scores[1000].score < 0.3 and scores[1001].score > 0.9


def test_odd_rows_and_no_labels(spark, odd_documents, no_documents):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.score for r in quality.score_documents(odd_documents, none).collect()} == {0.5}
    few = spark.createDataFrame([(5, 1), (8, 0), (4, None), (None, 1), (6, 1), (10, 0)], "doc_id long, quality int")
    rows = quality.score_documents(odd_documents, few).collect()
    assert len(rows) == odd_documents.count() and all(0 <= r.score <= 1 for r in rows)
    assert quality.score_documents(no_documents, few).count() == 0
