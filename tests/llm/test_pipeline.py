"""All stages over a small corpus with planted junk, copies and benchmark passages."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import prose


def test_planted_documents_go_and_clean_ones_stay(spark, tmp_path):
    """All texts are made for the test."""
    junk = lambda seed: prose(seed, 120).upper().replace(" ", "!! $$$ ")
    item = prose(7000, 14)
    docs = [(i, prose(i, 120)) for i in range(150)] + [(i, junk(i)) for i in range(150, 300)]
    near = prose(3, 120).split()
    near[60] = "changed"
    docs += [(1000, prose(2, 120)), (1001, " ".join(near)), (1002, f"{prose(1002, 60)} {item} {prose(1003, 60)}")]
    docs += [(5, prose(2, 120)), (1004, prose(1004, 120)), (1005, junk(1005))]  # id 5 has a text of its own as well
    frame = spark.createDataFrame([(*d, "en") for d in docs], "doc_id long, text string, digest string")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 150)) for i in range(300) if i != 5]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "text", "digest", "token_ids", "decoded"]
    rows = result.collect()
    assert sorted(r.doc_id for r in rows) == [*range(150), 1004]
    assert next(r.text for r in rows if r.doc_id == 5) == prose(5, 120)
    assert all(len(r.token_ids) >= 4 * 120 for r in rows)
