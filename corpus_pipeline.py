"""From raw documents to training tokens: drop bad text, near copies and benchmark passages, then encode the rest.

Each stage takes ``(spark, docs, sf_dir)``, works on all documents that the stage before it kept and returns a table.
All but the last keep the documents' columns as they are.  ``sf_dir`` holds the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carechain.llm import bpe, contamination, near_copies, quality
from carechain.llm.links import stored
from carechain.llm.queries import table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier, fitted on the labelled ones among them, takes for good."""
    model = quality.fit(docs, table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score(F.col("text"), model) >= quality.REJECTED_BELOW)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of equal texts and near copies.

    Rows go by id and text, so a text of its own stays when its id also names a copy.
    """
    copies = near_copies.copy_classes(docs).where("not kept").alias("copies")
    rows = docs.alias("rows")
    same = (F.col("rows.doc_id") == F.col("copies.doc_id")) & (near_copies.text_digest(F.col("rows.text")) == F.col("copies.digest"))
    return rows.join(copies, same, "left_anti")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row, or all of a shorter item, of the benchmark."""
    found = contamination.benchmark_matches(F.col("text"), table(spark, sf_dir, "benchmark"))
    return docs.where(F.size(found["matches"]) == 0)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ids, as packed 4-byte integers, and what they decode to."""
    encoded = bpe.tokens(F.col("text"))
    return docs.withColumn("tokens", encoded).select(
        *[c for c in docs.columns if c not in ("tokens", "token_ids", "decoded")],
        F.col("tokens.ids").alias("token_ids"),
        F.col("tokens.decoded").alias("decoded"),
    )


STAGES = [
    ("quality classifier", keep_good_text),
    ("near copies", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_passages),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written to the shared folder and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
