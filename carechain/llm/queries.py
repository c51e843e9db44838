"""Queries that apply the operators of this package to whole tables: functions of ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carechain.context import work_dir
from carechain.llm import alignment, bpe, contamination, language_model, licenses, quality, shards, token_files, vector_copies, warc


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def model_loss_difference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents read like the good ones?"""
    return language_model.score_documents(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which embeddings of one label are near copies of each other?"""
    return vector_copies.linked_vectors(table(spark, base_dir, "embeddings"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are good text?"""
    return quality.score_documents(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents repeat passages of the benchmark?"""
    return contamination.contamination_report(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where does each document go when the corpus is cut into 24 shards?"""
    return shards.shard_documents(table(spark, base_dir, "documents"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What do the archives hold for each crawled page?"""
    return warc.archive_pages(table(spark, base_dir, "pages"), work_dir(spark, "warc"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids and decoded text of each document, as digests."""
    return bpe.encoding_digests(table(spark, base_dir, "documents"))


def training_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where does each document stand in the stream of training tokens?"""
    folder = f"{work_dir(spark, 'tokens')}/orc"
    token_files.write_tokens(table(spark, base_dir, "documents"), folder)
    return token_files.token_index(spark, folder)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which licences does each document name?"""
    return licenses.license_labels(table(spark, base_dir, "documents"))


def aligned_tokenizers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where do the tokens of two vocabularies end together in each document, and how usual are these pairs?"""
    return alignment.align_tokenizers(table(spark, base_dir, "documents"))
