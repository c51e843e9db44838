"""Shards must be even, stable under growth and numbered without gaps."""

from __future__ import annotations

import zlib

import numpy as np

from carechain.llm import shards


def one_by_one(key: int, count: int) -> int:
    """Jump consistent hashing of one key in whole numbers."""
    at, jump = -1, 0
    while jump < count:
        at = jump
        key = (key * 2862933555777941757 + 1) % 2**64
        jump = int((at + 1) * (2**31 / ((key >> 33) + 1)))
    return at


def test_jump_equals_one_key_at_a_time():
    keys = np.random.default_rng(1).integers(0, 2**64, 3000, np.uint64)
    for count in (1, 2, 24, 1000):
        assert shards.jump(keys, count).tolist() == [one_by_one(int(k), count) for k in keys]
    moved = shards.jump(keys, 25) != shards.jump(keys, 24)
    assert set(shards.jump(keys, 25)[moved]) == {24} and 0.02 < moved.mean() < 0.06


def test_documents_get_gapless_slots(spark, odd_documents, odd_texts, monkeypatch):
    monkeypatch.setattr(shards, "ROWS_PER_PIECE", 3)
    rows = shards.shard_documents(odd_documents.drop("n_words"), 4).collect()
    assert sorted((r.size, r.text_crc32) for r in rows) == sorted(
        (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for _, t in odd_texts
    )
    by_shard: dict[int, list[int]] = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 4) and r.law == "key"
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())


def test_many_rows_and_none(spark, no_documents, monkeypatch):
    monkeypatch.setattr(shards, "ROWS_PER_PIECE", 100)
    rows = shards.assign_shards(spark.range(5000).withColumnRenamed("id", "doc_id"), "doc_id", 7).toPandas()
    assert (rows.groupby("shard").slot.agg(["min", "max", "nunique", "size"]).apply(lambda r: (r["min"], r["max"] + 1, r["nunique"]) == (0, r["size"], r["size"]), axis=1)).all()
    assert rows.groupby("shard").size().between(600, 830).all()
    assert shards.shard_documents(no_documents).count() == 0
