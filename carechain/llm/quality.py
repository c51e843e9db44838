"""Quality classifier by compression: which of two dictionaries, of good and of bad text, packs a document smaller?

Each text is compressed twice in small blocks, so that the dictionary and not the text's own beginning decides, all
the way to its end.  The difference of both sizes, as a share of the text's, becomes a probability by logistic
regression on labelled texts that the dictionaries have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carechain.llm.words import column_bytes

#: Labelled documents of each class that a model is fitted on at most.
SAMPLE_ROWS = 3000
#: Characters of one document that a dictionary is made from at most; it has room for 112 kB in all.
SAMPLE_CHARS = 4096
DICTIONARY_BYTES = 112 << 10
BLOCK_BYTES = 1024
#: A document is good from this score on.
THRESHOLD = 0.7
#: A filter that drops documents spares the doubtful ones.
REJECTED_BELOW = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Both dictionaries, and the weights that turn a text's evidence into a probability."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def packers(self) -> list[zstandard.ZstdCompressor]:
        bare = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
        return [zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d), **bare) for d in (self.good, self.bad)]


def evidence(data: memoryview, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> tuple[float, float, float]:
    """How much smaller the good dictionary packs the whole text, as a share of its size; how short it is; and 1.

    A text of a few words packs alike with both, so its shortness, from 0 to 1, decides what to make of that.
    """
    with_good = with_bad = 0
    for at in range(0, len(data), BLOCK_BYTES):
        block = data[at : at + BLOCK_BYTES]
        with_good += len(good.compress(block))
        with_bad += len(bad.compress(block))
    return (with_bad - with_good) / max(len(data), 1), 1 / (1 + len(data) / 20), 1.0


def dictionary(texts: list[bytes]) -> bytes:
    """A zstandard dictionary of what recurs in the texts, or their plain content when they are too few to train one."""
    blocks = [t[at : at + BLOCK_BYTES // 2] for t in texts for at in range(0, len(t), BLOCK_BYTES // 2)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts)[-DICTIONARY_BYTES:]


def logistic(rows: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, ...]:
    """Weights of a logistic regression, by Newton's method with a light pull towards 0."""
    weights, pull = np.zeros(rows.shape[1]), 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        curve = (rows.T * (p * (1 - p))) @ rows + pull * np.eye(len(weights))
        weights += np.linalg.solve(curve, rows.T @ (y - p) - pull * weights)
    return tuple(weights.tolist())


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on documents that ``labels`` (doc_id, quality 0 or 1) names: ``rows`` of each class at most, by hash of id.

    Half of them give the dictionaries, with up to ``SAMPLE_CHARS`` characters each from a place that the hash picks.
    The others are measured whole, where they are stored, for the regression; a class without such documents is
    measured on those of its dictionary.  Without labelled documents of both classes every score is 0.5.
    """
    key = F.xxhash64(F.lit("fit"), F.col("doc_id"))
    marked = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = [marked.where(F.col("quality") == q).orderBy(key, "doc_id").limit(rows) for q in (0, 1)]
    few = F.broadcast(chosen[0].union(chosen[1]))  # 2 * rows ids and labels
    known = docs.where("text is not null and text != ''").join(few, "doc_id").select(key.alias("key"), "quality", "text")
    first_half = F.col("key") % 2 == 0
    start = F.pmod("key", F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1).cast("int") + 1
    sample = known.where(first_half).select("key", "quality", F.substring(F.col("text"), start, F.lit(SAMPLE_CHARS)).alias("text")).collect()
    sample.sort(key=lambda r: (r["key"], r["text"]))
    split = {q: [r["text"].encode() for r in sample if r["quality"] == q] for q in (0, 1)}
    model = QualityModel(*(dictionary(split[q]) if split[q] else b"none" for q in (1, 0)))
    measured = known.select("quality", first_half.alias("seen"), text_evidence(F.col("text"), model).alias("evidence")).collect()
    measured.sort(key=lambda r: (r["quality"], r["evidence"]))
    unseen = [r for q in (0, 1) for r in ([r for r in measured if r["quality"] == q and not r["seen"]] or [r for r in measured if r["quality"] == q])]
    if len({r["quality"] for r in unseen}) < 2:
        return QualityModel(b"none", b"none")
    return QualityModel(model.good, model.bad, logistic(np.array([r["evidence"] for r in unseen]), np.array([r["quality"] for r in unseen], float)))


def text_evidence(text: Column, model: QualityModel) -> Column:
    """The :func:`evidence` of whole texts."""
    shared = shared_model(model)

    @F.arrow_udf("array<double>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        packers = shared.value.packers()
        for batch in batches:
            raw, at = column_bytes(batch)
            data = memoryview(raw)
            yield pa.array([evidence(data[a:b], *packers) for a, b in zip(at, at[1:])], pa.list_(pa.float64()))

    return measure(text)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability from 0 to 1 that a text is good.  Null counts as an empty text."""
    shared = shared_model(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fitted = shared.value
        packers = fitted.packers()
        for batch in batches:
            raw, at = column_bytes(batch)
            data = memoryview(raw)
            rows = np.array([evidence(data[a:b], *packers) for a, b in zip(at, at[1:])]).reshape(-1, 3)
            yield pa.array(1 / (1 + np.exp(-np.clip(rows @ fitted.weights, -500, 500))))

    return score(text)


def shared_model(model: QualityModel) -> Broadcast:
    """Hand the model, a quarter of a megabyte, to all tasks once."""
    return SparkSession.active().sparkContext.broadcast(model)


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, by CRC-32, that models are not fitted on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score whole documents: doc_id, held_out, score, and predicted (1 from a score of 0.7 on, else 0)."""
    model = fit(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
