"""Exact counts of all word n-grams of a corpus, brought to the texts that hold them.

Texts are dealt by id into slices of a few megabytes.  A slice sends its different n-grams, as packed arrays, to the
parts that own them by hash.  A part adds up what all slices sent and answers each with the sums of its n-grams, in the
order of the question.  So no step holds the n-grams of the whole corpus, none is left out for being rare, and one that
every text has costs a single entry for each slice.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carechain.llm.words import Words

#: Text bytes of a slice, and text bytes whose n-grams one part adds up.
SLICE_BYTES, PART_BYTES = 2 << 20, 8 << 20
#: Bytes of a hash that tell the n-grams of a part from each other: one in a million shares them with another.
KEY_BYTES = 5
_KEY_BITS = np.uint64(8 * KEY_BYTES)


def packed(values: np.ndarray, width: int = 8) -> bytes:
    """The low ``width`` bytes of whole numbers, first all lowest bytes, then all second ones: small numbers compress well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(raw: bytes, width: int = 8) -> np.ndarray:
    out = np.zeros((len(raw) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(raw, np.uint8).reshape(width, -1).T
    return out.view("<u8").ravel().astype(np.int64)


def coded(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Short form of n-gram hashes: the part that counts the n-gram, and the low bytes that name it there."""
    low = hashes & ((np.uint64(1) << _KEY_BITS) - np.uint64(1))
    return (hashes >> _KEY_BITS) % np.uint64(parts) << _KEY_BITS | low


def in_slices(docs: DataFrame, size: int) -> DataFrame:
    """Add the ``slice`` of each row, by doc_id; ``size`` is the bytes of all texts."""
    own = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))  # rows without an id are not all one slice
    return docs.withColumn("slice", F.pmod(F.xxhash64(own), F.lit(size // SLICE_BYTES + 1)))


def with_counts(
    docs: DataFrame,
    size: int,
    ngrams: Callable[[pa.Table], tuple[Words, np.ndarray]],
    use: Callable[..., pa.Table],
    schema: str,
    sums: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Apply ``use`` to the rows of each slice, and to a function that looks up the corpus's counts of their n-grams.

    ``ngrams`` gives the n-gram hashes of a slice's texts, and whether each belongs to a marked text.  The function
    that ``use`` gets takes these hashes, all of them, and returns two counts for each: in all texts and in marked ones.
    ``sums`` makes whole numbers of different n-grams (short forms, which keep the lowest bit of a hash) and their
    counts; ``use`` gets them, added up over all n-grams of the corpus, as its third argument.
    """
    parts = size // PART_BYTES + 1
    none = sums(np.zeros(0, np.int64), np.zeros((0, 2), np.int64)) if sums else None

    def ask(table: pa.Table) -> pa.Table:
        found, marks = ngrams(table)
        codes, place = np.unique(coded(found.hashes, parts), return_inverse=True)
        counts = [np.bincount(place, weights, len(codes)) for weights in (None, marks)]
        owner = (codes >> _KEY_BITS).astype(np.int64)
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        cuts = list(zip(starts, np.append(starts[1:], len(codes))))
        columns = {"part": pa.array(owner[starts], pa.int64()), "slice": pa.array([table["slice"][0].as_py()] * len(starts), pa.int64())}
        for name, values, width in (("keys", codes, KEY_BYTES), ("n", counts[0], 4), ("marked", counts[1], 4)):
            columns[name] = pa.array([packed(values[a:b], width) for a, b in cuts], pa.binary())
        return pa.table(columns)

    def add_up(table: pa.Table) -> pa.Table:
        keys, *counts = (np.concatenate([unpacked(x, w) for x in table[c].to_pylist()]) for c, w in (("keys", KEY_BYTES), ("n", 4), ("marked", 4)))
        codes, place = np.unique(keys, return_inverse=True)
        found = sums(codes, np.stack([np.bincount(place, n).astype(np.int64) for n in counts], axis=1))
        return pa.table({"sums": pa.array([found.tolist()], pa.list_(pa.int64()))})

    def answer(table: pa.Table) -> pa.Table:
        keys, n, marked = ([unpacked(x, w) for x in table[c].to_pylist()] for c, w in (("keys", KEY_BYTES), ("n", 4), ("marked", 4)))
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        place = np.unique(np.concatenate(keys), return_inverse=True)[1]
        sums = [np.split(np.bincount(place, np.concatenate(counts))[place], cuts) for counts in (n, marked)]
        answers = [pa.array([packed(x) for x in column], pa.binary()) for column in sums]
        return pa.table([table["part"], table["slice"], *answers], ["part", "slice", "n", "marked"])

    def apply(table: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("part")

        def look_up(hashes: np.ndarray) -> np.ndarray:
            place = np.unique(coded(hashes, parts), return_inverse=True)[1]
            sums = [np.concatenate([np.zeros(0, np.int64), *map(unpacked, answers[c].to_pylist())]) for c in ("n", "marked")]
            return np.stack(sums, axis=1)[place]

        if not sums:
            return use(table, look_up)
        return use(table, look_up, np.array(answers["sums"][0].as_py()) if len(answers) else none)

    placed = in_slices(docs, size)
    asked = placed.groupBy("slice").applyInArrow(ask, "part long, slice long, keys binary, n binary, marked binary")
    answered = asked.groupBy("part").applyInArrow(answer, "part long, slice long, n binary, marked binary")
    if sums:
        of_parts = asked.groupBy("part").applyInArrow(add_up, "sums array<long>")
        of_all = of_parts.agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(len(none))]).alias("sums"))
        answered = answered.crossJoin(F.broadcast(of_all))  # one row
    return placed.groupBy("slice").cogroup(answered.groupBy("slice")).applyInArrow(apply, schema)
