"""Token files for training: documents as arrays of token ids in ORC, in document order.

ORC keeps whole-number columns run-length encoded in stripes that tasks read side by side.  Row indexes and a Bloom
filter on the document id let a lookup skip stripes and row groups without reading their tokens.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Encoded pieces that a worker remembers; beyond that it starts anew.
REMEMBERED = 1_000_000
#: Longer pieces are forgotten after their block of texts.
LONGEST = 64
#: Texts encoded together.
BLOCK = 200
_LETTERS = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-ɏ"
_DIGITS = "0-9\xb2\xb3\xb9\xbc-\xbe"
#: Texts of these characters only are cut here, where byte-level tokenizers cut them; the library cuts all others.
_COMMON = re.compile("[\t-\r -~\xa1-ɏ]*")
_PIECES = re.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?[{_LETTERS}]+| ?[{_DIGITS}]+| ?[^\s{_LETTERS}{_DIGITS}]+|\s+(?!\S)|\s+")
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


class PieceEncoder(dict):
    """A byte-level tokenizer that remembers the ids of pieces it has seen, as packed 4-byte integers."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark keeps the cores busy
        self.library = Tokenizer.from_file(path)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        ids = self.library.get_vocab()
        self.sizes = np.zeros(max(ids.values()) + 1, np.int64)  # bytes that an id stands for
        self.sizes[list(ids.values())] = [len(t) for t in ids]

    def packed(self, texts: list[str]) -> list[bytes]:
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def packed_words(self, words: list[str]) -> list[bytes]:
        """Ids of words that each open with a space: the library cuts the joined text at just these spaces."""
        [ids] = self.library.encode_batch_fast(["".join(words)], add_special_tokens=False)
        ids = np.array(ids.ids, "<u4")
        ends = np.cumsum([len(w.encode()) for w in words])
        at = [0, *(4 * np.searchsorted(np.cumsum(self.sizes[ids]), ends, "right")).tolist()]
        data = ids.tobytes()
        return [data[low:high] for low, high in zip(at, at[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts, equal to what the library gives for them."""
        common = [_COMMON.fullmatch(t) and not any(s in t for s in self.special) for t in texts]
        pieces = [_PIECES.findall(t) if c else None for t, c in zip(texts, common)]
        if len(self) >= REMEMBERED:
            self.clear()
        words, others = [], []
        for p in {p for found in pieces if found for p in found if p not in self}:
            (words if p[0] == " " and p[1:].isalpha() else others).append(p)
        new = dict(zip(words + others, self.packed_words(words) + self.packed(others)))
        self.update(new)
        rest = iter(self.packed([t for t, c in zip(texts, common) if not c]))
        ids = [next(rest) if p is None else b"".join(map(self.__getitem__, p)) for p in pieces]
        for p in new:
            if len(p) > LONGEST:
                del self[p]
        return ids


@lru_cache(maxsize=1)
def encoder(path: str) -> PieceEncoder:
    """The worker's encoder, with what it remembers from earlier tasks."""
    return PieceEncoder(path)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def write_tokens(docs: DataFrame, folder: str, path: str | None = None, end: int = 0) -> None:
    """Encode whole texts (null: empty), close each with the id ``end`` and write ORC files in ascending doc_id order.

    Columns: doc_id, tokens (array of int), n_tokens, part (number of the file's task, ascending with doc_id) and
    before (tokens of earlier documents in that part).  Null ids come first; repeated ids stay rows of their own.
    """
    file = path or default_vocabulary()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, before = encoder(file), TaskContext.get().partitionId(), 0
        close = np.array([end], "<u4").tobytes()
        for batch in batches:
            for low in range(0, len(batch), BLOCK):
                block = batch.slice(low, BLOCK)
                ids = [i + close for i in coder.encode([t or "" for t in block.column("text").to_pylist()])]
                counts = np.array([len(i) // 4 for i in ids], np.int64)
                at = np.concatenate([[0], np.cumsum(counts)])
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                columns = [block.column("doc_id"), pa.ListArray.from_arrays(pa.array(at, pa.int32()), values)]
                columns += [pa.array(counts), pa.array(np.full(len(ids), part, np.int32)), pa.array(before + at[:-1])]
                before += int(at[-1])
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "tokens", "n_tokens", "part", "before"])

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    encoded = ordered.sortWithinPartitions("doc_id", "text").mapInArrow(
        encode, "doc_id long, tokens array<int>, n_tokens long, part int, before long"
    )
    encoded.write.options(**ORC_OPTIONS).orc(folder)


def packed_crc32(tokens: Column) -> Column:
    """Unsigned CRC-32 of an array of ids as little-endian 4-byte integers."""

    @F.arrow_udf("long")
    def crc(arrays: pa.Array) -> pa.Array:
        values, at = arrays.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False), arrays.offsets.to_numpy()
        data = memoryview(np.ascontiguousarray(values)).cast("B")
        return pa.array([zlib.crc32(data[4 * low : 4 * high]) for low, high in zip(at, at[1:])], pa.int64())

    return crc(tokens)


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """What the files in ``folder`` hold: doc_id, start (tokens before the document), n_tokens and the ids' CRC-32.

    Only sizes are summed over parts; the running total has one row for each part.
    """
    rows = spark.read.orc(folder)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("first"))
    checked = rows.select("doc_id", "part", "before", "n_tokens", packed_crc32(F.col("tokens")).alias("ids_crc32"))
    return checked.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )
