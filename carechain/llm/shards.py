"""Stable sharding with jump consistent hashing (Lamping and Veach, 2014).

The shard of a key depends on the key and the number of shards alone, so no table of ranges is kept, and adding a
shard moves only the keys that the new shard takes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task numbers in order to give every row its place in its shard.
ROWS_PER_PIECE = 50_000


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of every unsigned 64-bit key: follow the key's own random jumps until one leaves the range."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    found = np.zeros(len(keys), np.int32)
    live, state, at = np.arange(len(keys)), keys.astype(np.uint64), np.zeros(len(keys), np.int64)
    while len(live):
        found[live] = at
        state = state * np.uint64(2862933555777941757) + np.uint64(1)
        at = ((at + 1) * (2.0**31 / ((state >> np.uint64(33)).astype(np.float64) + 1.0))).astype(np.int64)
        stays = at < shards
        live, state, at = live[stays], state[stays], at[stays]
    return found


def shard_of(key: Column, shards: int) -> Column:
    """Shard number, from 0, of a key column of any type.  All null keys share one shard."""

    @F.arrow_udf("int")
    def shard(hashed: pa.Array) -> pa.Array:
        return pa.array(jump(hashed.to_numpy(zero_copy_only=False).view(np.uint64), shards))

    return shard(F.xxhash64(key))


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Give every row its ``shard``, its ``slot`` there (0, 1, 2, ...) and its ``grown_shard`` with one shard more.

    The other columns stay; columns of these three names are replaced.  Slots follow a hash of the key.  Rows are
    numbered within small pieces of each shard and the pieces' sizes are added up, so no task sees a whole shard.
    Repeated keys share a shard and get slots of their own.
    """
    rows = rows.drop("shard", "slot", "grown_shard")
    pieces = rows.count() // ROWS_PER_PIECE + 1
    others = [F.col(c) for c in rows.columns if c != key]
    placed = rows.select(
        "*",
        shard_of(F.col(key), shards).alias("shard"),
        shard_of(F.col(key), shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64(F.lit("piece"), F.col(key)), F.lit(pieces)).alias("_piece"),
    )
    earlier = Window.partitionBy("shard").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "_piece")
        .agg(F.count("*").alias("_rows"))
        .select("shard", "_piece", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy("shard", "_piece").orderBy(F.col(key), *others)
    return (
        placed.withColumn("_place", F.row_number().over(within) - 1)
        .join(starts, ["shard", "_piece"])
        .withColumn("slot", F.col("_start") + F.col("_place"))
        .drop("_piece", "_place", "_start")
    )


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Place documents by id: doc_id, size (UTF-8 bytes and 8 more), text_crc32, law, shard, slot, grown_shard.

    A null text counts as an empty one.  Other columns of ``docs`` are not looked at.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sized = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(sized, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard"
    )
