"""Near copies of embeddings, found with an index of pivot permutations.

Some vectors serve as pivots, about as many as the square root of all.  Every vector is described by its nearest pivots
in order, and each pivot keeps a list of the vectors that name it.  The lists give how many pivots two vectors share;
the similarity of two vectors is computed only when these are enough, in the list of the first pivot that they share.
So lists grow with the square root of the table, and unlike vectors cost a count and no product.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carechain.llm.links import block_roots, components, stored

SIMILARITY = 0.93
#: Least number of pivots, and how many pivots two vectors must share to be compared.
PIVOTS, SHARED = 128, 3
#: Vectors on each side of a block in which all pairs are compared.
BLOCK = 1000
#: Pivots whose lists are looked at together, and pairs whose similarity is computed together.
COLUMNS, PAIRS = 4096, 1 << 15


def pivot_numbers(vectors: int) -> tuple[int, int]:
    """How many pivots a table of so many vectors has, and how many of them describe a vector.

    With more pivots the nearest ones of two like vectors differ more, so a description grows by two for each doubling.
    """
    doublings = max(0, math.ceil(math.log2(max(vectors, 1) ** 0.5 / PIVOTS)))
    return PIVOTS << doublings, 8 + 2 * doublings


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Equally long vectors as the rows of a matrix, in double precision and of length 1."""
    matrix = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    matrix = matrix / np.abs(matrix).max(1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def nearest_pivots(embedding: Column, pivots: Broadcast, number: int) -> Column:
    """The ``number`` nearest pivots of the vector's own length, nearest first."""

    @F.arrow_udf("array<int>")
    def nearest(vectors: pa.Array) -> pa.Array:
        sizes = np.asarray(vectors.value_lengths())
        out = np.empty(len(vectors), object)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            likeness = unit_rows(vectors.take(pa.array(rows))) @ pivots.value[int(size)].T
            order = np.argsort(-likeness, axis=1, kind="stable")[:, :number]
            for row, found in zip(rows, order.tolist()):
                out[row] = found
        return pa.array(out.tolist(), pa.list_(pa.int32()))

    return nearest(embedding)


def comparable() -> Column:
    """Whether a row's vector can be like others: with an id, a label, no null or non-finite component, and not zero."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    named = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    return F.coalesce(named & ~bad & F.exists("embedding", lambda x: x != 0), F.lit(False))


def shared_pivots(one: np.ndarray, two: np.ndarray, low: int, high: int) -> np.ndarray:
    """How many pivots from ``low`` up to ``high`` the vectors of both sides share; a side has a row of pivots for each."""
    shared = np.zeros((len(one), len(two)), np.float32)
    for start in range(low, high, COLUMNS):
        lists = []
        for side in (one, two):
            rows, places = np.nonzero((side >= start) & (side < min(high, start + COLUMNS)))
            lists.append(np.zeros((len(side), min(high - start, COLUMNS)), np.float32))
            lists[-1][rows, side[rows, places] - start] = 1
        shared += lists[0] @ lists[1].T
    return shared


def similar(likely: np.ndarray, one: np.ndarray, two: np.ndarray, least: float) -> np.ndarray:
    """Which of the ``likely`` pairs of unit vectors reach the cosine similarity ``least``."""
    if likely.mean() > 0.1:  # one matrix product is then quicker than many single ones
        return likely & (one @ two.T >= least)
    linked, (a, b) = np.zeros_like(likely), np.nonzero(likely)
    for low in range(0, len(a), PAIRS):
        i, j = a[low : low + PAIRS], b[low : low + PAIRS]
        linked[i, j] = np.einsum("ij,ij->i", one[i], two[j]) >= least
    return linked


def compare_lists(lists: DataFrame, least: float, shared: int) -> DataFrame:
    """Compare the vectors of each list (label, size, pivot) in blocks: node, n_links, and low, a vector it hangs together with.

    ``lists`` has a row for each vector and pivot: node, copies (equal vectors), embedding and nearest.
    """
    keys = ["label", "size", "pivot"]
    blocks = lists.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = lists.join(blocks, keys).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        pivot, i, j = (table[c][0].as_py() for c in ("pivot", "i", "j"))
        node, copies, block = (table[c].to_numpy() for c in ("node", "copies", "own"))
        nearest = table["nearest"].combine_chunks()
        nearest = nearest.flatten().to_numpy().reshape(len(node), -1)
        vectors = unit_rows(table["embedding"].combine_chunks())
        a, b = np.flatnonzero(block == i), np.flatnonzero(block == j)
        likely = shared_pivots(nearest[a], nearest[b], pivot, int(nearest.max()) + 1) >= min(shared, nearest.shape[1])
        likely &= shared_pivots(nearest[a], nearest[b], 0, pivot) == 0  # else an earlier list has the pair
        linked = similar(likely, vectors[a], vectors[b], least)
        if i == j:
            np.fill_diagonal(linked, False)
        links = np.zeros(len(node), np.int64)
        links[a] += linked @ copies[b]
        if i != j:
            links[b] += linked.T @ copies[a]
        low = node.copy()
        low_a, low_b = block_roots(linked, node[a], node[b])
        low[a] = low_a
        low[b] = np.minimum(low[b], low_b)
        some = links > 0
        return pa.table({"node": node[some], "n_links": links[some], "low": low[some]})

    return placed.groupBy(*keys, "i", "j").applyInArrow(compare, "node long, n_links long, low long")


def linked_vectors(vectors: DataFrame, least: float = SIMILARITY, shared: int = SHARED) -> DataFrame:
    """Link vectors of equal labels whose cosine similarity is ``least`` or more: vec_id, n_links, component_id, kept.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest vec_id that links reach,
    and ``kept`` marks that vector.  Vectors that are null, zero or hold null or non-finite components, and those
    without a label, link with nothing; so do vectors of different lengths.  Equal vectors are compared once.  A
    repeated vec_id with equal vectors counts as two vectors.
    """
    vectors = vectors.select("vec_id", "label", "embedding")
    usable = vectors.where(comparable()).withColumn("size", F.size("embedding"))
    same = ["label", "size", "embedding"]
    different = stored(usable.groupBy(*same).agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")

    n_pivots, number = pivot_numbers(different.count())
    by_hash = Window.partitionBy("size").orderBy(F.xxhash64("node"))
    sample = different.withColumn("nth", F.row_number().over(by_hash)).where(F.col("nth") <= n_pivots).select("size", "embedding").toArrow()
    sizes, sampled = sample["size"].to_numpy(), sample["embedding"].combine_chunks()
    chosen = {int(size): unit_rows(sampled.filter(pa.array(sizes == size))) for size in np.unique(sizes)}
    pivots = vectors.sparkSession.sparkContext.broadcast(chosen)
    described = different.withColumn("nearest", nearest_pivots(F.col("embedding"), pivots, number))
    lists = stored(described.withColumn("pivot", F.explode("nearest")), "lists")
    found = stored(compare_lists(lists, least, shared), "compared")

    counts = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    groups = components(found.select(F.col("node").alias("a"), F.col("low").alias("b")))
    results = different.join(counts, "node", "left").join(groups, "node", "left").select(
        *same,
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    linked = usable.join(results, same).select("vec_id", "n_links", "component_id")
    alone = vectors.where(~comparable()).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
