"""Benchmark decontamination with suffix arrays over the training texts.

Each task sorts the suffixes of a few megabytes of documents, a shard, by their words.  Every suffix of every
benchmark item is looked up there by binary search; the places it shares a full window of words with are joined to the
longest verbatim matches.  No index outlives its shard, so a lost executor costs no more than its tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carechain.llm.words import slices, text_words

#: Consecutive words of an item that count as copied; shorter items count as a whole.
WINDOW = 10
#: Benchmark text sent to all tasks at once; a larger benchmark is searched in several such parts.
PART_BYTES = 16 << 20
MATCHES = "array<struct<item: string, start: int, words: int>>"
_MATCH = pa.list_(pa.struct([("item", pa.string()), ("start", pa.int32()), ("words", pa.int32())]))
_FOUND = pa.struct([("n_words", pa.int64()), ("matches", _MATCH)])


@dataclass(frozen=True)
class Items:
    """The words of some benchmark items, one after the other; each suffix is searched with ``width`` of its words."""

    ids: list[str | None]
    words: np.ndarray
    item: np.ndarray  # of each suffix that is long enough: its item, and where it starts in words
    start: np.ndarray
    width: np.ndarray


def prepared(ids: list[str | None], texts: list[str], window: int) -> Items:
    words = text_words(pa.array(texts, pa.string()))
    counts = np.diff(words.first)
    made = np.where(counts >= window, counts - window + 1, np.minimum(counts, 1))
    item = np.repeat(np.arange(len(ids)), made)
    offset = np.arange(made.sum()) - np.repeat(np.cumsum(made) - made, made)
    return Items(ids, words.hashes, item, words.first[item] + offset, np.minimum(counts, window)[item])


def benchmark_parts(benchmark: DataFrame, window: int = WINDOW, part_bytes: int = PART_BYTES) -> list[Items]:
    """Read items (item_id, text) in parts of a bounded size.  Items without words are left out."""
    parts, ids, texts, held = [], [], [], 0
    for row in benchmark.where("text is not null").select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if texts and held + 4 * len(row[1]) > part_bytes:
            parts.append(prepared(ids, texts, window))
            ids, texts, held = [], [], 0
        ids.append(row[0])
        texts.append(row[1])
        held += 4 * len(row[1])
    return [*parts, prepared(ids, texts, window)]


def suffix_array(ranks: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes in the order of their first ``depth`` numbers.

    Each pass packs the ranks of as many neighbours as fit 63 bits into one key and ranks the keys, which multiplies
    the depth that a rank stands for.
    """
    reach, order, n = 1, np.argsort(ranks, kind="stable"), len(ranks)
    while reach < depth:
        bits = int(ranks.max() + 1).bit_length()
        key = np.zeros(n, np.int64)
        for i in range(63 // bits):
            key <<= bits
            key[: max(0, n - i * reach)] |= ranks[i * reach :] + 1
        order = np.argsort(key)
        key = key[order]
        ranks = np.empty(n, np.int64)
        ranks[order] = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]]))
        reach *= 63 // bits
    return order


def narrowed(words: np.ndarray, order: np.ndarray, nth: int, value: np.ndarray, low: np.ndarray, high: np.ndarray, past: bool) -> np.ndarray:
    """For each search, the first place from ``low`` to ``high`` whose ``nth`` word is not below (``past``: is above) its value."""
    low, high = low.copy(), high.copy()
    while (live := np.flatnonzero(low < high)).size:
        middle = (low[live] + high[live]) // 2
        word = words[order[middle] + nth]
        below = word <= value[live] if past else word < value[live]
        low[live[below]] = middle[below] + 1
        high[live[~below]] = middle[~below]
    return low


def occurrences(words: np.ndarray, first: np.ndarray, items: Items, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of the benchmark suffix, and where it stands in ``words``, for each place where it occurs in one text."""
    if not len(words) or not len(items.start):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ends = np.zeros(len(words) + len(first) - 1, bool)
    ends[first[1:] + np.arange(len(first) - 1)] = True  # a number that no word has closes each text
    known, ranks = np.unique(words, return_inverse=True)
    shard = np.zeros(len(ends), np.int64)
    shard[~ends] = ranks + 1
    order = suffix_array(shard, window)
    shard = np.concatenate([shard, np.zeros(window, np.int64)])
    at = np.minimum(np.searchsorted(known, items.words), len(known) - 1)
    wanted = np.where(known[at] == items.words, at + 1, -1)
    search = np.arange(len(items.start))
    low, high = np.zeros(len(search), np.int64), np.full(len(search), len(order))
    for nth in range(window):
        more = items.width[search] > nth
        value = wanted[np.minimum(items.start[search] + nth, len(wanted) - 1)]
        new_low = narrowed(shard, order, nth, value, low, high, False)
        new_high = narrowed(shard, order, nth, value, new_low, high, True)
        low, high = np.where(more, new_low, low), np.where(more, new_high, high)
        search, low, high = search[low < high], low[low < high], high[low < high]
    count = high - low
    place = order[np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)]
    closed = np.cumsum(ends)[place]  # texts that end before the place
    return np.repeat(search, count), place - closed


def longest(search: np.ndarray, place: np.ndarray, row: np.ndarray, items: Items) -> np.ndarray:
    """Join windows that follow each other in text and item: columns row, item, place of the match, words."""
    diagonal = place - items.start[search]
    order = np.lexsort([place, diagonal, items.item[search], row])
    search, place, row, diagonal = search[order], place[order], row[order], diagonal[order]
    item = items.item[search]
    opens = np.ones(len(order), bool)
    opens[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (diagonal[1:] != diagonal[:-1]) | (place[1:] != place[:-1] + 1)
    begin = np.flatnonzero(opens)
    last = np.append(begin[1:], len(order)) - 1
    return np.stack([row[begin], item[begin], place[begin], place[last] - place[begin] + items.width[search[last]]], axis=1)


def search_slice(texts: pa.Array, items: Items, window: int) -> pa.Array:
    words = text_words(texts)
    search, place = occurrences(words.hashes, words.first, items, window)
    row = np.searchsorted(words.first, place, "right") - 1
    matches: list[list] = [[] for _ in range(len(texts))]
    if len(place):
        for r, item, at, size in longest(search, place, row, items).tolist():
            matches[r].append({"item": items.ids[item], "start": at - int(words.first[r]), "words": size})
    counts = pa.array(np.diff(words.first), pa.int64())
    return pa.StructArray.from_arrays([counts, pa.array(matches, _MATCH)], fields=list(_FOUND))


def benchmark_matches(text: Column, benchmark: DataFrame, window: int = WINDOW) -> Column:
    """Search a text column for benchmark passages: struct of ``n_words`` and ``matches``.

    A match names the item, the first word in the text (from 0) and how many words are the same from there on.  Null
    and empty texts have no words.
    """

    def finder(part: Items) -> Column:
        shared = benchmark.sparkSession.sparkContext.broadcast(part)

        @F.arrow_udf(f"struct<n_words: long, matches: {MATCHES}>")
        def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            items = shared.value
            for batch in batches:
                found = [search_slice(s, items, window) for s in slices(batch)]
                yield pa.concat_arrays(found) if found else pa.array([], _FOUND)

        return find(text)

    found = [finder(part) for part in benchmark_parts(benchmark, window)]
    if len(found) == 1:
        return found[0]
    return F.struct(found[0]["n_words"].alias("n_words"), F.concat(*[f["matches"] for f in found]).alias("matches"))


def hit_words(matches: Column) -> Column:
    """Words inside any match, each counted once."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("a"), (m["start"] + m["words"]).alias("b"))))
    step = lambda s, m: F.struct(
        (s["n"] + F.greatest(F.lit(0), m["b"] - F.greatest(s["end"], m["a"]))).cast("long").alias("n"),
        F.greatest(s["end"], m["b"]).alias("end"),
    )
    return F.aggregate(spans, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")), step, lambda s: s["n"])


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document the benchmark items it copies from.

    doc_id, n_words, n_hit (words inside matches), n_items, items_sha256 (SHA-256 of the item ids, sorted as text and
    joined by commas; null ids are left out) and contaminated (any word hit).
    """
    found = docs.select("doc_id", benchmark_matches(F.col("text"), benchmark, window).alias("_f"))
    items = F.array_sort(F.array_distinct(F.filter(F.col("_f.matches.item"), lambda i: i.isNotNull())))
    counted = found.select("doc_id", "_f.n_words", hit_words(F.col("_f.matches")).alias("n_hit"), items.alias("items"))
    return counted.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
