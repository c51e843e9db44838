"""Choose training text by the difference of two language models' losses (Moore and Lewis, 2010).

A target model and a background model, both of word pairs over the same vocabulary, score every token.  Documents on
which the target model loses less than the background model read like the target texts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carechain.llm.frequencies import with_counts
from carechain.llm.words import Words, mixed, text_words

#: Words and word pairs that the corpus has more often than this are known to the models, whatever its size.
RARE = 1
#: Occurrences that the distribution of single words counts for, when a word pair's is estimated.
PRIOR = 50.0
_ONE = np.uint64(1)


def words_and_pairs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words (even), of each with the word before it (odd), and whether it opens its text."""
    single, opens = words.hashes & ~_ONE, np.zeros(len(words.hashes), bool)
    opens[words.first[:-1][np.diff(words.first) > 0]] = True
    before = np.where(opens, _ONE, np.concatenate([single[-1:], single[:-1]]))
    return single, mixed(before * np.uint64(3) + single) | _ONE, opens


def counted(words: Words) -> Words:
    """What the models count: each word, and the pair that it closes."""
    return Words(np.stack(words_and_pairs(words)[:2], axis=1).ravel(), 2 * words.first)


def vocabulary_sums(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Of single words: how many are known, the tokens of all and of target texts, and those of them that are unknown."""
    words = counts[codes % 2 == 0]
    known = words[:, 0] > RARE
    return np.concatenate([[known.sum()], words.sum(0), words[~known].sum(0)]).astype(np.int64)


def own_counts(found: Words) -> np.ndarray:
    """How often the text of each n-gram has that n-gram."""
    keys = mixed(found.hashes + found.rows().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, place, n = np.unique(keys, return_inverse=True, return_counts=True)
    return n[place]


def token_losses(words: Words, target: np.ndarray, look_up: Callable[[np.ndarray], np.ndarray], sums: np.ndarray) -> np.ndarray:
    """Loss in bits of each token, under the background and the target model; ``target`` marks the texts that both count.

    Each text is judged by models that have not seen it: what it added to the counts is taken out again.  Otherwise a text
    would read like the target just for being part of it.  The vocabulary stays that of the whole corpus.  Background
    counts are scaled down to the size of the target's, so both are smoothed alike.
    """
    found, rows = counted(words), words.rows()
    marks = np.stack([np.ones(len(rows), np.int64), target[rows].astype(np.int64)], axis=1)  # which counts hold the token
    opens = words_and_pairs(words)[2]
    counts = look_up(found.hashes).reshape(-1, 2, 2)  # of the word and of the pair: in all texts, in the target
    known = counts[:, :, :1] > RARE
    counts = counts - own_counts(found).reshape(-1, 2, 1) * marks[:, None]
    size, unknown = np.diff(words.first), np.bincount(rows, ~known[:, 0, 0], len(target))
    totals, unseen = sums[1:3] - size[rows][:, None] * marks, sums[3:] - unknown[rows][:, None] * marks
    tokens = totals[:, 1:]
    scale = np.concatenate([tokens / np.maximum(totals[:, :1], 1), np.ones((len(rows), 1))], axis=1)
    word, pair = np.moveaxis(np.where(known, counts * scale[:, None], 0.0), 1, 0)
    alone = (np.where(known[:, 0], word, unseen * scale) + 1) / (tokens + sums[0] + 1)
    follows = ~opens[:, None] & np.concatenate([known[-1:, 0], known[:-1, 0]])
    context = np.where(follows, np.concatenate([word[-1:], word[:-1]]), 0.0)
    return -np.log2((np.where(follows, pair, 0.0) + PRIOR * alone) / (context + PRIOR))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Compare every document with the good ones: doc_id, n_tokens, target_loss, background_loss and difference.

    The target is every document that ``labels`` marks as good and not toxic, the background the whole corpus, each but
    for the document itself.  Losses are means over a text's tokens.  The lower their ``difference``, the more a document reads like the target.  It is
    null without words, and 0 for all if there is no target.
    """
    chosen = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    good = chosen.where("doc_id is not null and good and not coalesce(toxic, false)")
    rows = docs.select("doc_id", "text", F.lit(False).alias("label")).union(good.select("doc_id", F.lit(None).cast("string"), F.lit(True)))
    size = docs.select(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]

    def in_target(table: pa.Table) -> np.ndarray:
        marked = table.filter(table["label"])["doc_id"]  # a document's label is in its slice
        return pc.is_in(table["doc_id"], marked).to_numpy()

    def ngrams(table: pa.Table) -> tuple[Words, np.ndarray]:
        found = counted(text_words(table["text"].combine_chunks()))
        return found, in_target(table).astype(np.int64)[found.rows()]

    def score(table: pa.Table, look_up: Callable[[np.ndarray], np.ndarray], sums: np.ndarray) -> pa.Table:
        words = text_words(table["text"].combine_chunks())
        totals = np.concatenate([np.zeros((1, 2)), np.cumsum(token_losses(words, in_target(table), look_up, sums), axis=0)])
        n = np.diff(words.first)
        background, target = (np.diff(totals[words.first], axis=0) / np.maximum(n, 1)[:, None]).T
        losses = [pa.array(x, mask=n == 0) for x in (target, background)]
        scored = pa.table([table["doc_id"], pa.array(n, pa.int64()), *losses], ["doc_id", "n_tokens", "target_loss", "background_loss"])
        return scored.filter(pc.invert(table["label"]))

    schema = "doc_id long, n_tokens long, target_loss double, background_loss double"
    scored = with_counts(rows, size, ngrams, score, schema, vocabulary_sums)
    return scored.withColumn("difference", F.col("target_loss") - F.col("background_loss"))
