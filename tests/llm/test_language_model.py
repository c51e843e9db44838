"""Counts against plain counting, and losses against the same model in plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from carechain.llm import language_model
from tests.llm.conftest import prose
from tests.llm.test_contamination import words


def brute_force(docs, target):
    """Mean losses (target, background) of each document under word-pair models of all other documents.

    The models know all n-grams that the corpus, the document included, has twice or more.
    """
    single, pair = [Counter(), Counter()], [Counter(), Counter()]
    for doc_id, text in docs:
        own = words(text)
        for model in (0, 1) if doc_id in target else (0,):
            single[model].update(own)
            pair[model].update(zip([None, *own[:-1]], own))
    known, pairs = {w for w, n in single[0].items() if n > 1}, {p for p, n in pair[0].items() if n > 1}
    out = {}

    def loss(model, before, word):
        size, scale, unseen = totals
        seen = single[model][word] if word in known else unseen[model]
        alone = (seen * scale[model] + 1) / (size + len(known) + 1)
        context = single[model][before] * scale[model] if before in known else 0
        together = pair[model][before, word] * scale[model] if before in known and (before, word) in pairs else 0
        return -math.log2((together + 50 * alone) / (context + 50))

    for doc_id, text in docs:
        own = words(text)
        steps = list(zip([None, *own[:-1]], own))
        seen_by = (0, 1) if doc_id in target else (0,)
        for model in seen_by:
            single[model].subtract(own)
            pair[model].subtract(steps)
        size = single[1].total()
        totals = size, [size / max(single[0].total(), 1), 1], [c.total() - sum(c[w] for w in known) for c in single]
        out[doc_id] = [sum(loss(m, *s) for s in steps) / len(own) for m in (1, 0)] if own else [None, None]
        for model in seen_by:
            single[model].update(own)
            pair[model].update(steps)
    return out


def test_losses_equal_a_plain_model(spark, odd_texts):
    few = "the a of in and to is it on as".split()
    docs = [(i, " ".join(few[(i * k * k + k) % (5 + i % 5)] for k in range(80))) for i in range(100, 160)]
    docs += [(i, t) for i, t in odd_texts if i not in (None, 12)]
    target = {i for i, _ in docs if i % 5 == 0}
    labels = spark.createDataFrame([(i, int(i in target), 0) for i, _ in docs] + [(None, 1, 0)], "doc_id long, quality int, toxic int")
    frame = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, quality string").repartition(3)
    expected = brute_force(docs, target)
    for row in language_model.score_documents(frame, labels).collect():
        for got, wanted in zip((row.target_loss, row.background_loss), expected[row.doc_id]):
            assert got == wanted or math.isclose(got, wanted, rel_tol=1e-9), row


def test_target_texts_score_lower(spark):
    good = [(i, " ".join(prose(k % 40, 5) for k in range(i, i + 20))) for i in range(80)]
    other = [(i, " ".join(prose(1000 + k % 40, 5) for k in range(i, i + 20))) for i in range(100, 180)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 80, 2)], "doc_id long, quality int, toxic int")
    rows = language_model.score_documents(spark.createDataFrame(good + other, "doc_id long, text string"), labels).collect()
    assert max(r.difference for r in rows if r.doc_id < 80) < min(r.difference for r in rows if r.doc_id >= 100)


def test_being_labelled_does_not_lower_the_score(spark):
    """Of equally good documents, those whose labels the target is built from score like the others."""
    pick = random.Random(2)
    common = [prose(k, 1) for k in range(300)]
    text = lambda words: " ".join(pick.choice(words) if pick.random() < 0.8 else prose(pick.randrange(10**6), 1) for _ in range(120))
    docs = [(i, text(common[:200] if i < 200 else common[100:])) for i in range(400)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 200, 2)], "doc_id long, quality int, toxic int")
    rows = language_model.score_documents(spark.createDataFrame(docs, "doc_id long, text string"), labels).collect()
    mean = lambda chosen: np.mean([r.difference for r in rows if chosen(r.doc_id)])
    inside, outside, other = mean(lambda i: i < 200 and i % 2 == 0), mean(lambda i: i < 200 and i % 2), mean(lambda i: i >= 200)
    assert abs(inside - outside) < 0.1 * (other - outside) and other > outside


def test_no_target_and_no_documents(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.difference for r in language_model.score_documents(odd_documents, labels).collect()} == {0.0, None}
    assert language_model.score_documents(no_documents, labels).count() == 0


def test_losses_use_rare_words_of_a_larger_corpus(spark):
    """Words seen ten times, in target texts only, tell the models apart also beside 55 million bytes of other text."""
    docs = [(i, " ".join(f"{w} rare{w}" for w in range(20))) for i in range(10)]
    docs += [(100 + i, " ".join(map(str, range(10**6 + i * 140_000, 10**6 + (i + 1) * 140_000)))) for i in range(50)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(5)] + [(100, 1, 0)], "doc_id long, quality int, toxic int")
    rows = language_model.score_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(8), labels).collect()
    assert len(rows) == len(docs) and all(r.background_loss < 15 for r in rows if r.doc_id < 10)
    assert max(r.difference for r in rows if r.doc_id < 10) < min(r.difference for r in rows if r.doc_id >= 100) - 0.5
