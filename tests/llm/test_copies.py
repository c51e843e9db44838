"""Near copies of texts and vectors against comparisons of every pair."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from carechain.llm import links, vector_copies
from tests.llm.test_contamination import words


def grouped(nodes, pairs):
    """Smallest node that each node reaches."""
    low = {n: n for n in nodes}

    def find(n):
        while low[n] != n:
            n = low[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        low[b] = a
    return {n: find(n) for n in nodes}


def brute_force(docs):
    """Classes from the weighted Jaccard similarity of all pairs of texts."""
    sets = {}
    for doc_id, text in docs:
        own = words(text)
        sets[doc_id] = Counter(tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))) if own else Counter()
    df = Counter(s for found in sets.values() for s in found)
    weight = {}
    for doc_id, found in sets.items():  # the rarest fifth of a text weighs no more than the next shingle
        own = {s: math.log1p(len(docs) / df[s]) for s in found}
        most = sorted(own.values())[math.ceil(0.8 * len(own)) - 1] if own else 0
        weight[doc_id] = {s: min(w, most) for s, w in own.items()}
    total = {i: sum(weight[i][s] * n for s, n in found.items()) for i, found in sets.items()}
    pairs, texts = [], dict(docs)
    for a in sets:
        for b in sets:
            if a < b:
                shared = sum(math.sqrt(weight[a][s] * weight[b][s]) * min(n, sets[b][s]) for s, n in sets[a].items() if s in sets[b])
                either = total[a] + total[b] - shared
                if texts[a] == texts[b] or either and shared / either >= 0.8:
                    pairs.append((a, b))
    return grouped(sets, pairs), pairs


def edited(seed, text, changes):
    """A copy of the text made for the test, with some words replaced."""
    pick, own = random.Random(seed), text.split()
    for _ in range(changes):
        own[pick.randrange(len(own))] = f"new{pick.randrange(10**6)}"
    return " ".join(own)


def test_components_of_paths_rings_and_stars(spark):
    pairs = [(n, n + 1) for n in range(40)] + [(100, 102), (102, 101), (101, 100), (7, 7)] + [(200 + n, 300) for n in range(50)]
    pick = random.Random(3)
    pairs += [(1000 + pick.randrange(150), 1000 + pick.randrange(150)) for _ in range(120)]
    got = {r.node: r.component for r in links.components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {n: c for n, c in grouped({n for p in pairs for n in p}, pairs).items() if any(n in p and p[0] != p[1] for p in pairs)}
    assert links.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_pivots_grow_with_the_table():
    assert vector_copies.pivot_numbers(0) == vector_copies.pivot_numbers(128**2) == (128, 8)
    assert vector_copies.pivot_numbers(10**6) == (1024, 14) and vector_copies.pivot_numbers(10**9) == (32768, 24)


@pytest.mark.parametrize(("pivots", "columns"), [(128, 4096), (512, 100)])
def test_vectors_against_all_pairs(spark, monkeypatch, pivots, columns):
    monkeypatch.setattr(vector_copies, "BLOCK", 50)
    monkeypatch.setattr(vector_copies, "COLUMNS", columns)
    monkeypatch.setattr(vector_copies, "pivot_numbers", lambda vectors: (pivots, 8 if pivots == 128 else 12))
    pick = np.random.default_rng(5)
    rows = [pick.normal(size=32) for _ in range(400)]
    rows += [rows[n % 40] + pick.normal(size=32) * pick.choice([0.02, 0.2, 0.35, 0.45]) for n in range(400)]
    rows += [rows[0]] * 5 + [3.0 * rows[1], np.zeros(32), np.ones(8), np.ones(8) * 2]
    table = [(i, v.astype(np.float32).tolist(), (0 if i % 3 else 1) if i < 700 else 0) for i, v in enumerate(rows)]
    bad = [(5000, None, 0), (5001, [1.0, None], 0), (5002, [float("nan")] * 32, 0), (5003, [float("inf")] + [1.0] * 31, 0), (5004, table[0][1], None), (5005, [], 0)]
    frame = spark.createDataFrame(table + bad, "vec_id long, embedding array<float>, label int")
    pairs = []
    for label in (0, 1):
        for size in (8, 32):
            ids = [i for i, v, own in table if own == label and len(v) == size and any(v)]
            if ids:
                x = np.array([table[i][1] for i in ids], float)
                x /= np.linalg.norm(x, axis=1)[:, None]
                near = np.argwhere(np.triu(x @ x.T >= 0.93, 1))
                pairs += [(ids[a], ids[b]) for a, b in near]
    got = {r.vec_id: r for r in vector_copies.linked_vectors(frame).collect()}
    assert len(got) == len(table) + len(bad) and all(got[i].n_links == 0 and got[i].component_id == i for i, *_ in bad)
    true = Counter(i for p in pairs for i in p)
    assert all(got[i].n_links <= true[i] for i in got)
    assert sum(r.n_links for r in got.values()) >= 0.97 * sum(true.values())
    components = grouped([r[0] for r in table], pairs)
    assert np.mean([got[i].component_id == components[i] for i in components]) > 0.97
    assert vector_copies.linked_vectors(frame.where("false")).count() == 0


def test_unusable_vector_with_a_repeated_id_stays(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], None), (1, None, 0), (2, [0.0, 1.0], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert sorted(r.vec_id for r in vector_copies.linked_vectors(frame).collect()) == [1, 1, 1, 2]
