"""Suffix-array search against a plain search of every window."""

from __future__ import annotations

import hashlib
import random
import re

from carechain.llm import contamination
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, window=10):
    out = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            theirs = words(item)
            size = min(window, len(theirs))
            for start in range(len(theirs) - size + 1) if size else ():
                for at in range(len(own) - size + 1):
                    if own[at : at + size] == theirs[start : start + size]:
                        hit.update(range(at, at + size))
                        found.add(item_id)
        ids = ",".join(sorted(str(i) for i in found if i is not None))
        n_items = len(found - {None})
        out.append((doc_id, len(own), len(hit), n_items, hashlib.sha256(ids.encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


def planted(seed, texts):
    """Documents made for the test: runs of item words of many lengths, between and inside other words."""
    pick, docs = random.Random(seed), []
    for n in range(60):
        source = words(pick.choice(texts))
        cut = pick.randrange(len(source))
        part = source[cut : cut + pick.choice([3, 9, 10, 11, 40])]
        docs.append((1000 + n, " ".join([prose(n, pick.randint(0, 20)), *part, *pick.choice([part, [], ["THE"]]), prose(-n, 5)])))
    return docs


def test_equals_a_search_of_every_window(spark, odd_texts):
    items = [(i, prose(100 + i, 30)) for i in range(8)]
    items += [(20, "short Item"), (21, ""), (22, None), (23, "..."), (24, "a a a a a a a a a a a a"), (None, prose(100, 12)), (3, prose(555, 15))]
    docs = [(i, t) for i, t in odd_texts if len(t or "") < 5000] + planted(1, [t for _, t in items[:8]])
    docs += [(5000, "some short item here"), (5001, "a short\nitem"), (5002, prose(555, 15))]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(2)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = sorted((tuple(r) for r in contamination.contamination_report(frame, bench).collect()), key=str)
    assert got == brute_force(docs, items)


def test_a_benchmark_in_parts_gives_the_same(spark, monkeypatch):
    items = [(i, prose(100 + i, 30)) for i in range(8)]
    frame = spark.createDataFrame(planted(2, [t for _, t in items]), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    whole = contamination.contamination_report(frame, bench).collect()
    parts = contamination.benchmark_parts(bench, part_bytes=2000)
    assert len(parts) > 2
    monkeypatch.setattr(contamination, "benchmark_parts", lambda *_: parts)
    assert sorted(contamination.contamination_report(frame, bench).collect()) == sorted(whole)


def test_longest_matches_are_located(spark):
    item = prose(7, 30)
    text = " ".join([*prose(8, 4).split(), *item.split()[3:20], "end"])
    frame = spark.createDataFrame([(1, text)], "doc_id long, text string")
    bench = spark.createDataFrame([(9, item)], "item_id long, text string")
    found = frame.select(contamination.benchmark_matches(frame.text, bench)["matches"]).first()[0]
    assert [tuple(m) for m in found] == [("9", 4, 17)]


def test_odd_and_empty_tables(spark, odd_documents, no_documents):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert contamination.contamination_report(odd_documents, empty).where("not contaminated").count() == odd_documents.count()
    assert contamination.contamination_report(no_documents, empty).count() == 0
