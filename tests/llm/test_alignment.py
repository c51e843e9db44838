"""Aligned tokenizations against offsets compared one by one."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from carechain.llm import alignment


def random_texts(seed: int, count: int) -> list[str]:
    """Made for tests: letters, marks, white space of all kinds, byte names and other signs in any order."""
    pick = random.Random(seed)
    parts = ["the ", "ing", " ", " ", "  ", "\n", "\t", "\x1c", "\xa0", "\r\n ", "é", "é", "日本", "😀", "<0x41>", "</s>", "<|endoftext|>", "'s", "12", ".", "ab"]
    return ["".join(pick.choice(parts) for _ in range(pick.randrange(30))) for _ in range(count)]


def token_bytes(text: str, a: Tokenizer, b: SentencePieceProcessor) -> tuple[list, list]:
    letters = alignment.byte_level_letters()
    found_a = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    pieces = [(i, b.id_to_piece(i)) for i in b.encode(text)]
    return found_a, [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]


def expected(texts: list[tuple[int | None, str | None]]) -> list[tuple]:
    path_a, path_b = alignment.default_vocabularies()
    a, b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
    a.encode_special_tokens = True
    rows, counts = [], Counter()
    for doc_id, text in texts:
        own_a, own_b = token_bytes(text, a, b) if text else ([], [])
        if any(b"".join(t for _, t in own) != (" " + (text or "")).encode() for own in (own_a, own_b)):
            own_a, own_b = [], []
        ends = [dict(zip(np.cumsum([len(t) for _, t in own]).tolist(), (i for i, _ in own))) for own in (own_a, own_b)]
        shared = sorted(ends[0].keys() & ends[1].keys())
        cut = [[[]], [[]]]
        for own, groups in zip(ends, cut):
            for end, i in own.items():
                groups[-1].append(str(i))
                if end in ends[0] and end in ends[1]:
                    groups.append([])
        groups = ["|".join(map(",".join, pair)) for pair in zip(*cut)][:-1]
        links = [(ends[0][e], ends[1][e]) for e in shared]
        counts.update(links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        rows.append((doc_id, len(own_a), len(own_b), len(groups), links, digest))
    best = {}
    for (_, b_id), n in counts.items():
        best[b_id] = max(best.get(b_id, 0), n)
    return [
        (i, n_a, n_b, n, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest)
        for i, n_a, n_b, n, links, digest in rows
    ]


def test_alignment_equals_brute_force(spark, odd_documents, odd_texts):
    texts = [*odd_texts, *((1000 + n, t) for n, t in enumerate(random_texts(5, 1500)))]
    more = spark.createDataFrame(texts[len(odd_texts):], "doc_id long, text string")
    got = alignment.align_tokenizers(odd_documents.select("doc_id", "text").union(more)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected(texts), key=str)
    assert sum(r["n_groups"] for r in got) > 10_000


def test_clashing_columns_and_no_rows(odd_documents, no_documents):
    assert alignment.align_tokenizers(odd_documents.withColumn("links", odd_documents["text"])).count() == odd_documents.count()
    assert alignment.align_tokenizers(no_documents).count() == 0


def test_forgetting_changes_nothing(monkeypatch):
    pair = alignment.TokenizerPair(*alignment.default_vocabularies())
    texts = [t for t in random_texts(6, 300) if t]
    whole = pair.encode(texts)
    monkeypatch.setattr(alignment, "REMEMBERED", 10)
    parts = [pair.encode(texts[n : n + 7]) for n in range(0, len(texts), 7)]
    for own, name in zip(whole, whole._fields):
        assert own.tolist() == np.concatenate([getattr(p, name) for p in parts]).tolist()


def test_merge_paths_find_all_common_ends():
    pick = np.random.default_rng(7)
    for piece in (1, 2, 3, 7, 64):
        for n in (1, 2, 30, 400):
            a, b = (np.unique(pick.integers(1, 3 * n + 2, size)) for size in (n, pick.integers(1, 2 * n + 1)))
            in_a, in_b = alignment.common_ends(a, b, piece)
            assert a[in_a].tolist() == b[in_b].tolist() == np.intersect1d(a, b).tolist()


def test_linked_tokens_close_with_each_other():
    pair = alignment.tokenizer_pair(*alignment.default_vocabularies())
    assert len(pair.pairs) <= sum(map(len, pair.bytes_a)) + sum(map(len, pair.bytes_b))
