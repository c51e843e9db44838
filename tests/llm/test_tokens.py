"""Both encoders against the tokenizers library, on odd and random texts."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from carechain.llm import bpe, token_files
from tests.llm.conftest import prose


def random_texts(seed: int, count: int) -> list[str]:
    """Made for tests: letters, marks, digits, white space and other signs in any order."""
    pick = random.Random(seed)
    near = lambda: chr(pick.choice([pick.randrange(0x250), pick.randrange(32, 127), pick.randrange(0x3000), pick.randrange(0x1F000, 0x1FB00)]))
    likely = lambda: pick.choice("abcdeEéèßÀ'sśtll12 \n\t!&$.́")
    return ["".join((likely if n % 2 else near)() for _ in range(pick.randrange(50))) for n in range(count)]


def test_prefix_encoding_equals_the_library():
    library, own = Tokenizer.from_file(bpe.default_vocabulary()), bpe.PrefixEncoder(bpe.default_vocabulary())
    for text in [*random_texts(1, 3000), "a" * 3000, prose(3, 2000), "ΑΣ İ ǅ ﬁ", "</w> a</w> \0"]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids, text
        assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_forgetting_changes_nothing(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 50)
    monkeypatch.setattr(token_files, "REMEMBERED", 50)
    text = prose(4, 500)
    for own, path in ((bpe.PrefixEncoder, bpe.default_vocabulary()), (token_files.PieceEncoder, token_files.default_vocabulary())):
        coder, ids = own(path), Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
        for _ in range(3):
            packed = coder.encode(text) if own is bpe.PrefixEncoder else coder.encode([text, text])[1]
            assert np.frombuffer(packed, "<u4").tolist() == ids


def test_document_digests(odd_documents, odd_texts, no_documents):
    library = Tokenizer.from_file(bpe.default_vocabulary())
    expected = []
    for doc_id, text in odd_texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        digests = hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()
        expected.append((doc_id, len(ids), *digests))
    got = [tuple(r) for r in bpe.encoding_digests(odd_documents).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert bpe.encoding_digests(no_documents).count() == 0


def test_token_files_round_trip(spark, odd_documents, odd_texts, no_documents, scratch):
    library = Tokenizer.from_file(token_files.default_vocabulary())
    docs = spark.createDataFrame([(1000 + n, t) for n, t in enumerate(random_texts(2, 700))], "doc_id long, text string")
    token_files.write_tokens(odd_documents.select("doc_id", "text").union(docs), f"{scratch}/orc")
    got = token_files.token_index(spark, f"{scratch}/orc").collect()
    texts = [*odd_texts, *((1000 + n, t) for n, t in enumerate(random_texts(2, 700)))]
    start, expected = 0, []
    for doc_id, text in sorted(texts, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    token_files.write_tokens(no_documents, f"{scratch}/none")
    assert token_files.token_index(spark, f"{scratch}/none").count() == 0
