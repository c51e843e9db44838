"""Small made-up documents that every text operator must cope with."""

from __future__ import annotations

import random

import pytest



DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string, n_words string"


def prose(seed: int, words: int) -> str:
    """Invented words, the same for the same seed."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abdeiklmnorstu") for _ in range(pick.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Made for tests: null, empty, blank, one-word, repeated, non-ASCII, mixed-case, control-character and long texts."""
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, prose(1, 80)), (6, prose(1, 80)), (7, "Été ÀÉ ß 日本語 😀 don't 1234"),
        (8, "THE MIT License and\x00 the\x1c MIT LICENSE; General Public license"), (9, prose(2, 60_000)), (10, "x" * 50_000),
        (None, "no id"), (12, "<|endoftext|>a<|startoftext|>"), (12, "repeated id"), (-5, "a a a a a a a a a a a a a a a a a a a a"),
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    rows = [(i, t, None if i == 4 else "en", None, None if t is None else len(t), "clash", None) for i, t in odd_texts]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
