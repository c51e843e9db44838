"""Byte-pair encoding by dynamic programming over prefixes, with a public tokenizer's vocabulary.

A byte-pair encoding is the one token sequence in which every two neighbours fit: encoding their joined text gives the
two back.  So each prefix of a piece of text has a single possible last token.  An automaton over the vocabulary names
the tokens that end at each position; the first whose predecessor fits is stored, and walking back from the end gives
the encoding.  The time is linear in the length of the piece, for any merge order of the vocabulary.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Encoded pieces that a worker remembers; beyond that it starts anew.
REMEMBERED = 400_000
#: Longer pieces are encoded each time they occur.
LONGEST = 64
_END = "\0"  # stands for the vocabulary's end-of-word suffix, as one character
_LAST = float("inf")
#: Texts of these characters only are lower-cased and split here, with the same result as the tokenizer's own steps.
_COMMON = re.compile("[\t-\r -~\xa1-\u012f\u0131-\u024f]*")
_PIECES = re.compile("'(?:s|t|re|ve|m|ll|d)|[a-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f]+|[0-9\xb2\xb3\xb9\xbc-\xbe]|[^a-z0-9\\s\xaa\xb2\xb3\xb5\xb9\xba\xbc-\xbe\xc0-\xd6\xd8-\xf6\xf8-\u024f]+")


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte: itself, or the next free one from U+0100."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + n) for n, b in enumerate(hidden)}


class PrefixEncoder(dict):
    """Encodes texts; as a dictionary, it maps pieces of text that merges don't leave to their ids in 4-byte integers."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        library, model = Tokenizer.from_file(path), spec["model"]
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.letters = byte_letters()
        self.suffix, self.ids = model["end_of_word_suffix"] or "", model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.texts = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.found_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.merged, self.parts = {}, {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair, whole = (self.ids[left], self.ids[right]), self.ids[left + right]
            self.merged[pair] = rank
            self.parts.setdefault(whole, (*pair, rank))
        self.keys = {t[: -len(self.suffix)] + _END if self.suffix and t.endswith(self.suffix) else t: i for t, i in self.ids.items()}
        self.openings = {k[:n] for k in self.keys for n in range(len(k) + 1)}
        self.moves: dict[str, str] = {}
        self.endings: dict[str, list[tuple[int, int]]] = {}
        self.fitting: dict[int, bool] = {}  # by the first token << 32 | the second

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that stand at one side of ``token`` while it is built, each with the merge that takes it in."""
        found = [(token, _LAST)]
        while token in self.parts:
            rank = self.parts[token][2]
            token = self.parts[token][side]
            found.append((token, rank))
        return found

    def fits(self, left: int, right: int) -> bool:
        """Whether no merge crosses the border of two tokens; of equal merges the leftmost comes first."""
        answer = not any(
            (rank := self.merged.get((a, b))) is not None and rank < a_until and rank <= b_until
            for a, a_until in self.edge(left, 1)
            for b, b_until in self.edge(right, 0)
        )
        if len(self.fitting) >= REMEMBERED:
            self.fitting.clear()
        self.fitting[left << 32 | right] = answer
        return answer

    def move(self, seen: str) -> str:
        """The automaton's next state: the longest end of ``seen`` that opens a token.  Lists the tokens that end there."""
        state = next(seen[n:] for n in range(len(seen) + 1) if seen[n:] in self.openings)
        if state not in self.endings:
            ends = ((len(state) - n, self.keys.get(state[n:])) for n in range(len(state)))
            self.endings[state] = [(length, token) for length, token in ends if token is not None]
        if len(self.moves) >= REMEMBERED:
            self.moves.clear()
        self.moves[seen] = state
        return state

    def piece(self, text: str) -> list[int]:
        """Encode one piece, in the vocabulary's own alphabet, that merges don't leave."""
        text += _END if self.suffix else ""
        last, begins = [-1], [0]  # of each prefix: its last token, and where that starts
        moves, endings, fitting, state = self.moves, self.endings, self.fitting, ""
        for end, letter in enumerate(text, 1):
            seen = state + letter
            state = moves.get(seen)
            if state is None:
                state = self.move(seen)
            for length, token in endings[state]:
                start = end - length
                if start:
                    before = last[start]
                    if before < 0:
                        continue
                    fits = fitting.get(before << 32 | token)
                    if not (self.fits(before, token) if fits is None else fits):
                        continue
                last.append(token)
                begins.append(start)
                break
            else:
                last.append(-1)
                begins.append(0)
        out, at = [], len(text)
        while at:
            out.append(last[at])
            at = begins[at]
        return out[::-1]

    def __missing__(self, piece: str) -> bytes:
        shown = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
        encoded = array("I", self.piece(shown)).tobytes()
        if len(piece) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = encoded
        return encoded

    def plain(self, text: str) -> bytes:
        """Encode text without special tokens: lower-case and split it as the tokenizer does, then piece by piece."""
        if _COMMON.fullmatch(text):
            return b"".join(map(self.__getitem__, _PIECES.findall(text.lower())))
        shown = (piece for piece, _ in self.split(self.normalize(text)))
        return b"".join(array("I", self.piece(piece)).tobytes() for piece in shown)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 4-byte integers; special tokens' own strings stand for them."""
        if not any(t in text for t in self.special):
            return self.plain(text)
        parts = self.found_special.split(text)
        return b"".join(self.special[part].to_bytes(4, "little") if n % 2 else self.plain(part) for n, part in enumerate(parts))

    def decode(self, ids: bytes) -> str:
        """Tokens as the vocabulary writes them, parted by spaces: what a tokenizer without a decoder gives."""
        return " ".join(map(self.texts.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def encoder(path: str) -> PrefixEncoder:
    """The worker's encoder, with what it remembers from earlier tasks."""
    return PrefixEncoder(path)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokens(text: Column, path: str | None = None) -> Column:
    """Encode a text column and decode the ids again: struct of ``ids`` (binary, 4 bytes each) and ``decoded``.

    ``path`` names a tokenizer file that every worker can read: a byte-pair model whose normalizer and splitter drop
    white space.  Null and empty texts have no ids and decode to an empty text.
    """
    file = path or default_vocabulary()

    @F.arrow_udf("struct<ids: binary, decoded: string>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = encoder(file)
        for batch in batches:
            ids = pa.array((coder.encode(t.as_py() or "") for t in batch), pa.binary(), size=len(batch))
            decoded = pa.array((coder.decode(i.as_py()) for i in ids), pa.string(), size=len(batch))
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return encoded(text)


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Every document's id with its token ``ids`` and the ``decoded`` text."""
    return docs.select("doc_id", tokens(F.col("text"), path).alias("_t")).select("doc_id", "_t.ids", "_t.decoded")


def encoding_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Per document: doc_id, n_tokens, and SHA-256 of the packed ids and of the decoded text."""
    return encode_documents(docs, path).select(
        "doc_id",
        F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
