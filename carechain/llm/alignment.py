"""Align what two tokenizers make of the same texts.

A text's tokens under tokenizer A and under tokenizer B end at ascending byte offsets.  Offsets where both end cut the
text into groups: the shortest runs of A tokens and B tokens that spell the same bytes.  Such groups carry weights,
losses or labels from one vocabulary to the other, and counting which last tokens meet shows which entries match.

Both lists of ends are merged along merge paths (Green, Odeh and Birk, 2014): binary searches on the diagonals of the
merge grid cut the work into pieces of equal length, however unevenly the two lists interleave.  Each piece is merged by
itself; pieces lie in order, so equal ends on both sides of a cut meet when the pieces are laid end to end.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from carechain.llm.links import stored

#: Ends that one piece merges.
PIECE = 512
#: Text bytes aligned together; a longer text is aligned alone.
BLOCK_BYTES = 1 << 20
#: Ids of words that a worker remembers; beyond that it starts anew.
REMEMBERED = 3 << 20
#: Neither tokenizer has a token across a space that follows no white space; each word here opens with one.
_WORDS = re.compile(r" \s*+(?:\S++(?:[^\S ]\s*+)?)*+")
#: Texts without this are cut at every space.
_WIDE = re.compile(r"\s ")
_SPACE = "▁"


def byte_level_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: visible Latin-1 signs stand for themselves, others follow from 256."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


class Ids(NamedTuple):
    """Ids of some texts under both tokenizers, and how many belong to each text."""

    a: np.ndarray
    b: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray


class Ragged:
    """A growing list of short lists of ids."""

    def __init__(self):
        self.ids, self.at, self.used, self.rows = np.zeros(1024, "<u4"), np.zeros(1025, np.int64), 0, 0

    def add(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(self.used + 2 * len(ids), "<u4")])
        if self.rows + len(sizes) >= len(self.at):
            self.at = np.concatenate([self.at[: self.rows + 1], np.zeros(self.rows + 2 * len(sizes), np.int64)])
        self.ids[self.used : self.used + len(ids)] = ids
        self.at[self.rows + 1 : self.rows + len(sizes) + 1] = self.used + np.cumsum(sizes)
        self.used, self.rows = self.used + len(ids), self.rows + len(sizes)

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these rows, end to end, and how many each has."""
        starts = self.at[rows]
        sizes = self.at[rows + 1] - starts
        return self.ids[np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)], sizes


def words_of(text: str) -> list[str]:
    """Cut a space and the text where both tokenizers cut; each word stands without its first space."""
    if _WIDE.search(text) or text[0].isspace():
        return [w[1:] for w in _WORDS.findall(" " + text)]
    return text.split(" ")


class TokenizerPair:
    """Tokenizer A (byte-level BPE) and B (word pieces with byte fallback), with the ids of words seen before."""

    def __init__(self, path_a: str, path_b: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark keeps the cores busy
        self.a, self.b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        letters = byte_level_letters()
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.bytes_a[i] = bytes(map(letters.__getitem__, token)) if letters.keys() >= set(token) else token.encode()
        pieces = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(_SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in known], np.int64) for known in (self.bytes_a, self.bytes_b))
        self.pairs = self._pairs()
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}  # of words, without their first space
        self.known = [Ragged(), Ragged()]  # their ids under A and B
        self.changed: set[int] = set()  # words that a tokenizer does not give back byte for byte

    def _pairs(self) -> np.ndarray:
        """All pairs of ids that can end together, ascending: one token's bytes must close the other's.

        An entry closes with at most as many entries of the other vocabulary as it has bytes, so the table is never
        larger than both vocabularies, whatever the corpus.
        """
        n_b = len(self.bytes_b)
        places_a, places_b = {}, {}
        for known, places in ((self.bytes_a, places_a), (self.bytes_b, places_b)):
            for i, token in enumerate(known):
                places.setdefault(token, []).append(i)
        found = {i * n_b + j for i, token in enumerate(self.bytes_a) for k in range(len(token)) for j in places_b.get(token[k:], ())}
        found |= {i * n_b + j for j, token in enumerate(self.bytes_b) for k in range(len(token)) for i in places_a.get(token[k:], ())}
        return np.array(sorted(found), np.int64)

    def encode(self, texts: list[str]) -> Ids:
        """Ids of whole texts (A: a space and the text); none for a text whose bytes a tokenizer changes."""
        if self.known[0].used + self.known[1].used >= REMEMBERED:
            self.forget()
        cut = [words_of(t) if t and _SPACE not in t else [] for t in texts]
        new = list({w for words in cut for w in words if w not in self.places})
        if new:
            self._learn(new)
        found = np.fromiter(map(self.places.__getitem__, chain.from_iterable(cut)), np.int64)
        n_words = np.array([len(words) for words in cut], np.int64)
        if self.changed:
            whole = np.array([self.changed.isdisjoint(map(self.places.__getitem__, words)) for words in cut], bool)
            found, n_words = found[np.repeat(whole, n_words)], n_words * whole
        at = np.concatenate([[0], np.cumsum(n_words)])
        (a, n_a), (b, n_b) = (known.take(found) for known in self.known)
        return Ids(a, b, *(np.diff(np.concatenate([[0], np.cumsum(n)])[at]) for n in (n_a, n_b)))

    def _learn(self, words: list[str]) -> None:
        open_ = [w for w in words if not w or w[-1].isspace()]  # encoded one by one; all others can stand in one text
        if open_:
            words = [w for w in words if w and not w[-1].isspace()] + open_
        closed = len(words) - len(open_)
        raw = [b" " + w.encode() for w in words]
        ends = np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)))
        texts = [" " + " ".join(words[:closed])] * (closed > 0) + [" " + w for w in words[closed:]]
        ids_a = np.concatenate([np.array(e.ids, np.int64) for e in self.a.encode_batch_fast(texts, add_special_tokens=False)])
        ends_a = np.searchsorted(np.cumsum(self.sizes_a[ids_a]), ends, "right")
        found = [ids or [self.b.piece_to_id(_SPACE)] for ids in self.b.encode(words, num_threads=1)]
        ends_b = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        ids_b = np.fromiter(chain.from_iterable(found), np.int64, ends_b[-1])
        first = len(self.places)
        self.places.update(zip(words, range(first, first + len(words))))
        for known, ids, at in zip(self.known, (ids_a, ids_b), (ends_a, ends_b)):
            known.add(ids, np.diff(at, prepend=0))
        spelt = [b"".join(map(names.__getitem__, ids.tolist())) for names, ids in ((self.bytes_a, ids_a), (self.bytes_b, ids_b))]
        if spelt != [b"".join(raw)] * 2 or not np.array_equal(np.cumsum(self.sizes_b[ids_b])[ends_b - 1], ends):
            for n, word in enumerate(raw):
                ids = [known.take(np.array([first + n]))[0].tolist() for known in self.known]
                if any(b"".join([names[i] for i in own]) != word for names, own in zip((self.bytes_a, self.bytes_b), ids)):
                    self.changed.add(first + n)


@lru_cache(maxsize=1)
def tokenizer_pair(path_a: str, path_b: str) -> TokenizerPair:
    """The worker's tokenizers, with what they remember from earlier tasks."""
    return TokenizerPair(path_a, path_b)


def default_vocabularies() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def diagonal_cuts(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many of the first ``diagonals`` values of the merged lists come from ``a``, which goes first when equal."""
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        first = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonals - 1 - middle, 0, len(b) - 1)])
        low, high = np.where(first, middle + 1, low), np.where(open_ & ~first, middle, high)
    return low


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the values that both hold.  Both ascend strictly."""
    total = len(a) + len(b)
    if not len(a) or not len(b):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cuts = np.append(np.arange(0, total, piece), total)
    from_a = diagonal_cuts(a, b, cuts)
    merged = np.full((len(cuts) - 1) * piece, np.iinfo(np.int64).max)
    for values, own, before in ((a, from_a, cuts[:-1]), (b, cuts - from_a, cuts[:-1] + np.diff(from_a))):
        shift = np.repeat(before - own[:-1], np.diff(own))  # a piece's values of A lie before its values of B
        merged[np.arange(len(values)) + shift] = 2 * values + (values is b)
    merged = np.sort(merged.reshape(-1, piece), axis=1, kind="stable").ravel()[:total]
    equal = np.flatnonzero(merged[:-1] ^ 1 == merged[1:])  # only 2 x and 2 x + 1 differ in just the lowest bit
    equal = equal[merged[equal] % 2 == 0]
    in_a = np.cumsum(merged % 2 == 0)[equal] - 1
    return in_a, equal - in_a


class GroupWriter:
    """Groups as text: ``a1,a2|b1;a3|b2,b3``, decimal ids in order."""

    def __init__(self, n_a: int, n_b: int):
        signs = [f"{i}{mark}".encode() for n, last in ((n_a, "|"), (n_b, ";")) for mark in ("," + last) for i in range(n)]
        self.sizes = np.array([len(s) for s in signs], np.int64)
        self.signs = np.array(signs)
        self.n_a, self.n_b = n_a, n_b

    def write(self, ids: Ids, in_a: np.ndarray, in_b: np.ndarray) -> list[bytes]:
        """One line for each text; ``in_a`` and ``in_b`` are the places of the tokens that close groups."""
        groups = [np.diff(places, prepend=-1) for places in (in_a, in_b)]
        codes = np.empty(len(ids.a) + len(ids.b), np.int64)
        last_a, last_b = (np.zeros(len(x), np.int64) for x in (ids.a, ids.b))
        last_a[in_a], last_b[in_b] = 1, 1
        codes[np.arange(len(ids.a)) + np.repeat(in_b + 1 - groups[1], groups[0])] = ids.a + self.n_a * last_a
        codes[np.arange(len(ids.b)) + np.repeat(in_a + 1, groups[1])] = ids.b + 2 * self.n_a + self.n_b * last_b
        data = self.signs[codes].tobytes().translate(None, b"\0")  # shorter signs are filled up with zero bytes
        at = np.concatenate([[0], np.cumsum(self.sizes[codes])])[np.concatenate([[0], np.cumsum(ids.n_a + ids.n_b)])].tolist()
        return [data[low : max(high - 1, low)] for low, high in zip(at, at[1:])]


def blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive texts of about ``BLOCK_BYTES``; one empty block if there are none."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)
    owner = (np.cumsum(sizes) - sizes) // BLOCK_BYTES
    starts = np.flatnonzero(np.diff(owner, prepend=-1)).tolist() or [0]
    for low, high in zip(starts, [*starts[1:], len(texts)]):
        yield texts.slice(low, high - low)


_GROUPS = "n_a long, n_b long, n_groups long, links array<int>, groups_sha256 string"


def token_groups(text: Column, path_a: str, path_b: str) -> Column:
    """Groups of each text: n_a, n_b, n_groups, links (which pair of ids closes each group, as its place in the table of pairs), digest."""

    @F.arrow_udf(_GROUPS)
    def align(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pair = tokenizer_pair(path_a, path_b)
        writer = GroupWriter(len(pair.bytes_a), len(pair.bytes_b))
        for batch in texts:
            yield pa.concat_arrays([align_block(pair, writer, block.to_pylist()) for block in blocks(batch)])

    return align(text)


def align_block(pair: TokenizerPair, writer: GroupWriter, texts: list[str | None]) -> pa.Array:
    ids = pair.encode(texts)
    in_a, in_b = common_ends(np.cumsum(pair.sizes_a[ids.a]), np.cumsum(pair.sizes_b[ids.b]))
    links = np.searchsorted(pair.pairs, ids.a[in_a].astype(np.int64) * len(pair.bytes_b) + ids.b[in_b])
    at = np.searchsorted(in_a, np.concatenate([[0], np.cumsum(ids.n_a)]))
    digests = [hashlib.sha256(line).hexdigest() if line else "" for line in writer.write(ids, in_a, in_b)]
    columns = {
        "n_a": pa.array(ids.n_a),
        "n_b": pa.array(ids.n_b),
        "n_groups": pa.array(np.diff(at)),
        "links": pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(links, pa.int32())),
        "groups_sha256": pa.array(digests, pa.string()),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def align_tokenizers(docs: DataFrame, path_a: str | None = None, path_b: str | None = None) -> DataFrame:
    """Align both tokenizations of every whole text and say how usual its links are in the corpus.

    Returns for each row: doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of tokens that end together), n_best
    (links to the A id that the corpus links most often with their B id, ties included), count_sum (how often the corpus
    has the pair, summed over links) and groups_sha256 (of the groups' ids).  Texts that are null or empty, or that a
    tokenizer does not give back byte for byte, have no tokens: zeros and an empty digest.  Repeated ids stay rows of
    their own.

    Texts are encoded once; links are kept in the shared folder and read twice.  What the driver gathers is a count for
    each pair of vocabulary entries that can end together, a table bounded by the two vocabularies, not by the corpus.
    """
    default = default_vocabularies()
    files = path_a or default[0], path_b or default[1]
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), token_groups(F.col("text"), *files).alias("found"))
    aligned = stored(found.select("doc_id", "found.*"), "alignment")
    counted = aligned.select(F.explode("links").alias("link")).groupBy("link").count().toArrow()
    pair = tokenizer_pair(*files)
    counts = np.zeros(len(pair.pairs), np.int64)
    counts[counted["link"].to_numpy()] = counted["count"].to_numpy()
    best = np.zeros(len(pair.bytes_b), np.int64)
    np.maximum.at(best, pair.pairs % len(best), counts)
    is_best = counts == best[pair.pairs % len(best)]

    @F.arrow_udf("n_best long, count_sum long")
    def usual(links: pa.Array) -> pa.Array:
        at, values = links.offsets.to_numpy().tolist(), links.values.to_numpy()
        own = [values[low:high] for low, high in zip(at, at[1:])]
        sums = [pa.array([int(x[text].sum()) for text in own], pa.int64()) for x in (is_best, counts)]
        return pa.StructArray.from_arrays(sums, ["n_best", "count_sum"])

    return aligned.withColumn("usual", usual("links")).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "usual.n_best", "usual.count_sum", "groups_sha256"
    )
