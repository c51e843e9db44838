"""Words of whole text columns, found and hashed in bulk inside Spark tasks.

A word is a run of ASCII letters, digits and non-ASCII characters; A-Z count as a-z.  In UTF-8 that is a rule on
single bytes, so an Arrow text column is split with a few numpy passes over its buffer instead of a loop over texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_IN_WORD = bytes(b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 or 65 <= b <= 90 for b in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX2 = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Words:
    """Words of several texts in order: ``hashes``, and for text ``i`` those from ``first[i]`` up to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray

    def rows(self) -> np.ndarray:
        """Number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(32))) * _MIX2
    x ^= x >> np.uint64(29)
    x *= _MIX
    return x ^ (x >> np.uint64(32))


def column_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The UTF-8 bytes of all texts (null: none), one after the other, and where each text starts in them."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32, len(texts) + 1, texts.offset * (8 if wide else 4)).astype(np.int64)
    return (bytes(memoryview(data)[at[0] : at[-1]]) if data else b""), at - at[0]


def text_words(texts: pa.Array) -> Words:
    """Split and hash the words of a text column."""
    raw, at = column_bytes(texts)
    return bytes_words(raw, at)


def word_edges(raw: bytes, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word, and the byte behind its last; words end where their text ends."""
    inside = np.frombuffer(raw.translate(_IN_WORD), np.bool_)
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(raw))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def bytes_words(raw: bytes, at: np.ndarray) -> Words:
    if not raw:
        return Words(np.zeros(0, np.uint64), np.zeros(len(at), np.int64))
    start, end = word_edges(raw, at)
    padded = np.frombuffer(raw.translate(LOWER) + bytes(8), np.uint8)
    eights = np.ndarray(len(raw), "<u8", padded, strides=(1,))
    length = end - start
    hashes = mixed(length.astype(np.uint64) + _MIX)
    keep = np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(8) * (8 - np.minimum(np.arange(9), 8)).astype(np.uint64) % np.uint64(64))
    live, done = np.arange(len(start)), 0
    while len(live):
        part = eights[start[live] + done] & keep[np.minimum(length[live] - done, 8)]
        hashes[live] = mixed(hashes[live] ^ part) + _MIX
        done += 8
        live = live[length[live] > done]
    return Words(hashes, np.searchsorted(start, at))


def slices(texts: pa.Array, size: int = 4 << 20) -> Iterator[pa.Array]:
    """Cut a column into runs of whole texts of about ``size`` bytes, to bound what bulk steps hold at once."""
    if not len(texts):
        return
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(texts)]
    for low, high in zip(cuts, cuts[1:]):
        yield texts.slice(low, high - low)


def shingles(words: Words, size: int) -> Words:
    """Hashes of ``size`` consecutive words; a text with fewer words, but not none, has one of all its words."""
    count = np.diff(words.first)
    made = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(made)])
    place = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], made)
    stop = np.repeat(words.first[1:], made)
    out = np.full(len(place), _MIX)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    for i in range(size):
        nth = padded[place + i]
        out = mixed(out ^ np.where(place + i < stop, nth, np.uint64(i)))
    return Words(out, first)
