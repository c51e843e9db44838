"""Spark's 32-bit Murmur3 string hash (seed 42) in plain Python, for DuckDB reference statements.

Spark hashes a string's UTF-8 bytes in 4-byte little-endian blocks and then
mixes each remaining byte, sign-extended, as a block of its own before the
final avalanche.  ``tests/test_reference_sql.py`` checks this function against
Spark's ``hash`` on every vendor and department text of the test tables.
"""

from __future__ import annotations

MASK = 0xFFFFFFFF
C1, C2 = 0xCC9E2D51, 0x1B873593


def _rotl(x: int, r: int) -> int:
    return ((x << r) | (x >> (32 - r))) & MASK


def _mix_k1(k1: int) -> int:
    k1 = (k1 * C1) & MASK
    k1 = _rotl(k1, 15)
    return (k1 * C2) & MASK


def _mix_h1(h1: int, k1: int) -> int:
    h1 ^= k1
    h1 = _rotl(h1, 13)
    return (h1 * 5 + 0xE6546B64) & MASK


def _fmix(h1: int, length: int) -> int:
    h1 ^= length
    h1 ^= h1 >> 16
    h1 = (h1 * 0x85EBCA6B) & MASK
    h1 ^= h1 >> 13
    h1 = (h1 * 0xC2B2AE35) & MASK
    h1 ^= h1 >> 16
    return h1


def spark_hash(text: str | None, seed: int = 42) -> int | None:
    if text is None:
        return None
    data = text.encode("utf-8")
    aligned = len(data) - len(data) % 4
    h1 = seed & MASK
    for i in range(0, aligned, 4):
        h1 = _mix_h1(h1, _mix_k1(int.from_bytes(data[i:i + 4], "little")))
    for b in data[aligned:]:
        h1 = _mix_h1(h1, _mix_k1((b - 256 if b > 127 else b) & MASK))
    h = _fmix(h1, len(data))
    return h - (1 << 32) if h & 0x80000000 else h
