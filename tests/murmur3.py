"""Plain-Python 32-bit Murmur3 as Spark's ``hash`` applies it to a string.

Independent of Spark, used to check the imputed coordinates: whole 4-byte
little-endian blocks first, then each remaining byte, sign-extended, mixed
as a block of its own, finalised with the byte length; seed 42.
"""

from __future__ import annotations

MASK = 0xFFFFFFFF
C1, C2 = 0xCC9E2D51, 0x1B873593


def _rotl(x: int, r: int) -> int:
    return ((x << r) | (x >> (32 - r))) & MASK


def _mix_k(k: int) -> int:
    k = (k * C1) & MASK
    k = _rotl(k, 15)
    return (k * C2) & MASK


def _mix_h(h: int, k: int) -> int:
    h ^= _mix_k(k)
    h = _rotl(h, 13)
    return (h * 5 + 0xE6546B64) & MASK


def _fmix(h: int, length: int) -> int:
    h ^= length
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & MASK
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & MASK
    h ^= h >> 16
    return h


def spark_string_hash(text: str, seed: int = 42) -> int:
    data = text.encode("utf-8")
    h = seed
    whole = len(data) - len(data) % 4
    for i in range(0, whole, 4):
        h = _mix_h(h, int.from_bytes(data[i:i + 4], "little"))
    for b in data[whole:]:
        signed = b - 256 if b >= 128 else b
        h = _mix_h(h, signed & MASK)
    h = _fmix(h, len(data))
    return h - (1 << 32) if h >= (1 << 31) else h


def bucket(location_id: int | None, salt: str) -> int:
    """``pmod(hash(id text + salt), 10^6)``; a null ID hashes to the seed."""
    if location_id is None:
        return 42
    return spark_string_hash(f"{location_id}{salt}") % 1_000_000
