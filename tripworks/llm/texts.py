"""Vectorised byte and word work on Arrow batches of texts.

Texts reach these helpers as UTF-8 bytes.  White space is the six ASCII
characters ``\\t \\n \\v \\f \\r`` and space, a word is any run of other bytes, and
lower-casing touches A-Z alone, so no step depends on a locale.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: ASCII but letters and digits.  Bytes of other characters stand within words.
IS_PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BASE = 0x9E3779B97F4A7C15 | 5  # odd, so that its powers have inverses
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)


def utf8(column: str | Column) -> Column:
    """The column's text as bytes; null is the empty text."""
    text = F.col(column) if isinstance(column, str) else column
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def in_training(doc_id: str, folds: int, held_out: int) -> Column:
    """Whether crc32 of the id as text, modulo ``folds``, is not ``held_out``.

    A null id counts as the empty text.
    """
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds != held_out


class Block(NamedTuple):
    """Consecutive texts: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    first_row: int
    offsets: np.ndarray
    data: np.ndarray


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a binary Arrow column into blocks of about ``size`` bytes.

    A block holds at least one text, whole, however long that text is.
    """
    if len(column) == 0:
        return
    wide = pa.types.is_large_binary(column.type)
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        part = offsets[row : stop + 1]
        yield Block(row, part - part[0], data[part[0] : part[-1]])
        row = stop


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


class Words(NamedTuple):
    """Words of a block: byte positions, and ``offsets`` of each text's words."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _IS_SPACE) -> Words:
    """Find the words of a block; none spans two texts.

    ``between`` tells for each byte value whether it separates words.
    """
    inside = ~between[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = np.unique(offsets)
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets))


_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < size:
        size = max(size, 2 * BLOCK_BYTES)
        inverse = pow(_BASE, -1, 2**64)
        tables = []
        for base in (_BASE, inverse):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = (tables[0], tables[1])
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them is usable."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(data: np.ndarray, found: Words) -> np.ndarray:
    """A 64-bit hash of each word, the same wherever the word stands."""
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[found.ends] - sums[found.starts]) * inverses[found.starts])


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive offsets; an empty text sums to 0."""
    total = np.zeros(len(values) + 1, np.result_type(values.dtype, np.int64))
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


class HashTable:
    """Fixed 64-bit keys mapped to their positions, looked up whole arrays at a time."""

    def __init__(self, keys: np.ndarray) -> None:
        self.size_bits = max(4, int(np.ceil(np.log2(max(len(keys), 1) * 3))))
        self.slots = np.full(1 << self.size_bits, -1, np.int32)
        self.keys = np.zeros(1 << self.size_bits, np.uint64)
        left = np.arange(len(keys))
        at = self._home(keys)
        while len(left):
            free = self.slots[at] < 0
            self.slots[at[free]] = left[free]
            placed = self.slots[at] == left
            self.keys[at[placed]] = keys[left[placed]]
            left, at = left[~placed], (at[~placed] + 1) & (len(self.slots) - 1)

    def _home(self, keys: np.ndarray, more_bits: int = 0) -> np.ndarray:
        spread = keys * np.uint64(0xD6E8FEB86659FD93)
        return (spread >> np.uint64(64 - self.size_bits - more_bits)).view(np.int64)

    @cached_property
    def _marks(self) -> np.ndarray:
        marks = np.zeros(8 << self.size_bits, bool)
        marks[self._home(self.keys[self.slots >= 0], 3)] = True
        return marks

    def held(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``keys`` the table's keys stand, and the position of each.

        Faster than :meth:`find` where most keys are unknown.
        """
        at = np.flatnonzero(self._marks[self._home(keys, 3)])
        found = self.find(keys[at])
        return at[found >= 0], found[found >= 0]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or -1."""
        at = self._home(keys)
        found = self.slots[at]
        astray = np.flatnonzero((found >= 0) & (self.keys[at] != keys))
        while len(astray):
            at[astray] = (at[astray] + 1) & (len(self.slots) - 1)
            found[astray] = self.slots[at[astray]]
            astray = astray[(found[astray] >= 0) & (self.keys[at[astray]] != keys[astray])]
        return found


def grams(data: np.ndarray, size: int) -> np.ndarray:
    """The run of ``size`` bytes (8 at most) from each position, as a number.

    The earliest byte is the lowest.  Runs past the end continue with zeros.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    runs = np.ndarray((len(data),), np.dtype("<u8"), padded.data, strides=(1,))
    return runs & np.uint64((1 << 8 * size) - 1)


def crossing(offsets: np.ndarray, size: int) -> np.ndarray:
    """Positions whose run of ``size`` bytes leaves its text."""
    ends = offsets[1:, None] - np.arange(1, size)
    return ends[ends >= offsets[:-1, None]]


def distinct_by_text(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Positions that hold each distinct (text, value) pair once."""
    keyed = mix(values + mix(rows.astype(np.uint64) + np.uint64(1)))
    return np.unique(keyed, return_index=True)[1]
