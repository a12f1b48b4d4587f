"""Static binary-fuse filters: set membership in about nine bits a key.

A key has three slots in neighbouring segments of the table, and is held if their
values combine to its fingerprint.  No held key is ever missed; one in 256 others
passes.  A filter is built once for all its keys and never changed.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

import numpy as np

from tripworks.llm import texts


class FuseFilter(NamedTuple):
    """A built filter; ``table`` holds one byte per slot."""

    seed: int
    segment: int
    segments: int
    table: bytes


def _layout(keys: int) -> tuple[int, int]:
    """Slots per segment, a power of two, and segments in which a key may start."""
    segment = 1 << min(int(np.log(max(keys, 2)) / np.log(3.33) + 2.25), 16)
    room = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(keys, 2)))
    return segment, max(int(np.ceil(keys * room / segment)) - 2, 1)


def _places(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots of each key, and its fingerprint."""
    spread = texts.mix(keys + texts.mix(np.array([seed + 1], np.uint64)))
    first = ((spread >> np.uint64(32)) * np.uint64(segment * segments) >> np.uint64(32)).astype(np.int64)
    second = (first + segment) ^ (spread & np.uint64(segment - 1)).astype(np.int64)
    third = (first + 2 * segment) ^ (spread >> np.uint64(16) & np.uint64(segment - 1)).astype(np.int64)
    return np.stack([first, second, third]), (texts.mix(spread) & np.uint64(0xFF)).astype(np.uint8)


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Take out keys that have a slot to themselves until none is left.

    Returns the keys of each step with their own slots, or None if keys get stuck.
    """
    keys = slots.shape[1]
    users = np.bincount(slots.ravel(), minlength=size)
    sums = np.bincount(slots.ravel(), weights=np.tile(np.arange(keys), 3), minlength=size).astype(np.int64)
    steps, left = [], keys
    alone = np.flatnonzero(users == 1)
    while len(alone):
        taken, first = np.unique(sums[alone], return_index=True)
        steps.append((taken, alone[first]))
        left -= len(taken)
        touched = slots[:, taken].ravel()
        np.subtract.at(users, touched, 1)
        np.subtract.at(sums, touched, np.tile(taken, 3))
        alone = np.unique(touched[users[touched] == 1])
    return None if left else steps


def build(keys: np.ndarray) -> FuseFilter:
    """A filter that holds the given 64-bit keys."""
    keys = np.unique(keys)
    segment, segments = _layout(len(keys))
    size = segment * (segments + 2)
    for seed in count():
        slots, prints = _places(keys, seed, segment, segments)
        steps = _peel(slots, size)
        if steps is not None:
            break
    table = np.zeros(size, np.uint8)
    for taken, own in reversed(steps):
        table[own] = prints[taken] ^ np.bitwise_xor.reduce(table[slots[:, taken]], axis=0)
    return FuseFilter(seed, segment, segments, table.tobytes())


def holds(built: FuseFilter, keys: np.ndarray) -> np.ndarray:
    """Whether the filter may hold each key."""
    slots, prints = _places(keys, built.seed, built.segment, built.segments)
    return np.bitwise_xor.reduce(np.frombuffer(built.table, np.uint8)[slots], axis=0) == prints
