"""Lossless counters of word sequences that shards fill on their own and merge later.

A key is a row of 64-bit word ids. An invertible permutation spreads it evenly over its first
number, whose leading bytes, the quotient, say in which block the key lies. A block keeps all other
bytes, the remainder, in order and a count for each: what it counts can be told exactly, and blocks
with the same quotient merge like sorted lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from .char_grams import mix

_STEP = 0x9E3779B97F4A7C15


def _others(ids: np.ndarray) -> np.ndarray:
    """A hash of all ids of each row but the first."""
    h = np.zeros(len(ids), np.uint64)
    for j in range(1, ids.shape[1]):
        h += mix(ids[:, j] + np.uint64(j * _STEP & (1 << 64) - 1))
    return h


def permute(ids: np.ndarray) -> np.ndarray:
    """Add the hash of the others to the first id of each row."""
    return np.concatenate([(ids[:, 0] + _others(ids))[:, None], ids[:, 1:]], axis=1)


def restore(keys: np.ndarray) -> np.ndarray:
    """Undo ``permute``."""
    return np.concatenate([(keys[:, 0] - _others(keys))[:, None], keys[:, 1:]], axis=1)


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys and add up the counts of equal ones."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys[:, 0], kind="stable")
    own = keys[order]
    new = (own[1:] != own[:-1]).any(axis=1)
    if (new & (own[1:, 0] == own[:-1, 0])).any():
        order = np.lexsort(keys.T[::-1])
        own = keys[order]
        new = (own[1:] != own[:-1]).any(axis=1)
    starts = np.flatnonzero(np.concatenate([[True], new]))
    return own[starts], np.add.reduceat(counts[order], starts)


def blocks(keys: np.ndarray, counts: np.ndarray, quotient_bytes: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Cut merged keys into ``(quotient, remainders, counts)``."""
    raw = keys.astype(">u8").view(np.uint8).reshape(len(keys), 8 * keys.shape[1])
    quotient = keys[:, 0] >> np.uint64(64 - 8 * quotient_bytes)
    cuts = np.flatnonzero(np.diff(quotient)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(keys)]) if len(keys) else []:
        yield int(quotient[a]), raw[a:b, quotient_bytes:].tobytes(), counts[a:b].astype("<i8").tobytes()


def read_block(quotient: int, remainders: bytes, counts: bytes, quotient_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys and counts of one block."""
    n = np.frombuffer(counts, "<i8")
    rest = np.frombuffer(remainders, np.uint8).reshape(len(n), len(remainders) // len(n))
    head = np.frombuffer(quotient.to_bytes(quotient_bytes, "big"), np.uint8)
    raw = np.concatenate([np.broadcast_to(head, (len(n), quotient_bytes)), rest], axis=1)
    return raw.reshape(-1).view(">u8").astype(np.uint64).reshape(len(n), -1), n
