"""Hashed word shingles of many documents at once.

Words are runs of bytes other than space and the control characters 9 to 13; the letters A-Z
count as a-z. Everything works on the UTF-8 bytes of a whole Arrow column.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from .char_grams import mix

_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE[65:91] = _BYTE[97:123]
_SEPARATOR = np.isin(np.arange(256), [32, *range(9, 14)])
_BASE = 0x9E3779B97F4A7C15
_SLICE = 1 << 19


def slices(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Arrow batches in smaller steps, so that working memory follows these and not the batch."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def utf8_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the ``n + 1`` places where its values begin and end."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), offsets


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base & (2**64 - 1), np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


class _Powers:
    """Powers of an odd number and of its inverse modulo 2^64, as many as a slice needs."""

    up = down = np.empty(0, np.uint64)

    @classmethod
    def upto(cls, n: int) -> None:
        if n > len(cls.up):
            cls.up, cls.down = _powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(hash, document)`` of every word in order.

    The bytes are read in slices that end where a word ends, so working memory does not
    follow the length of a document.
    """
    hashes, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    at, end = int(offsets[0]), int(offsets[-1])
    while at < end:
        to = min(end, at + _SLICE)
        while to < end:
            gaps = np.flatnonzero(_SEPARATOR[data[at:to]])
            if len(gaps):
                to = at + int(gaps[-1]) + 1
                break
            to = min(end, to + _SLICE)
        part = data[at:to]
        is_word = ~_SEPARATOR[part]
        begins = is_word.copy()
        begins[1:] &= ~is_word[:-1]
        edges = offsets[(offsets >= at) & (offsets < to)] - at
        begins[edges] = is_word[edges]
        starts = np.flatnonzero(begins)
        ends = is_word.copy()
        ends[:-1] &= ~is_word[1:] | begins[1:]
        stops = np.flatnonzero(ends) + 1
        _Powers.upto(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * _Powers.up[: len(part)], out=sums[1:])
        hashes.append(mix((sums[stops] - sums[starts]) * _Powers.down[starts]))
        owners.append(np.searchsorted(offsets, starts + at, side="right") - 1)
        at = to
    return np.concatenate(hashes), np.concatenate(owners)


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of every document's shingles of ``words`` words.

    A document with fewer words has its whole word sequence as its only shingle, and one
    without words has none.
    """
    h, owner = word_hashes(*utf8_column(column))
    count = np.bincount(owner, minlength=len(column))
    first = np.concatenate([[0], np.cumsum(count)])
    m = max(0, len(h) - words + 1)
    rolled = _fold([h[j : j + m] for j in range(words)])
    sets = []
    for start, n in zip(first, count):
        if n >= words:
            sets.append(np.unique(rolled[start : start + n - words + 1]))
        else:
            sets.append(_fold([h[start + j : start + j + 1] for j in range(n)])[: min(n, 1)])
    return sets


def _fold(parts: list[np.ndarray]) -> np.ndarray:
    total = np.zeros(len(parts[0]) if parts else 1, np.uint64)
    for part in parts:
        total = mix(total * np.uint64(_BASE) + part)
    return total
