"""Suffix arrays of byte strings by induced sorting, with whole buckets handled at once."""

from __future__ import annotations

import numpy as np


def _eight(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one number that sorts like them."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    keys = np.zeros(len(data), np.uint64)
    for j in range(8):
        keys = keys << np.uint64(8) | padded[j : j + len(data)]
    return keys


def _sorted_by_text(at: np.ndarray, keys: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by ``depth`` bytes; each round sorts those that still tie by the next eight."""
    at = at[np.argsort(keys[at], kind="stable")]
    group = np.cumsum(np.concatenate([[0], keys[at][1:] != keys[at][:-1]]))
    for offset in range(8, depth, 8):
        tied = np.bincount(group)[group] > 1
        if not tied.any():
            break
        own, g = at[tied], group[tied]
        key = keys[np.minimum(own + offset, len(keys) - 1)]
        order = np.lexsort((key, g))
        own, g, key = own[order], g[order], key[order]
        at[tied] = own
        new = np.zeros(len(at), bool)
        new[1:] = group[1:] != group[:-1]
        new[np.flatnonzero(tied)[1:]] |= (g[1:] != g[:-1]) | (key[1:] != key[:-1])
        group = np.cumsum(new)
    return at


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``data`` (bytes above 0) in the order of their suffixes' first ``depth`` bytes.

    A suffix is small if it sorts before the next one. The leftmost small suffixes are sorted
    on their own; one pass over the buckets of first bytes then induces the order of the large
    suffixes from them, and a pass backwards that of the small ones.
    """
    text = np.concatenate([data, np.zeros(1, np.uint8)]).astype(np.int64)
    n = len(text)
    step = np.concatenate([np.sign(text[1:] - text[:-1]), [1]])
    following = np.minimum.accumulate(np.where(step != 0, np.arange(n), n - 1)[::-1])[::-1]
    small = step[following] > 0
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    leftmost = _sorted_by_text(leftmost, _eight(text.astype(np.uint8)), depth)
    starts = np.searchsorted(text[leftmost], np.arange(257))
    large = _induce(text, ~small, range(256), lambda c, own: leftmost[starts[c] : starts[c + 1]])
    small_ones = _induce(text, small, range(255, -1, -1), lambda c, own: large[c][::-1])
    return np.concatenate([x for c in range(1, 256) for x in (large[c], small_ones[c][::-1])])


def _induce(text: np.ndarray, wanted: np.ndarray, buckets: range, seeds) -> list[np.ndarray]:
    """Fill buckets with the wanted suffixes that precede those already in order.

    A bucket first handles what earlier buckets put into it, then what that adds to the bucket
    itself, then its ``seeds``.
    """
    filled: list[list[np.ndarray]] = [[] for _ in range(256)]

    def place(found: np.ndarray, c: int) -> np.ndarray:
        before = found[found > 0] - 1
        before = before[wanted[before]]
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        same = before[:0]
        cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
        for part in np.split(before, cuts) if len(before) else []:
            bucket = int(text[part[0]])
            filled[bucket].append(part)
            if bucket == c:
                same = part
        return same

    for c in buckets:
        wave = np.concatenate([np.empty(0, np.int64), *filled[c]])
        while len(wave):
            wave = place(wave, c)
        own = np.concatenate([np.empty(0, np.int64), *filled[c]])
        filled[c] = [own]
        place(seeds(c, own), c)
    return [np.concatenate([np.empty(0, np.int64), *own]) for own in filled]


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For every position in text order, the bytes it shares with its predecessor in ``order``.

    Where a position and its predecessor both follow a pair of neighbours with the same byte,
    they share one byte less than that pair; only elsewhere are bytes compared.
    """
    n = len(data)
    previous = np.full(n, -1, np.int64)
    previous[order[1:]] = order[:-1]
    i = np.arange(n)
    follows = (previous > 0) & (np.roll(previous, 1) == previous - 1) & (data[i - 1] == data[previous - 1])
    follows[:1] = False
    at = i[~follows & (previous >= 0)]
    other = previous[at]
    shared = np.zeros(n, np.int64)
    keys, length = _eight(data), 0
    highest = np.uint64(1) << np.arange(8, 64, 8, dtype=np.uint64)
    while len(at):
        inside = np.maximum(at, other) + length < n
        at, other = at[inside], other[inside]
        differ = keys[at + length] ^ keys[other + length]
        equal = np.where(differ == 0, 8, 7 - np.searchsorted(highest, differ, side="right"))
        shared[at] = length + np.minimum(equal, n - length - np.maximum(at, other))
        at, other, length = at[equal == 8], other[equal == 8], length + 8
    begin = np.maximum.accumulate(np.where(follows, 0, i))
    return shared[begin] - (i - begin)
