"""Hashed character n-grams of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


def gram_hashes(texts: Sequence[str | None], n: int, chunk: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(owner, hash)`` arrays holding every character n-gram of every text once.

    Texts are lower-cased, control characters count as spaces and each text gets a space
    at both ends, so that short words have n-grams of their own. ``owner`` is the index of
    the text. Work goes in chunks of about ``chunk`` characters; a long text is spread over
    several chunks that overlap by ``n - 1`` characters, so memory does not follow its length.
    """
    pieces: list[str] = []
    owners: list[int] = []
    held = 0
    for i, text in enumerate(texts):
        if not text:
            continue
        padded = f" {text.lower()} "
        for start in range(0, max(1, len(padded) - n + 1), chunk):
            piece = padded[start : start + chunk + n - 1]
            pieces.append(piece)
            owners.append(i)
            held += len(piece)
            if held >= chunk:
                yield _hash_pieces(pieces, owners, n)
                pieces, owners, held = [], [], 0
    if pieces:
        yield _hash_pieces(pieces, owners, n)


def _hash_pieces(pieces: list[str], owners: list[int], n: int) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    codes[codes < 33] = 32
    piece_of = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
    m = max(0, len(codes) - n + 1)
    h = codes[:m].copy()
    for j in range(1, n):
        h *= _STEP
        h += codes[j : j + m]
    inside = piece_of[:m] == piece_of[n - 1 : n - 1 + m]
    return np.asarray(owners)[piece_of[:m][inside]], mix(h[inside])
