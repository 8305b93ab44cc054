"""Hashed word shingles of many texts at a time.

A word is a run of letters, digits and characters outside ASCII; case doesn't matter. A text is the set of its runs of
``WORDS`` words, or one run of all its words if it has fewer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WORDS = 5
# Bytes of text hashed in one go.
CHUNK_BYTES = 500_000

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_BASE, _STEP = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def _hash_chunk(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts, repeats included, and the bounds of each text's."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    inside = data != 32
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    size = 1 << max(16, int(len(data)).bit_length())
    powers, inverses = _powers(size)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * powers[:len(data)], dtype=np.uint64)])
    words = mix((sums[ends] - sums[starts]) * inverses[starts])
    first = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    counts = np.diff(first)

    runs, padded = np.zeros(len(words), np.uint64), np.concatenate([words, np.zeros(WORDS, np.uint64)])
    for k in range(WORDS):
        runs = runs * np.uint64(_STEP) + padded[k:k + len(words)]
    kept = np.ones(len(words), bool)
    for k in range(1, WORDS):  # the last words of a text begin no whole run
        late = first[1:][counts >= k] - k
        kept[late] = False
    for i in np.flatnonzero((counts > 0) & (counts < WORDS)):
        run = 0
        for w in words[first[i]:first[i + 1]]:
            run = (run * _STEP + int(w)) % (1 << 64)
        runs[first[i]], kept[first[i]] = run, True
    bounds = np.concatenate([[0], np.cumsum(kept)])[first]
    return mix(runs[kept]), bounds


def hashed_shingles(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Pieces of the column as (number of the first text, shingle hashes, bounds of each text's hashes)."""
    folded, size, begin = [], 0, 0
    for i, text in enumerate(texts):
        folded.append((text.as_py() or "").encode().translate(_FOLD))
        size += len(folded[-1])
        if size >= CHUNK_BYTES or i == len(texts) - 1:
            yield begin, *_hash_chunk(folded)
            folded, size, begin = [], 0, i + 1
