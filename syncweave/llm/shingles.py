"""Word shingles of a text as 64-bit hashes.

Words are runs of anything but ASCII white space; A-Z count as a-z.  The set of a text is
its distinct shingles of ``width`` words, the whole sequence as one if it has fewer words,
and nothing if it has none.
"""

from __future__ import annotations

import numpy as np

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SPACES = np.zeros(256, dtype=bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.cumprod(np.full(64, _BASE, dtype=np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def words_of(text: str | None, spaces: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of each word of a text's UTF-8 form; ``spaces`` flags separating bytes."""
    global _powers
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(_LOWER), dtype=np.uint8)
    inside = ~spaces[raw]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64), starts, ends
    longest = int((ends - starts).max())
    if longest > len(_powers):
        _powers = np.cumprod(np.full(2 * longest, _BASE, dtype=np.uint64))
    first = int(starts[0])
    at = np.arange(first, len(raw)) - np.repeat(starts, np.diff(starts, append=len(raw)))
    at[~inside[first:]] = 0
    codes = (raw[first:].astype(np.uint64) + np.uint64(1)) * inside[first:]
    return mix(np.add.reduceat(codes * _powers[at], starts - first)), starts, ends


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    words = words_of(text)[0]
    if not len(words):
        return words
    n = min(width, len(words))
    acc = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        acc = acc * _BASE + words[i : len(words) - n + 1 + i]
    return np.unique(mix(acc))
