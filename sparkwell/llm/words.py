"""Words of a text as numpy arrays, for the operators that run in Arrow batches.

A word is a maximal run of ASCII digits, letters and characters outside ASCII.
Letters are lower-cased first. Words are found and hashed on the UTF-8 bytes with
array operations, so a text costs a few passes over its bytes, not a Python step
per word.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

IN_WORD = np.zeros(256, dtype=bool)
IN_WORD[0x30:0x3A] = True
IN_WORD[0x61:0x7B] = True
IN_WORD[0x80:] = True

# Odd multiplier of the polynomial word hash.
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=32)
def _powers(length: int) -> np.ndarray:
    steps = np.full(length, _BASE, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the words of lower-cased UTF-8 ``data`` start and end."""
    inside = IN_WORD[np.frombuffer(data, dtype=np.uint8)]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return edges[::2], edges[1::2]


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the words of ``text``, in order; none for null or empty text."""
    data = (text or "").lower().encode("utf-8", "replace")
    starts, ends = word_spans(data)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    total = int(lengths.sum())
    first = np.cumsum(lengths) - lengths
    within = np.arange(total) - np.repeat(first, lengths)
    letters = np.frombuffer(data, dtype=np.uint8)[within + np.repeat(starts, lengths)]
    longest = int(lengths.max())
    powers = _powers(1 << max(6, int(longest - 1).bit_length()))
    terms = (letters.astype(np.uint64) + np.uint64(1)) * powers[within]
    return mix(np.add.reduceat(terms, first))


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Hashes of every run of ``size`` words; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        runs = runs * np.uint64(_BASE) + words[i:len(words) - size + 1 + i]
    return mix(runs)
