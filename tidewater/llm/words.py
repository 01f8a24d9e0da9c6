"""Hashes of all words of a text by array operations."""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(3)
_OF_LETTER = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
#: Factors of the places in a word; longer words use them again.
_OF_PLACE = _random.integers(1, 1 << 63, 1024, dtype=np.uint64) | np.uint64(1)

#: Bytes that part words: white space, or all of ASCII but letters and digits.
SPACES = np.isin(np.arange(256), [*b" \t\n\r\v\f"])
SIGNS = np.array([b < 128 and not chr(b).isalnum() and chr(b) != "_" for b in range(256)])


def word_hashes(text: str, breaks: np.ndarray = SPACES) -> np.ndarray:
    """A 64-bit hash of each word of ``text`` in lower case, in order."""
    letters = np.frombuffer(text.lower().encode(), dtype=np.uint8)
    inside = ~breaks[letters]
    starts = np.flatnonzero(inside & np.append(True, ~inside[:-1])[:len(inside)])
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    begins = np.zeros(len(letters), dtype=np.int64)
    begins[starts] = starts
    place = np.arange(len(letters)) - np.maximum.accumulate(begins)
    values = _OF_LETTER[letters] * _OF_PLACE[place & 1023] * inside
    return np.add.reduceat(values, starts)
