"""Words of many texts at once, as arrays of places and hashes."""

from __future__ import annotations

import numpy as np

MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so that no bit of a product is lost


def mixed(x: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on every bit of ``x``."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First and end byte of each word of UTF-8 ``data``."""
    letters = np.frombuffer(data, np.uint8)
    gap = np.ones(len(letters) + 2, bool)
    gap[1:-1] = (letters == 32) | ((letters >= 9) & (letters <= 13))
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of ``data``: the sum of a random number for each byte at its place."""
    begin = np.r_[0, starts]
    place = np.arange(len(data)) - np.repeat(begin, np.diff(np.r_[begin, len(data)]))
    letters = (place.view(np.uint64) << np.uint64(8)) | np.frombuffer(data, np.uint8)
    sums = np.cumsum(np.r_[np.uint64(0), mixed(letters)])
    return mixed(sums[ends] - sums[starts])


def joined_words(texts: list[str]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """All texts as bytes, the bounds of all words in them, and each text's number of words."""
    parts = [text.encode() for text in texts]
    data = b" ".join([*parts, b""])
    starts, ends = word_bounds(data)
    first = np.searchsorted(starts, np.r_[0, np.cumsum([len(x) + 1 for x in parts])])
    return data, starts, ends, np.diff(first)
