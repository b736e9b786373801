"""Numbers for words and for runs of words, computed for whole batches of texts."""

from __future__ import annotations

import numpy as np

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_RUN = np.uint64(0xD6E8FEB86659FD93)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * _RUN
    x = (x ^ (x >> np.uint64(29))) * _MULTIPLIER
    return x ^ (x >> np.uint64(32))


def hashed_words(flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit number for every word (bytes between white space) and the index of its text."""
    inside = ~((flat == 32) | ((flat >= 9) & (flat <= 13)))
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    opening = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[opening] = inside[opening]
    starts = np.flatnonzero(first)
    if not starts.size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    place = np.cumsum(inside) - 1  # place of each byte among the bytes of words
    at = place[starts]
    lengths = np.diff(np.append(at, place[-1] + 1))
    powers = np.full(int(lengths.max()), _MULTIPLIER)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    spread = np.arange(int(at[-1] + lengths[-1])) - np.repeat(at, lengths)
    values = (flat[inside].astype(np.uint64) + np.uint64(1)) * powers[spread]
    return mixed(np.add.reduceat(values, at) + lengths.astype(np.uint64)), np.searchsorted(bounds, starts, side="right") - 1


def runs(words: np.ndarray, texts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A number for each run of ``length`` words starting at each word, and whether it stays in one text."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    value = np.zeros(count, np.uint64)
    for place in range(length):
        value = value * _RUN + words[place:place + count]
    return mixed(value), texts[:count] == texts[length - 1:]
