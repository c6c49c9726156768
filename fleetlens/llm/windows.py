"""Hashes of all byte windows of a text, and the anchors that pick a few of them."""

from __future__ import annotations

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64)


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of strings from those of their two halves."""
    both = (left ^ (left >> np.uint64(29))) * _MIX + right
    return (both ^ (both >> np.uint64(32))) * _MIX


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` bytes, built from runs of half the length."""
    power, size, done, found = _BYTES[data], 1, 0, None
    while size <= width:
        if width & size:
            if found is None:
                found = power
            else:
                count = max(0, len(data) - done - size + 1)
                found = joined(found[:count], power[done:done + count])
            done += size
        size *= 2
        if size <= width:
            power = joined(power[:max(0, len(power) - size // 2)], power[size // 2:])
    return found[:max(0, len(data) - width + 1)]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    count = len(values) - width + 1
    padded = np.concatenate([values, np.full(-len(values) % width, values.max(), values.dtype)]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    back = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[width - 1:width - 1 + count])


def anchors(data: np.ndarray, width: int, grain: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor of a text: its place, its grain's hash, and the first and last window start it stands for.

    A window of ``width`` bytes is anchored at its grain of ``grain`` bytes with
    the smallest hash, the leftmost of equals, so equal windows have their anchor
    at the same place.
    """
    if len(data) < width:
        none = np.empty(0, np.int64)
        return none, np.empty(0, np.uint64), none, none
    hashes = window_hashes(data, grain)
    bits = np.uint64(len(hashes).bit_length())
    ranked = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    chosen = (sliding_minimum(ranked, width - grain + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    last = np.r_[first[1:], len(chosen)] - 1
    place = chosen[first]
    return place, hashes[place], first, last
