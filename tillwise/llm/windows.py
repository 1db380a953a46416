"""Hashes and digests of every run of consecutive words of a text, computed in bulk."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import xxhash

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_WORDS_AT_ONCE = 1 << 18


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """An odd 64-bit value for each byte."""
    spread = np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)
    return (spread ^ (spread >> np.uint64(29))) * np.uint64(0x8CB92BA72F3D8DD7) | np.uint64(1)


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class Stretch:
    """Part of a text whose windows are hashed together; ``first`` is its first word's index."""

    def __init__(self, words: list[bytes], first: int, length: int):
        self.first = first
        self._text = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        self._start = np.r_[0, ends[:-1] + 1][: len(words) - length + 1]
        self._end = ends[length - 1 :]

    def __len__(self) -> int:
        """Number of windows."""
        return len(self._start)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each window; equal windows have equal hashes."""
        size = 1 << max(16, len(self._text).bit_length())
        data = np.frombuffer(self._text, np.uint8)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_letters()[data] * _powers(_BASE, size)[: len(data)], out=sums[1:])
        inverse = _powers(pow(_BASE, -1, 1 << 64), size)
        mixed = (sums[self._end] - sums[self._start]) * inverse[self._start]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))

    def digests(self, chosen: np.ndarray) -> bytes:
        """The 128-bit digests of the chosen windows, one after the other."""
        text, digest = self._text, xxhash.xxh3_128_digest
        bounds = zip(self._start[chosen].tolist(), self._end[chosen].tolist(), strict=True)
        return b"".join([digest(text[start:end]) for start, end in bounds])


def stretches(text: str, length: int) -> Iterator[Stretch]:
    """The windows of ``length`` words of a whole text, a bounded number at a time."""
    words = text.encode().split()
    for first in range(0, len(words) - length + 1, _WORDS_AT_ONCE):
        yield Stretch(words[first : first + _WORDS_AT_ONCE + length - 1], first, length)
