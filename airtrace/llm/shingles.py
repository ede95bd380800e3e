"""Word shingles of a text as 64-bit numbers, and their MinHash signatures."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

from airtrace.llm.common import LONGEST_REMEMBERED, REMEMBERED

MIX = np.uint64(0x9E3779B97F4A7C15)
#: Hashes that are worked out at a time.
AT_ONCE = 1 << 21


class WordNumbers(dict):
    """The number of each word. Those of short words are remembered."""

    def __missing__(self, word: bytes) -> int:
        number = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = number
        return number


def shingle_set(text: str | None, size: int, numbers: WordNumbers) -> np.ndarray:
    """The distinct shingles of ``size`` words, sorted; empty without words.

    Only A-Z are lower-cased and only ASCII spaces part words. A text with
    fewer words is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    joined = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        joined = (joined ^ (joined >> np.uint64(29))) * MIX + each[k : len(each) - size + k + 1]
    joined = (joined ^ (joined >> np.uint64(32))) * MIX
    return np.unique(joined ^ (joined >> np.uint64(29)))


class MinHash:
    """Band keys and packed low bits of the minima of a shingle set."""

    def __init__(self, bands: int, rows: int, seed: int = 7):
        draw = np.random.default_rng(seed)
        count = bands * rows
        self.bands, self.rows = bands, rows
        self.factor = (draw.integers(0, 2**32, count, np.uint64) | np.uint64(1)).astype(np.uint32)[:, None]
        self.shift = draw.integers(0, 2**32, count, np.uint64).astype(np.uint32)[:, None]

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        step = AT_ONCE // len(self.factor)
        parts = [(self.factor * short[i : i + step] + self.shift).min(axis=1) for i in range(0, len(short), step)]
        return np.minimum.reduce(parts)

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        keys = np.arange(1, self.bands + 1, dtype=np.uint64) * MIX
        for row in minima.reshape(self.bands, self.rows).T:
            keys = (keys ^ (keys >> np.uint64(31))) * MIX + row
        return (keys ^ (keys >> np.uint64(31))).view(np.int64)

    @staticmethod
    def low_bits(minima: np.ndarray) -> np.ndarray:
        """The two lowest bits of each minimum: first all low bits, then all second ones, 64 to a number."""
        padded = np.zeros(-(-len(minima) // 64) * 64, np.uint32)
        # Low bits of a product depend on low bits alone, so higher ones are folded in first.
        padded[: len(minima)] = minima ^ (minima >> 15)
        return np.concatenate([np.packbits(((padded >> k) & 1).astype(np.uint8)).view(np.int64) for k in (0, 1)])
