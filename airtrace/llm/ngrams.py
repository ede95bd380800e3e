"""Character n-grams of a text, counted in a fixed number of buckets."""

from __future__ import annotations

import numpy as np

#: Buckets (a power of two) and n-gram lengths.
BUCKETS, LENGTHS = 1 << 15, (1, 2, 3)
#: Characters that are handled at a time, which bounds memory for very long texts.
SLICE = 1 << 20


class NgramCounter:
    """Counts the n-grams of texts. All that is no letter counts as a space, and runs of spaces as one."""

    def __init__(self) -> None:
        self.letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)

    def __call__(self, text: str) -> np.ndarray:
        """How often each bucket's n-grams occur in the lower-cased text."""
        counts = np.zeros(BUCKETS, np.int64)
        for start in range(0, len(text), SLICE):
            part = f" {text[start : start + SLICE].lower()} ".encode("utf-32-le", "surrogatepass")
            codes = np.frombuffer(part, np.uint32)
            codes = np.where(self.letters[codes], codes, np.uint32(32))
            codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]
            hashed, found = np.zeros(len(codes), np.uint32), []
            for n in range(1, max(LENGTHS) + 1):
                hashed = (hashed[: len(codes) - n + 1] ^ codes[n - 1 :]) * np.uint32(0x9E3779B1)
                if n in LENGTHS:
                    found.append((hashed ^ (hashed >> 15)) & (BUCKETS - 1))
            counts += np.bincount(np.concatenate(found).view(np.int32), minlength=BUCKETS)
        return counts


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))
