"""Vectorized tokenization of text batches with NumPy, avoiding a Python object per word."""

import sys
import unicodedata
from functools import cache

import numpy as np

_MULTIPLIER = 0x9E3779B97F4A7C15
_LAST_LETTER = 0x3FFFF


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the concatenated, newline-terminated texts and their offsets."""
    encoded = "\n".join([*texts, ""]).encode("utf-32-le")
    return np.frombuffer(encoded, np.int32), np.cumsum(
        [0, *(len(text) + 1 for text in texts)]
    )


@cache
def word_characters() -> np.ndarray:
    """Build a code point lookup table: lowercase for letters, marks and numbers, otherwise 0."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    table[: _LAST_LETTER + 1] = [
        (
            ord(char.casefold()[0] if len(char.casefold()) == 1 else char.lower()[0])
            if unicodedata.category(char)[0] in "LMN"
            else 0
        )
        for char in map(chr, range(_LAST_LETTER + 1))
    ]
    return table


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that each output bit depends on all 64 input bits."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


class Words:
    """Word spans (runs of non-zero `chars`). Text n has words `bounds[n]` to `bounds[n + 1]`."""

    def __init__(self, chars: np.ndarray, text_bounds: np.ndarray):
        word_boundaries = np.flatnonzero(np.diff(chars != 0, prepend=False))
        self.starts = word_boundaries[::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = self.starts.searchsorted(text_bounds)
        size = len(chars)
        powers = np.full(size + 1, _MULTIPLIER, np.uint64)
        np.cumprod(powers, out=powers)
        self._scales = powers[size - self.starts] * np.uint64(
            pow(_MULTIPLIER, -size, 1 << 64)
        )
        powers[1:] *= chars
        self._sums = np.cumsum(powers, out=powers)

    @classmethod
    def of(cls, texts: list[str]) -> "Words":
        """Tokenize texts into lowercase runs of letters, marks and numbers."""
        points, bounds = code_points(texts)
        return cls(word_characters().take(points), bounds)

    def hashes(self, prefix_len: int | None = None) -> np.ndarray:
        """Return a position-independent polynomial hash of each word or its `prefix_len` prefix."""
        ends = (
            self.ends
            if prefix_len is None
            else np.minimum(self.ends, self.starts + prefix_len)
        )
        return mix64((self._sums[ends] - self._sums[self.starts]) * self._scales)
