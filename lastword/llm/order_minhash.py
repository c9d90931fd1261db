"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, Bioinformatics 2019) over words.

The k-mers (shingles) of a text are its runs of consecutive words, each labelled with its occurrence
index. A sketch takes the few k-mers that one hash function ranks lowest, in text order. Two texts
share a sketch only if the sampled k-mers match in value, occurrence index and order, which is what
edit similarity measures.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from lastword.llm.words import mix64

_ROLLING_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_RANKS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity threshold and sketching scheme for near-duplicate detection.

    Two texts are similar if the edit distance between their k-mer sequences is at most
    1 - `similarity` times the length of the longer one. Such texts match on a given sketch with a
    probability of about (s / (2 - s)) ** `sketch_size` or more. With the defaults, the false
    negative rate for a pair exactly at the threshold is about 1 in 75,000.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    sketches: int = 32
    sketch_size: int = 3

    def kmers(self, words: np.ndarray) -> np.ndarray:
        """Return the k-mer hashes in text order. A text of fewer than k words yields one k-mer."""
        count = max(1, len(words) - self.shingle_words + 1)
        kmers = np.zeros(count, np.uint64)
        for offset in range(min(self.shingle_words, len(words))):
            kmers = kmers * _ROLLING_HASH_MULTIPLIER + words[offset : offset + count]
        return kmers

    def sketch(self, words: np.ndarray) -> np.ndarray:
        """Return one 64-bit digest per sketch."""
        kmers = hash_kmer_occurrences(self.kmers(words))
        keys = (kmers >> 32).astype(np.uint32)
        batch_size = max(1, _RANKS_PER_BATCH // len(kmers))
        digests = []
        for start in range(0, self.sketches, batch_size):
            multipliers = self._multipliers[start : start + batch_size]
            ranks = multipliers[:, None] * keys
            row_indices = np.arange(len(multipliers))
            min_indices = []
            for _ in range(min(self.sketch_size, len(kmers))):
                min_indices.append(ranks.argmin(axis=1))
                ranks[row_indices, min_indices[-1]] = 0xFFFFFFFF
            digest = multipliers.astype(np.uint64)
            for sampled in kmers[np.sort(min_indices, axis=0)]:
                digest = digest * _ROLLING_HASH_MULTIPLIER + sampled
            digests.append(digest)
        return np.concatenate(digests).view(np.int64)

    def allowed_edits(self, max_length: int) -> int:
        return math.floor((1 - self.similarity) * max_length + 1e-6)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            mix64(np.arange(1, self.sketches + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )


def hash_kmer_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Hash each k-mer with its occurrence index, so that repeated k-mers get distinct hashes."""
    sorted_kmers = np.sort(kmers)
    if (sorted_kmers[1:] != sorted_kmers[:-1]).all():
        return mix64(kmers)
    order = kmers.argsort(kind="stable")
    occurrence_indices = np.empty(len(kmers), np.uint64)
    occurrence_indices[order] = np.arange(len(kmers)) - sorted_kmers.searchsorted(
        sorted_kmers
    )
    return mix64(kmers ^ mix64(occurrence_indices))
