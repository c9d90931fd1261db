"""Byte-level BPE encoding implemented as a tree reduction.

Encoded text segments form a monoid: the empty segment is the identity, and adjacent segments are
merged by re-encoding a window around their split point. A text is recursively split in half, the
leaves are encoded independently, and the results are merged bottom-up.

Re-encoding only a window is sufficient because of two locality properties:

- Whether the split pattern breaks between two characters depends on at most four characters on
  either side. Splitting a text can therefore move a break only within four characters of the split.
- Within a pre-token, a token sequence is the BPE encoding if and only if each adjacent pair is the
  encoding of its own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).

If a segment and the window have the same token at the same offset, far enough from both the split
point and the window's edge, their encodings can be spliced at that token. Every adjacent pair then
comes from an encoding that is valid at that position, so the result is correct. The window is
doubled until each segment has such a token or lies entirely inside the window.
"""

import base64
from collections.abc import Iterable
from functools import cached_property, lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lastword.llm.frames import (
    resolve_tokenizer_path,
    sanitized_text,
    with_batch_columns,
)

# Pre-tokenization pattern; each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS = "byte_bpe_50k.tiktoken"
LEAF_SIZE = 2048

_BOUNDARY_MARGIN_BYTES = 16
_INITIAL_WINDOW_RADIUS = 48
_LONG_WHITESPACE_THRESHOLD = 10_000
_WHITESPACE_PATTERN = regex.compile(r"\p{White_Space}+(?!\P{White_Space})")


class EncodedSegment(NamedTuple):
    """A text segment and its token IDs, encoded without surrounding context."""

    text: str
    ids: list[int]


def encode_documents(
    docs: DataFrame, ranks_file: str = RANKS, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Encode each full text into an `ids` column using a tiktoken rank file and no special tokens.

    `leaf_size` is in code points and does not affect the result. Rows are encoded independently, so
    duplicate rows and null document IDs are preserved. Null or empty text yields an empty array,
    text of any length is supported even without whitespace, and empty input yields empty output.
    An existing `ids` column is replaced; all other columns pass through.
    """
    path = resolve_tokenizer_path(ranks_file)

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            [load_codec(path, leaf_size).encode_all(texts)], ["ids"]
        )

    return with_batch_columns(docs, encode_batch, "ids array<int>", sanitized_text())


def decode_documents(
    df: DataFrame, ranks_file: str = RANKS, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Decode the `ids` column into a binary `decoded` column.

    The result is null if `ids` is null or contains a null or out-of-vocabulary ID. An existing
    `decoded` column is replaced; all other columns pass through.
    """
    path = resolve_tokenizer_path(ranks_file)

    def decode_batch(id_lists: pa.Array) -> pa.StructArray:
        decoded = load_codec(path, leaf_size).decode_all(id_lists)
        return pa.StructArray.from_arrays([decoded], ["decoded"])

    return with_batch_columns(df, decode_batch, "decoded binary", col("ids"))


def encode_and_decode(
    docs: DataFrame, ranks_file: str = RANKS, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Fuse `encode_documents` and `decode_documents` to use one Python worker per task, not two."""
    path = resolve_tokenizer_path(ranks_file)

    def round_trip_batch(texts: pa.Array) -> pa.StructArray:
        codec = load_codec(path, leaf_size)
        ids = codec.encode_all(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.decode_all(ids)], ["ids", "decoded"]
        )

    return with_batch_columns(
        docs, round_trip_batch, "ids array<int>, decoded binary", sanitized_text()
    )


class TreeCodec:
    """Tree-reduction codec for one vocabulary. Uses tiktoken to encode leaves and windows."""

    def __init__(self, ranks: dict[bytes, int], leaf_size: int):
        if leaf_size < 1:
            raise ValueError("a leaf must hold at least one character")
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("the ranks must count up from 0")
        self._ranks = ranks
        self._leaf_size = leaf_size
        self._sizes = [len(token) for token in sorted(ranks, key=ranks.get)]
        self._pieces = self._encoding(SPLIT_PATTERN)

    def encode(self, text: str) -> EncodedSegment:
        if len(text) <= self._leaf_size:
            return EncodedSegment(text, self._encode_alone(text))
        middle = len(text) // 2
        return self.join(self.encode(text[:middle]), self.encode(text[middle:]))

    def join(self, left: EncodedSegment, right: EncodedSegment) -> EncodedSegment:
        radius = _INITIAL_WINDOW_RADIUS
        while True:
            left_overlap = left.text[-radius:]
            right_overlap = right.text[:radius]
            window_ids = self._encode_alone(left_overlap + right_overlap)
            left_trim = self._handover(
                left, left_overlap, reversed(left.ids), window_ids
            )
            right_trim = self._handover(
                right, right_overlap, right.ids, reversed(window_ids)
            )
            if left_trim and right_trim:
                left_ids = left.ids[: len(left.ids) - left_trim[0]]
                middle_ids = window_ids[left_trim[1] : len(window_ids) - right_trim[1]]
                return EncodedSegment(
                    left.text + right.text,
                    left_ids + middle_ids + right.ids[right_trim[0] :],
                )
            radius *= 2

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self._leaf_size:
            return self._pieces.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        ids = [np.array(self.encode(text).ids, np.int32) for text in texts.to_pylist()]
        return pa.array(ids, pa.list_(pa.int32()))

    def decode_all(self, id_lists: pa.Array) -> pa.BinaryArray:
        texts = [
            self.decode(ids.values.to_numpy()) if self._knows(ids) else None
            for ids in id_lists
        ]
        return pa.array(texts, pa.binary())

    def _knows(self, ids: pa.ListScalar) -> bool:
        if not ids.is_valid or ids.values.null_count:
            return False
        token_ids = ids.values.to_numpy()
        return token_ids.min(initial=0) >= 0 and token_ids.max(initial=0) < len(
            self._sizes
        )

    def _handover(
        self,
        segment: EncodedSegment,
        overlap: str,
        segment_ids: Iterable[int],
        window_ids: Iterable[int],
    ) -> tuple[int, int] | None:
        """Return how many tokens to trim from the segment and from the window to splice them.

        `segment_ids` is ordered from the split point and `window_ids` from the window's edge.
        `overlap` is the text that both cover. Return None if they share no token far enough from
        both ends of the overlap.
        """
        if len(overlap) == len(segment.text):
            return len(segment.ids), 0
        overlap_bytes = len(overlap.encode())
        token_positions = {}
        offset = 0
        for count, token in enumerate(segment_ids):
            if offset + self._sizes[token] > overlap_bytes - _BOUNDARY_MARGIN_BYTES:
                break
            token_positions[offset, token] = count
            offset += self._sizes[token]
        offset = overlap_bytes
        for count, token in enumerate(window_ids, 1):
            offset -= self._sizes[token]
            if offset < _BOUNDARY_MARGIN_BYTES:
                break
            if (offset, token) in token_positions:
                return token_positions[offset, token], count
        return None

    def _encode_alone(self, text: str) -> list[int]:
        """Encode text, splitting out long whitespace runs that would overflow tiktoken's regex engine."""
        ids, offset = [], 0
        for match in (
            _WHITESPACE_PATTERN.finditer(text)
            if len(text) > _LONG_WHITESPACE_THRESHOLD
            else ()
        ):
            if match.end() - match.start() > _LONG_WHITESPACE_THRESHOLD:
                ids += self._pieces.encode_ordinary(text[offset : match.start()])
                ids += self._blanks.encode_ordinary(match[0])
                offset = match.end()
        return ids + self._pieces.encode_ordinary(text[offset:])

    @cached_property
    def _blanks(self) -> tiktoken.Encoding:
        return self._encoding(r"\s+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


@lru_cache(maxsize=2)
def load_codec(path: str, leaf_size: int = LEAF_SIZE) -> TreeCodec:
    """Load a codec from a rank file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return TreeCodec(
        {base64.b64decode(token): int(rank) for token, rank in lines}, leaf_size
    )
