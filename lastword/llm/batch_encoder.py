"""Batch tokenization with the `tokenizers` library, encoding each distinct word only once."""

import json
import os
import string
from array import array
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Size of each of the two cache generations kept between batches. Long fragments are not cached.
REMEMBERED_FRAGMENTS = 300_000
_LONG_FRAGMENT_THRESHOLD = 40
_FRAGMENT_BATCH_SIZE = 256
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class BatchEncoder:
    """Produces the ids of `Tokenizer.encode(text, add_special_tokens=False)` several times faster.

    A byte-level tokenizer always splits before a space followed by a visible character, on both
    sides of a line feed followed by one, and between an ASCII letter and a following ASCII
    non-letter. Texts are split into fragments at these boundaries, and only cache misses are passed
    to the tokenizer. Other tokenizer types receive whole texts.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        vocabulary = self._library.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        config = json.loads(Path(path).read_text("utf-8"))
        self._cuts = _is_byte_level(config)
        # A byte-level vocabulary represents each byte as one character, except in added tokens.
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token in config["added_tokens"]:
            self._token_bytes[token["id"]] = len(token["content"].encode())
        added_token_bytes = "".join(
            token["content"] for token in config["added_tokens"]
        ).encode()
        byte_values = np.arange(256)
        self._letter = np.isin(byte_values, list(string.ascii_letters.encode()))
        is_reserved = np.isin(byte_values, list(added_token_bytes))
        self._ends_word = (byte_values < 128) & ~self._letter & ~is_reserved
        # Added tokens are extracted first, so whitespace before one is trailing and is not split.
        lead_bytes = [
            *_WHITESPACE_LEAD_BYTES,
            *(token["content"].encode()[0] for token in config["added_tokens"]),
        ]
        self._visible = (byte_values > ord(" ")) & ~np.isin(byte_values, lead_bytes)
        self._word_starts = {
            b" %c" % byte for byte in byte_values[self._visible & self._cuts]
        }

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's end offset into them."""
        data, text_offsets = _get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._cuts and len(data) > 1:
            before_visible = self._visible[data[1:]] & ~is_boundary[1:-1]
            is_boundary[1:-1] |= self._letter[data[:-1]] & self._ends_word[data[1:]]
            line_feeds = before_visible & (data[:-1] == ord("\n"))
            is_boundary[:-2] |= line_feeds | before_visible & (data[:-1] == ord(" "))
            is_boundary[1:-1] |= line_feeds
        offsets = np.flatnonzero(is_boundary)
        fragments = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        ).dictionary_encode()
        distinct = fragments.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = pa.array(self._packed_ids(distinct), pa.large_binary()).take(
            fragments.indices
        )
        ids, id_offsets = _get_bytes_and_offsets(packed)
        return (
            ids.view(np.uint32),
            id_offsets[offsets.searchsorted(text_offsets[1:])] // 4,
        )

    def _packed_ids(self, fragments: list[str]) -> list[bytes]:
        if len(self._recent) > REMEMBERED_FRAGMENTS:
            self._recent, self._older = {}, self._recent
        packed = list(map(self._recent.get, fragments))
        word_misses, other_misses = [], []
        for index, ids in enumerate(packed):
            if ids is None:
                text = fragments[index]
                if ids := self._older.get(text):
                    packed[index] = self._recent[text] = ids
                elif text[:2].encode()[:2] in self._word_starts:
                    word_misses.append(index)
                else:
                    other_misses.append(index)
        for misses, encode in (
            (word_misses, self._encode_together),
            (other_misses, self._encode_apart),
        ):
            for start in range(0, len(misses), _FRAGMENT_BATCH_SIZE):
                indexes = misses[start : start + _FRAGMENT_BATCH_SIZE]
                texts = [fragments[index] for index in indexes]
                for index, text, ids in zip(indexes, texts, encode(texts)):
                    packed[index] = ids
                    if len(text) <= _LONG_FRAGMENT_THRESHOLD:
                        self._recent[text] = ids
        return packed

    def _encode_apart(self, texts: list[str]) -> list[bytes]:
        encodings = self._library.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def _encode_together(self, words: list[str]) -> list[bytes]:
        """Encode space-prefixed words as one string, since the tokenizer splits between them."""
        (ids,) = self._encode_apart(["".join(words)])
        token_ends = self._token_bytes[np.frombuffer(ids, np.uint32)].cumsum()
        word_ends = np.cumsum([len(word.encode()) for word in words])
        end_offsets = 4 * token_ends.searchsorted(word_ends, "right")
        return [ids[start:end] for start, end in pairwise([0, *end_offsets.tolist()])]


@lru_cache(maxsize=1)
def load_encoder(path: str) -> BatchEncoder:
    return BatchEncoder(path)


def _is_byte_level(config: dict) -> bool:
    """Return whether this is byte-level BPE with the default split regex and byte-exact tokens."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type", "BPE") == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
        and not any(map(_crosses_split_boundaries, config["added_tokens"]))
    )


def _crosses_split_boundaries(added_token: dict) -> bool:
    uses_context = any(
        added_token[option] for option in ("lstrip", "rstrip", "single_word")
    )
    return uses_context or any(
        whitespace in added_token["content"] for whitespace in " \n"
    )


def _get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the value offsets of an Arrow string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
