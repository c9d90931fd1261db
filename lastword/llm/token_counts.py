"""Count tokens without materializing them by running text chunks through a counting transducer.

All chunks in a batch are processed in parallel. Each chunk maps an entry state to an exit state
and a token count. These maps compose associatively, so a prefix scan computes the total for a text
of any length in a logarithmic number of vectorized steps (Mytkowicz, Musuvathi and Schulte,
"Data-Parallel Finite-State Machines", ASPLOS 2014).
"""

import re
import unicodedata
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import normalizers

from lastword.llm.counting_transducer import START, CountingTransducer, TokenizerRules
from lastword.llm.frames import (
    resolve_tokenizer_path,
    sanitized_text,
    with_batch_columns,
)

TOKENIZER = "word_bpe_49k.json"
CHUNK_SIZE = 128
# Workers clear their compiled transition cache above this size to bound memory usage.
KEPT_TRANSITIONS = 1_900_000

_STATE_BITS = 32


class StateMaps(NamedTuple):
    """Exit state (`left`) and token count per chunk and entry state (`entered`), sorted by both."""

    chunk: np.ndarray
    entered: np.ndarray
    left: np.ndarray
    tokens: np.ndarray


def count_tokens(
    docs: DataFrame, tokenizer: str = TOKENIZER, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Add `n_tokens`, the token count of each full text using a word-BPE `tokenizers` file.

    No BOS or EOS tokens are added, and a special token in the text counts as one token.
    `chunk_size` is in code points and does not affect the result. Each row is counted independently
    without truncation, so duplicate rows and null ids are preserved. Null or empty text counts as
    0, and empty input returns an empty DataFrame. An existing `n_tokens` column is replaced; all
    other columns pass through.
    """
    path = resolve_tokenizer_path(tokenizer)

    def compute_counts(texts: pa.Array) -> pa.StructArray:
        counts = count_batch(load_transducer(path), texts.to_pylist(), chunk_size)
        return pa.StructArray.from_arrays([pa.array(counts)], ["n_tokens"])

    return with_batch_columns(docs, compute_counts, "n_tokens long", sanitized_text())


@lru_cache(maxsize=1)
def load_transducer(path: str) -> CountingTransducer:
    return CountingTransducer(TokenizerRules(path))


def count_batch(
    transducer: CountingTransducer, texts: list[str], chunk_size: int = CHUNK_SIZE
) -> np.ndarray:
    if not texts:
        return np.zeros(0, np.int64)
    if transducer.size > KEPT_TRANSITIONS:
        transducer.forget()
    inputs, special_counts = zip(
        *(_preprocess_text(text, transducer.rules.special_tokens) for text in texts)
    )
    chunk_counts = np.array([len(text) // chunk_size + 1 for text in inputs])
    # Spaces emit no tokens. Pad with at least one to terminate the last word.
    padded = "".join(
        text.ljust(n * chunk_size) for text, n in zip(inputs, chunk_counts.tolist())
    )
    chunks = np.frombuffer(padded.encode("utf-32-le"), np.int32).reshape(-1, chunk_size)
    maps = _build_state_maps(transducer, chunks)
    last_chunks = np.cumsum(chunk_counts) - 1
    first_entries = _find_entry_indices(maps, last_chunks - chunk_counts + 1, START)
    return _scan(maps, last_chunks)[first_entries] + special_counts


def _preprocess_text(text: str, special_tokens: list[str]) -> tuple[str, int]:
    """Replace special tokens with spaces; return the NFC-normalized text and replacement count."""
    n_special = 0
    if present_tokens := [token for token in special_tokens if token in text]:
        longest_first = sorted(present_tokens, key=len, reverse=True)
        text, n_special = re.subn("|".join(map(re.escape, longest_first)), " ", text)
    if not unicodedata.is_normalized("NFC", text):
        text = normalizers.NFC().normalize_str(text)
    return text, n_special


def _build_state_maps(transducer: CountingTransducer, chunks: np.ndarray) -> StateMaps:
    """Build the state map for each row of `chunks`, covering every reachable entry state.

    A space resets every state to START, so only a chunk's head, up to its first space, depends on
    the entry state, and the tail is processed once. A chunk without a space is first run from
    START, then from each additional exit state discovered for the previous chunk.
    """
    n_chunks, chunk_size = chunks.shape
    symbols = chunks.ravel()
    is_space = chunks == ord(" ")
    has_space = is_space.any(axis=1)
    starts = np.arange(n_chunks) * chunk_size
    head_ends = starts + np.where(has_space, is_space.argmax(axis=1) + 1, chunk_size)
    initial_states = np.full(n_chunks, START)
    tail_exit, tail_tokens = transducer.run(
        symbols, head_ends, starts + chunk_size, initial_states
    )

    parts, visited = [], set()
    pending = set(
        _pack_keys(np.arange(n_chunks), np.append(START, tail_exit[:-1])).tolist()
    )
    while pending:
        visited |= pending
        chunk, entry_state = np.divmod(np.array(sorted(pending)), 1 << _STATE_BITS)
        exit_state, tokens = transducer.run(
            symbols, starts[chunk], head_ends[chunk], entry_state
        )
        no_space = ~has_space[chunk]
        exit_state = np.where(no_space, exit_state, tail_exit[chunk])
        parts.append((chunk, entry_state, exit_state, tokens + tail_tokens[chunk]))
        pending = (
            set(_pack_keys(chunk[no_space] + 1, exit_state[no_space]).tolist())
            - visited
        )
    maps = StateMaps(*map(np.concatenate, zip(*parts)))
    order = np.argsort(_pack_keys(maps.chunk, maps.entered))
    return StateMaps(*(column[order] for column in maps))


def _scan(maps: StateMaps, last_chunks: np.ndarray) -> np.ndarray:
    """Sum token counts from each entry to the end of its text using pointer doubling."""
    sentinel = len(maps.chunk)
    successors = np.where(
        np.isin(maps.chunk, last_chunks),
        sentinel,
        _find_entry_indices(maps, maps.chunk + 1, maps.left),
    )
    successors = np.append(successors, sentinel)
    token_counts = np.append(maps.tokens, 0)
    while (successors != sentinel).any():
        token_counts = token_counts + token_counts[successors]
        successors = successors[successors]
    return token_counts


def _find_entry_indices(
    maps: StateMaps, chunks: np.ndarray, states: np.ndarray | int
) -> np.ndarray:
    return _pack_keys(maps.chunk, maps.entered).searchsorted(_pack_keys(chunks, states))


def _pack_keys(chunks: np.ndarray, states: np.ndarray | int) -> np.ndarray:
    return chunks << _STATE_BITS | states
