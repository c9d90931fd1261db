"""Token counting with a word-BPE tokenizer compiled into a deterministic transducer.

The transducer reads code points. A state holds the current word's type and its trailing bytes
whose tokenization can still change. A transition lowercases the character, ends or extends the
word, and emits the number of tokens finalized by that step.

Token finalization: for any continuation of the word, the last byte read belongs to a token that
starts at a position where the remaining suffix is a prefix of some vocabulary token. The bytes
before each such position are encoded independently. A token boundary common to all of those
encodings is final, so the state can discard everything before it. BPE needs only bounded lookahead
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023), so the state space is finite.
It is still far too large to enumerate, so transitions are compiled lazily on first use.
"""

import json
from functools import lru_cache
from itertools import accumulate
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

START = 0

# Normalization and pre-tokenization settings that this compiler requires of a tokenizer file.
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
WORD_PATTERN = "|".join([*CONTRACTIONS, r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"])

# A state is one of these mode markers followed by its pending bytes in the byte-level alphabet.
_BETWEEN = " "
_LETTERS = "a"
_DIGIT = "0"
_SYMBOLS = "!"
_CONTRACTION = "'"

_EMPTY = -1
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_COUNT_BITS = 32
_CODE_POINT_BITS = 21


class TokenizerRules:
    """The transition function, derived from a `tokenizers` JSON file."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text("utf-8"))
        if not _is_word_bpe(spec):
            raise ValueError(f"{path} is not a lower-casing word-BPE tokenizer")
        model = spec["model"]
        merges = [
            tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]
        ]
        stripped_tokens = {
            token.removesuffix(model["end_of_word_suffix"]) for token in model["vocab"]
        }
        self.special_tokens = [token["content"] for token in spec["added_tokens"]]
        self._library = Tokenizer.from_file(path)
        self._ended = self._library.model
        self._unended = models.BPE(model["vocab"], merges, cache_capacity=0)
        self._beginnings = {
            token[:end] for token in stripped_tokens for end in range(1, len(token) + 1)
        }
        self._bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._folded = lru_cache(1 << 16)(self._folded)
        self._boundaries = lru_cache(1 << 17)(self._boundaries)
        self._final_tokens = lru_cache(1 << 16)(self._final_tokens)

    def step(self, state: str, character: str) -> tuple[str, int]:
        """Consume a character and return the next state and the number of tokens finalized."""
        emitted = 0
        for char_class, char_bytes in self._folded(character):
            state, num_tokens = self._read(state, char_class, char_bytes)
            emitted += num_tokens
        return state, emitted

    def _read(self, state: str, char_class: str, char_bytes: str) -> tuple[str, int]:
        mode, pending = state[0], state[1:]
        extended = pending + char_bytes
        if mode == _CONTRACTION:
            if extended in CONTRACTIONS:
                return _BETWEEN, self._final_tokens(extended)
            if char_bytes and any(
                contraction.startswith(extended) for contraction in CONTRACTIONS
            ):
                return _CONTRACTION + extended, 0
            if pending == "'":
                return self._read(_SYMBOLS + pending, char_class, char_bytes)
            state, num_tokens = self._read(
                _LETTERS + pending[1:], char_class, char_bytes
            )
            return state, self._final_tokens("'") + num_tokens
        if mode == char_class and char_class in (_LETTERS, _SYMBOLS):
            pending, num_tokens = self._settle(extended)
            return char_class + pending, num_tokens
        next_mode = _CONTRACTION if char_bytes == "'" else char_class
        return next_mode + char_bytes, self._final_tokens(pending)

    def _settle(self, word: str) -> tuple[str, int]:
        """Return a partial word's pending suffix and the number of finalized tokens before it."""
        common_boundaries = -1
        for start in range(len(word)):
            if word[start:] in self._beginnings:
                common_boundaries &= self._boundaries(word[:start])
        return (
            word[common_boundaries.bit_length() - 1 :],
            common_boundaries.bit_count() - 1,
        )

    def _boundaries(self, word: str) -> int:
        """Return a bitmask of token boundaries, tokenizing without the end-of-word suffix."""
        sizes = (len(token.value) for token in self._unended.tokenize(word))
        return sum(1 << boundary for boundary in accumulate(sizes, initial=0))

    def _final_tokens(self, word: str) -> int:
        return len(self._ended.tokenize(word))

    def _folded(self, character: str) -> list[tuple[str, str]]:
        """Normalize a character and return the class and bytes of each resulting character.

        Delegates to the tokenizer because its Unicode tables may differ from Python's.
        """
        pre_tokenize = self._library.pre_tokenizer.pre_tokenize_str
        normalized = []
        for lower_char in self._library.normalizer.normalize_str(character):
            words = pre_tokenize(lower_char + lower_char)
            if not words:
                normalized.append((_BETWEEN, ""))
                continue
            is_letter = len(pre_tokenize("a" + lower_char)) == 1
            char_class = (
                _LETTERS if is_letter else _SYMBOLS if len(words) == 1 else _DIGIT
            )
            normalized.append(
                (char_class, self._bytes.pre_tokenize_str(lower_char)[0][0])
            )
        return normalized


class CountingTransducer:
    """Transducer that caches compiled transitions in a hash table with vectorized lookups."""

    def __init__(self, rules: TokenizerRules):
        self.rules = rules
        self.forget()

    def forget(self) -> None:
        """Clear the transition cache. This invalidates every state ID except START."""
        self.size = 0
        self._states = [_BETWEEN]
        self._numbers = {_BETWEEN: START}
        self._allocate(bits=16)

    def run(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process chunks of `symbols` in lockstep and return their end states and token counts."""
        longest_first = np.argsort(starts - ends, kind="stable")
        lengths = (ends - starts)[longest_first]
        starts = starts[longest_first]
        states, counts = states[longest_first], np.zeros(len(states), np.int64)
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        for offset, num_active in enumerate(active_counts.tolist()):
            code_points = symbols[offset:].take(starts[:num_active])
            transitions = self._transitions(
                states[:num_active] << _CODE_POINT_BITS | code_points
            )
            states[:num_active] = transitions >> _COUNT_BITS
            counts[:num_active] += transitions & (1 << _COUNT_BITS) - 1
        original_order = np.argsort(longest_first)
        return states[original_order], counts[original_order]

    def _transitions(self, keys: np.ndarray) -> np.ndarray:
        entries = self._table.take(self._home(keys), axis=0)
        transitions = entries[:, 1]
        miss_indices = np.flatnonzero(entries[:, 0] != keys)
        if len(miss_indices):
            keys = keys[miss_indices]
            slots = self._slots(keys)
            is_missing = self._table[slots, 0] == _EMPTY
            if is_missing.any():
                self._compile(np.unique(keys[is_missing]))
                slots = self._slots(keys)
            transitions[miss_indices] = self._table[slots, 1]
        return transitions

    def _compile(self, keys: np.ndarray) -> None:
        compiled = []
        for key in keys.tolist():
            source_id, code_point = divmod(key, 1 << _CODE_POINT_BITS)
            target, emitted = self.rules.step(self._states[source_id], chr(code_point))
            target_id = self._numbers.setdefault(target, len(self._states))
            if target_id == len(self._states):
                self._states.append(target)
            compiled.append(target_id << _COUNT_BITS | emitted)
        entries = np.column_stack([keys, compiled])
        self.size += len(keys)
        if 2 * self.size > len(self._table):
            entries = np.concatenate(
                [self._table[self._table[:, 0] != _EMPTY], entries]
            )
            self._allocate(self.size.bit_length() + 1)
        while len(entries):
            slots, insert_indices = np.unique(
                self._slots(entries[:, 0]), return_index=True
            )
            self._table[slots] = entries[insert_indices]
            entries = np.delete(entries, insert_indices, axis=0)

    def _allocate(self, bits: int) -> None:
        self._table = np.full((1 << bits, 2), _EMPTY, np.int64)
        self._shift = np.uint64(64 - bits)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * _GOLDEN_RATIO >> self._shift).view(np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, or the first empty slot if the key is absent."""
        slots = self._home(keys)
        probing = np.arange(len(keys))
        while len(probing):
            stored_keys = self._table[slots[probing], 0]
            probing = probing[(stored_keys != keys[probing]) & (stored_keys != _EMPTY)]
            slots[probing] = (slots[probing] + 1) & (len(self._table) - 1)
        return slots


def _is_word_bpe(spec: dict) -> bool:
    model = spec["model"]
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        (spec["normalizer"] or {}).get("normalizers") == NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and steps[0]["pattern"] == {"Regex": WORD_PATTERN}
        and (steps[0]["behavior"], steps[0]["invert"]) == ("Removed", True)
        and not (steps[1]["use_regex"] or steps[1]["add_prefix_space"])
        and model["type"] == "BPE"
        and bool(model["end_of_word_suffix"])
        and not any(model.get(option) for option in unsupported_model_options)
        and not any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_token_options
        )
    )
