"""Detection of short license notices using typo-tolerant fuzzy matching.

A phrase that allows k edits is split into k + 1 seeds. By the pigeonhole principle, every match
contains at least one seed unchanged. One Aho-Corasick pass finds the seeds of all notices, and the
`regex` library's fuzzy matching checks only a small window around each.
"""

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from lastword.llm.frames import with_text_columns


class Notice(NamedTuple):
    label: str
    phrase: str
    max_edits: int


NOTICES = (
    Notice("agpl", "affero general public license", 2),
    Notice("apache", "apache license", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 3),
    Notice("cc-by", "cc by", 0),
    Notice("cc-by", "creative commons attribution", 2),
    Notice("cc-by-nc", "cc by nc", 0),
    Notice("cc-by-nd", "cc by nd", 0),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("cc0", "cc0", 0),
    Notice("gpl", "general public license", 2),
    Notice("lgpl", "lesser general public license", 2),
    Notice("mit", "the mit license", 1),
    Notice("mit", "permission is hereby granted free of charge", 3),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "released into the public domain", 2),
    Notice("reserved", "all rights reserved", 2),
    Notice("reserved", "alle rechte vorbehalten", 2),
    Notice("reserved", "todos los derechos reservados", 2),
    Notice("reserved", "tous droits réservés", 2),
)

_COLUMNS = """
    n_words long,
    notices array<struct<
        label: string, phrase: string, edits: int, word: long, start: long, end: long
    >>
"""
# Byte translation table: lowercase A-Z and map non-alphanumeric ASCII to a space.
_NORMALIZATION_TABLE = re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower())


class _NoticeMatch(NamedTuple):
    """A notice match, with offsets into the normalized text."""

    notice: Notice
    start: int
    end: int
    edits: int


def find_license_notices(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES
) -> DataFrame:
    """Add `n_words` and `notices`, an array of (label, phrase, edits, word, start, end) matches.

    Texts and phrases are normalized by lowercasing A-Z and surrounding each word with single
    spaces. A word is a run of ASCII letters, digits and non-ASCII characters. `edits` counts
    character insertions, deletions and substitutions, so 0 is an exact match after normalization.
    `word` is the zero-based index of the first matched word. `start` and `end` are the code point
    offsets of the matched words in the original text. When matches of the same notice overlap,
    the one with the fewest edits is kept.

    Each row is scanned independently, in full and in linear time, so duplicate rows and null IDs
    are preserved. Null or empty text has no words or notices, and empty input yields empty output.
    Existing `n_words` and `notices` columns are replaced; all other columns pass through.
    """
    notices = tuple(notices)
    _build_seed_automaton(notices)
    return with_text_columns(docs, lambda text: scan_text(text, notices), _COLUMNS)


def scan_text(
    text: str, notices: tuple[Notice, ...] = NOTICES
) -> tuple[int, list[tuple]]:
    """Return a text's word count and its notice matches, ordered by position."""
    translated = text.encode().translate(_NORMALIZATION_TABLE)
    words = translated.split()
    normalized_text = _join_and_pad(words)
    matches = _resolve_overlaps(set(_find_matches(normalized_text, notices)))
    if not matches:
        return len(words), []
    normalized_starts, _ = _word_bounds(normalized_text)
    starts, ends = _word_bounds(translated.decode())
    results = []
    for notice, start, end, edits in sorted(
        matches, key=lambda match: (match.start, match.notice)
    ):
        first_word, last_word = (
            normalized_starts.searchsorted([start, end - 1], "right") - 1
        ).tolist()
        span = int(starts[first_word]), int(ends[last_word])
        results.append((notice.label, notice.phrase, edits, first_word, *span))
    return len(words), results


def _join_and_pad(words: list[bytes]) -> str:
    return f" {b' '.join(words).decode()} "


def _word_bounds(text: str) -> tuple[np.ndarray, np.ndarray]:
    in_word = np.frombuffer(text.encode("utf-32-le"), np.uint32) != ord(" ")
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


@lru_cache(maxsize=4)
def _build_seed_automaton(notices: tuple[Notice, ...]) -> ahocorasick.Automaton:
    """Map each seed to its notices, their matchers, and their window relative to the seed's end."""
    if not notices:
        raise ValueError("there are no notices to look for")
    automaton = ahocorasick.Automaton()
    for notice in notices:
        phrase, max_edits = (
            _join_and_pad(
                notice.phrase.encode().translate(_NORMALIZATION_TABLE).split()
            ),
            notice.max_edits,
        )
        if not 0 <= max_edits < len(phrase.strip()) / 3:
            raise ValueError(f"{notice.phrase!r} is too short for {max_edits} edits")
        exact_pattern = regex.escape(phrase)
        fuzzy_patterns = [
            f"(?:{exact_pattern}){{e<={edits}}}" for edits in range(1, max_edits + 1)
        ]
        matchers = [
            regex.compile(pattern) for pattern in (exact_pattern, *fuzzy_patterns)
        ]
        for start, end in pairwise(
            len(phrase) * i // (max_edits + 1) for i in range(max_edits + 2)
        ):
            entry = notice, matchers, -end - max_edits, len(phrase) - end + max_edits
            automaton.add_word(
                phrase[start:end], [*automaton.get(phrase[start:end], ()), entry]
            )
    automaton.make_automaton()
    return automaton


def _find_matches(
    normalized_text: str, notices: tuple[Notice, ...]
) -> Iterator[_NoticeMatch]:
    for seed_end, entries in _build_seed_automaton(notices).iter(normalized_text):
        for notice, matchers, relative_start, relative_end in entries:
            offset = max(0, seed_end + 1 + relative_start)
            window = normalized_text[offset : seed_end + 1 + relative_end]
            for edits, matcher in enumerate(matchers):
                if match := matcher.search(window):
                    start = offset + match.end() - len(match[0].lstrip(" "))
                    yield _NoticeMatch(
                        notice, start, start + len(match[0].strip(" ")), edits
                    )
                    break


def _resolve_overlaps(matches: set[_NoticeMatch]) -> list[_NoticeMatch]:
    resolved: list[_NoticeMatch] = []
    for match in sorted(matches):
        previous = resolved[-1] if resolved else None
        if (
            not previous
            or previous.notice != match.notice
            or previous.end <= match.start
        ):
            resolved.append(match)
        elif match.edits < previous.edits:
            resolved[-1] = match
    return resolved
