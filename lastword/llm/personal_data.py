"""Detect plain and obfuscated email addresses, IP addresses, card numbers and phone numbers.

Detectors run on the original text, and again after a cascade of transducers has normalized
homoglyphs, invisible characters, "[dot]" and "[at]", and spelled-out digits. Each transducer
records where it changed the length of the text, so that spans found in the normalized text can be
mapped back to offsets in the original.
"""

import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import cache
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame

from lastword.llm.frames import with_text_columns

KINDS = ("email", "ip", "card", "phone")

# The words for the digits 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
# Cyrillic, Greek and Turkish letters, paired with the Latin letters they resemble.
HOMOGLYPHS = (
    ("асԁеһіјорԛѕԝху", "acdehijopqswxy"),
    ("АВСЕНІЈКМОРЅТХ", "ABCEHIJKMOPSTX"),
    ("αικνορυ", "aikvopu"),
    ("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX"),
    ("ıİ", "iI"),
)
# An unbracketed "at" is treated as "@" only before a domain with one of these TLDs.
COMMON_TLDS = (
    "com org net edu gov info biz example io co eu uk us ca de es fr nl".split()
)

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool


class Rewrite(NamedTuple):
    """Maps a span of a transducer's output to the input span it replaces."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """Replaces each match of `pattern` with `output(match)` and records length changes."""

    pattern: re.Pattern
    output: Callable[[str], str]

    def apply(self, text: str) -> tuple[str, list[Rewrite]]:
        rewrites: list[Rewrite] = []

        def replace(match: re.Match) -> str:
            replacement = self.output(match[0])
            if len(replacement) != len(match[0]):
                shift = rewrites[-1].end - rewrites[-1].source_end if rewrites else 0
                start = match.start() + shift
                rewrites.append(Rewrite(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace, text), rewrites


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add `personal_data`, the PII spans (kind, start, end, disguised) found in each full text.

    Offsets are in code points of the original text, and `end` is exclusive. Spans are sorted by
    start, then in KINDS order. Spans not marked `disguised` are the leftmost non-overlapping
    matches of each kind that pass its validation; deobfuscation only adds spans.

    Each row is scanned independently in linear time, so duplicate rows and null ids are preserved.
    Null or empty text has no spans, and empty input returns an empty DataFrame. An existing
    `personal_data` column is replaced; all other columns pass through.
    """
    schema = "personal_data array<struct<kind: string, start: long, end: long, disguised: boolean>>"
    return with_text_columns(docs, lambda text: (find_spans(text),), schema)


def find_spans(text: str) -> list[Span]:
    plain_spans = set(_detect(text))
    normalized, rewrites_by_stage = text, []
    for transducer in _transducers():
        normalized, rewrites = transducer.apply(normalized)
        normalized = normalized.lower()
        rewrites_by_stage.append(rewrites)
    all_spans = set(plain_spans)
    for kind, start, end in _detect(normalized):
        for rewrites in reversed(rewrites_by_stage):
            start = _get_source_span(start, rewrites)[0]
            end = _get_source_span(end - 1, rewrites)[1]
        all_spans.add((kind, start, end))
    spans = (Span(*span, disguised=span not in plain_spans) for span in all_spans)
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _get_source_span(position: int, rewrites: list[Rewrite]) -> tuple[int, int]:
    """Map a character position in a transducer's output to its span in the input."""
    index = bisect_right(rewrites, position, key=attrgetter("start"))
    if index:
        rewrite = rewrites[index - 1]
        if position < rewrite.end:
            return rewrite.source_start, rewrite.source_end
        position += rewrite.source_end - rewrite.end
    return position, position + 1


def _detect(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _find_email_spans(text):
        yield "email", start, end
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        digits = _extract_digits(match[0])
        if 12 <= len(digits) <= 19 and _passes_luhn(digits):
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 9 <= len(_extract_digits(match[0])) <= 15:
            yield "phone", *match.span()


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Match domains, then extend left over the local part to avoid a quadratic scan."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start()


def _extract_digits(number: str) -> list[int]:
    return [int(character) for character in number if character.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


@cache
def _transducers() -> tuple[Transducer, ...]:
    domain = r"(?:[a-z0-9-]{1,63}+\.){1,127}" + rf"(?:{'|'.join(COMMON_TLDS)})\b"
    dot_pattern = _bracketed_pattern(r"dot|punkt|point|punto|\.") + "| dot |_dot_|-dot-"
    at_pattern = (
        _bracketed_pattern("at|arobase|arroba|@") + f"| @ |[ _-]at[ _-](?={domain})"
    )
    return (
        *_character_transducers(),
        Transducer(re.compile(dot_pattern), lambda _: "."),
        Transducer(re.compile(at_pattern), lambda _: "@"),
        _digit_transducer(),
        Transducer(re.compile("plus(?<![a-z]plus) ?(?=[0-9])"), lambda _: "+"),
    )


def _bracketed_pattern(words: str) -> str:
    return rf" ?[\[({{<] ?(?:{words}) ?[\])}}>] ?"


def _character_transducers() -> tuple[Transducer, Transducer]:
    """Build one transducer to map homoglyphs to ASCII and one to remove invisible characters."""
    ascii_map = {
        glyph: latin for pair in HOMOGLYPHS for glyph, latin in zip(*pair, strict=True)
    }
    invisible_chars = []
    for character in map(chr, range(0x80, 0x20000)):
        category = unicodedata.category(character)
        normalized = unicodedata.normalize("NFKC", character)
        if len(normalized) == 1 and normalized.isascii():
            ascii_map[character] = normalized
        elif category == "Nd":
            ascii_map[character] = str(unicodedata.digit(character))
        elif category == "Pd":
            ascii_map[character] = "-"
        elif category == "Cf" and character <= "\uffff":
            invisible_chars.append(character)
    # Use a range above U+FFFF, since `re` would test individually listed characters one by one.
    bmp_chars = "".join(character for character in ascii_map if character <= "\uffff")
    char_class = f"[{bmp_chars}\U00010000-\U0001ffff]"
    table = str.maketrans(ascii_map)
    return (
        Transducer(
            re.compile(f"{char_class}{char_class}*"), lambda text: text.translate(table)
        ),
        Transducer(re.compile(f"[{''.join(invisible_chars)}]"), lambda _: ""),
    )


def _digit_transducer() -> Transducer:
    """Build a transducer that converts digit words when consecutive or part of a number."""
    digits = {
        word: str(digit)
        for names in DIGIT_NAMES
        for digit, word in enumerate(names.split())
    }
    word = rf"(?:{'|'.join(digits)})\b"
    pattern = rf"\b(?:{word}(?:(?:[ .-]{word})++|(?=[ .-][0-9]))|(?<=[0-9][.-]){word})"

    def convert_to_digits(text: str) -> str:
        return "".join(
            digits.get(token, token) for token in re.findall(r"\w+|\.", text)
        )

    return Transducer(re.compile(pattern), convert_to_digits)
