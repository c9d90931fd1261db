"""Tests for PII detection. All addresses and numbers are synthetic."""

import hashlib
import re
import time
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lastword.llm.personal_data import KINDS, find_personal_data, find_spans
from lastword.llm.queries import personal_data_spans
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    preserves_conflicting_columns,
    deterministic_settings,
    read_document_texts,
    table,
    add_conflicting_columns,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_luhn_valid(digits):
    weighted = (
        digit * (1 + position % 2) for position, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and is_luhn_valid(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [
    *"aB_@.-+ (é",
    "@b.c",
    "1",
    "25",
    "256",
    "007",
    ".1.1",
    "4111 1111",
    "11111111",
    " one",
]


@deterministic_settings
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=15, max_size=60).map("".join))
def test_unobfuscated_spans_match_reference(text):
    assert [
        span[:3] for span in find_spans(text) if not span.disguised
    ] == reference_pii_spans(text)


@pytest.mark.parametrize(
    "pieces",
    [
        ("a", "_", ".", "@", "@b.c", " "),
        ("1", "256", ".", ".1.1", "0", "x"),
        ("+", "1", " ", "-", "411111", "1111111111"),
    ],
)
def test_spans_match_reference_for_all_short_sequences(pieces):
    for text in map("".join, product(pieces, repeat=5)):
        assert [
            span[:3] for span in find_spans(text) if not span.disguised
        ] == reference_pii_spans(text)


@pytest.mark.parametrize(
    "kind, written",
    [
        ("email", "jane [at] example [dot] org"),
        ("email", "Jane(AT)example(.)org"),
        ("email", "jane dot doe at example dot com"),
        ("email", "jаne＠ex\u200bample.org"),
        ("email", "jane_at_mail_dot_example"),
        ("ip", "10[.]0[.]0[.]1"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("ip", "192.0.2.one"),
        ("card", "four one one one 1111 1111 one-one-one-one"),
        ("card", "４１１１ １１１１ 𝟏𝟏𝟏𝟏 ١١١١"),
        ("phone", "plus one five five five 555 0100"),
        ("phone", "+vier neun drei null FÜNF fünf fünf null eins null null"),
    ],
)
def test_obfuscated_spans_map_to_original_offsets(kind, written):
    text = f"İ😀 six two\u200b [dot] here: {written}, and so on"
    matches = [
        (span.kind, text[span.start : span.end])
        for span in find_spans(text)
        if span.disguised
    ]
    assert matches == [(kind, written)]


def test_ordinary_prose_has_no_false_positives():
    assert (
        find_spans(
            "We met at noon.Then one or two left at nine, on the dot and at 3.30."
        )
        == []
    )


def test_unobfuscated_span_is_retained_inside_obfuscated_span():
    assert find_spans("jоhn@example.org") == [
        ("email", 0, 16, True),
        ("email", 2, 16, False),
    ]


@pytest.mark.parametrize(
    "unit",
    ["a", "1", "1.", "@", "a@", "+1 ", " at a.", "-at-a.", "-at-", "one ", "\u200b"],
)
def test_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * 200_000)
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows(spark):
    docs = add_conflicting_columns(
        table(spark, [*EDGE_CASE_ROWS, (20, "a@b.c")]), "personal_data"
    )
    rows = find_personal_data(docs).collect()
    assert [len(row.personal_data) for row in rows] == [0] * len(EDGE_CASE_ROWS) + [1]
    assert preserves_conflicting_columns(rows)
    assert find_personal_data(table(spark, [])).collect() == []


def test_report_counts_and_hashes_unobfuscated_spans(spark, small_source):
    texts = read_document_texts(small_source)
    rows = personal_data_spans(spark, small_source).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = reference_pii_spans(texts[row.doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert (row.spans, row.base_sha256) == (
            serialized,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in KINDS
        )
