import re
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lastword.llm.licenses import Notice, find_license_notices, scan_text
from lastword.llm.queries import license_labels
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    preserves_conflicting_columns,
    deterministic_settings,
    read_document_texts,
    table,
    add_conflicting_columns,
)

BASE_LICENSE_BY_PHRASE = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def min_substring_edit_distance(phrase, text):
    """Return the minimum edit distance between `phrase` and any substring of `text`."""
    previous = [0] * (len(text) + 1)
    for row, phrase_char in enumerate(phrase, 1):
        current = [row]
        for diagonal, above, text_char in zip(previous, previous[1:], text):
            current.append(
                min(diagonal + (phrase_char != text_char), above + 1, current[-1] + 1)
            )
        previous = current
    return min(previous)


@deterministic_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 30), st.integers(0, 1), st.text("el x", max_size=1))
    )
)
def test_seed_filter_finds_all_matches_within_max_edits(edits):
    text = "gnu general public license two"
    for position, n_deleted, inserted in edits[:5]:
        text = text[:position] + inserted + text[position + n_deleted :]
    min_distance = min_substring_edit_distance(
        " general public license ", f" {' '.join(text.split())} "
    )
    _, matches = scan_text(text, (Notice("gpl", "General Public License", 3),))
    assert [notice[2] for notice in matches] == (
        [min_distance] if min_distance <= 3 else []
    )


def test_fuzzy_matches_do_not_override_exact_matches():
    # The misspellings are intentional, synthetic test data.
    fragments = [
        "all",
        "al",
        "rights",
        "reserved",
        "reserve",
        "all rights reserved",
        "cc",
        "by",
    ]
    for text in map(" ".join, product(fragments, repeat=4)):
        words = text.split()
        expected = [
            (start, phrase)
            for start, phrase in product(range(len(words)), BASE_LICENSE_BY_PHRASE)
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        exact_matches = [
            (word_index, phrase)
            for _, phrase, edits, word_index, *_ in scan_text(text)[1]
            if not edits
        ]
        assert exact_matches == expected


def test_spans_index_into_original_text():
    # The misspellings are intentional, synthetic test data.
    text = "© É 😀 — ALL  RIGTHS, reserved!\nSee the GNU General-Public Licence."
    _, matches = scan_text(text)
    assert [
        (label, edits, word_index, text[slice(*span)])
        for label, _, edits, word_index, *span in matches
    ] == [
        ("reserved", 2, 4, "ALL  RIGTHS, reserved"),
        ("gpl", 1, 10, "General-Public Licence"),
    ]


def test_rejects_phrase_too_short_for_max_edits(spark):
    with pytest.raises(ValueError, match="too short"):
        find_license_notices(table(spark, []), [Notice("x", "cc by", 2)])


def test_handles_edge_case_rows_and_preserves_columns(spark):
    rows = find_license_notices(
        add_conflicting_columns(table(spark, EDGE_CASE_ROWS), "notices")
    ).collect()
    assert [row.notices for row in rows] == [[]] * len(EDGE_CASE_ROWS)
    assert [row.n_words for row in rows[:7]] == [0, 0, 0, 0, 0, 0, 1]
    assert preserves_conflicting_columns(rows)
    assert find_license_notices(table(spark, [])).collect() == []


def test_report_counts_exact_matches_of_base_phrases(spark, small_source, tmp_path):
    texts = [
        *read_document_texts(small_source).values(),
        None,
        "CC-BY cc_by cc by\0cc byé acc by",
        "all rights reserved all rights reserved. General public licenses",
        "long " * 50_000 + "general\npublic\tLICENSE",
    ]
    table(spark, list(enumerate(texts))).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(license_labels(spark, str(tmp_path)).collect())
    for row, text in zip(rows, texts, strict=True):
        lowered = (text or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        matches = {
            start: label
            for phrase, label in BASE_LICENSE_BY_PHRASE.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        bounds = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            *bounds,
            ",".join(sorted({*matches.values()})),
        )
        assert {*matches.values()} <= {*row.labels.split(",")}
        assert (row.score > 0) == bool(row.labels) and row.score <= 1
    assert (rows[-2].base_labels, rows[-2].labels) == ("reserved", "gpl,reserved")
