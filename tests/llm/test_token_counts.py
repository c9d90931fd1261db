from functools import cache
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lastword.llm import token_counts
from lastword.llm.counting_transducer import TokenizerRules
from lastword.llm.frames import resolve_tokenizer_path
from lastword.llm.queries import document_token_counts
from lastword.llm.token_counts import (
    TOKENIZER,
    count_batch,
    count_tokens,
    load_transducer,
)
from tests.llm.corpus import (
    EDGE_CASE_FRAGMENTS,
    EDGE_CASE_ROWS,
    edge_case_text_strategy,
    preserves_conflicting_columns,
    deterministic_settings,
    read_document_texts,
    table,
    add_conflicting_columns,
)


@cache
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))


def expected_token_counts(texts):
    return [
        len(library().encode(text or "", add_special_tokens=False)) for text in texts
    ]


def actual_token_counts(texts, chunk_size=128):
    return count_batch(
        load_transducer(resolve_tokenizer_path(TOKENIZER)), texts, chunk_size
    ).tolist()


@deterministic_settings
@given(
    st.lists(edge_case_text_strategy, max_size=4), st.sampled_from([1, 2, 5, 16, 128])
)
def test_counts_match_reference_for_any_chunk_size(texts, chunk_size):
    assert actual_token_counts(texts, chunk_size) == expected_token_counts(texts)


def test_counts_match_reference_for_all_short_sequences():
    fragments = [*" \n'slre1.İΣ\u0301", "<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = list(map("".join, product(fragments, repeat=4)))
    assert actual_token_counts(texts, 3) == expected_token_counts(texts)


def test_counts_match_reference_across_unicode_scripts():
    code_points = [*range(0x3400), *range(0xA000, 0xAC80), *range(0xF900, 0x20000, 3)]
    texts = [f"a{character}1{character}\u0301." for character in map(chr, code_points)]
    assert actual_token_counts(texts, 8) == expected_token_counts(texts)


def test_counts_match_reference_for_words_spanning_chunks():
    rng = np.random.default_rng(0)
    tokens = [token.removesuffix("</w>") for token in sorted(library().get_vocab())]
    texts = [
        "".join(tokens[n] for n in rng.integers(len(tokens), size=60))
        for _ in range(150)
    ]
    texts += [
        "".join(rng.choice(rng.choice(EDGE_CASE_FRAGMENTS, 4), 300)) for _ in range(150)
    ]
    assert actual_token_counts(texts, 16) == expected_token_counts(texts)


def test_counts_match_reference_for_sampled_code_points():
    code_points = [
        code_point
        for code_point in range(0, 0x20000, 7)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [
        f"a{chr(code_point)}b {chr(code_point)}\u0301!" for code_point in code_points
    ]
    assert actual_token_counts(texts, 8) == expected_token_counts(texts)


def test_full_transition_cache_is_cleared_between_batches(monkeypatch):
    monkeypatch.setattr(token_counts, "KEPT_TRANSITIONS", 0)
    for text in ("first batch", "and a second one"):
        assert actual_token_counts([text]) == expected_token_counts([text])
        assert load_transducer(resolve_tokenizer_path(TOKENIZER)).size < 40


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word-BPE"):
        TokenizerRules(resolve_tokenizer_path("byte_bpe_50k.json"))


def test_handles_edge_case_rows(spark):
    rows = count_tokens(
        add_conflicting_columns(table(spark, EDGE_CASE_ROWS), "n_tokens")
    ).collect()
    assert [row.n_tokens for row in rows] == expected_token_counts(
        text for _, text in EDGE_CASE_ROWS
    )
    assert preserves_conflicting_columns(rows)
    assert count_tokens(table(spark, [])).collect() == []


def test_report_flags_long_documents(spark, small_source):
    texts = read_document_texts(small_source)
    expected = [
        (doc_id, len(text.encode()), n, n > 2048)
        for (doc_id, text), n in zip(
            texts.items(), expected_token_counts(texts.values())
        )
    ]
    assert sorted(document_token_counts(spark, small_source).collect()) == sorted(
        expected
    )
