import base64
import hashlib
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given

from lastword.llm import byte_bpe
from lastword.llm.byte_bpe import RANKS, decode_documents, encode_documents, load_codec
from lastword.llm.frames import resolve_tokenizer_path
from lastword.llm.queries import bpe_round_trip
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
def library(name=RANKS):
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    pattern = byte_bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@deterministic_settings
@given(edge_case_text_strategy, edge_case_text_strategy, edge_case_text_strategy)
def test_join_satisfies_monoid_laws_and_matches_tiktoken(first, second, third):
    codec = load_codec(resolve_tokenizer_path(RANKS))
    a, b, c, identity = map(codec.encode, (first, second, third, ""))
    assert codec.join(a, identity) == codec.join(identity, a) == a
    joined = codec.join(codec.join(a, b), c)
    assert joined == codec.join(a, codec.join(b, c))
    assert joined.ids == library().encode_ordinary(first + second + third)


def test_short_sequences_across_chunk_boundary_match_tiktoken():
    codec = load_codec(resolve_tokenizer_path(RANKS))
    padding = "words that outreach a window, " * 2 + "so"
    pairs = list(map("".join, product(" \n\u00a0'lre1.😀", repeat=2)))
    left_chunks = [codec.encode(padding + pair) for pair in pairs]
    right_chunks = [codec.encode(pair + padding) for pair in pairs]
    for left, right in product(left_chunks, right_chunks):
        assert codec.join(left, right).ids == library().encode_ordinary(
            left.text + right.text
        )


@pytest.mark.parametrize("name", [RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_chunked_encoding_matches_tiktoken_and_round_trips(name):
    codec = load_codec(resolve_tokenizer_path(name), 100)
    rng = np.random.default_rng(0)
    for _ in range(300):
        fragments = rng.choice(EDGE_CASE_FRAGMENTS, rng.integers(1, 9))
        text = "".join(rng.choice(fragments, rng.integers(200, 900)))
        ids = codec.encode(text).ids
        assert ids == library(name).encode_ordinary(text)
        assert codec.decode(np.array(ids)) == text.encode()


def test_encodes_long_whitespace_runs():
    codec = load_codec(resolve_tokenizer_path(RANKS), 10**7)
    text = "a" + " \n" * 20_000 + " b" + "\n" * 30_001
    assert codec.encode(text).ids == library().encode_ordinary(text)
    assert (
        codec.decode(np.array(codec.encode("\n" * 2_000_000).ids)) == b"\n" * 2_000_000
    )


def test_edge_case_rows_round_trip(spark):
    docs_df = add_conflicting_columns(table(spark, EDGE_CASE_ROWS), "ids", "decoded")
    rows = decode_documents(encode_documents(docs_df)).collect()
    assert [row.ids for row in rows] == [
        library().encode_ordinary(t or "") for _, t in EDGE_CASE_ROWS
    ]
    assert [row.decoded.decode() for row in rows] == [
        text or "" for _, text in EDGE_CASE_ROWS
    ]
    assert preserves_conflicting_columns(rows)
    assert decode_documents(encode_documents(table(spark, []))).collect() == []


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [None, [1, None], [-1], [10**6], []]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    assert [row.decoded for row in decode_documents(df).collect()] == [None] * 4 + [b""]


def test_report_hashes_token_ids_and_texts(spark, small_source):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc_id, text in read_document_texts(small_source).items():
        ids = library().encode_ordinary(text)
        expected.append(
            (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text))
        )
    assert sorted(bpe_round_trip(spark, small_source).collect()) == sorted(expected)
