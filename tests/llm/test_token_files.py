import zlib
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lastword.llm import batch_encoder
from lastword.llm.batch_encoder import BatchEncoder, load_encoder
from lastword.llm.frames import resolve_tokenizer_path
from lastword.llm.queries import token_file_contents
from lastword.llm.token_files import (
    TOKENIZER,
    TokenFile,
    read_documents,
    write_token_files,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    edge_case_text_strategy,
    deterministic_settings,
    read_document_texts,
    table,
    add_conflicting_columns,
)


@cache
def library(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def ids_of(text, name=TOKENIZER):
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
@deterministic_settings
@given(st.lists(edge_case_text_strategy, max_size=4))
def test_fragment_encoding_matches_full_text_encoding(name, texts):
    ids, end_offsets = load_encoder(resolve_tokenizer_path(name)).encode(
        pa.array(["skipped", *texts])[1:]
    )
    assert [part.tolist() for part in np.split(ids, end_offsets)[:-1]] == [
        ids_of(t, name) for t in texts
    ]


def test_short_sequences_encode_correctly_with_cache_eviction(monkeypatch):
    monkeypatch.setattr(batch_encoder, "REMEMBERED_FRAGMENTS", 50)
    fragments = [
        " ",
        "\n",
        "\r",
        "\u00a0",
        "\x1c",
        "'",
        "s",
        "é",
        "1",
        ".",
        "😀",
        "<|endoftext|>",
    ]
    texts = list(map("".join, product(fragments, repeat=4)))
    encoder = BatchEncoder(resolve_tokenizer_path(TOKENIZER))
    for batch in (texts[start::7] for start in range(7)):
        ids, end_offsets = encoder.encode(pa.array(batch))
        assert [part.tolist() for part in np.split(ids, end_offsets)[:-1]] == list(
            map(ids_of, batch)
        )


def test_edge_case_rows_round_trip_in_order(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    output_dir = f"{tmp_path}/token files"
    docs = add_conflicting_columns(table(spark, EDGE_CASE_ROWS))
    assert (
        write_token_files(docs, output_dir, end_id=70_000, sequence_length=8).count()
        > 1
    )
    (tmp_path / "token files" / "shard-000000-of-a-lost-executor.arrow").write_bytes(
        b"ARR"
    )
    rows = read_documents(spark, output_dir).orderBy("start").collect()
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    expected = [(doc_id, [*ids_of(text), 70_000]) for doc_id, text in EDGE_CASE_ROWS]
    assert actual[0] == expected[-1] and sorted(actual[1:]) == sorted(expected[:-1])
    assert [row.doc_id for row in rows[1:]] == sorted(row.doc_id for row in rows[1:])
    assert [row.start + row.n_tokens for row in rows[:-1]] == [
        row.start for row in rows[1:]
    ]


def test_sequence_indexing_is_zero_copy(spark, tmp_path):
    texts = ["some words to pack. " * 300, "", "# end"]
    docs = table(spark, list(enumerate(texts)))
    (entry,) = write_token_files(
        docs, str(tmp_path), end_id=2, sequence_length=5
    ).collect()
    token_stream = [token for text in texts for token in [*ids_of(text), 2]]
    with TokenFile(f"{tmp_path}/{entry.file}") as shard:
        baseline_bytes = pa.total_allocated_bytes()
        rows = [shard[index] for index in range(len(shard))]
        assert pa.total_allocated_bytes() <= baseline_bytes
        assert len(rows) == entry.n_sequences > 256 and shard[-1] == rows[-1]
        assert all(
            len(ids) == len(mask) == 5 and ids.type == pa.uint16() for ids, mask in rows
        )
        assert [
            n for ids, mask in rows for n in ids.filter(mask).to_pylist()
        ] == token_stream
        assert rows[-1][1].true_count == len(token_stream) % 5


def test_empty_dataset_is_created_and_not_overwritten(spark, tmp_path):
    assert write_token_files(table(spark, []), str(tmp_path), end_id=2).collect() == []
    assert read_documents(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, [(1, "a")]), str(tmp_path), end_id=2)


def test_report_returns_offsets_and_checksums(spark, small_source):
    offset, expected = 0, []
    for doc_id, text in sorted(read_document_texts(small_source).items()):
        ids = np.array([*ids_of(text), 2], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted(token_file_contents(spark, small_source).collect()) == expected
