import random

from hypothesis import given
from hypothesis import strategies as st

from lastword.llm import frames
from lastword.llm.queries import deduplicated_lines
from lastword.llm.repeated_lines import (
    apply_keep_bitmaps,
    drop_repeated_lines,
    encode_bitmap,
    kept_ranges,
    line_keep_bitmaps,
)
from lastword.statements import load_sql
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    preserves_conflicting_columns,
    deterministic_settings,
    table,
    add_conflicting_columns,
)


def brute_force_deduplicate_lines(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    min_doc_ids = {}
    for doc_id, text in sorted((row for row in rows if None not in row), reverse=True):
        min_doc_ids |= {
            normalize(line): doc_id
            for line in text.split("\n")
            if len(normalize(line)) >= 10
        }
    for doc_id, text in rows:
        if None not in (doc_id, text):
            lines = text.split("\n")
            text = "\n".join(
                line
                for line in lines
                if min_doc_ids.get(normalize(line), doc_id) == doc_id
            )
        yield doc_id, text


@deterministic_settings
@given(st.sets(st.integers(0, 399)), st.integers(400, 20_000))
def test_bitmap_round_trip(dropped_positions, n_lines):
    kept_positions = [
        n
        for run in kept_ranges(encode_bitmap(n_lines, sorted(dropped_positions)))
        for n in run
    ]
    assert kept_positions == sorted(set(range(n_lines)) - dropped_positions)


def test_bitmap_compresses_long_runs():
    assert len(encode_bitmap(1_000_000, range(10, 500_000))) == 7


def test_removes_duplicate_lines_across_documents(spark):
    docs = table(
        spark,
        [
            (2, "  SHARED FOOTER\t\nown line of two\nnine char\nÉtait un été"),
            (1, "shared footer\nnine char\nshared footer\nétait un été"),
            (3, "Shared Footer\r"),
        ],
    )
    assert_rows_equal(
        apply_keep_bitmaps(docs, line_keep_bitmaps(docs)),
        [
            (1, "shared footer\nnine char\nshared footer\nétait un été", 4, 0),
            (2, "own line of two\nnine char\nÉtait un été", 4, 1),
            (3, "", 1, 1),
        ],
    )


def test_deduplicates_skewed_line_across_partitions_and_batches(
    spark, configure, monkeypatch
):
    configure(
        {
            "spark.sql.shuffle.partitions": 13,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 23,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    rng = random.Random(1)
    lines = [f"line number {n}" for n in range(300)] + ["the hot line"] * 200
    rows = [
        (n - 50, "\n".join(rng.choices(lines, k=6)))
        for n in rng.sample(range(400), 400)
    ]
    rows.append((-99, "\n".join(["the hot line"] * 400)))
    assert_rows_equal(
        drop_repeated_lines(table(spark, rows)), brute_force_deduplicate_lines(rows)
    )


def test_handles_edge_case_rows_and_preserves_columns(spark):
    footer = "a footer of some length"
    rows = [
        *EDGE_CASE_ROWS,
        (None, footer),
        (30, footer),
        (30, f"x\n{footer}"),
        *[(31, footer)] * 2,
    ]
    rows.append((32, EDGE_CASE_ROWS[9][1] + "\nrest"))
    docs = add_conflicting_columns(table(spark, rows), "n_lines", "keep_bitmap")
    result = drop_repeated_lines(docs)
    assert result.columns == docs.columns and preserves_conflicting_columns(
        result.collect()
    )
    assert_rows_equal(
        result.select("doc_id", "text"), brute_force_deduplicate_lines(rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(table(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, small_source):
    result = deduplicated_lines(spark, small_source)
    assert_matches_sql(result, load_sql("deduplicated_lines"), small_source)
