import random
import re

import pytest

from lastword.llm import contamination, frames
from lastword.llm.contamination import ContainmentSearch, drop_contaminated, find_leaks
from lastword.llm.queries import benchmark_leaks
from lastword.statements import load_sql
from tests.compare import assert_matches_sql, assert_rows_equal, physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    preserves_conflicting_columns,
    generate_words,
    table,
    add_conflicting_columns,
)


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(*(words[n:] for n in range(5))))


def brute_force_contamination(docs, items, threshold):
    shingled_items = [(item_id, shingles(text)) for item_id, text in items]
    for doc_id, text in docs:
        doc_shingles = shingles(text)
        for item_id, item_shingles in shingled_items:
            if len(item_shingles & doc_shingles) / len(item_shingles) >= threshold:
                yield doc_id, item_id, len(item_shingles), len(
                    item_shingles & doc_shingles
                ), len(item_shingles & doc_shingles) / len(item_shingles)


@pytest.fixture(scope="module")
def planted():
    """Documents containing benchmark items of varied sizes: intact, truncated, uppercased or split."""
    sizes = [5, 6, 7, 9, 12, 14, 19, 20, 21, 36, 70, 300]
    items = [generate_words(n, size) for n, size in enumerate(sizes)]
    rng, docs = random.Random(0), []
    for n in range(240):
        item, words = items[n % len(items)], generate_words(
            1000 + n, rng.choice([0, 3, 50, 3000])
        )
        prefix = item[: round(len(item) * rng.choice([1, 1, 0.9, 0.82, 0.6]))]
        split_at = rng.choice([0, len(prefix) // 2])
        insert_at = rng.randint(0, len(words))
        text = " ".join(
            words[:insert_at]
            + prefix[split_at:]
            + words[insert_at:]
            + prefix[:split_at]
        )
        docs.append((n, text.upper().replace(" ", ",\n") if n % 7 == 0 else text))
    return docs, [(n, " ".join(item)) for n, item in enumerate(items)]


@pytest.mark.parametrize("threshold", [0.8, 0.4])
def test_find_leaks_matches_brute_force(spark, planted, threshold):
    docs, items = planted
    search = ContainmentSearch(containment=threshold)
    leaks_df = find_leaks(table(spark, docs), table(spark, items, "item_id"), search)
    assert_rows_equal(
        leaks_df.drop("text_hash"), brute_force_contamination(docs, items, threshold)
    )


def test_large_benchmark_uses_multiple_scans_without_python_udfs(
    spark, planted, monkeypatch
):
    plans = []

    def store_spy(df, label):
        plans.append(physical_plan(df))
        return frames.store(df, label)

    monkeypatch.setattr(contamination, "store", store_spy)
    monkeypatch.setattr(contamination, "ITEMS_PER_SCAN", 7)
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    docs, items = planted
    leaks_df = find_leaks(table(spark, docs), table(spark, items, "item_id"))
    assert_rows_equal(
        leaks_df.drop("text_hash"), brute_force_contamination(docs, items, 0.8)
    )
    plans.append(physical_plan(leaks_df))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans))


def test_handles_edge_case_rows_and_preserves_columns(spark):
    item = "words of little meaning many words"
    items = [(1, item), (1, item), (None, "a b c d e"), (2, None), (3, ""), (4, "one")]
    docs_df = add_conflicting_columns(
        table(spark, [*EDGE_CASE_ROWS, (6, item), *[(None, "A, b, c, d, e.")] * 2])
    )
    benchmark_df = add_conflicting_columns(table(spark, items, "item_id"), "doc_id")
    leaks_df = find_leaks(docs_df, benchmark_df).select(
        "doc_id", "item_id", "containment"
    )
    assert_rows_equal(leaks_df, [(8, 1, 1.0), (6, 1, 1.0), (None, None, 1.0)])
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and preserves_conflicting_columns(
        clean_df.collect()
    )
    assert_rows_equal(
        clean_df.select("doc_id", "text"), EDGE_CASE_ROWS[:8] + EDGE_CASE_ROWS[9:]
    )


def test_empty_inputs_return_no_leaks(spark):
    rows = [(1, "a b c d e f")]
    assert find_leaks(table(spark, []), table(spark, rows, "item_id")).collect() == []
    assert find_leaks(table(spark, rows), table(spark, [], "item_id")).collect() == []


def test_report_matches_reference_sql(spark, small_source):
    result_df = benchmark_leaks(spark, small_source)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, load_sql("benchmark_leaks"), small_source)
