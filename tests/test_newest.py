"""Tests for deduplication to the latest row per key, the rule that merges also use."""

import random
from datetime import datetime

import pytest

from lastword import FEEDS, current_rows, newest_per_key
from lastword.feeds import INT, SALES, SUPPLIER, Feed
from tests.compare import assert_rows_equal
from tests.tables import compute_expected_snapshot, generate_edge_case_rows, table

OLD = datetime(2024, 1, 1)
NEW = datetime(2024, 2, 1)

CASES = {
    "newest wins": ([(1, "b", OLD), (1, "a", NEW)], [(1, "a")]),
    "dated beats undated": ([(1, "z", None), (1, "a", OLD)], [(1, "a")]),
    "undated rows survive alone": ([(1, "g", None), (1, "h", None)], [(1, "h")]),
    "null is one key": ([(None, "c", OLD), (None, "d", None)], [(None, "c")]),
    "tie goes to the greater": (
        [(1, "a", OLD), (1, "b", OLD), (1, None, OLD)],
        [(1, "b")],
    ),
    "text goes by code point": (
        [(1, "\uff5e", OLD), (1, "\U0001f381", OLD)],
        [(1, "\U0001f381")],
    ),
    "repeats count once": ([(1, "a", OLD), (1, "a", OLD)], [(1, "a")]),
    "a newer null wins": ([(1, "x", OLD), (1, None, NEW)], [(1, None)]),
    "no rows": ([], []),
}


@pytest.mark.parametrize(("rows", "expected"), CASES.values(), ids=CASES)
def test_newest_per_key(spark, rows, expected):
    for ordered_rows in (rows, rows[::-1]):
        df = table(spark, "k int, v string, load_date timestamp_ntz", ordered_rows)
        assert_rows_equal(newest_per_key(df, ["k"]).drop("load_date"), expected)


def test_supports_nested_types_and_special_characters_in_column_names(spark):
    df = spark.sql("""
        SELECT 1 AS `the.key`, array(id) AS list, map('n', id) AS `a map`,
            struct(map('n', id) AS inner) AS nested, id div 2 AS load_date
        FROM range(4)
        """)
    [latest_row] = newest_per_key(df, ["the.key"]).collect()
    assert tuple(latest_row) == (1, [3], {"n": 3}, ({"n": 3},), 1)


def test_rejects_empty_key(spark):
    with pytest.raises(ValueError, match="at least one"):
        newest_per_key(spark.range(1), [])
    with pytest.raises(ValueError, match="at least one"):
        Feed("keyless", (), {"value": INT})


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_snapshot_does_not_depend_on_order_or_partitions(spark, feed):
    rows = generate_edge_case_rows(feed, 300)
    expected = compute_expected_snapshot(rows, feed)
    random.Random(1).shuffle(rows)
    assert_rows_equal(
        current_rows(table(spark, feed.schema, rows).repartition(5), feed), expected
    )


def test_column_pruning_selects_same_rows(spark):
    df = table(spark, SALES.schema, generate_edge_case_rows(SALES, 800))
    pruned_df = current_rows(df, SALES, ["sales_revenue"])
    assert_rows_equal(
        pruned_df, current_rows(df, SALES).select(pruned_df.columns).collect()
    )
