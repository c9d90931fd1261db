"""Tests for the generic operators against brute-force Python reference implementations."""

import random
import statistics
from collections import defaultdict
from datetime import date, timedelta
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, date_from_unix_date, desc, struct, unix_date

from lastword.functions.days import date_from_id
from lastword.functions.values import fingerprint
from lastword.operators.components import connected_components
from lastword.operators.joins import join_as_of, lookup_join, sums_over_periods
from lastword.operators.ordered import exact_median, running_total, version_history
from lastword.operators.periods import resolve_overlapping_periods
from tests.compare import assert_rows_equal
from tests.tables import INVALID_DAY_IDS, table


def day(offset):
    return date(2024, 1, 1) + timedelta(offset)


@pytest.fixture
def many_slices(configure):
    """Force many shuffle partitions so that groups span several, even with small inputs."""
    configure(
        {
            "spark.sql.shuffle.partitions": 23,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


def test_date_from_id_parses_only_valid_dates(spark):
    def parse_day_id(day_id):
        try:
            parsed = date(day_id // 10000, day_id // 100 % 100, day_id % 100)
        except ValueError:
            return None
        return parsed if parsed.year >= 1900 else None

    ids = [
        year * 10000 + mmdd for year in (1899, 1900, 2024, 9999) for mmdd in range(1400)
    ]
    ids += [*INVALID_DAY_IDS, 2**31 - 1]
    parsed_df = table(spark, "id int", [(i,) for i in ids]).withColumn(
        "day", date_from_id("id")
    )
    assert_rows_equal(parsed_df, [(i, parse_day_id(i)) for i in ids])


def test_fingerprint_distinguishes_null_positions(spark):
    df = table(spark, "a long, b long", [(1, None), (None, 1), (None, None), (1, 1)])
    assert df.select(fingerprint("a", "b")).distinct().count() == 4


def test_lookup_join_is_null_safe_only_when_requested(spark):
    df = table(spark, "k int", [(1,), (2,), (None,)])
    lookup_df = table(spark, "k int, name string", [(1, "one"), (None, "none")])
    assert_rows_equal(
        lookup_join(df, lookup_df, ["k"]), [(1, "one"), (2, None), (None, None)]
    )
    assert_rows_equal(
        lookup_join(df, lookup_df, ["k"], "inner", match_nulls=True),
        [(1, "one"), (None, "none")],
    )


def test_join_as_of_matches_latest_value_on_or_before_date(spark):
    changes = [
        (1, day(1), "a"),
        (1, day(3), None),
        (1, day(5), "b"),
        (None, day(0), "x"),
    ]
    changes = table(spark, "k int, day date, v string", [*changes, (1, None, "y")])
    rows = [(1, day(n)) for n in range(7)] + [(1, None), (None, day(2)), (2, day(2))]
    joined_df = join_as_of(
        table(spark, "k int, day date", rows), changes, ["k"], "day", "v"
    )
    expected_values = [None, "a", "a", None, None, "b", "b", None, None, None]
    assert_rows_equal(
        joined_df, [(*row, value) for row, value in zip(rows, expected_values)]
    )


def test_sums_over_periods(spark):
    rng = random.Random(0)
    groups = [1, 2, None]
    amounts = [(rng.choice(groups), day(rng.randrange(40)), n - 20) for n in range(80)]
    periods = {
        (rng.choice([*groups, 3]), day(start), day(start + rng.randrange(15)))
        for start in range(-10, 50)
    }
    totals_df = sums_over_periods(
        table(spark, "k int, a date, b date", periods),
        table(
            spark,
            "k int, day date, amount int",
            [*amounts, (1, None, 99), (1, day(3), None)],
        ),
        ["k"],
        {"total": (col("a"), col("b"))},
    )
    expected = [
        (
            k,
            a,
            b,
            sum(n for group, dt, n in amounts if k and group == k and a <= dt <= b),
        )
        for k, a, b in periods
    ]
    assert_rows_equal(totals_df, expected)


@pytest.mark.usefixtures("many_slices")
def test_running_total_accumulates_across_partitions(spark):
    rng = random.Random(0)
    sizes = {"large": 400, None: 60, "single": 1}
    amounts = {
        group: [rng.randint(-5, 9) for _ in range(n)] for group, n in sizes.items()
    }
    expected = [
        (group, -index, amount, cumulative_sum, sum(values))
        for group, values in amounts.items()
        for index, (amount, cumulative_sum) in enumerate(
            zip(values, accumulate(values))
        )
    ]
    df = table(spark, "g string, place int, amount int", [row[:3] for row in expected])
    assert_rows_equal(running_total(df, ["g"], [desc("place")], "amount"), expected)


@pytest.mark.usefixtures("many_slices")
def test_exact_median(spark):
    rng = random.Random(0)
    groups = {
        size: [rng.randrange(90) for _ in range(size)]
        for size in (1, 2, 3, 4, 301, 500)
    }
    rows = [
        (group, value) for group, values in groups.items() for value in (*values, None)
    ]
    expected = [
        (
            group,
            len(v),
            min(v),
            statistics.median_low(v),
            statistics.median_high(v),
            max(v),
        )
        for group, v in groups.items()
    ]
    assert_rows_equal(
        exact_median(table(spark, "g int, v int", rows), ["g"], "v"), expected
    )


@pytest.mark.usefixtures("many_slices")
def test_version_history_merges_unchanged_states_across_partitions(spark):
    rng = random.Random(0)
    rows, expected = [], []
    for key, max_run_length in ((1, 1), (2, 6), (None, 120)):
        states = rng.choices(["a", "b", None], k=25)
        runs = [[state] * rng.randint(1, max_run_length) for state in states]
        observations = list(enumerate(state for run in runs for state in run))
        rows += [(key, time, state) for time, state in observations]
        starts = [next(run) for _, run in groupby(observations, lambda item: item[1])]
        ends = [time for time, _ in starts[1:]] + [None]
        for version, ((start, state), end) in enumerate(zip(starts, ends), 1):
            expected.append((key, version, state, start, end))
    history_df = version_history(
        table(spark, "k int, t int, s string", rows), ["k"], "t", ["s"]
    )
    assert_rows_equal(history_df, expected)


def test_resolve_overlapping_periods_matches_brute_force(spark):
    rng = random.Random(0)
    earliest = date.min.toordinal()
    latest = date.max.toordinal()
    periods = [
        (0, earliest, latest, -1),
        (0, latest, latest, 0),
        (0, earliest, earliest, 0),
    ]
    periods += [(1, 730_000 + n, 730_400 - n, n) for n in range(200)]
    for group, spread in ((2, 30), (3, 600), (4, 700_000)):
        for _ in range(120):
            start = 738_000 + rng.randint(-spread, spread)
            length = rng.randint(-2, rng.choice([3, spread // 10, spread]))
            periods.append((group, start, start + length, rng.randrange(50)))

    expected = []
    for group in range(5):
        intervals = [period[1:] for period in periods if period[0] == group]
        previous_rank = None
        for bound in sorted(
            {bound for start, end, _ in intervals for bound in (start, end + 1)}
        ):
            max_rank = max(
                (rank for start, end, rank in intervals if start <= bound <= end),
                default=None,
            )
            if max_rank != previous_rank:
                expected.append((group, bound, max_rank))
            previous_rank = max_rank

    epoch = date(1970, 1, 1).toordinal()
    start_date, end_date = (
        date_from_unix_date(col(name) - epoch) for name in ("a", "b")
    )
    df = table(
        spark, "g int, a int, b int, rank int", [*periods, (2, None, 738_000, 99)]
    )
    resolved_df = resolve_overlapping_periods(
        df, ["g"], start_date, end_date, struct("rank")
    )
    assert_rows_equal(
        resolved_df.select("g", unix_date("day") + epoch, "winner.rank"), expected
    )


def test_connected_components_on_chain_star_and_pair_graphs(spark):
    chain = random.Random(0).sample(range(10_000), 600)
    star = range(20_000, 20_300)
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    edges += [(-1, -2), (-2, -1), (-7, -7)]
    members = defaultdict(list)
    for node, component in connected_components(
        table(spark, "a long, b long", edges)
    ).collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == [
        [-2, -1],
        sorted(chain),
        list(star),
    ]
    assert all(component in nodes for component, nodes in members.items())
