"""Tests for the persisted output and rerun behavior of the batch jobs."""

import json
from datetime import date, datetime
from decimal import Decimal
from math import sqrt
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import count

from lastword import FEEDS, current_rows
from lastword.feeds import INVENTORY, LOCATION, PRICE, SALES, SUPPLIER
from lastword.plans import comments, history, upkeep
from lastword.plans.catalog import publish_to_catalog
from lastword.plans.configured import ConfigError, configured_snapshot
from lastword.plans.sampling import sales_key_sample, sample_groups
from lastword.plans.snapshots import current_snapshots_run, price_current
from lastword.sources.layout import SchemaMismatchError
from lastword.sources.tables import read_feed, read_snapshot
from lastword.statements import load_sql
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.tables import (
    compute_expected_snapshot,
    generate_edge_case_rows,
    table,
    write_rows,
    write_source,
)


def data_files(folder):
    return {path for path in Path(folder).rglob("*.parquet") if path.is_file()}


def test_full_run_publishes_each_feed_to_fixed_path(spark, odd_source, output):
    current_snapshots_run(spark, odd_source, output)
    assert {
        str(path.parent.relative_to(output.root)) for path in data_files(output.root)
    } == {f"acme/input/{feed.name}/{feed.name}_current.parquet" for feed in FEEDS}


@pytest.mark.parametrize("single_file", [False, True])
def test_rerun_overwrites_previous_output(
    spark, odd_source, empty_source, output, single_file
):
    for source in (odd_source, empty_source):
        report_df = current_snapshots_run(
            spark, source, output, [SALES, LOCATION], single_file
        )
    assert_rows_equal(
        report_df.select("feed", "rows_published"), [("sales", 0), ("location", 0)]
    )
    assert Path(output.snapshot(SALES)).is_file() == single_file


def test_catalog_publish_switches_location_and_retains_old_files(
    spark, odd_source, empty_source, output, tmp_path
):
    spark.sql(f"CREATE DATABASE snapshots LOCATION '{tmp_path}/database'")
    [first_run] = publish_to_catalog(
        spark, odd_source, output, "snapshots", [SALES]
    ).collect()
    published_df = spark.table("snapshots.sales_current")
    assert_matches_sql(published_df, load_sql("sales_current"), odd_source)
    publish_to_catalog(spark, empty_source, output, "snapshots", [SALES])
    assert spark.table("snapshots.sales_current").isEmpty()
    assert spark.read.parquet(first_run.target).count() == first_run.rows_published > 0
    assert_rows_equal(upkeep.expendable_folders(spark, output), [(first_run.target,)])


def test_missing_column_fails_run_before_any_write(spark, tmp_path, output):
    source = write_source(tmp_path / "source", sales=generate_edge_case_rows(SALES, 10))
    write_rows(
        tmp_path / "source" / "input_supplier.parquet", SUPPLIER.snapshot_schema, []
    )
    with pytest.raises(
        SchemaMismatchError, match="input_supplier lacks the column load_date"
    ):
        current_snapshots_run(spark, source, output)
    assert not Path(output.root).exists()


def test_configured_snapshot_supports_arbitrary_tables(spark, tmp_path, output):
    rows = [
        (1, 9, "a", date(2024, 1, 1)),
        (1, 2, "b", date(2024, 1, 1)),
        (2, 3, "c", None),
    ]
    gates_df = table(spark, "Gate int, Lanes int, Label string, Load_Date date", rows)
    gates_df.write.parquet(str(tmp_path / "input_gate"))
    config = tmp_path / "gates.toml"
    config.write_text('feed = "Gate"\nkey = ["GATE"]\ncolumns = ["label", "lanes"]')
    snapshot_df = configured_snapshot(spark, str(tmp_path), output, str(config))
    assert snapshot_df.columns == ["gate", "label", "lanes"]
    assert_rows_equal(snapshot_df, [(1, "b", 2), (2, "c", 3)])
    assert Path(output.folder, "input/gate/gate_current.parquet").exists()


@pytest.mark.parametrize(
    "settings",
    [
        'feed = "price"\nkey = []',
        'feed = "price"\nkey = "channel"',
        'feed = "price"\nkey = ["colour"]',
        'feed = "price"\nkey = ["channel"]\ncolumns = ["colour"]',
        'feed = "price"\nkey = ["channel"]\ncolumns = ["Channel"]',
        'feed = "price"\nkey = ["channel"]\ncolums = ["price"]',
        'feed = "price"\nkey = ["channel"]\nname = "../price"',
        'key = ["channel"]',
    ],
)
def test_invalid_config_writes_nothing(spark, odd_source, tmp_path, output, settings):
    config = tmp_path / "bad.toml"
    config.write_text(settings)
    with pytest.raises(ConfigError):
        configured_snapshot(spark, odd_source, output, str(config))
    assert not Path(output.root).exists()


def test_upsert_rewrites_only_affected_partitions(spark, output):
    def upsert(*rows):
        updates_df = table(spark, INVENTORY.schema, rows)
        return upkeep.upsert_delivery(updates_df, INVENTORY, output, "date_id").read()

    old = datetime(2024, 1, 5)
    new = datetime(2024, 1, 6)
    before_df = upsert(
        *((1, 1, day_id, 5, "EA", old) for day_id in (20240101, 20240102, None))
    )
    updates = [(1, 2, 20240102, 7, "EA", new), (1, 1, None, 8, "EA", new)]
    for _ in range(2):
        after_df = upsert(*updates)
        [unchanged_file] = set(before_df.inputFiles()) & set(after_df.inputFiles())
        assert "/date_id=20240101/" in unchanged_file
        assert_rows_equal(
            after_df.select("date_id", "stock_quantity"),
            [(20240101, 5), (20240102, 5), (20240102, 7), (None, 8)],
        )
    assert_rows_equal(before_df.select("stock_quantity"), [(5,)] * 3)


def test_expendable_folders_contain_all_stale_files_and_no_active_files(
    spark, odd_source, output
):
    input_path = f"{odd_source}/input_sales.parquet"
    for action in ("inserted", "kept"):
        merged_df = upkeep.merge_files(spark, input_path, output, SALES)
        assert_rows_equal(merged_df.select("merge_action"), [(action,)])
        active_dfs = [
            upkeep.stored_rows(spark, output, SALES),
            price_current(spark, odd_source, output),
            history.sales_as_of_backfill(spark, odd_source, output),
        ]
    active_files = {
        Path(urlsplit(uri).path) for df in active_dfs for uri in df.inputFiles()
    }
    expendable_rows = upkeep.expendable_folders(spark, output).collect()
    folders = [urlsplit(row.folder).path for row in expendable_rows]
    assert (
        set().union(*map(data_files, folders))
        == data_files(output.folder) - active_files
    )


def test_rolled_back_loads_are_excluded_until_reinstated(spark, tmp_path, output):
    loads = [(1, 10, datetime(2024, 5, 1)), (1, 99, datetime(2024, 6, 7, 23, 59))]
    loads += [(2, 99, datetime(2024, 6, 1)), (3, 30, None)]
    prices = [
        {"product_code": p, "price": Decimal(n), "load_date": ts} for p, n, ts in loads
    ]
    source = write_source(tmp_path / "source", price=prices)

    for _ in range(2):
        report_df = upkeep.price_delivery_rollback(spark, source, output)
        assert_rows_equal(
            report_df.select("product_code", "outcome"),
            [(1, "restored"), (2, "removed")],
        )
    published_df = read_snapshot(spark, output.folder, PRICE)
    assert_rows_equal(published_df.select("product_code", "price"), [(1, 10), (3, 30)])
    for job in (price_current, configured_snapshot):
        published_df = job(spark, source, output)
        assert_rows_equal(
            published_df.select("product_code", "price"), [(1, 10), (3, 30)]
        )

    date_range = (date(2024, 6, 1), date(2024, 6, 7))
    published_df = upkeep.reinstate_loads(spark, source, output, PRICE, *date_range)
    assert_rows_equal(
        published_df.select("product_code", "price"), [(1, 99), (2, 99), (3, 30)]
    )


def test_compaction_keeps_later_snapshots_and_is_idempotent(spark):
    cutoff = date(2024, 7, 1)
    raw_df = table(spark, INVENTORY.schema, generate_edge_case_rows(INVENTORY, 600))
    compacted_df = upkeep.compact(raw_df, INVENTORY, cutoff)
    assert compacted_df.count() < raw_df.distinct().count()
    assert_rows_equal(
        upkeep.compact(compacted_df, INVENTORY, cutoff), compacted_df.collect()
    )
    days = [cutoff, date(2024, 9, 4), date(2025, 1, 1)]
    before_df, after_df = (
        history.snapshots_as_of(df, INVENTORY, days) for df in (raw_df, compacted_df)
    )
    assert_rows_equal(after_df, before_df.collect())


def test_backfill_overwrites_only_requested_dates(spark, output):
    rows = generate_edge_case_rows(SALES, 300)
    days = [date(2023, 1, 1), *(date(2024, month, 1) for month in range(1, 13))]
    history.backfill(table(spark, SALES.schema, rows), SALES, days, output)
    assert history.backfill(
        table(spark, SALES.schema, []), SALES, [days[5]], output
    ).isEmpty()

    def get_rows_loaded_before(day):
        return [
            row for row in rows if row["load_date"] and row["load_date"].date() < day
        ]

    del days[5]
    expected = [
        (*row, day)
        for day in days
        for row in compute_expected_snapshot(get_rows_loaded_before(day), SALES)
    ]
    assert_rows_equal(spark.read.parquet(output.table("sales_as_of")), expected)


def test_sample_keeps_all_rows_for_ten_percent_of_series(spark, large_source):
    series_key = ["product_code", "location_code"]
    all_series = set(
        read_feed(spark, large_source, SALES).groupBy(series_key).count().collect()
    )
    sample_df = sales_key_sample(spark, large_source)
    sampled_series = set(sample_df.groupBy(series_key).count().collect())
    assert sample_df.schema == SALES.schema
    assert sampled_series <= all_series
    assert (
        abs(len(sampled_series) - len(all_series) / 10)
        <= 1.2 * sqrt(len(all_series)) + 1
    )


def test_sampling_and_deduplication_commute(spark):
    def sample(df):
        return sample_groups(df, ["product_code", "location_code"], 0.5, seed=3)

    raw_df = table(spark, SALES.schema, generate_edge_case_rows(SALES, 500))
    expected = sample(current_rows(raw_df, SALES)).collect()
    assert expected
    assert_rows_equal(current_rows(sample(raw_df.repartition(3)), SALES), expected)


def test_comment_tasks_are_idempotent(spark, odd_source, output):
    first_run = comments.comments_daily_run(spark, odd_source, output).first()
    staging_path = output.table("comments")
    assert (
        comments.stage_comments(spark, odd_source, output).agg(count("*")).first()[0]
        == 300
    )
    assert_rows_equal(
        comments.store_unique_authors(spark, staging_path, output), [first_run[:1]]
    )
    assert_rows_equal(
        comments.store_average_upvotes(spark, staging_path, output), [first_run[1:]]
    )


def test_comment_jobs_read_json_lines(spark, tmp_path, output):
    # Synthetic comment data.
    path = tmp_path / "comments.json"
    records = [
        {"author": "ann", "upvotes": 3, "body": "hi"},
        {"upvotes": -1},
        {"author": "bo"},
    ]
    path.write_text("\n".join(map(json.dumps, records)))
    assert_rows_equal(comments.store_unique_authors(spark, str(path), output), [(2,)])
    assert_rows_equal(
        comments.store_average_upvotes(spark, str(path), output), [(1.0,)]
    )
