"""Tests for the streaming jobs, including restarts between deliveries."""

import time
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lastword.feeds import INVENTORY, PRICE, SALES, SUPPLIER
from lastword.plans.snapshots import publish_snapshot
from lastword.plans.withdrawals import Withdrawals
from lastword.sinks.state import JobState
from lastword.sources.comments import COMMENTS_SCHEMA
from lastword.sources.tables import read_snapshot
from lastword.streaming import current, monitors, positions
from tests.compare import assert_rows_equal
from tests.tables import (
    compute_expected_snapshot,
    write_landing_file,
    generate_edge_case_rows,
    table,
    write_rows,
)

DAY, DAY_ID = date(2024, 5, 1), 20240501


def load(day):
    return datetime(2024, 5, day, 12)


def make_sale_row(product, quantity, load_date, currency="TL", day=DAY):
    return (
        product,
        1,
        day,
        quantity,
        "EA",
        Decimal(10 * quantity),
        None,
        currency,
        load_date,
    )


def count(product, quantity, load_date, day_id=DAY_ID):
    return (1, product, day_id, quantity, "EA", load_date)


@pytest.fixture
def catch_up(spark, landing, output):
    return lambda start_stream: start_stream(spark, landing, output).awaitTermination()


def fail_after(func):
    """Wrap `func` to raise after it runs, simulating a crash before Spark commits the batch."""

    def wrapper(*args, **kwargs):
        func(*args, **kwargs)
        raise OSError("power cut")

    return wrapper


def test_snapshot_is_complete_after_each_batch(spark, landing, output, catch_up):
    rows = generate_edge_case_rows(SALES, 300)
    for end in (100, 200, 300):
        write_landing_file(landing, SALES, f"up-to-{end}", rows[end - 100 : end])
        catch_up(current.follow_snapshot)
        assert_rows_equal(
            read_snapshot(spark, output.folder, SALES),
            compute_expected_snapshot(rows[:end], SALES),
        )


def test_stream_does_not_publish_withdrawn_loads(spark, landing, output, catch_up):
    Withdrawals(spark, output).record(SALES, DAY, DAY)
    write_landing_file(landing, SALES, "first", [make_sale_row(1, 1, load(1))])
    with pytest.raises(StreamingQueryException, match="withdrawn loads"):
        catch_up(current.follow_snapshot)


def test_correction_replaces_previous_revenue(spark, landing, output, catch_up):
    april_day = date(2024, 4, 30)
    write_landing_file(
        landing,
        SALES,
        "first",
        [make_sale_row(1, 2, load(2)), make_sale_row(1, 7, load(2), day=april_day)],
    )
    catch_up(current.follow_daily_revenue)
    write_landing_file(
        landing,
        SALES,
        "second",
        [make_sale_row(1, 3, load(3), "EUR"), make_sale_row(1, 9, load(1)), {}],
    )
    catch_up(current.follow_daily_revenue)
    assert_rows_equal(
        current.stored_daily_revenue(spark, output),
        [
            (1, DAY, "EUR", 1, 3, 30),
            (1, april_day, "TL", 1, 7, 70),
            (None, None, None, 1, 0, 0),
        ],
    )


def test_sold_out_flags_are_set_and_cleared_by_either_feed(
    spark, landing, output, catch_up
):
    steps = [
        (
            [make_sale_row(1, 2, load(2)), make_sale_row(None, 1, load(2))],
            [count(2, 0, load(2))],
            [],
        ),
        (
            [make_sale_row(2, 1, load(3))],
            [count(1, -1, load(3)), count(None, 0, load(3))],
            [1, 2],
        ),
        ([make_sale_row(1, 0, load(4))], [count(2, 5, load(1))], [2]),
        ([], [count(2, 5, load(5))], []),
    ]
    for delivery_id, (sales_rows, inventory_rows, expected) in enumerate(steps):
        write_landing_file(landing, SALES, f"delivery-{delivery_id}", sales_rows)
        write_landing_file(
            landing, INVENTORY, f"delivery-{delivery_id}", inventory_rows
        )
        catch_up(current.follow_sold_out_days)
        flags_df = current.stored_sold_out_days(spark, output)
        assert_rows_equal(
            flags_df.select("product_code"), [(product,) for product in expected]
        )


def test_batch_is_read_once(spark, landing, output):
    write_landing_file(landing, SALES, "first", generate_edge_case_rows(SALES, 120))
    write_landing_file(
        landing, INVENTORY, "first", generate_edge_case_rows(INVENTORY, 80)
    )
    query = current.follow_sold_out_days(spark, landing, output)
    query.awaitTermination()
    assert sum(progress["numInputRows"] for progress in query.recentProgress) == 200


def test_running_stream_applies_retention_only_to_its_own_versions(
    spark, landing, output
):
    rows = generate_edge_case_rows(SUPPLIER, 110)
    publish_snapshot(table(spark, SUPPLIER.schema, [(7, 7)]), SUPPLIER, output)
    Path(landing, SUPPLIER.table).mkdir(parents=True)
    query = current.follow_snapshot(
        spark, landing, output, SUPPLIER, every="50 milliseconds"
    )
    try:
        for batch_id in range(11):
            write_landing_file(
                landing, SUPPLIER, "_arriving", rows[10 * batch_id : 10 * batch_id + 10]
            )
            staging_path = Path(landing, SUPPLIER.table, "_arriving")
            staging_path.rename(staging_path.with_name(f"batch {batch_id}"))
            while JobState(spark, output.state("supplier_stream")).number <= batch_id:
                query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        read_snapshot(spark, output.folder, SUPPLIER),
        compute_expected_snapshot(rows, SUPPLIER),
    )
    original_backup, *stream_backups = sorted(
        Path(output.snapshot(SUPPLIER)).parent.glob("_replaced/*/*")
    )
    assert_rows_equal(spark.read.parquet(str(original_backup)), [(7, 7, None, None)])
    assert len(stream_backups) == 2
    assert len(list(Path(output.state("supplier_stream"), "supplier").iterdir())) == 2


def test_emits_only_changed_stock_positions(spark, landing, output, catch_up):
    assert positions.stored_stock_on_hand(spark, output).isEmpty()
    write_landing_file(
        landing,
        INVENTORY,
        "first",
        [count(product, 5, load(2)) for product in (1, 2, 3)],
    )
    catch_up(positions.follow_stock_on_hand)
    second_batch = [
        count(1, 5, load(2)),
        count(2, 9, load(9), day_id=20240430),
        count(3, None, load(3)),
        count(4, 1, load(3), day_id=20240532),
        count(None, 1, load(3)),
    ]
    write_landing_file(landing, INVENTORY, "second", second_batch)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            positions, "publish_partitions", fail_after(positions.publish_partitions)
        )
        catch_up(positions.follow_stock_on_hand)
    catch_up(positions.follow_stock_on_hand)

    changes_df = spark.read.parquet(output.table("stock_changes"))
    assert_rows_equal(
        changes_df.select("batch_id", "product_code"), [(0, 1), (0, 2), (0, 3), (1, 3)]
    )
    assert_rows_equal(
        positions.stored_stock_on_hand(spark, output),
        [
            (1, 1, DAY_ID, 5, load(2)),
            (1, 2, DAY_ID, 5, load(2)),
            (1, 3, DAY_ID, None, load(3)),
        ],
    )


def test_load_volumes_count_distinct_stores_across_batches(
    spark, landing, output, catch_up
):
    write_landing_file(
        landing,
        SALES,
        "first",
        [make_sale_row(1, 1, load(2)), make_sale_row(1, 1, None)],
    )
    write_landing_file(landing, INVENTORY, "first", [count(None, 1, load(2))])
    write_landing_file(landing, PRICE, "first", [])
    catch_up(monitors.follow_load_volumes)
    write_landing_file(
        landing, SALES, "second", [make_sale_row(1, 1, load(2)), {"load_date": load(2)}]
    )
    catch_up(monitors.follow_load_volumes)
    day = load(2).date()
    assert_rows_equal(
        monitors.stored_load_volumes(spark, output),
        [("sales", day, 3, 1, 1), ("inventory", day, 1, 1, 1)],
    )


def write_comments_file(landing, name, rows):
    write_rows(Path(landing, "comments", f"{name}.parquet"), COMMENTS_SCHEMA, rows)


def test_batch_replay_is_idempotent(spark, landing, output, catch_up):
    # Synthetic comment records.
    write_comments_file(
        landing, "first", [("ann", 1.0, load(1)), ("bo", float("nan"), load(2))]
    )
    catch_up(monitors.follow_comment_stats)
    write_comments_file(
        landing, "second", [("ann", 4.0, load(1)), (None, 7.0, load(1)), ("cy", 1.0)]
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(JobState, "commit", fail_after(JobState.commit))
        catch_up(monitors.follow_comment_stats)
    catch_up(monitors.follow_comment_stats)
    assert_rows_equal(
        monitors.stored_comment_stats(spark, output),
        [(date(2024, 5, 1), 3, 1, 4.0), (date(2024, 5, 2), 1, 1, None)],
    )


def test_running_stream_ingests_new_files(spark, landing, output):
    Path(landing, "comments").mkdir(parents=True)
    query = monitors.follow_comment_stats(
        spark, landing, output, every="200 milliseconds"
    )
    try:
        for total, author in enumerate(["ann", "bo"], 1):
            write_comments_file(landing, f"_{author}", [(author, 2.0, load(1))])
            staging_path = Path(landing, "comments", f"_{author}.parquet")
            staging_path.rename(staging_path.with_stem(author))
            time.sleep(0.5)
            query.processAllAvailable()
            assert_rows_equal(
                monitors.stored_comment_stats(spark, output), [(DAY, total, total, 2.0)]
            )
    finally:
        query.stop()


def test_rejects_state_committed_by_another_stream(spark, landing, output, catch_up):
    JobState(spark, output.state("comment_stats")).commit(
        batch_id=0, stream_id="another"
    )
    write_comments_file(landing, "first", [("ann", 1.0, load(1))])
    with pytest.raises(StreamingQueryException, match="don't belong together"):
        catch_up(monitors.follow_comment_stats)
