"""Tests for shuffle volume and per-task data size."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, regexp_extract, xxhash64

from lastword.feeds import INVENTORY, PRICE, PRODUCT, SALES
from lastword.models import lost_sales, stockout
from lastword.plans import snapshots, upkeep
from lastword.plans.intake import take_in_deliveries
from lastword.plans.retirement import retire_delisted_products
from lastword.quality import consistency, profile, verification
from lastword.reports import stock
from lastword.sources.tables import read_feed
from lastword.streaming import current, monitors
from tests.compare import assert_rows_equal, physical_plan
from tests.tables import write_landing_file, table

DAYS = [date(2024, 5, 1) + timedelta(n) for n in range(30)]
LOAD_TIMESTAMP = datetime(2024, 6, 1)


def make_sale_row(product, day, quantity=1):
    return product, 1, day, quantity, None, None, None, None, LOAD_TIMESTAMP


@pytest.fixture
def writes(monkeypatch):
    """Record the output path and physical plan of each Parquet write."""
    recorded_writes = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, *args, **kwargs):
        recorded_writes.append((path, physical_plan(writer._df)))
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return recorded_writes


def test_partition_counts_scale_with_feed_size(spark, tmp_path):
    def get_partition_counts(num_rows):
        session = spark.newSession()
        session.conf.set("spark.lastword.taskMegabytes", "0.02")
        source = str(tmp_path / str(num_rows))
        sales_df = session.range(num_rows, numPartitions=1).select(
            xxhash64("id").alias("product_code")
        )
        sales_df.to(SALES.schema).write.parquet(f"{source}/{SALES.table}")
        num_input_partitions = read_feed(session, source, SALES).rdd.getNumPartitions()
        return num_input_partitions, int(
            session.conf.get("spark.sql.shuffle.partitions")
        )

    for small_count, large_count in zip(
        get_partition_counts(20_000), get_partition_counts(80_000)
    ):
        assert large_count > 3 * small_count


def test_preserves_existing_settings_for_smaller_partitions(spark, small_source):
    session = spark.newSession()
    settings = {
        "spark.sql.files.maxPartitionBytes": "1MB",
        "spark.sql.shuffle.partitions": "900",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    read_feed(session, small_source, SALES)
    assert {name: session.conf.get(name) for name in settings} == settings


def test_column_counts_does_not_cast_to_string(spark):
    rows = [(1, 1, "x"), (1, 2, "X"), (None, 3, "x")]
    dfs = [table(spark, "a int, B int, c string", rows), table(spark, "d date", [])]
    counts_df = profile.column_counts(dfs)
    assert "as string" not in physical_plan(counts_df)
    expected_non_empty = [
        (0, "a", 1, 3, 1, 1),
        (0, "B", 2, 3, 0, 3),
        (0, "c", 3, 3, 0, 2),
    ]
    assert_rows_equal(counts_df, [*expected_non_empty, (1, "d", 1, 0, 0, 0)])


def test_rows_outside_stockouts_are_filtered_before_aggregation(spark, small_source):
    plan = physical_plan(stock.stockout_spells(spark, small_source))
    before_aggregation = plan.rpartition("HashAggregate")[2]
    assert "Filter" in before_aggregation.partition("Window")[0]


@pytest.mark.parametrize(
    "follow", [monitors.follow_load_volumes, current.follow_daily_revenue]
)
def test_batch_input_partition_size_is_bounded(
    spark, landing, output, monkeypatch, follow
):
    partition_counts = []
    df_class = type(spark.range(0))
    original_persist = df_class.persist
    monkeypatch.setattr(
        df_class,
        "persist",
        lambda df: partition_counts.append(df.rdd.getNumPartitions())
        or original_persist(df),
    )
    session = spark.newSession()
    session.conf.set("spark.lastword.taskMegabytes", "0.001")
    write_landing_file(
        landing,
        SALES,
        "first",
        [make_sale_row(product, DAYS[0]) for product in range(2000)],
    )
    for feed in (INVENTORY, PRICE):
        write_landing_file(landing, feed, "first", [])
    follow(session, landing, output).awaitTermination()
    assert min(partition_counts) > 8


LARGEST_FEEDS = {
    stock.stockout_spells: INVENTORY,
    lost_sales.lost_sales_estimate: SALES,
    verification.snapshot_verification: SALES,
    upkeep.sales_upsert: SALES,
    consistency.promotion_sales_reconciliation: SALES,
    stockout.stockout_risk: SALES,
    snapshots.current_snapshots_run: SALES,
    snapshots.sales_current: SALES,
    consistency.sales_price_outliers: SALES,
}


@pytest.mark.parametrize("job", LARGEST_FEEDS)
def test_job_parallelism_scales_with_largest_feed(spark, small_source, job):
    size_bytes = (
        Path(small_source, f"{LARGEST_FEEDS[job].table}.parquet").stat().st_size
    )
    session = spark.newSession()
    session.conf.set("spark.lastword.taskMegabytes", str(size_bytes / 4 / 1024**2))
    job(session, small_source).collect()
    assert int(session.conf.get("spark.sql.shuffle.partitions")) >= 8
    assert int(session.conf.get("spark.sql.files.maxPartitionBytes")) <= size_bytes / 4


def max_rows_per_task(df):
    """Return the maximum rows written by one task. A task's file names match up to the first dot."""
    task_prefix = regexp_extract(input_file_name(), r"part-[^./]+", 0)
    return (
        df.select(task_prefix.alias("task"))
        .groupBy("task")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
