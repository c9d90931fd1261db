"""Streaming jobs that maintain the latest record per key and the tables derived from it.

Years of sales keys are too large for Spark's state store, so the latest records are stored as
Parquet partitioned by day. Each micro-batch is upserted into the affected partitions, and derived
results are recomputed for those days only. This lets a correction retract the contribution of the
record it replaces.
"""

import posixpath
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from lastword import files
from lastword.feeds import INVENTORY, SALES, Feed
from lastword.functions.days import date_from_id, day_id, month_id
from lastword.functions.values import null_safe_isin, sum_or_zero
from lastword.operators.joins import union_all
from lastword.plans.withdrawals import Withdrawals
from lastword.session import run_in_parallel
from lastword.sinks.feed_state import (
    MONTH,
    Merge,
    feed_table,
    merge_into,
    month_of,
    read_days,
    stage_snapshot,
)
from lastword.sinks.output import Output
from lastword.sinks.publish import Release
from lastword.sinks.releases import Releases
from lastword.sinks.retention import RETAINED, Retention
from lastword.sinks.state import JobState, Partition, TableVersion
from lastword.streaming.runner import columns_of, start_incremental_stream, stream_feed
from lastword.tenants import tenant_feeds

DAILY_REVENUE = "daily_revenue"
DAILY_REVENUE_SCHEMA = """
    location_code bigint, sales_date date, currency_code string,
    row_count bigint, units bigint, revenue decimal(24,2), month int
"""

SOLD_OUT_DAYS = "sold_out_days"
SOLD_OUT_DAYS_SCHEMA = """
    product_code bigint, location_code bigint, sales_date date,
    sales_quantity int, stock_quantity int, month int
"""


def follow_snapshot(
    spark: SparkSession,
    landing: str,
    output: Output,
    feed: Feed = SALES,
    every: str | None = None,
    by_month: bool = False,
    in_releases: bool = False,
    retained: int = RETAINED,
    config: str | None = None,
) -> StreamingQuery:
    """Upsert a feed's files as they arrive and publish the full snapshot after each batch.

    `by_month` partitions the snapshot by month and overwrites only the affected partitions.
    `in_releases` publishes numbered releases instead of overwriting a fixed path, so concurrent
    readers are unaffected. `retained` is the number of old snapshots to keep, and applies only to
    those published by the current run of the stream.
    """
    [feed] = tenant_feeds(spark, config, [feed])
    state = JobState(spark, output.state(f"{feed.name}_stream"))
    target = output.snapshot(feed)
    releases = Releases(spark, output.folder, retained)
    retention = Retention(spark, retained)
    owned_files: set[str] = set()

    def replace_snapshot(merge: Merge) -> None:
        files_before = _list_data_files(spark, target)
        with Release(spark) as release:
            stage_snapshot(release, merge, feed, target, by_month)
            release.publish()
        files_after = _list_data_files(spark, target)
        backup_dirs = [posixpath.dirname(release.place_for_replaced(target))]
        owns_backup = (
            bool(files_before - files_after)
            and files_before - files_after <= owned_files
        )
        retention.advance(made=backup_dirs if owns_backup else (), in_use=backup_dirs)
        owned_files.update(files_after - files_before)
        owned_files.intersection_update(files_after)

    def process_batch(batch_df: DataFrame) -> list[TableVersion]:
        withdrawals = Withdrawals(spark, output)
        if withdrawals.periods(feed) or withdrawals.retired.concern(feed):
            raise RuntimeError(
                f"{feed.name} has withdrawn loads or retired products; use refresh_snapshots"
            )
        merge = merge_into(feed_table(state, feed), feed, batch_df)
        if in_releases:
            with releases.draft() as draft:
                stage_snapshot(draft, merge, feed, target, by_month)
                draft.publish()
        else:
            replace_snapshot(merge)
        return [merge.table]

    feed_df = stream_feed(spark, landing, feed)
    return start_incremental_stream(
        feed_df, [columns_of(feed)], state, process_batch, every, retained
    )


def _list_data_files(spark: SparkSession, snapshot_path: str) -> set[str]:
    """Return the paths of a snapshot's data files. File names are unique across writes."""
    if not files.exists(spark, snapshot_path):
        return set()
    return set(files.get_input_paths(files.list_files(spark, snapshot_path)))


def follow_daily_revenue(
    spark: SparkSession, landing: str, output: Output, every: str | None = None
) -> StreamingQuery:
    """Maintain daily revenue per store. A corrected sale replaces its earlier version."""
    state = JobState(spark, output.state(DAILY_REVENUE))

    def process_batch(batch_df: DataFrame) -> list[TableVersion]:
        sales_merge = merge_into(feed_table(state, SALES), SALES, batch_df)
        revenue_df = (
            read_days(sales_merge.table, SALES, sales_merge.days)
            .groupBy("location_code", "sales_date", "currency_code")
            .agg(
                count("*").alias("row_count"),
                sum_or_zero("sales_quantity").alias("units"),
                sum_or_zero("sales_revenue").alias("revenue"),
            )
        )
        target = state.table(DAILY_REVENUE, DAILY_REVENUE_SCHEMA, MONTH)
        return [
            sales_merge.table,
            _overwrite_days(target, revenue_df, sales_merge.days),
        ]

    return start_incremental_stream(
        stream_feed(spark, landing, SALES),
        [columns_of(SALES)],
        state,
        process_batch,
        every,
    )


def stored_daily_revenue(spark: SparkSession, output: Output) -> DataFrame:
    """Read the totals written by `follow_daily_revenue` as of its last batch."""
    state = JobState(spark, output.state(DAILY_REVENUE))
    return (
        state.table(DAILY_REVENUE, DAILY_REVENUE_SCHEMA, MONTH)
        .read()
        .drop(MONTH, "version")
    )


def follow_sold_out_days(
    spark: SparkSession, landing: str, output: Output, every: str | None = None
) -> StreamingQuery:
    """Flag products that had sales in a store and were out of stock at the end of the same day.

    Sales and inventory records may arrive in either order, and a correction to either can add or
    retract a flag, which a stream-stream join does not support.
    """
    state = JobState(spark, output.state(SOLD_OUT_DAYS))
    feeds = (SALES, INVENTORY)

    def process_batch(batch_df: DataFrame) -> list[TableVersion]:
        def merge_feed(feed: Feed) -> Merge:
            feed_df = batch_df.filter(col("feed") == feed.name)
            return merge_into(feed_table(state, feed), feed, feed_df)

        sales_merge, inventory_merge = run_in_parallel(spark, merge_feed, feeds)
        days = sales_merge.days | inventory_merge.days
        sales_df = read_days(sales_merge.table, SALES, days).filter(
            col("sales_quantity") > 0
        )
        out_of_stock_df = (
            read_days(inventory_merge.table, INVENTORY, days)
            .filter(col("stock_quantity") <= 0)
            .withColumn("sales_date", date_from_id("date_id"))
            .select(*SALES.key, "stock_quantity")
        )
        sold_out_df = sales_df.join(out_of_stock_df, list(SALES.key))
        target = state.table(SOLD_OUT_DAYS, SOLD_OUT_DAYS_SCHEMA, MONTH)
        return [
            sales_merge.table,
            inventory_merge.table,
            _overwrite_days(target, sold_out_df, days),
        ]

    combined_df = union_all(
        stream_feed(spark, landing, feed).withColumn("feed", lit(feed.name))
        for feed in feeds
    )
    return start_incremental_stream(
        combined_df, list(map(columns_of, feeds)), state, process_batch, every
    )


def stored_sold_out_days(spark: SparkSession, output: Output) -> DataFrame:
    """Read the rows flagged by `follow_sold_out_days` as of its last batch."""
    state = JobState(spark, output.state(SOLD_OUT_DAYS))
    return (
        state.table(SOLD_OUT_DAYS, SOLD_OUT_DAYS_SCHEMA, MONTH)
        .read()
        .drop(MONTH, "version")
    )


def _overwrite_days(
    table: TableVersion, df: DataFrame, days: Collection[Partition]
) -> TableVersion:
    """Replace the rows for `days` with `df`. The table is small, so it is partitioned by month."""
    months = set(map(month_of, days))
    unchanged_df = table.read(months).filter(
        ~null_safe_isin(day_id("sales_date"), days)
    )
    updates_df = df.withColumn(MONTH, month_id("sales_date"))
    return table.rewrite(
        table.gathered(union_all([unchanged_df, updates_df]), months), months
    )
