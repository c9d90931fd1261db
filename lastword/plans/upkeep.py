"""Table maintenance jobs: upsert late-arriving data, roll back bad loads and compact history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, when

from lastword import files
from lastword.feeds import INVENTORY, LOAD_DATE, PRICE, SALES, Feed
from lastword.functions.days import load_day, loaded_since
from lastword.operators.merge import held_and_offered
from lastword.operators.newest import newest_per_key
from lastword.plans.catalog import superseded_versions
from lastword.plans.snapshots import publish_snapshot
from lastword.plans.withdrawals import Withdrawals, loaded_in
from lastword.sinks.feed_state import DAY, feed_table, merge_into
from lastword.sinks.output import Output, resolve_output
from lastword.sinks.publish import RELEASE_ID_PATTERN, publish_table
from lastword.sinks.releases import CurrentRelease
from lastword.sinks.state import JobState, TableVersion
from lastword.sources.footers import read_parquet_files
from lastword.sources.tables import read_feed
from lastword.tenants import tenant_feeds


def upsert_delivery(
    delivery: DataFrame, feed: Feed, output: Output, partition_by: str = DAY
) -> TableVersion:
    """Upsert raw rows into the tenant's state table for a feed, and commit the new version.

    Earlier raw rows are not reread, and only partitions affected by the delivery are rewritten.
    The commit is atomic: readers see either the previous version of the table or the new one.
    """
    state = _table_state(delivery.sparkSession, output, feed, partition_by)
    merge_result = merge_into(feed_table(state, feed, partition_by), feed, delivery)
    state.commit([merge_result.table])
    return merge_result.table


def merge_files(
    spark: SparkSession,
    delivery: str,
    output: Output,
    feed: Feed,
    partition_by: str = DAY,
) -> DataFrame:
    """Upsert a Parquet file or folder into a feed's state table and count rows per merge action."""
    paths = [row.path for row in files.list_files(spark, delivery).collect()]
    options = (
        {"basePath": delivery} if files.has_partition_folders(spark, delivery) else {}
    )
    delivery_df = read_parquet_files(spark, paths, feed, **options)
    table = upsert_delivery(delivery_df, feed, output, partition_by)
    return _with_last_action(table, feed).groupBy("merge_action").count()


def stored_rows(
    spark: SparkSession, output: Output, feed: Feed, partition_by: str = DAY
) -> DataFrame:
    """Return a feed's state table, with each row's `merge_action` from the latest merge."""
    state = _table_state(spark, output, feed, partition_by)
    return _with_last_action(feed_table(state, feed, partition_by), feed)


def sales_upsert(
    spark: SparkSession,
    source: str,
    output: Output | None = None,
    first_late_day: date = date(2024, 6, 1),
    last_late_day: date = date(2024, 6, 30),
) -> DataFrame:
    """Store on-time sales, upsert the late-arriving loads, and return the merged table.

    Rows with a null `load_date` count as late. `merge_action` is "inserted", "updated" or "kept".
    """
    output = resolve_output(spark, output)
    sales_df = read_feed(spark, source, SALES)
    is_late = isnull(LOAD_DATE) | load_day().between(first_late_day, last_late_day)
    upsert_delivery(sales_df.filter(~is_late), SALES, output)
    upsert_delivery(sales_df.filter(is_late), SALES, output)
    return stored_rows(spark, output, SALES)


def inventory_partition_refresh(
    spark: SparkSession,
    source: str,
    output: Output | None = None,
    new_since: date = date(2024, 10, 1),
) -> DataFrame:
    """Store inventory partitioned by day, then rewrite only the partitions affected by new loads.

    Returns the totals for each partition and whether the refresh rewrote it.
    """
    output = resolve_output(spark, output)
    raw_df = read_feed(spark, source, INVENTORY)
    upsert_delivery(
        raw_df.filter(~loaded_since(new_since)), INVENTORY, output, "date_id"
    )
    table = upsert_delivery(
        raw_df.filter(loaded_since(new_since)), INVENTORY, output, "date_id"
    )
    stored_df = table.read()
    return stored_df.groupBy("date_id").agg(
        count("*").alias("row_count"),
        F.sum("stock_quantity").alias("stock_total"),
        bool_or(table.just_written()).alias("rewritten"),
    )


def withdraw_loads(
    spark: SparkSession,
    source: str,
    output: Output,
    feed: Feed,
    first_day: date,
    last_day: date,
    config: str | None = None,
) -> DataFrame:
    """Exclude a feed's loads in a date range from this and all later runs, and republish.

    Returns the keys whose current row was rolled back. `withdrawn` is that row and `restored` is
    its replacement, or null if the key is no longer in the snapshot.
    """
    [feed] = tenant_feeds(spark, config, [feed])
    raw_df = read_feed(spark, source, feed)
    withdrawals = Withdrawals(spark, output)
    period = withdrawals.record(feed, first_day, last_day)
    publish_snapshot(raw_df, feed, output)
    pre_withdrawal_df = raw_df.filter(
        ~loaded_in(set(withdrawals.periods(feed)) - {period})
    )
    affected_df = held_and_offered(pre_withdrawal_df, feed, loaded_in([period])).filter(
        "wins"
    )
    return affected_df.select(
        *feed.key, col("offered").alias("withdrawn"), col("held").alias("restored")
    )


def reinstate_loads(
    spark: SparkSession,
    source: str,
    output: Output,
    feed: Feed,
    first_day: date,
    last_day: date,
    config: str | None = None,
) -> DataFrame:
    """Undo the withdrawal of a feed's loads, and republish its snapshot with them included."""
    [feed] = tenant_feeds(spark, config, [feed])
    raw_df = read_feed(spark, source, feed)
    Withdrawals(spark, output).take_back(feed, first_day, last_day)
    return publish_snapshot(raw_df, feed, output)


def price_delivery_rollback(
    spark: SparkSession,
    source: str,
    output: Output | None = None,
    first_day: date = date(2024, 6, 1),
    last_day: date = date(2024, 6, 7),
) -> DataFrame:
    """Publish the price snapshot, roll back bad loads, and report the affected prices."""
    output = resolve_output(spark, output)
    publish_snapshot(read_feed(spark, source, PRICE), PRICE, output)
    return withdraw_loads(spark, source, output, PRICE, first_day, last_day).select(
        *PRICE.key,
        when(isnull("restored"), "removed").otherwise("restored").alias("outcome"),
        col("withdrawn.price").alias("withdrawn_price"),
        "restored.price_type",
        "restored.price",
        "restored.load_date",
    )


def compact(df: DataFrame, feed: Feed, keep_since: date) -> DataFrame:
    """Compact a raw feed, preserving its point-in-time snapshots from `keep_since` onward.

    Older rows and rows with a null `load_date` are deduplicated to the latest per key. Among the
    remaining rows, only exact duplicates are dropped.
    """
    is_recent = loaded_since(keep_since)
    return newest_per_key(df.filter(~is_recent), feed.key).unionByName(
        df.filter(is_recent).distinct()
    )


def inventory_history_compaction(
    spark: SparkSession,
    source: str,
    output: Output | None = None,
    keep_since: date = date(2024, 7, 1),
) -> DataFrame:
    """Write a copy of the raw inventory feed without duplicates or old superseded versions."""
    compacted_df = compact(read_feed(spark, source, INVENTORY), INVENTORY, keep_since)
    return publish_table(
        compacted_df, resolve_output(spark, output).table("inventory_compacted")
    )


def expendable_folders(spark: SparkSession, output: Output) -> DataFrame:
    """List a tenant's superseded tables and state, expired releases, and output of aborted runs.

    No job will read these folders again, but this function does not delete them. Call it only when
    no job is running, because in-progress writes look the same as orphaned output.
    """
    release_glob = f"{{input/*,tables,models}}/*/{RELEASE_ID_PATTERN}"
    folders = files.glob_folders(spark, output.folder, release_glob)
    folders += superseded_versions(spark, output)
    folders += CurrentRelease(spark, output.folder).expired_folders()
    for job in files.list_names(spark, f"{output.folder}/state"):
        folders += JobState(spark, output.state(job)).superseded_folders()
    return spark.createDataFrame([(folder,) for folder in folders], "folder string")


def _table_state(
    spark: SparkSession, output: Output, feed: Feed, partition_by: str
) -> JobState:
    return JobState(spark, output.state(f"{feed.name}_by_{partition_by}"))


def _with_last_action(table: TableVersion, feed: Feed) -> DataFrame:
    action = when(table.just_written(), col("merge_action")).otherwise("kept")
    return table.read().select(*feed.schema.names, action.alias("merge_action"))
