"""Jobs for point-in-time snapshots, snapshot diffs and SCD Type 2 histories of master data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from lastword.feeds import LOAD_DATE, LOCATION, PRODUCT, SALES, Feed
from lastword.functions.days import loaded_before, loaded_since
from lastword.functions.values import sum_money, all_not_null
from lastword.operators.merge import changes
from lastword.operators.newest import get_tiebreak_columns, newest_per_key
from lastword.operators.ordered import version_history
from lastword.sinks.output import Output, resolve_output
from lastword.sinks.publish import publish_partitions, publish_table, read_written_table
from lastword.sources.tables import read_feed

QUARTER_STARTS = (
    date(2024, 1, 1),
    date(2024, 4, 1),
    date(2024, 7, 1),
    date(2024, 10, 1),
)

# Each date in a pass adds a column to the shuffle, so a long backfill runs in several passes.
DAYS_PER_PASS = 12


def snapshots_as_of(raw_df: DataFrame, feed: Feed, days: Sequence[date]) -> DataFrame:
    """Build a feed's snapshot as of 00:00 on each day, identified by `as_of`, in one shuffle.

    Rows with a null `load_date` are excluded.
    """
    days = sorted(set(days))
    version = struct(LOAD_DATE, *feed.payload)
    period_filters = [loaded_before(days[0])]
    period_filters += [
        loaded_since(start) & loaded_before(end) for start, end in zip(days, days[1:])
    ]
    version_cols = [f"best_{i}" for i in range(len(days))]
    latest_per_period = (
        raw_df.filter(loaded_before(days[-1]))
        .groupBy(*feed.key)
        .agg(
            *(
                F.max(when(in_period, version)).alias(name)
                for in_period, name in zip(period_filters, version_cols)
            )
        )
    )
    as_of_versions = [
        struct(lit(day).alias("as_of"), coalesce(*version_cols[i::-1]).alias("version"))
        for i, day in enumerate(days)
    ]
    snapshots = latest_per_period.select(
        *feed.key, inline(array(*as_of_versions))
    ).filter(isnotnull("version"))
    return snapshots.select("*", "version.*").select("as_of", *feed.columns)


def backfill(
    raw_df: DataFrame, feed: Feed, days: Sequence[date], output: Output
) -> DataFrame:
    """Write and return a full snapshot for each day, leaving other `as_of` partitions unchanged."""
    days = sorted(set(days))
    if not days:
        raise ValueError("name at least one day to backfill")
    target = output.table(f"{feed.name}_as_of")
    for start in range(0, len(days), DAYS_PER_PASS):
        batch_days = days[start : start + DAYS_PER_PASS]
        snapshots = snapshots_as_of(raw_df, feed, batch_days)
        publish_partitions(snapshots, target, "as_of", batch_days)
    return read_written_table(snapshots, target).filter(col("as_of").isin(days))


def sales_as_of_backfill(
    spark: SparkSession,
    source: str,
    output: Output | None = None,
    days: Sequence[date] = QUARTER_STARTS,
) -> DataFrame:
    """Backfill the sales snapshots for past dates and return point-in-time totals by store."""
    output = resolve_output(spark, output)
    snapshots = backfill(read_feed(spark, source, SALES), SALES, days, output)
    return snapshots.groupBy("as_of", "location_code", "currency_code").agg(
        count("*").alias("row_count"),
        F.sum("sales_quantity").alias("units"),
        sum_money("sales_revenue").alias("revenue"),
    )


def sales_snapshot_changes(
    spark: SparkSession,
    source: str,
    output: Output | None = None,
    since: date = date(2024, 7, 1),
) -> DataFrame:
    """Write the inserts and updates between the sales snapshot as of `since` and the current one."""
    change_set = changes(read_feed(spark, source, SALES), SALES, ~loaded_before(since))
    return publish_table(
        change_set, resolve_output(spark, output).table("sales_changes")
    )


def build_scd2_history(
    raw_df: DataFrame, feed: Feed, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key and change in `tracked_cols`, with its validity period.

    Rows with a null key column or `load_date` are excluded.
    """
    dedup_key = [*feed.key, LOAD_DATE]
    valid_df = raw_df.filter(all_not_null(*dedup_key)).select(
        *dedup_key, *get_tiebreak_columns(feed, tracked_cols)
    )
    return version_history(
        newest_per_key(valid_df, dedup_key, order_by=()),
        feed.key,
        LOAD_DATE,
        tracked_cols,
    )


def product_history(
    spark: SparkSession, source: str, output: Output | None = None
) -> DataFrame:
    """Write the change history of each product's description, status, category and delist flag."""
    tracked_cols = ["product_desc", "status", "category_code", "is_delist"]
    history = build_scd2_history(
        read_feed(spark, source, PRODUCT), PRODUCT, tracked_cols
    )
    return publish_table(
        history, resolve_output(spark, output).table("product_history")
    )


def location_history(
    spark: SparkSession, source: str, output: Output | None = None
) -> DataFrame:
    """Write the change history of each store's format, region, capacity and channel."""
    tracked_cols = ["location_category_name", "region_name", "capacity", "channel"]
    history = build_scd2_history(
        read_feed(spark, source, LOCATION), LOCATION, tracked_cols
    )
    return publish_table(
        history, resolve_output(spark, output).table("location_history")
    )
