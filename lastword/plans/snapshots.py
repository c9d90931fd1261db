"""Full refresh: read entire feeds, keep the latest row per key, and publish the snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lastword import feeds as declared
from lastword.feeds import FEEDS, Feed
from lastword.operators.newest import current_rows
from lastword.plans.run_report import count_rows, last_report, report_lines
from lastword.plans.withdrawals import Withdrawals
from lastword.session import run_in_parallel
from lastword.sinks.output import Output, resolve_output
from lastword.sinks.publish import Release, publish_file, publish_table
from lastword.sinks.state import JobState
from lastword.sources.layout import rename_to_published_columns
from lastword.sources.tables import read_feed, read_feeds, read_snapshot
from lastword.tenants import tenant_feeds

FULL_JOB = "full_run"


def current_snapshots_run(
    spark: SparkSession,
    source: str,
    output: Output | None = None,
    feeds: Sequence[Feed] = FEEDS,
    single_file: bool = False,
    config: str | None = None,
) -> DataFrame:
    """Rebuild and publish every snapshot, and report the rows read and published per feed.

    All schemas are validated before anything is written, all snapshots are staged before any is
    published, and the run is committed last. Feeds are processed in parallel. `config` is the
    tenant's optional config file of keys and column names; see `lastword.tenants`.
    """
    feeds = tenant_feeds(spark, config, feeds)
    output = resolve_output(spark, output)
    state = JobState(spark, output.state(FULL_JOB))
    withdrawals = Withdrawals(spark, output)
    raw_dfs = read_feeds(spark, source, feeds)

    with Release(spark) as release:

        def stage_feed(feed: Feed) -> None:
            snapshot_df = current_rows(withdrawals.standing(raw_dfs[feed], feed), feed)
            stage = release.stage_file if single_file else release.stage
            stage(rename_to_published_columns(snapshot_df, feed), output.snapshot(feed))

        run_in_parallel(spark, stage_feed, feeds)
        release.publish()

    published_dfs = {feed: read_snapshot(spark, output.folder, feed) for feed in feeds}
    rows_read, rows_published = run_in_parallel(
        spark, count_rows, [raw_dfs, published_dfs]
    )
    state.commit(
        report=report_lines(feeds, rows_read=rows_read, rows_published=rows_published)
    )
    return last_report(state).select("feed", "rows_read", "rows_published", "target")


def publish_snapshot(
    raw_df: DataFrame,
    feed: Feed,
    output: Output | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Build and publish a snapshot from a feed's raw rows, and return the published data."""
    output = resolve_output(raw_df.sparkSession, output)
    active_df = Withdrawals(raw_df.sparkSession, output).standing(raw_df, feed)
    publish = publish_file if single_file else publish_table
    return publish(
        rename_to_published_columns(current_rows(active_df, feed), feed),
        output.snapshot(feed),
    )


def publish_feed(
    spark: SparkSession, source: str, feed: Feed, output: Output | None = None
) -> DataFrame:
    """Rebuild and publish the snapshot of one feed."""
    return publish_snapshot(read_feed(spark, source, feed), feed, output)


def inventory_current(
    spark: SparkSession, source: str, output: Output | None = None
) -> DataFrame:
    """Publish the latest stock count per store, product and day."""
    return publish_feed(spark, source, declared.INVENTORY, output)


def location_current(
    spark: SparkSession, source: str, output: Output | None = None
) -> DataFrame:
    """Publish the latest master record for each store."""
    return publish_feed(spark, source, declared.LOCATION, output)


def passenger_current(
    spark: SparkSession, source: str, output: Output | None = None
) -> DataFrame:
    """Publish the latest passenger count per day, region and direction."""
    return publish_feed(spark, source, declared.PASSENGER, output)


def price_current(
    spark: SparkSession, source: str, output: Output | None = None
) -> DataFrame:
    """Publish the latest price per product, channel, store, period and issue date."""
    return publish_feed(spark, source, declared.PRICE, output)


def product_current(
    spark: SparkSession, source: str, output: Output | None = None
) -> DataFrame:
    """Publish the latest master record for each product."""
    return publish_feed(spark, source, declared.PRODUCT, output)


def product_market_price_current(
    spark: SparkSession, source: str, output: Output | None = None
) -> DataFrame:
    """Publish the latest competitor price per day, product and outlet."""
    return publish_feed(spark, source, declared.PRODUCT_MARKET_PRICE, output)


def promotion_current(
    spark: SparkSession, source: str, output: Output | None = None
) -> DataFrame:
    """Publish the latest usage figures per day, product and promotion code."""
    return publish_feed(spark, source, declared.PROMOTION, output)


def sales_current(
    spark: SparkSession, source: str, output: Output | None = None
) -> DataFrame:
    """Publish the latest sales figures per product, store and day."""
    return publish_feed(spark, source, declared.SALES, output)


def supplier_current(
    spark: SparkSession, source: str, output: Output | None = None
) -> DataFrame:
    """Publish the latest name and lead time per product and supplier."""
    return publish_feed(spark, source, declared.SUPPLIER, output)


def employee_count_current(
    spark: SparkSession, source: str, output: Output | None = None
) -> DataFrame:
    """Publish the latest sales staff headcount per region and month."""
    return publish_feed(spark, source, declared.EMPLOYEE_COUNT, output)


def cash_register_count_current(
    spark: SparkSession, source: str, output: Output | None = None
) -> DataFrame:
    """Publish the latest cash register count for each store."""
    return publish_feed(spark, source, declared.CASH_REGISTER_COUNT, output)


def location_area_current(
    spark: SparkSession, source: str, output: Output | None = None
) -> DataFrame:
    """Publish the latest shop floor area per region and direction."""
    return publish_feed(spark, source, declared.LOCATION_AREA, output)
