"""Permanently remove delisted products from all snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from lastword import files
from lastword.feeds import INT, PRODUCT, Feed
from lastword.operators.joins import union_all
from lastword.plans.incremental import REFRESH_JOB
from lastword.plans.retired import RetiredProducts, product_column
from lastword.session import create_empty_df, run_in_parallel
from lastword.sinks.feed_state import Merge, feed_table, stage_snapshot
from lastword.sinks.output import Output
from lastword.sinks.publish import Release
from lastword.sinks.releases import Releases
from lastword.sinks.retention import RETAINED
from lastword.sinks.state import JobState, TableVersion
from lastword.tenants import tenant_feeds


def retire_delisted_products(
    spark: SparkSession,
    output: Output,
    config: str | None = None,
    retained: int = RETAINED,
) -> DataFrame:
    """Move the rows of delisted products from the refreshed snapshots to an archive.

    The product codes and the archive are committed before any rows are deleted from state tables or
    snapshots, so the job is safe to rerun after a failure at any point. All later snapshot jobs
    exclude these products, even if they are relisted. The raw feeds are not modified. `retained`
    applies only to snapshots published as versioned releases.

    Returns the archived row count for each feed that has a product column.
    """
    state = JobState(spark, output.state(REFRESH_JOB))
    feed_settings = state.notes.get("terms", {})
    if PRODUCT.name not in feed_settings:
        raise ValueError("run refresh_snapshots on the product feed first")
    feeds = [
        f
        for f in tenant_feeds(spark, config)
        if f.name in feed_settings and product_column(f)
    ]
    for feed in feeds:
        if feed_settings[feed.name]["published_names"] != feed.published_names:
            raise ValueError(f"{feed.name} was refreshed with another configuration")
    retired = RetiredProducts(spark, output)
    _archive(retired, state, feeds)

    with Release(spark) as direct, Releases(
        spark, output.folder, retained
    ).draft() as versioned:

        def delete_retired_rows(feed: Feed) -> TableVersion:
            table = feed_table(state, feed)
            target = output.snapshot(feed)
            affected_partitions = table.rows_per_partition(
                retired.rows_in(table.read(), feed)
            )
            if affected_partitions:
                remaining_df = retired.taken_from(table.read(affected_partitions), feed)
                if not retired.are_broadcast():
                    remaining_df = table.gathered(remaining_df, affected_partitions)
                table = table.rewrite(remaining_df, affected_partitions)
                release = (
                    versioned if feed_settings[feed.name]["in_releases"] else direct
                )
                by_month = files.has_partition_folders(spark, target)
                stage_snapshot(
                    release, Merge(table, affected_partitions), feed, target, by_month
                )
            return table

        tables = run_in_parallel(spark, delete_retired_rows, feeds)
        direct.publish()
        versioned.publish()
    state.commit(tables, report=[])

    row_count = count("*").alias("rows_archived")
    return union_all(
        retired.archive(feed).read().agg(lit(feed.name).alias("feed"), row_count)
        for feed in feeds
    )


def archived_rows(spark: SparkSession, output: Output, feed: Feed) -> DataFrame:
    """Return a feed's archived snapshot rows for retired products, including `load_date`."""
    return (
        RetiredProducts(spark, output).archive(feed).read().select(*feed.schema.names)
    )


def blocked_rows(spark: SparkSession, output: Output, feed: Feed) -> DataFrame:
    """Return raw rows that arrived after their product was retired, each with its run number."""
    schema = feed.schema.add("run", INT)
    path = output.table(f"blocked_{feed.name}")
    if not files.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)


def _archive(retired: RetiredProducts, state: JobState, feeds: list[Feed]) -> None:
    """Commit newly delisted product codes and their rows together, as a new partition per table."""
    partition = retired.state.number + 1

    def append_partition(table: TableVersion, df: DataFrame) -> TableVersion:
        return table.rewrite(
            df.hint("rebalance").withColumn("part", lit(partition)), [partition]
        )

    def archive_feed(feed: Feed) -> TableVersion:
        newly_retired_df = retired.rows_in(active_dfs[feed], feed)
        return append_partition(retired.archive(feed), newly_retired_df)

    active_dfs = {
        feed: retired.taken_from(feed_table(state, feed).read(), feed) for feed in feeds
    }
    products_df = next(
        df for feed, df in active_dfs.items() if feed.name == PRODUCT.name
    )
    delisted_df = products_df.filter("is_delist AND product_code IS NOT NULL").select(
        "product_code"
    )
    if not delisted_df.isEmpty():
        retired.codes = append_partition(retired.codes, delisted_df.distinct())
        retired.state.commit(
            [retired.codes, *run_in_parallel(state.spark, archive_feed, feeds)]
        )
