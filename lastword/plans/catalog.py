"""Publish snapshots as catalog tables, for storage without atomic directory renames.

On an object store a rename is a copy, which is slow and not atomic, so readers use a stable table
name instead of a path. Each run writes to new directories and then updates the table locations,
which moves no data. Queries that started before the switch finish on the old files.
"""

import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lastword import files
from lastword.feeds import FEEDS, Feed
from lastword.operators.newest import current_rows
from lastword.plans.run_report import count_rows, last_report, report_lines
from lastword.plans.withdrawals import Withdrawals
from lastword.session import run_in_parallel
from lastword.sinks.output import Output
from lastword.sinks.state import JobState
from lastword.sources.tables import read_feeds

CATALOG_JOB = "catalog_run"


def publish_to_catalog(
    spark: SparkSession,
    source: str,
    output: Output,
    database: str,
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Rebuild every snapshot and publish it as the table `<feed>_current` in an existing database.

    The report lists each table's new location. Earlier versions remain in sibling directories.
    """
    if not spark.catalog.databaseExists(database):
        raise ValueError(f"there is no database {database}")
    state = JobState(spark, output.state(CATALOG_JOB))
    withdrawals = Withdrawals(spark, output)
    raw_dfs = read_feeds(spark, source, feeds)
    version = f"{state.number + 1:06d}-{uuid.uuid4().hex}"
    base_path = files.qualify_path(spark, f"{output.folder}/catalog")
    locations = {feed.name: f"{base_path}/{feed.name}/{version}" for feed in feeds}

    def write_snapshot(feed: Feed) -> None:
        current_rows(withdrawals.standing(raw_dfs[feed], feed), feed).write.parquet(
            locations[feed.name]
        )

    run_in_parallel(spark, write_snapshot, feeds)
    published_dfs = {}
    active_locations = dict(state.notes.get("folders_in_use", {}))
    for feed in feeds:
        table_name = f"{database}.{feed.name}_current"
        active_locations[table_name] = locations[feed.name]
        published_dfs[feed] = _set_table_location(
            spark, table_name, active_locations[table_name], feed
        )
    rows_read, rows_published = run_in_parallel(
        spark, count_rows, [raw_dfs, published_dfs]
    )
    report_rows = report_lines(
        feeds, rows_read=rows_read, rows_published=rows_published, target=locations
    )
    state.commit(report=report_rows, folders_in_use=active_locations)
    return last_report(state).select("feed", "rows_read", "rows_published", "target")


def superseded_versions(spark: SparkSession, output: Output) -> list[str]:
    """List each feed's version directories that predate all of its committed active locations.

    Newer ones are excluded, as a run that failed before its commit may have pointed a table at them.
    """
    active_locations = (
        JobState(spark, output.state(CATALOG_JOB))
        .notes.get("folders_in_use", {})
        .values()
    )
    oldest_active_by_dir = dict(
        map(posixpath.split, sorted(active_locations, reverse=True))
    )
    return [
        f"{feed_dir}/{version}"
        for feed_dir, oldest_active_version in oldest_active_by_dir.items()
        for version in files.list_names(spark, feed_dir)
        if version < oldest_active_version
    ]


def _set_table_location(
    spark: SparkSession, table_name: str, location: str, feed: Feed
) -> DataFrame:
    if spark.catalog.tableExists(table_name):
        sql_params = {"table": table_name, "folder": location}
        spark.sql("ALTER TABLE IDENTIFIER(:table) SET LOCATION :folder", sql_params)
    else:
        spark.catalog.createTable(table_name, location, "parquet", feed.snapshot_schema)
    return spark.table(table_name)
