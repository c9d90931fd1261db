"""Snapshot jobs for CSV input, input with schema drift, and single-file output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lastword.feeds import SUPPLIER, Feed
from lastword.functions.days import loaded_before
from lastword.plans.snapshots import publish_snapshot
from lastword.sinks.output import Output, resolve_output
from lastword.sources.landing import landed_files, read_deliveries
from lastword.sources.tables import read_feed
from lastword.sources.text_files import read_csv


def publish_csv_feed(
    spark: SparkSession,
    landing: str,
    feed: Feed,
    output: Output | None = None,
    crlf: bool = False,
) -> DataFrame:
    """Publish the snapshot of a feed that is delivered as CSV files with headers."""
    raw_df = read_csv(spark, f"{landing}/{feed.table}", feed, "\r\n" if crlf else "\n")
    return publish_snapshot(raw_df, feed, output)


def publish_drifting_feed(
    spark: SparkSession, landing: str, feed: Feed, output: Output | None = None
) -> DataFrame:
    """Publish one snapshot from deliveries with schema drift in column names, sets and types."""
    file_names = landed_files(spark, landing, feed)
    raw_df = read_deliveries(spark, landing, feed, file_names, allow_drift=True)
    return publish_snapshot(raw_df, feed, output)


def single_file_publish(
    spark: SparkSession,
    source: str,
    output: Output | None = None,
    feed: Feed = SUPPLIER,
    first_as_of: date = date(2024, 4, 1),
) -> DataFrame:
    """Publish a single-file snapshot as of a past date, then replace it with the current snapshot.

    Consumers that can't read a directory see either the complete old or new file at a fixed path.
    """
    output = resolve_output(spark, output)
    raw_df = read_feed(spark, source, feed)
    publish_snapshot(
        raw_df.filter(loaded_before(first_as_of)), feed, output, single_file=True
    )
    return publish_snapshot(raw_df, feed, output, single_file=True)
