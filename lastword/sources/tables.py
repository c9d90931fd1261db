"""Read complete feeds from a source.

A source is one of:

- a folder that holds each table as the Parquet file or folder `<table>.parquet` or `<table>`;
- `catalog:<database>`, a database in the session's catalog;
- `published:<root>/<tenant>`, published snapshots. Jobs that need only current rows can read these
  and skip their largest shuffle;
- `release:<root>/<tenant>`, the equivalent for snapshots published as releases.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lastword import files
from lastword.feeds import FEEDS, Feed
from lastword.functions.names import select_columns
from lastword.operators.newest import current_rows
from lastword.session import run_in_parallel, tune_partition_sizes
from lastword.sinks.releases import CurrentRelease
from lastword.sources.footers import (
    has_uniform_schema,
    read_parquet_files,
    require_columns,
)
from lastword.sources.layout import conform_to_schema
from lastword.sources.vetting import read_files_strict

CATALOG_PREFIX = "catalog:"
PUBLISHED_PREFIX = "published:"
RELEASE_PREFIX = "release:"


def read_raw_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a source table as stored."""
    if source.startswith(CATALOG_PREFIX):
        return spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{table}")
    path, options = _resolve_table_location(spark, source, table)
    return spark.read.options(**options).parquet(path)


def read_feed(spark: SparkSession, source: str, feed: Feed) -> DataFrame:
    """Read all raw rows of a feed in its declared schema. Fail fast if any file lacks a column."""
    if source.startswith(CATALOG_PREFIX):
        return _read_catalog_feed(
            spark, f"{source.removeprefix(CATALOG_PREFIX)}.{feed.table}", feed
        )
    path, options = _resolve_table_location(spark, source, feed.table)
    if feed.format != "parquet":
        paths = [row.path for row in files.list_files(spark, path).collect()]
        return read_files_strict(spark, paths, feed)
    df = tune_partition_sizes(spark.read.options(**options).parquet(path))
    if has_uniform_schema(df, path):
        return conform_to_schema(df, feed)
    return read_parquet_files(spark, files.get_input_paths(df), feed, **options)


def read_feeds(
    spark: SparkSession, source: str, feeds: Sequence[Feed] = FEEDS
) -> dict[Feed, DataFrame]:
    return dict(
        zip(
            feeds,
            run_in_parallel(spark, lambda feed: read_feed(spark, source, feed), feeds),
        )
    )


def read_current(
    spark: SparkSession, source: str, feed: Feed, *payload: str
) -> DataFrame:
    """Read a feed's current rows, selecting its key and the given payload columns."""
    if source.startswith(PUBLISHED_PREFIX):
        snapshot_df = read_snapshot(spark, source.removeprefix(PUBLISHED_PREFIX), feed)
    elif source.startswith(RELEASE_PREFIX):
        snapshot_df = read_release(
            CurrentRelease(spark, source.removeprefix(RELEASE_PREFIX)), feed
        )
    else:
        snapshot_df = current_rows(read_feed(spark, source, feed), feed, payload)
    return select_columns(snapshot_df, [*feed.key, *payload])


def read_keys(spark: SparkSession, source: str, feed: Feed) -> DataFrame:
    """Read all keys of a feed, possibly with duplicates.

    Keys are never deleted, so no shuffle is needed.
    """
    read_fn = (
        read_current
        if source.startswith((PUBLISHED_PREFIX, RELEASE_PREFIX))
        else read_feed
    )
    return select_columns(read_fn(spark, source, feed), feed.key)


def read_snapshot(spark: SparkSession, tenant_folder: str, feed: Feed) -> DataFrame:
    """Read a feed's published snapshot from its fixed path."""
    return _read_published(spark, f"{tenant_folder}/{feed.snapshot_path}", feed)


def read_release(release: CurrentRelease, feed: Feed) -> DataFrame:
    """Read a feed's snapshot from the given release."""
    return _read_published(release.record.spark, release.folder(feed), feed)


def _read_catalog_feed(spark: SparkSession, table_name: str, feed: Feed) -> DataFrame:
    """Read a feed from a catalog table and validate the columns of its Parquet files.

    The catalog schema does not guarantee that every file contains every column.
    """
    table_df = tune_partition_sizes(spark.table(table_name))
    conformed_df = conform_to_schema(table_df, feed)
    describe_rows = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": table_name}
    ).collect()
    metadata = {row.col_name: row.data_type for row in describe_rows}
    if (
        "parquet"
        in f"{metadata.get('Provider')} {metadata.get('Serde Library')}".lower()
    ):
        if has_uniform_schema(table_df, metadata["Location"]):
            paths = [
                row.path
                for row in files.list_files(spark, metadata["Location"]).take(1)
            ]
        else:
            paths = files.get_input_paths(table_df)
        partition_cols = {
            c.name.lower()
            for c in spark.catalog.listColumns(table_name)
            if c.isPartition
        }
        column_aliases = map(feed.names_for, feed.schema.names)
        require_columns(
            spark,
            paths,
            [names for names in column_aliases if partition_cols.isdisjoint(names)],
        )
    return conformed_df


def _read_published(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    reader = spark.read.schema(feed.published_schema)
    df = tune_partition_sizes(reader.parquet(path, recursiveFileLookup=True))
    return df.toDF(*feed.columns) if feed.published_names else df


def _resolve_table_location(
    spark: SparkSession, source: str, table: str
) -> tuple[str, dict[str, str]]:
    """Return a table's path in a source folder and the reader options for its folder layout."""
    if source.startswith((PUBLISHED_PREFIX, RELEASE_PREFIX)):
        raise ValueError(
            f"this job needs the raw table {table}, not published snapshots"
        )
    for path in (f"{source}/{table}.parquet", f"{source}/{table}"):
        if files.exists(spark, path):
            if files.has_partition_folders(spark, path):
                return path, {"basePath": path}
            return path, {"recursiveFileLookup": "true"}
    raise FileNotFoundError(f"there is no table {table} in {source}")
