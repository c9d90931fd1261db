"""Expose the raw feeds as SQL views named `vw_<feed>`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lastword.feeds import FEEDS, TABLE_PREFIX
from lastword.session import run_in_parallel
from lastword.sources.tables import read_raw_table

VIEW_PREFIX = "vw_"
FEED_NAMES = tuple(feed.name for feed in FEEDS)

# Competitor outlets. This feed has no declared key or schema, so it has a view but no snapshot.
PRICE_LOCATION = "price_location"

ROW_COUNT_AND_FRESHNESS_SQL = "UNION ALL".join(f"""
    SELECT '{view}' AS view_name,
           coalesce(sum(loaded), 0) AS row_count,
           count(load_date) AS load_count,
           min(load_date) AS first_load,
           max(load_date) AS last_load,
           coalesce(max_by(loaded, load_date), 0) AS rows_in_last_load
    FROM (SELECT load_date, count(*) AS loaded FROM {view} GROUP BY load_date)
    """ for view in (VIEW_PREFIX + name for name in FEED_NAMES))


def register_views(
    spark: SparkSession, source: str, names: Sequence[str] = FEED_NAMES
) -> None:
    """Register each table `input_<name>`, unmodified, as the temporary view `vw_<name>`."""
    dfs = run_in_parallel(
        spark, lambda name: read_raw_table(spark, source, TABLE_PREFIX + name), names
    )
    for name, df in zip(names, dfs):
        df.createOrReplaceTempView(VIEW_PREFIX + name)


def feed_views_sql(
    spark: SparkSession,
    source: str,
    question: str = ROW_COUNT_AND_FRESHNESS_SQL,
    names: Sequence[str] = FEED_NAMES,
) -> DataFrame:
    """Run a SQL query on the raw feed views. The default reports row counts and freshness."""
    register_views(spark, source, names)
    return spark.sql(question)


def price_locations(spark: SparkSession, source: str) -> DataFrame:
    """Register the competitor outlets view and return it as a DataFrame."""
    register_views(spark, source, [PRICE_LOCATION])
    return spark.table(VIEW_PREFIX + PRICE_LOCATION)
