"""Reconcile published snapshots against the raw feeds."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from lastword.feeds import FEEDS, LOAD_DATE, Feed
from lastword.functions.days import loaded_before
from lastword.functions.names import quote_columns
from lastword.functions.values import sum_or_zero
from lastword.operators.joins import union_all
from lastword.plans.snapshots import publish_snapshot
from lastword.plans.withdrawals import Withdrawals
from lastword.session import run_in_parallel
from lastword.sinks.output import Output, resolve_output
from lastword.sources.tables import read_feeds, read_snapshot
from lastword.tenants import tenant_feeds

TRIAL_AS_OF = date(2024, 9, 1)


def snapshot_verification(
    spark: SparkSession,
    source: str,
    output: Output | None = None,
    feeds: Sequence[Feed] = FEEDS,
    config: str | None = None,
) -> DataFrame:
    """Count the missing, unknown, duplicate and stale keys in each published snapshot.

    This detects drift between incremental runs and the raw feeds. All four counts are 0 for a
    correct snapshot. If `output` is None, trial snapshots are published as of TRIAL_AS_OF, and the
    counts show how much the feeds have changed since then.
    """
    feeds = tenant_feeds(spark, config, feeds)
    raw_by_feed = read_feeds(spark, source, feeds)
    if output is None:
        output, as_of_filter = resolve_output(spark, output), loaded_before(TRIAL_AS_OF)
        run_in_parallel(
            spark,
            lambda f: publish_snapshot(raw_by_feed[f].filter(as_of_filter), f, output),
            feeds,
        )
    withdrawals = Withdrawals(spark, output)
    return union_all(
        _count_discrepancies(
            withdrawals.standing(df, feed),
            read_snapshot(spark, output.folder, feed),
            feed,
        )
        for feed, df in raw_by_feed.items()
    )


def _count_discrepancies(raw: DataFrame, snapshot: DataFrame, feed: Feed) -> DataFrame:
    payload_expr = f"struct({quote_columns(feed.payload)})"
    delivered = raw.selectExpr(
        "*", f"struct({LOAD_DATE}, {payload_expr} AS content) AS delivered"
    )
    published = snapshot.selectExpr("*", f"{payload_expr} AS published")
    comparison = (
        union_all([delivered, published])
        .groupBy(*feed.key)
        .agg(
            F.max("delivered")["content"].alias("due"),
            F.max("published").alias("found"),
            count("published").alias("copies"),
        )
    )
    return comparison.agg(
        lit(feed.name).alias("feed"),
        sum_or_zero("copies").alias("rows_published"),
        count_if(isnull("found")).alias("missing_keys"),
        count_if(isnull("due")).alias("unknown_keys"),
        count_if(col("copies") > 1).alias("repeated_keys"),
        count_if(col("found") != col("due")).alias("outdated_keys"),
    )
