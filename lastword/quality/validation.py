"""Validate sales rows and quarantine invalid ones instead of dropping them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from lastword.feeds import LOAD_DATE, SALES
from lastword.functions.days import load_day
from lastword.functions.values import all_not_null
from lastword.operators.joins import union_all
from lastword.operators.newest import current_rows
from lastword.plans.withdrawals import Withdrawals, loaded_in
from lastword.session import run_in_parallel
from lastword.sinks.output import Output, resolve_output
from lastword.sinks.publish import Release, read_written_table
from lastword.sources.tables import read_feed

ACCEPTED = "accepted"


def sales_validation_status(is_withdrawn: Column) -> Column:
    """Return the first matching rejection reason for a raw sales row, or `accepted`."""
    return (
        when(is_withdrawn, "withdrawn")
        .when(~all_not_null(*SALES.key), "missing_key")
        .when(~all_not_null(LOAD_DATE), "missing_load_date")
        .when(col("sales_date") > load_day(), "future_date")
        .when(~all_not_null("sales_quantity", "sales_revenue"), "missing_amount")
        .otherwise(ACCEPTED)
    )


def sales_validation(
    spark: SparkSession, source: str, output: Output | None = None
) -> DataFrame:
    """Publish a snapshot of valid sales and quarantine invalid rows with a rejection reason.

    Returns row counts and distinct key counts per store and validation outcome.
    """
    output = resolve_output(spark, output)
    outcome = sales_validation_status(
        loaded_in(Withdrawals(spark, output).periods(SALES))
    )
    sales_with_outcome = read_feed(spark, source, SALES).withColumn("outcome", outcome)
    is_accepted = col("outcome") == ACCEPTED
    tables = {
        output.snapshot(SALES): current_rows(
            sales_with_outcome.filter(is_accepted), SALES
        ),
        output.table("sales_quarantine"): sales_with_outcome.filter(~is_accepted),
    }
    with Release(spark) as release:
        run_in_parallel(
            spark, lambda target: release.stage(tables[target], target), tables
        )
        release.publish()

    # Count accepted keys from the deduplicated snapshot to avoid a second large shuffle.
    snapshot, quarantine = (
        read_written_table(df, target) for target, df in tables.items()
    )
    accepted_keys = snapshot.select(*SALES.key, lit(ACCEPTED).alias("outcome"))
    keys = accepted_keys.unionByName(
        quarantine.select(*SALES.key, "outcome").distinct()
    )
    combined = union_all(
        [sales_with_outcome.withColumn("row", lit(1)), keys.withColumn("key", lit(1))]
    )
    return combined.groupBy("location_code", "outcome").agg(
        count("row").alias("row_count"), count("key").alias("key_count")
    )
