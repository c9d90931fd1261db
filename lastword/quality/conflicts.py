"""Detect conflicting records across deliveries and report how they affect the snapshot."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from lastword.feeds import LOAD_DATE, PRICE, SALES, Feed
from lastword.functions.days import month_id
from lastword.functions.names import quote_columns
from lastword.functions.values import all_not_null
from lastword.operators.joins import lookup_join
from lastword.operators.newest import get_tiebreak_columns, newest_per_key
from lastword.session import materialize
from lastword.sources.tables import read_feed


def latest_load_is_tied(feed: Feed) -> Column:
    """Return an aggregate that is true if the max and min payload of a key's latest load differ."""
    payload = expr(f"struct({quote_columns(feed.payload)})").alias("values")
    max_row = F.max(struct(LOAD_DATE, payload))
    min_row = F.min(struct(isnull(LOAD_DATE), -_load_as_interval(), payload))
    return max_row["values"] != min_row["values"]


def sales_tie_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """List the sales keys whose latest load contains conflicting rows.

    The first pass finds the small set of tied keys, and the second fetches their rows.
    """
    sales_df = read_feed(spark, source, SALES)
    key_stats_df = sales_df.groupBy(*SALES.key).agg(
        F.max(LOAD_DATE).alias(LOAD_DATE), latest_load_is_tied(SALES).alias("is_tied")
    )
    ties_df = materialize(key_stats_df.filter("is_tied").drop("is_tied"), "ties")
    candidates_df = lookup_join(
        sales_df, ties_df, ties_df.columns, "left_semi", match_nulls=True
    ).distinct()
    return candidates_df.groupBy(*ties_df.columns).agg(
        count("*").alias("candidates"),
        F.min("sales_quantity").alias("min_quantity"),
        F.max("sales_quantity").alias("max_quantity"),
        F.min("sales_revenue").alias("min_revenue"),
        F.max("sales_revenue").alias("max_revenue"),
    )


def sales_restatements(spark: SparkSession, source: str) -> DataFrame:
    """Count restated sales keys and their net unit change since first load, per store and month."""
    sales_df = read_feed(spark, source, SALES).filter(
        all_not_null(*SALES.key, LOAD_DATE)
    )
    tiebreak_cols = get_tiebreak_columns(SALES, ["sales_quantity", "sales_revenue"])
    versions_df = sales_df.groupBy(*SALES.key).agg(
        F.max(struct((-_load_as_interval()).alias("order"), *tiebreak_cols)).alias(
            "first"
        ),
        F.max(struct(_load_as_interval().alias("order"), *tiebreak_cols)).alias("last"),
    )
    first, last = col("first"), col("last")
    same_quantity = first.sales_quantity.eqNullSafe(last.sales_quantity)
    same_revenue = first.sales_revenue.eqNullSafe(last.sales_revenue)
    first_units, last_units = (
        F.sum(zeroifnull(row.sales_quantity)) for row in (first, last)
    )
    return versions_df.groupBy(
        "location_code", month_id("sales_date").alias("month_id")
    ).agg(
        count("*").alias("key_count"),
        count_if(-first.order != last.order).alias("redelivered_keys"),
        count_if(~(same_quantity & same_revenue)).alias("restated_keys"),
        (last_units - first_units).alias("units_change"),
    )


def price_types_lost(spark: SparkSession, source: str) -> DataFrame:
    """List the price types that the snapshot drops because another type has the same key."""
    key_with_type = [*PRICE.key, "price_type"]
    prices_df = read_feed(spark, source, PRICE).select(
        *key_with_type, LOAD_DATE, "price"
    )
    latest_df = newest_per_key(prices_df, key_with_type)
    key_stats_df = latest_df.groupBy(*PRICE.key).agg(
        count("*").alias("types"),
        F.max(struct(LOAD_DATE, "price_type", "price")).alias("kept"),
    )
    conflicts_df = key_stats_df.filter(col("types") > 1)
    candidates_df = lookup_join(
        latest_df, conflicts_df, PRICE.key, "inner", match_nulls=True
    )
    # A single predicate referencing both join sides is not pushed below the shuffle they share.
    is_dropped = coalesce(
        col("price_type") != col("kept.price_type"), all_not_null("price_type")
    )
    return candidates_df.filter(is_dropped).select(
        *PRICE.key,
        col("price_type").alias("lost_type"),
        col("price").alias("lost_price"),
        col("kept.price_type").alias("kept_type"),
        col("kept.price").alias("kept_price"),
    )


def _load_as_interval() -> Column:
    """Return `load_date` as an interval, which can be negated to reverse its order in a struct."""
    return col(LOAD_DATE) - lit("1970-01-01").cast("timestamp_ntz")
