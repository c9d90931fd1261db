"""Consistency checks within and across feeds."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    expr,
    lead,
    lit,
    zeroifnull,
)

from lastword.feeds import (
    CASH_REGISTER_COUNT,
    INVENTORY,
    LOCATION,
    MONEY,
    PRICE,
    PRODUCT,
    PRODUCT_MARKET_PRICE,
    PROMOTION,
    SALES,
    SUPPLIER,
    Feed,
)
from lastword.functions.values import all_not_null, sum_or_zero
from lastword.operators.joins import lookup_join, union_all
from lastword.operators.ordered import exact_median
from lastword.reports.facts import get_priced_sales
from lastword.session import run_in_parallel, materialize
from lastword.sources.tables import read_current, read_keys

# For each feed, its foreign key columns and the master feeds they reference.
FOREIGN_KEYS = {
    SALES: {"product_code": PRODUCT, "location_code": LOCATION},
    INVENTORY: {"product_code": PRODUCT, "location_code": LOCATION},
    PRICE: {"product_code": PRODUCT, "location_code": LOCATION},
    PRODUCT_MARKET_PRICE: {"product_code": PRODUCT},
    PROMOTION: {"product_code": PRODUCT},
    SUPPLIER: {"product_id": PRODUCT},
    CASH_REGISTER_COUNT: {"location_code": LOCATION},
}


def orphan_references(spark: SparkSession, source: str) -> DataFrame:
    """Find product and store codes missing from master data, and count the current rows for each.

    The first pass finds the few orphans among the distinct codes. Only their rows are then
    deduplicated by key. Each distinct key has one current row, so no snapshot has to be built.
    """
    feeds = [*FOREIGN_KEYS, PRODUCT, LOCATION]
    key_dfs = dict(
        zip(feeds, run_in_parallel(spark, lambda f: read_keys(spark, source, f), feeds))
    )
    refs_df = union_all(
        _unpivot_foreign_keys(key_dfs[feed], feed) for feed in FOREIGN_KEYS
    )
    master_df = union_all(
        key_dfs[master].select(
            lit(master.name).alias("master"), col(*master.key).alias("code")
        )
        for master in (PRODUCT, LOCATION)
    )
    join_keys = ["master", "code"]
    orphans_df = lookup_join(
        refs_df.select(*join_keys).distinct(),
        master_df.distinct(),
        join_keys,
        "left_anti",
    )
    unmatched_df = lookup_join(
        refs_df, materialize(orphans_df, "orphans"), join_keys, "left_semi"
    )
    return (
        unmatched_df.distinct()
        .groupBy("feed", *join_keys)
        .agg(count("*").alias("row_count"))
    )


def _unpivot_foreign_keys(keys_df: DataFrame, feed: Feed) -> DataFrame:
    fk_cols = [
        col(column).alias(master.name) for column, master in FOREIGN_KEYS[feed].items()
    ]
    return keys_df.unpivot(
        [lit(feed.name).alias("feed"), *feed.key], fk_cols, "master", "code"
    )


def sales_delivery_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find the date ranges with no sales data between each store's first and last sales date."""
    key_cols = ["location_code", "sales_date"]
    store_days_df = (
        read_keys(spark, source, SALES)
        .filter(all_not_null(*key_cols))
        .select(*key_cols)
    )
    store_window = Window.partitionBy("location_code").orderBy("sales_date")
    next_sales_date = lead("sales_date").over(store_window)
    gaps_df = store_days_df.distinct().select(
        "location_code",
        date_add("sales_date", 1).alias("gap_start"),
        date_sub(next_sales_date, 1).alias("gap_end"),
        (datediff(next_sales_date, "sales_date") - 1).alias("missing_days"),
    )
    return gaps_df.filter(col("missing_days") > 0)


def promotion_sales_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Find the days on which a product's promoted units exceed its units sold across all stores."""
    promotions_df = read_current(spark, source, PROMOTION, "quantity").select(
        "product_code", "receipt_date", zeroifnull("quantity").alias("promoted")
    )
    sales_df = read_current(spark, source, SALES, "sales_quantity").select(
        "product_code",
        col("sales_date").alias("receipt_date"),
        zeroifnull("sales_quantity").alias("sold"),
    )
    group_cols = ["product_code", "receipt_date"]
    combined_df = union_all([promotions_df, sales_df]).filter(all_not_null(*group_cols))
    daily_totals_df = combined_df.groupBy(*group_cols).agg(
        F.sum("promoted").alias("promoted_units"),
        sum_or_zero("sold").alias("sold_units"),
        count("sold").alias("sales_rows"),
    )
    return daily_totals_df.filter(col("promoted_units") > col("sold_units"))


def sales_price_outliers(
    spark: SparkSession, source: str, factor: int = 10
) -> DataFrame:
    """Flag sales whose unit price is over `factor` times above or below the product's median.

    Such outliers usually indicate a missing decimal point. Unit prices are truncated to two decimal
    places and compared with the lower median per product and currency.
    """
    group_cols = ["product_code", "currency_code"]
    cents = expr("CAST(sales_revenue * 100 AS BIGINT) div sales_quantity").alias(
        "cents"
    )
    prices_df = materialize(
        get_priced_sales(spark, source).select(*SALES.key, "currency_code", cents),
        "unit-prices",
    )

    def is_outlier(price_col: str) -> Column:
        median = col("lower_median")
        return (col(price_col) > median * factor) | (col(price_col) * factor < median)

    def cents_to_money(price_col: str) -> Column:
        return (col(price_col) * Decimal("0.01")).cast(MONEY)

    outlier_groups_df = exact_median(prices_df, group_cols, "cents").filter(
        is_outlier("lowest") | is_outlier("highest")
    )
    joined_df = lookup_join(
        prices_df,
        outlier_groups_df.select(*group_cols, "lower_median"),
        group_cols,
        "inner",
    )
    return joined_df.filter(is_outlier("cents")).select(
        *SALES.key,
        "currency_code",
        cents_to_money("cents").alias("unit_price"),
        cents_to_money("lower_median").alias("median_price"),
    )
