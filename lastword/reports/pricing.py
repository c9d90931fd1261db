"""Pricing reports: price history, list price shortfall, competitor prices and promotion uplift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
)

from lastword.feeds import LOCATION, PRICE, PRODUCT_MARKET_PRICE, PROMOTION, SALES
from lastword.functions.days import LAST_DAY_ID, date_from_id, day_id, month_id
from lastword.functions.values import all_not_null, safe_divide
from lastword.operators.joins import join_as_of, lookup_join, sums_over_periods
from lastword.operators.ordered import exact_median
from lastword.operators.periods import resolve_overlapping_periods
from lastword.reports.facts import get_priced_sales
from lastword.sources.tables import read_current, read_keys


def get_effective_price_changes(
    prices: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the price change points for each group.

    `in_force` holds the `value_cols` effective from `day`, or null if no price applies. Overlapping
    periods are resolved by latest start date, then latest update date, then latest end date.
    A null end date is open-ended. Periods with an invalid date are ignored.
    """
    start_date = date_from_id("start_date_id")
    end_date = date_from_id(coalesce("end_date_id", lit(LAST_DAY_ID)))
    price_terms = struct(*value_cols).alias("terms")
    priority = struct("start_date_id", "update_date_id", "end_date_id", price_terms)
    valid_prices = prices.filter(all_not_null(*group_cols, "price"))
    price_changes = resolve_overlapping_periods(
        valid_prices, group_cols, start_date, end_date, priority
    )
    return price_changes.select(
        *group_cols, "day", col("winner.terms").alias("in_force")
    )


def price_timeline(spark: SparkSession, source: str) -> DataFrame:
    """Flatten overlapping and reissued prices into one timeline per product, channel and store.

    Consecutive days at the same price are merged into one row. An older price resumes when a
    shorter overriding period ends.
    """
    group_cols = ["product_code", "channel", "location_code"]
    value_cols = ["price", "currency"]
    day_window = Window.partitionBy(*group_cols).orderBy("day")
    return (
        get_effective_price_changes(
            read_current(spark, source, PRICE, *value_cols), group_cols, value_cols
        )
        .withColumn("previous", lag("in_force").over(day_window))
        .filter(~col("in_force").eqNullSafe(col("previous")))
        .withColumn("last_day", date_sub(lead("day").over(day_window), 1))
        .filter(isnotnull("in_force"))
        .select(
            *group_cols,
            day_id("day").alias("from_date_id"),
            day_id("last_day").alias("to_date_id"),
            "in_force.*",
        )
    )


def sales_at_list_price(spark: SparkSession, source: str) -> DataFrame:
    """Join each sale to the list price effective that day and compute the revenue shortfall.

    The price must match the sale's currency and the store's channel.
    """
    value_cols = ["price_type", "price"]
    prices = read_current(spark, source, PRICE, *value_cols, "currency")
    stores = read_current(spark, source, LOCATION, "channel")
    store_prices = lookup_join(
        prices, stores, ["location_code", "channel"], "left_semi"
    )
    join_keys = ["product_code", "location_code", "currency_code"]
    price_changes = get_effective_price_changes(
        store_prices.withColumnRenamed("currency", "currency_code"),
        join_keys,
        value_cols,
    )
    # Rebalance, or the price changes would get too few tasks in a stage with the much larger sales.
    price_changes = price_changes.withColumnRenamed("day", "sales_date").hint(
        "rebalance"
    )
    sales = read_current(
        spark, source, SALES, "sales_quantity", "sales_revenue", "currency_code"
    )
    priced_sales = join_as_of(sales, price_changes, join_keys, "sales_date", "in_force")
    shortfall = col("in_force.price") * col("sales_quantity") - col("sales_revenue")
    return priced_sales.select(*SALES.key, "in_force.*", shortfall.alias("shortfall"))


def market_price_gap(
    spark: SparkSession, source: str, currency: str = "TL"
) -> DataFrame:
    """Compare each product's monthly average selling price with observed competitor prices.

    `currency` is the currency of the competitor prices. Sales in other currencies are excluded.
    """
    group_cols = ["product_code", "month_id"]
    own_prices = (
        get_priced_sales(spark, source)
        .filter(col("currency_code") == currency)
        .groupBy("product_code", month_id("sales_date").alias("month_id"))
        .agg(
            safe_divide(F.sum("sales_revenue"), F.sum("sales_quantity")).alias(
                "own_price"
            )
        )
    )
    market_prices = (
        read_current(spark, source, PRODUCT_MARKET_PRICE, "market_price_amount")
        .withColumn("month_id", month_id(date_from_id("date_id")))
        .filter(all_not_null(*group_cols) & (col("market_price_amount") > 0))
    )
    median = (col("lower_median") + col("upper_median")).cast("double") / 2
    return own_prices.join(
        exact_median(market_prices, group_cols, "market_price_amount"), group_cols
    ).select(
        *group_cols,
        "own_price",
        "observations",
        col("lowest").alias("lowest_price"),
        median.alias("median_price"),
        safe_divide(col("own_price"), median).alias("price_index"),
    )


def promotion_uplift(
    spark: SparkSession, source: str, base_days: int = 28
) -> DataFrame:
    """Compare a product's daily units during each promotion with its pre-promotion baseline."""
    promotion_key = ["promotion_id", "product_code"]
    promotions = (
        read_keys(spark, source, PROMOTION)
        .filter(all_not_null(*promotion_key, "receipt_date"))
        .groupBy(*promotion_key)
        .agg(
            F.min("receipt_date").alias("first_day"),
            F.max("receipt_date").alias("last_day"),
        )
    )
    sales = read_current(spark, source, SALES, "sales_quantity").withColumnsRenamed(
        {"sales_date": "day", "sales_quantity": "amount"}
    )
    periods = {
        "promo_units": (col("first_day"), col("last_day")),
        "base_units": (date_sub("first_day", base_days), date_sub("first_day", 1)),
    }
    period_totals = sums_over_periods(promotions, sales, ["product_code"], periods)
    promo_rate = col("promo_units") / (datediff("last_day", "first_day") + 1)
    return period_totals.withColumn(
        "uplift", safe_divide(promo_rate, col("base_units") / base_days)
    )
