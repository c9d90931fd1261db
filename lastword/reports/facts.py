"""Cleaned, deduplicated fact tables shared by reports and models.

Current sales and stock counts have at most one row per store, product and day. A window partition
for one store and product is therefore bounded by the number of days, regardless of sales volume.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lastword.feeds import INVENTORY, SALES
from lastword.functions.days import date_from_id
from lastword.functions.values import all_not_null
from lastword.sources.tables import read_current

STORE_PRODUCT_KEY = ("location_code", "product_code")


def stock_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return closing `stock` per store, product and `day`, dropping rows with nulls."""
    counts = read_current(spark, source, INVENTORY, "stock_quantity").select(
        *STORE_PRODUCT_KEY,
        date_from_id("date_id").alias("day"),
        col("stock_quantity").alias("stock")
    )
    return counts.filter(all_not_null(*counts.columns))


def get_daily_net_units(spark: SparkSession, source: str) -> DataFrame:
    """Return net `units` sold per store, product and `day`, dropping rows with nulls."""
    sales = read_current(spark, source, SALES, "sales_quantity").select(
        *STORE_PRODUCT_KEY,
        col("sales_date").alias("day"),
        col("sales_quantity").alias("units")
    )
    return sales.filter(all_not_null(*sales.columns))


def get_positive_sales_days(spark: SparkSession, source: str) -> DataFrame:
    """Return the rows of `get_daily_net_units` where sales exceed returns."""
    return get_daily_net_units(spark, source).filter(col("units") > 0)


def get_priced_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return sales with a unit price: non-null product and currency, positive units and revenue."""
    sales = read_current(
        spark, source, SALES, "sales_quantity", "sales_revenue", "currency_code"
    )
    has_positive_amounts = (col("sales_quantity") > 0) & (col("sales_revenue") > 0)
    return sales.filter(
        all_not_null("product_code", "currency_code") & has_positive_amounts
    )
