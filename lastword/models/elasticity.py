"""Price elasticity of demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    ln,
    regr_intercept,
    regr_slope,
    var_pop,
)

from lastword.functions.days import week_start
from lastword.functions.values import all_not_null, safe_divide
from lastword.reports.facts import get_priced_sales

# If the variance of log price or log units is below this threshold, the fitted slope is noise.
MIN_VARIANCE = 0.0001


def price_elasticity(spark: SparkSession, source: str, min_weeks: int = 8) -> DataFrame:
    """Regress log weekly units on log mean price per product and currency, by least squares."""
    group_keys = ["product_code", "currency_code"]
    units = F.sum("sales_quantity")
    weekly_sales = (
        get_priced_sales(spark, source)
        .filter(all_not_null("sales_date"))
        .groupBy(*group_keys, week_start("sales_date"))
        .agg(
            ln(units).alias("log_units"),
            ln(safe_divide(F.sum("sales_revenue"), units)).alias("log_price"),
        )
    )
    fits = weekly_sales.groupBy(*group_keys).agg(
        count("*").alias("week_count"),
        regr_slope("log_units", "log_price").alias("elasticity"),
        regr_intercept("log_units", "log_price").alias("intercept"),
        least(var_pop("log_units"), var_pop("log_price")).alias("variance"),
    )
    is_reliable = (col("week_count") >= min_weeks) & (col("variance") > MIN_VARIANCE)
    return fits.filter(is_reliable).drop("variance")
