"""Estimates of unit sales lost to stockouts.

Demand is modelled as a rate per store and product, multiplied by an exposure. A normal day has an
exposure of 1. Exposure scales with passenger traffic in the store's region, and with the product's
average lift when it is on promotion. The rate is estimated from in-stock periods and applied to
the exposure of out-of-stock periods.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from lastword.feeds import INVENTORY, LOCATION, PROMOTION, SALES
from lastword.functions.days import date_from_id, load_day
from lastword.functions.values import all_not_null, safe_divide, sum_or_zero
from lastword.operators.joins import lookup_join, union_all
from lastword.reports.facts import STORE_PRODUCT_KEY, stock_counts, get_daily_net_units
from lastword.reports.regions import get_daily_passengers, read_store_regions
from lastword.session import materialize
from lastword.sources.tables import (
    PUBLISHED_PREFIX,
    RELEASE_PREFIX,
    read_feed,
    read_keys,
)

# Prior strength, in units of baseline sales, used to shrink a product's measured lift towards 1.
LIFT_PRIOR_UNITS = 20


def availability_periods(
    inventory: DataFrame, sales: DataFrame, as_of: date | None
) -> DataFrame:
    """Return in-stock and stockout periods, with `units` sold, for store-products with a stockout.

    Stock is counted at end of day, so the day it runs out and the day it is replenished both count
    as in stock. A store-product's last period is flagged `is_open` and extends to `as_of` or its
    last stock count, whichever is later.
    """
    key_window = Window.partitionBy(*STORE_PRODUCT_KEY)
    by_day = key_window.orderBy(unix_date("day"))
    prior_days = by_day.rangeBetween(Window.unboundedPreceding, -1)
    current_close = struct("day", zeroifnull(F.sum("units").over(by_day)).alias("sold"))
    previous_close = struct(
        date_sub("day", 1).alias("day"),
        zeroifnull(F.sum("units").over(prior_days)).alias("sold"),
    )
    is_empty = col("stock") <= 0
    last_count_day = F.max(when(isnotnull("stock"), col("day"))).over(key_window)
    total_sold = F.sum(when(col("day") <= col("last_day"), col("units"))).over(
        key_window
    )
    last_close = struct(
        col("last_day").alias("day"), zeroifnull(total_sold).alias("sold")
    )
    transitions = (
        union_all([inventory, sales])
        .withColumn("last_day", greatest(last_count_day, lit(as_of).cast("date")))
        .withColumn("last_close", last_close)
        .withColumn("turn", when(is_empty, current_close).otherwise(previous_close))
        .filter(isnotnull("stock"))
        .withColumns(
            {
                "was_empty": lag(is_empty).over(by_day),
                "ever_empty": F.max(is_empty).over(key_window),
            }
        )
        .filter(col("ever_empty") & ~is_empty.eqNullSafe(col("was_empty")))
        .withColumn("next_turn", lead("turn").over(by_day))
    )
    periods = transitions.withColumn("end", coalesce("next_turn", "last_close")).select(
        *STORE_PRODUCT_KEY,
        is_empty.alias("is_empty"),
        isnull("next_turn").alias("is_open"),
        date_add("turn.day", 1).alias("first_day"),
        col("end.day").alias("last_day"),
        (col("end.sold") - col("turn.sold")).alias("units"),
    )
    return periods.filter(col("first_day") <= col("last_day"))


def excess_traffic_ratio(passengers: DataFrame) -> DataFrame:
    """Return daily traffic's relative excess over its region's mean. Zero counts are unreported."""
    reported = passengers.withColumn("day", date_from_id("date_id")).filter(
        all_not_null("day") & (col("passengers") > 0)
    )
    mean = avg("passengers").over(Window.partitionBy("region_name"))
    return reported.select(
        "region_name", "day", (col("passengers") / mean - 1).alias("amount")
    )


def promotion_lifts(sales: DataFrame, promo_days: DataFrame) -> DataFrame:
    """Compute each product's lift: units on promotion days divided by its non-promoted baseline."""
    combined = union_all([sales, promo_days.withColumn("promoted", lit(1))])
    daily = combined.groupBy("product_code", "day").agg(
        greatest(F.sum("units"), lit(0)).alias("units"),
        F.max("promoted").alias("promoted"),
    )
    promo_units = sum_or_zero(col("units") * col("promoted"))
    non_promo_days = datediff(F.max("day"), F.min("day")) + 1 - count("promoted")
    baseline_units = safe_divide(F.sum("units") - promo_units, non_promo_days) * count(
        "promoted"
    )
    lift = (promo_units + LIFT_PRIOR_UNITS) / (baseline_units + LIFT_PRIOR_UNITS)
    return daily.groupBy("product_code").agg(lift.alias("lift"))


def last_trading_day(spark: SparkSession, source: str) -> date | None:
    """Return the latest sale or stock count date, using dates after their load only as fallback."""
    is_raw = not source.startswith((PUBLISHED_PREFIX, RELEASE_PREFIX))
    read, loaded = (
        (read_feed, load_day()) if is_raw else (read_keys, lit(None).cast("date"))
    )
    days = union_all(
        read(spark, source, feed).select(
            day.alias("day"), coalesce(loaded, day).alias("loaded")
        )
        for feed, day in (
            (SALES, col("sales_date")),
            (INVENTORY, date_from_id("date_id")),
        )
    )
    valid_day = when(col("day") <= col("loaded"), col("day"))
    return days.agg(coalesce(F.max(valid_day), F.max("day"))).first()[0]


def with_period_sum(
    df: DataFrame, periods: DataFrame, amounts: DataFrame, key: str, name: str
) -> DataFrame:
    """Add the sum of each key's daily `amounts` from `first_day` to `last_day` as column `name`.

    Running totals are computed once, for period boundaries only, so `df` must come from `periods`.
    """
    bounds = {"before": date_sub("first_day", 1), "after": col("last_day")}
    boundary_days = periods.select(key, explode(array(*bounds.values())).alias("day"))
    daily = (
        union_all([amounts, boundary_days])
        .filter(all_not_null(key))
        .groupBy(key, "day")
    )
    running_total = F.sum(sum_or_zero("amount")).over(
        Window.partitionBy(key).orderBy("day")
    )
    totals = daily.agg(
        running_total.alias("total"), bool_or(isnull("amount")).alias("asked")
    )
    totals = materialize(totals.filter("asked").drop("asked"), "running-totals")
    for bound, day in bounds.items():
        df = lookup_join(
            df.withColumn("day", day), totals.toDF(key, "day", bound), [key, "day"]
        )
    return df.withColumn(name, zeroifnull(col("after") - col("before"))).drop(
        "day", *bounds
    )


def lost_sales_estimate(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Estimate unmet demand for each stockout period of a store and product.

    `expected_units` is what the period would have sold if in stock, and `lost_units` is that minus
    the units actually sold. Both are null for a store-product never observed in stock.

    A stockout still ongoing at the last stock count is flagged `is_open` and accrues lost sales
    until `as_of`, which defaults to the latest date with any sale or stock count.
    """
    sales = materialize(get_daily_net_units(spark, source), "units-sold")
    promotions = read_keys(spark, source, PROMOTION).filter(
        all_not_null("product_code", "receipt_date")
    )
    promo_days = promotions.select(
        "product_code", col("receipt_date").alias("day")
    ).distinct()

    as_of = as_of or last_trading_day(spark, source)
    base_periods = availability_periods(stock_counts(spark, source), sales, as_of)
    base_periods = lookup_join(
        base_periods, promotion_lifts(sales, promo_days), ["product_code"]
    )
    base_periods = materialize(
        lookup_join(base_periods, read_store_regions(spark, source), LOCATION.key),
        "periods",
    )
    traffic = excess_traffic_ratio(get_daily_passengers(spark, source))
    promo_flags = promo_days.withColumn("amount", lit(1))
    periods = with_period_sum(
        base_periods, base_periods, traffic, "region_name", "extra_traffic"
    )
    periods = with_period_sum(
        periods, base_periods, promo_flags, "product_code", "promoted"
    )

    period_days = datediff("last_day", "first_day") + 1
    promo_factor = 1 + (coalesce("lift", lit(1)) - 1) * col("promoted") / period_days
    exposure = (period_days + col("extra_traffic")) * promo_factor
    in_stock_units, in_stock_exposure = (
        F.sum(when(~col("is_empty"), amount)).over(
            Window.partitionBy(*STORE_PRODUCT_KEY)
        )
        for amount in (col("units"), exposure)
    )
    expected_units = (
        safe_divide(greatest(in_stock_units, lit(0)), in_stock_exposure) * exposure
    )
    unmet_demand = col("expected_units") - greatest("units", lit(0))
    return (
        periods.withColumn("expected_units", expected_units)
        .filter("is_empty")
        .select(
            *STORE_PRODUCT_KEY,
            "first_day",
            "last_day",
            period_days.alias("empty_days"),
            col("units").alias("units_sold"),
            "expected_units",
            when(unmet_demand < 0, 0.0).otherwise(unmet_demand).alias("lost_units"),
            "is_open",
        )
    )
