"""Demand time series per product and store."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from lastword.functions.days import week_start
from lastword.reports.facts import get_positive_sales_days, get_daily_net_units
from lastword.sinks.output import Output, resolve_output
from lastword.sinks.publish import publish_table

SERIES_KEY = ("product_code", "location_code")


def weekly_demand_series(
    spark: SparkSession, source: str, output: Output | None = None
) -> DataFrame:
    """Publish weekly units per product and store, zero-filling missing weeks between sales."""
    week_window = Window.partitionBy(*SERIES_KEY).orderBy("week_start")
    weeks_to_next = (
        datediff(lead("week_start").over(week_window), "week_start") / 7
    ).cast("int")
    # Repartition by series key so the weekly aggregation and both windows share one shuffle.
    weeks_with_sales = (
        get_daily_net_units(spark, source)
        .repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY, week_start("day").alias("week_start"))
        .agg(F.sum("units").alias("units"))
        .withColumn("empty_weeks", coalesce(weeks_to_next - 1, lit(0)))
    )
    series = (
        weeks_with_sales.withColumn("offset", explode(sequence(lit(0), "empty_weeks")))
        .select(
            *SERIES_KEY,
            date_add("week_start", 7 * col("offset")).alias("week_start"),
            when(col("offset") == 0, col("units")).otherwise(0).alias("units"),
        )
        .withColumn("previous_units", lag("units").over(week_window))
        .withColumn("mean_4_weeks", avg("units").over(week_window.rowsBetween(-3, 0)))
    )
    return publish_table(series, resolve_output(spark, output).table("weekly_demand"))


def smoothed_demand(spark: SparkSession, source: str, alpha: float = 0.1) -> DataFrame:
    """Estimate daily demand for slow-moving products using Croston's method.

    Demand size and the interval between sales are each exponentially smoothed, initialized with
    their first observation. The daily rate is the smoothed size divided by the smoothed interval.
    """
    if not 0 < alpha <= 1:
        raise ValueError(f"alpha must be above 0 and at most 1, not {alpha}")
    recency_window = Window.partitionBy(*SERIES_KEY).orderBy(desc("day"))
    sales = get_positive_sales_days(spark, source).withColumns(
        {
            "later_sales": row_number().over(recency_window) - 1,
            "interval": datediff("day", lead("day").over(recency_window)),
            "two_sales_before": lead("day", 2).over(recency_window),
        }
    )

    def smooth_exponentially(value_col: str, is_first: Column) -> Column:
        """Smooth in closed form: a value's weight decays by 1 - alpha per later observation."""
        weight = when(is_first, 1.0).otherwise(alpha) * F.pow(
            lit(1 - alpha), "later_sales"
        )
        return F.sum(col(value_col) * weight)

    smoothed = sales.groupBy(*SERIES_KEY).agg(
        count("*").alias("selling_days"),
        smooth_exponentially("units", isnull("interval")).alias("smoothed_units"),
        smooth_exponentially("interval", isnull("two_sales_before")).alias(
            "smoothed_interval"
        ),
    )
    daily_rate = col("smoothed_units") / col("smoothed_interval")
    return smoothed.filter(col("selling_days") >= 2).withColumn(
        "daily_rate", daily_rate
    )
