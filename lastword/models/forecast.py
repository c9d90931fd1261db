"""Four-week demand forecasts per store and product.

A single linear model is shared by all series. It combines a series' recent sales, its long-run
rate, and that rate scaled by the product's trend across all stores, which reveals seasonal shifts
well before one store's sparse sales can. It is trained on all earlier four-week periods, using only
the features known at the start of each.
"""

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    greatest,
    lag,
    lead,
    lit,
    when,
    zeroifnull,
)

from lastword.models.backtest import aggregate_by_origin, series_window
from lastword.models.linear import (
    INTERCEPT,
    Weights,
    fit_weights,
    linear_score,
    load_weights,
    store_weights,
)
from lastword.operators.joins import lookup_join
from lastword.reports.facts import STORE_PRODUCT_KEY, get_positive_sales_days
from lastword.session import materialize
from lastword.sinks.output import Output, resolve_output
from lastword.sinks.publish import publish_table

HORIZON_DAYS = 28
FIT_ITERATIONS = 4

FEATURES = (
    "last_week",
    "last_period",
    "period_before",
    "usual",
    "usual_by_product_week",
    "usual_by_product_period",
)

# With no training history, fall back to a naive forecast that repeats the last period.
DEFAULT_WEIGHTS = {INTERCEPT: 0.0, "last_period": 1.0}


def build_demand_examples(sales: DataFrame, cutoff: date) -> DataFrame:
    """Build point-in-time features per series and origin, labelled with the next period's units."""
    periods = aggregate_by_origin(
        sales,
        cutoff,
        HORIZON_DAYS,
        units=F.sum("units"),
        last_week=F.sum(when(col("age") < 7, col("units"))),
        first_day=F.min("day"),
    )
    days_on_sale = datediff(lit(cutoff), F.min("first_day").over(series_window())) + 1
    elapsed_periods = greatest(days_on_sale / HORIZON_DAYS - col("origin"), lit(1))
    series = periods.select(
        *STORE_PRODUCT_KEY,
        "origin",
        zeroifnull(lead("units").over(series_window())).alias("label"),
        zeroifnull("last_week").alias("last_week"),
        zeroifnull("units").alias("last_period"),
        zeroifnull(lag("units").over(series_window())).alias("period_before"),
        (F.sum("units").over(series_window()) / elapsed_periods).alias("usual"),
    ).filter(col("origin") >= 0)
    product_baseline = F.sum("usual") + 1
    trends = series.groupBy("product_code", "origin").agg(
        ((F.sum("last_week") * HORIZON_DAYS / 7 + 1) / product_baseline).alias(
            "week_trend"
        ),
        ((F.sum("last_period") + 1) / product_baseline).alias("period_trend"),
    )
    return lookup_join(series, trends, ["product_code", "origin"]).withColumns(
        {
            "usual_by_product_week": col("usual") * col("week_trend"),
            "usual_by_product_period": col("usual") * col("period_trend"),
        }
    )


def train_demand_model(examples: DataFrame) -> Weights:
    """Approximate a least absolute deviations fit by iteratively reweighted least squares."""
    if examples.isEmpty():
        return DEFAULT_WEIGHTS
    regression = GeneralizedLinearRegression(weightCol="weight", regParam=1e-4)
    # Start with inverse-variance weights, since the variance of a count grows with its mean.
    error_scale = 1 + col("last_period") + col("usual")
    for _ in range(FIT_ITERATIONS):
        weights = fit_weights(
            regression, examples.withColumn("weight", 1 / error_scale), FEATURES
        )
        error_scale = greatest(F.abs(linear_score(weights) - col("label")), lit(0.5))
    return weights


def demand_forecast(
    spark: SparkSession,
    source: str,
    output: Output | None = None,
    cutoff: date = date(2024, 9, 2),
) -> DataFrame:
    """Train on sales up to `cutoff` and publish a forecast for the following four weeks.

    Each row also includes the actual units sold, as far as they are known, and the units from the
    previous four weeks as a naive baseline.
    """
    output = resolve_output(spark, output)
    path = output.model("demand_forecast")
    examples = materialize(
        build_demand_examples(get_positive_sales_days(spark, source), cutoff),
        "demand-examples",
    )
    store_weights(spark, train_demand_model(examples.filter(col("origin") > 0)), path)
    forecasts = examples.filter(col("origin") == 0).select(
        "product_code",
        "location_code",
        greatest(linear_score(load_weights(spark, path)), lit(0.0)).alias(
            "forecast_units"
        ),
        col("label").alias("actual_units"),
        col("last_period").alias("baseline_units"),
    )
    return publish_table(forecasts, output.table("demand_forecast"))
