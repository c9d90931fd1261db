"""Predict the probability that an in-stock product stocks out at a store within two weeks."""

from datetime import date
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    last,
    lead,
    log1p,
    max_by,
    when,
    zeroifnull,
)

from lastword.functions.values import safe_divide
from lastword.models.backtest import aggregate_by_origin, series_window
from lastword.models.linear import (
    INTERCEPT,
    Weights,
    fit_weights,
    linear_score,
    load_weights,
    store_weights,
)
from lastword.operators.joins import union_all
from lastword.reports.facts import (
    STORE_PRODUCT_KEY,
    get_positive_sales_days,
    stock_counts,
)
from lastword.session import materialize
from lastword.sinks.output import Output, resolve_output

HORIZON_DAYS = 14
RECENT_PERIODS = 4

FEATURES = (
    "log_on_hand",
    "log_usual_stock",
    "log_last_period_units",
    "log_recent_units",
    "log_recent_stockouts",
)


def build_stockout_examples(
    stock_df: DataFrame, sales_df: DataFrame, cutoff: date
) -> DataFrame:
    """Build point-in-time features and labels per store, product and forecast origin with stock."""
    stock = col("stock")
    periods = aggregate_by_origin(
        union_all([stock_df, sales_df]),
        cutoff,
        HORIZON_DAYS,
        last_count=max_by(stock, when(stock.isNotNull(), col("day"))),
        stocked_counts=count_if(stock > 0),
        stocked_units=F.sum(when(stock > 0, stock)),
        stockouts=count_if(stock <= 0),
        units=F.sum("units"),
    )
    history_window = series_window()
    recent_window = series_window().rowsBetween(1 - RECENT_PERIODS, 0)

    def log1p_or_zero(amount: Column) -> Column:
        return log1p(zeroifnull(amount))

    avg_stock = safe_divide(
        F.sum("stocked_units").over(history_window),
        F.sum("stocked_counts").over(history_window),
    )
    examples = periods.select(
        *STORE_PRODUCT_KEY,
        "origin",
        last("last_count", ignorenulls=True).over(history_window).alias("on_hand"),
        (zeroifnull(lead("stockouts").over(history_window)) > 0).alias("ran_out"),
        log1p_or_zero(avg_stock).alias("log_usual_stock"),
        log1p_or_zero(col("units")).alias("log_last_period_units"),
        log1p_or_zero(F.sum("units").over(recent_window)).alias("log_recent_units"),
        log1p_or_zero(F.sum("stockouts").over(recent_window)).alias(
            "log_recent_stockouts"
        ),
    )
    in_stock_df = examples.filter((col("origin") >= 0) & (col("on_hand") > 0))
    return in_stock_df.withColumn("log_on_hand", log1p("on_hand"))


def train_stockout_model(examples: DataFrame) -> Weights:
    """Fit a logistic regression, or a smoothed intercept-only model if either class is missing."""
    positive_count, negative_count = examples.agg(
        count_if("ran_out"), count_if(~col("ran_out"))
    ).first()
    if not positive_count or not negative_count:
        return {INTERCEPT: log((positive_count + 1) / (negative_count + 1))}
    labelled_df = examples.withColumn("label", col("ran_out").cast("double"))
    return fit_weights(LogisticRegression(regParam=1e-4), labelled_df, FEATURES)


def stockout_risk(
    spark: SparkSession,
    source: str,
    output: Output | None = None,
    cutoff: date = date(2024, 9, 16),
) -> DataFrame:
    """Train on all two-week periods up to `cutoff` and predict stockout risk for the next one.

    `ran_out` is the actual outcome from stock counts after the cutoff, included for evaluation.
    """
    model_path = resolve_output(spark, output).model("stockout_risk")
    examples = materialize(
        build_stockout_examples(
            stock_counts(spark, source), get_positive_sales_days(spark, source), cutoff
        ),
        "stockout-examples",
    )
    store_weights(
        spark, train_stockout_model(examples.filter(col("origin") > 0)), model_path
    )
    risk = 1 / (1 + exp(-linear_score(load_weights(spark, model_path))))
    scoring_df = examples.filter(col("origin") == 0)
    return scoring_df.select(
        *STORE_PRODUCT_KEY, "on_hand", risk.alias("risk"), "ran_out"
    )
