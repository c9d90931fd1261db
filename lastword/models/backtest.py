"""Rolling-origin backtesting helpers for store-product time series."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    datediff,
    desc,
    floor,
    lead,
    lit,
    pmod,
    struct,
    when,
)

from lastword.reports.facts import STORE_PRODUCT_KEY


def aggregate_by_origin(
    df: DataFrame, cutoff: date, horizon: int, **aggs: Column
) -> DataFrame:
    """Aggregate daily rows into periods, filling in missing periods after each series' first.

    `origin` 0 is the period ending on the cutoff, and origin n is n horizons earlier. Origin -1 is
    the period after the cutoff, so features and labels for origins 1 and above only use data up to
    the cutoff. The expressions in `aggs` can reference `age`, the number of days from a row to the
    end of its period, and are null for periods with no rows.

    The data is shuffled once, by store and product, and `series_window` reuses that partitioning.
    """
    days_before_cutoff = datediff(lit(cutoff), "day")
    periods = (
        df.filter(days_before_cutoff >= -horizon)
        .repartition(*STORE_PRODUCT_KEY)
        .withColumn("origin", floor(days_before_cutoff / horizon))
        .withColumn("age", pmod(days_before_cutoff, horizon))
        .groupBy(*STORE_PRODUCT_KEY, "origin")
        .agg(
            struct(*(expr.alias(name) for name, expr in aggs.items())).alias("figures")
        )
        .withColumn("until", lead("origin", default=-2).over(series_window()) + 1)
        .selectExpr(
            *STORE_PRODUCT_KEY,
            "figures",
            "posexplode(sequence(origin, until)) AS (gap, origin)"
        )
    )
    agg_columns = (
        when(col("gap") == 0, col("figures")[name]).alias(name) for name in aggs
    )
    return periods.select(*STORE_PRODUCT_KEY, "origin", *agg_columns)


def series_window() -> WindowSpec:
    """Return a chronological window per series. The default frame ends at the current period."""
    return Window.partitionBy(*STORE_PRODUCT_KEY).orderBy(desc("origin"))
