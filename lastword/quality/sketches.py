"""Single-pass, bounded-memory approximate statistics for the raw sales feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    inline,
    percentile_approx,
)

from lastword.feeds import LOAD_DATE, SALES, Feed
from lastword.functions.days import load_day, month_id
from lastword.functions.values import distinct_sketch, fingerprint, all_not_null
from lastword.sinks.output import Output, resolve_output
from lastword.sinks.publish import publish_table
from lastword.sources.tables import read_feed

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# A frequent-items sketch of this size has an error below 0.05% of the row count.
CODES_TRACKED = 10_000


def monthly_key_sketches(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the row count and a mergeable HyperLogLog sketch of the keys for each load month."""
    dated_df = df.filter(all_not_null(LOAD_DATE))
    return dated_df.groupBy(month_id(load_day()).alias("month_id")).agg(
        count("*").alias("row_count"),
        distinct_sketch(fingerprint(*feed.key)).alias("keys"),
    )


def key_growth(sketches_df: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct key counts.

    The unpartitioned window is safe because there is only one small row per month.
    """
    cumulative_sketch = hll_union_agg("keys").over(Window.orderBy("month_id"))
    return sketches_df.select(
        "month_id",
        "row_count",
        hll_sketch_estimate("keys").alias("keys_in_month"),
        hll_sketch_estimate(cumulative_sketch).alias("keys_so_far"),
    )


def approx_keys_by_load_month(
    spark: SparkSession, source: str, output: Output | None = None
) -> DataFrame:
    """Store a sketch of each month's sales keys, and estimate the snapshot's growth from them."""
    sketches_df = monthly_key_sketches(read_feed(spark, source, SALES), SALES)
    target = resolve_output(spark, output).table("sales_key_sketches")
    return key_growth(publish_table(sketches_df, target))


def approx_delivery_lag(spark: SparkSession, source: str) -> DataFrame:
    """Estimate ingestion lag percentiles per store, in hours from the start of the sales date."""
    sales_df = read_feed(spark, source, SALES).filter(
        all_not_null("location_code", "sales_date", LOAD_DATE)
    )
    lag_hours = datediff(load_day(), "sales_date").cast("long") * 24 + hour(LOAD_DATE)
    quantiles = percentile_approx(lag_hours, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return sales_df.groupBy("location_code").agg(
        count("*").alias("row_count"),
        quantiles[0].alias("p50_hours"),
        quantiles[1].alias("p90_hours"),
        quantiles[2].alias("p99_hours"),
        F.max(lag_hours).alias("max_hours"),
    )


def approx_hot_keys(
    spark: SparkSession, source: str, min_share: float = 0.0075
) -> DataFrame:
    """Find the stores and products whose estimated share of raw sales rows is at least `min_share`.

    The default threshold finds every code with at least 1% of the rows and none with under 0.5%.
    """
    if not 0.001 <= min_share <= 1:
        raise ValueError(f"the share must be from 0.001 to 1, not {min_share}")
    # Upper bound on the number of codes that can reach `min_share`, with a margin for sketch error.
    top_k = int(2 / min_share)
    columns = ["location_code", "product_code"]
    summary_df = read_feed(spark, source, SALES).agg(
        count("*").alias("row_count"),
        *(
            expr(f"approx_top_k({column}, {top_k}, {CODES_TRACKED})").alias(column)
            for column in columns
        ),
    )
    frequent_items_df = summary_df.unpivot(
        "row_count", columns, "column_name", "codes"
    ).select(
        "row_count", "column_name", inline("codes").alias("code", "estimated_rows")
    )
    is_hot = col("estimated_rows") >= min_share * col("row_count")
    return frequent_items_df.filter(is_hot).drop("row_count")
