"""Sales reports by product, category and product hierarchy."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, desc, grouping_id, when

from lastword.feeds import LOAD_DATE, LOCATION, PRODUCT, SALES
from lastword.functions.days import load_day, month_id
from lastword.functions.values import sum_money, all_not_null, safe_divide
from lastword.operators.joins import join_as_of, lookup_join
from lastword.operators.newest import get_tiebreak_columns, newest_per_key
from lastword.operators.ordered import running_total
from lastword.sinks.output import Output, resolve_output
from lastword.sinks.publish import publish_table
from lastword.sources.tables import read_current, read_feed

HIERARCHY_COLUMNS = [
    "hierarchy_1_code",
    "hierarchy_2_code",
    "hierarchy_3_code",
    "hierarchy_4_code",
]


def margin() -> Column:
    return col("sales_revenue") - col("purchase_amount")


def sales_enriched(
    spark: SparkSession, source: str, output: Output | None = None
) -> DataFrame:
    """Publish sales with margin, product and store columns for planners, partitioned by month."""
    sales_cols = ["sales_quantity", "sales_revenue", "currency_code"]
    sales = read_current(spark, source, SALES, *sales_cols, "purchase_amount").select(
        *SALES.key,
        *sales_cols,
        margin().alias("margin"),
        month_id("sales_date").alias("month_id"),
    )
    product_cols = ["product_brand", "category_code", "category_name"]
    products = read_current(spark, source, PRODUCT, *product_cols)
    stores = read_current(spark, source, LOCATION, "region_name", "channel")
    enriched = lookup_join(
        lookup_join(sales, products, PRODUCT.key), stores, LOCATION.key
    )
    target = resolve_output(spark, output).table("sales_enriched")
    return publish_table(enriched, target, partition_by="month_id").drop("month_id")


def sales_by_category_as_known(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate monthly sales by each product's category as of the sale date.

    The point-in-time join keeps past months unchanged when a product is later recategorized.
    """
    sales = read_current(
        spark, source, SALES, "sales_quantity", "sales_revenue", "currency_code"
    )
    daily_sales = (
        sales.filter(all_not_null("sales_date"))
        .groupBy("product_code", "sales_date", "currency_code")
        .agg(
            count("*").alias("row_count"),
            F.sum("sales_quantity").alias("units"),
            F.sum("sales_revenue").alias("revenue"),
        )
    )
    product_history = read_feed(spark, source, PRODUCT).select(
        "product_code",
        load_day().alias("sales_date"),
        LOAD_DATE,
        *get_tiebreak_columns(PRODUCT, ["category_code"]),
    )
    latest_per_day = newest_per_key(product_history, ["product_code", "sales_date"])
    with_category = join_as_of(
        daily_sales, latest_per_day, ["product_code"], "sales_date", "category_code"
    )
    month = month_id("sales_date").alias("month_id")
    return with_category.groupBy(month, "category_code", "currency_code").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("units").alias("units"),
        sum_money("revenue").alias("revenue"),
    )


def margin_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up revenue and margin per currency at every level of the product hierarchy.

    `depth` is the number of hierarchy columns grouped by, distinguishing subtotals from null codes.
    """
    sales = read_current(
        spark, source, SALES, "sales_revenue", "purchase_amount", "currency_code"
    )
    product_totals = sales.groupBy("product_code", "currency_code").agg(
        count("*").alias("row_count"),
        F.sum("sales_revenue").alias("revenue"),
        F.sum(margin()).alias("margin"),
    )
    with_hierarchy = lookup_join(
        product_totals,
        read_current(spark, source, PRODUCT, *HIERARCHY_COLUMNS),
        PRODUCT.key,
    )
    grouping_sets = [
        ["currency_code", *HIERARCHY_COLUMNS[:depth]]
        for depth in range(len(HIERARCHY_COLUMNS) + 1)
    ]
    totals = with_hierarchy.groupingSets(
        grouping_sets, "currency_code", *HIERARCHY_COLUMNS
    ).agg(
        (len(HIERARCHY_COLUMNS) - bit_count(grouping_id())).alias("depth"),
        F.sum("row_count").alias("row_count"),
        sum_money("revenue").alias("revenue"),
        sum_money("margin").alias("margin"),
    )
    return totals.select(
        "currency_code", "depth", *HIERARCHY_COLUMNS, "row_count", "revenue", "margin"
    )


def product_abc_classes(
    spark: SparkSession, source: str, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share within each currency.

    Thresholds apply to the share held by higher-ranked products, so the top product is always an A.
    """
    sales = read_current(spark, source, SALES, "sales_revenue", "currency_code")
    product_revenue = (
        sales.filter(all_not_null("product_code", "currency_code"))
        .groupBy("currency_code", "product_code")
        .agg(sum_money("sales_revenue").alias("revenue"))
        .filter(col("revenue") > 0)
    )
    sort_order = [desc("revenue"), "product_code"]
    ranked = running_total(product_revenue, ["currency_code"], sort_order, "revenue")
    total_revenue = col("group_total")
    preceding_revenue = col("running_total") - col("revenue")
    abc_class = (
        when(preceding_revenue * 100 < total_revenue * a_percent, "A")
        .when(preceding_revenue * 100 < total_revenue * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        *product_revenue.columns,
        safe_divide(col("running_total"), total_revenue).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )
