"""Inventory reports: stock positions, stockouts, implied receipts and replenishment."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    sequence,
    when,
    zeroifnull,
)

from lastword.feeds import LOCATION, PRODUCT
from lastword.functions.values import all_not_null, safe_divide, sum_or_zero
from lastword.operators.joins import lookup_join, union_all
from lastword.reports.facts import STORE_PRODUCT_KEY, stock_counts, get_daily_net_units
from lastword.reports.suppliers import get_fastest_suppliers
from lastword.session import materialize
from lastword.sinks.output import Output, resolve_output
from lastword.sinks.publish import publish_partitions, read_written_table
from lastword.sources.tables import read_current

DEMAND_WINDOW_DAYS = 28


def daily_stock_positions(
    spark: SparkSession, source: str, valid_days: int = 14
) -> DataFrame:
    """Compute daily stock and availability per store by forward-filling stock counts.

    A count is valid until the next one, for at most `valid_days` days. The report ends on the
    latest count date across all stores.
    """
    next_count_date = lead("day").over(
        Window.partitionBy(*STORE_PRODUCT_KEY).orderBy("day")
    )
    span_days = least(datediff(next_count_date, "day"), lit(valid_days))
    # Pre-aggregate counts with the same validity period before exploding them into daily rows.
    spans = materialize(
        stock_counts(spark, source)
        .withColumn("stands_for", span_days)
        .groupBy("location_code", "day", "stands_for")
        .agg(
            count("*").alias("products"),
            count_if(col("stock") <= 0).alias("out_of_stock"),
            F.sum("stock").alias("units"),
        ),
        "stock-spans",
    )
    return (
        spans.withColumn("age", explode(sequence(lit(0), col("stands_for") - 1)))
        .withColumn("stock_date", date_add("day", "age"))
        .filter(col("stock_date") <= spans.agg(F.max("day")).scalar())
        .groupBy("location_code", "stock_date")
        .agg(
            F.sum("products").alias("products"),
            sum_or_zero(when(col("age") == 0, col("products"))).alias("counted"),
            F.sum("out_of_stock").alias("out_of_stock"),
            F.sum("units").alias("units"),
        )
    )


def stockout_spells(spark: SparkSession, source: str) -> DataFrame:
    """Find stockout periods (stock <= 0) and their restock dates per store and product."""
    is_stockout = col("stock") <= 0
    day_window = Window.partitionBy(*STORE_PRODUCT_KEY).orderBy("day")
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    # Gaps and islands: a stockout's rows and its restock row all have the same number of preceding
    # in-stock rows, which serves as the group ID.
    stockouts = (
        stock_counts(spark, source)
        .withColumn("spell", count(when(~is_stockout, 1)).over(preceding_window))
        .withColumn("was_out", lag("stock").over(day_window) <= 0)
        .filter(is_stockout | col("was_out"))
        .groupBy(*STORE_PRODUCT_KEY, "spell")
        .agg(
            F.min("day").alias("out_date"),
            count_if(is_stockout).alias("count_rows"),
            F.max(when(~is_stockout, col("day"))).alias("restock_date"),
        )
    )
    return stockouts.drop("spell").withColumn(
        "days_out", datediff("restock_date", "out_date")
    )


def implied_stock_receipts(spark: SparkSession, source: str) -> DataFrame:
    """Infer receipts or shrinkage between consecutive counts as stock change plus units sold."""
    day_window = Window.partitionBy(*STORE_PRODUCT_KEY).orderBy("day")
    counts = (
        union_all([stock_counts(spark, source), get_daily_net_units(spark, source)])
        .withColumn("sold_so_far", F.sum(zeroifnull("units")).over(day_window))
        .filter(isnotnull("stock"))
    )
    count_intervals = counts.select(
        *STORE_PRODUCT_KEY,
        col("day").alias("count_date"),
        lag("day").over(day_window).alias("previous_date"),
        (col("stock").cast("long") - lag("stock").over(day_window)).alias(
            "stock_change"
        ),
        (col("sold_so_far") - lag("sold_so_far").over(day_window)).alias("units_sold"),
    )
    receipts = col("stock_change") + col("units_sold")
    return count_intervals.withColumn("implied_receipts", receipts).filter(
        receipts != 0
    )


def get_inventory_status(spark: SparkSession, source: str, day: date) -> DataFrame:
    """Return `on_hand` stock and `units_28d` sold for each store and product counted by `day`."""
    counts = stock_counts(spark, source).filter(col("day") <= day)
    start_date = day - timedelta(DEMAND_WINDOW_DAYS - 1)
    sales = (
        get_daily_net_units(spark, source)
        .filter(col("day").between(start_date, day))
        .drop("day")
    )
    counts_and_sales = union_all([counts, sales])
    status = counts_and_sales.groupBy(*STORE_PRODUCT_KEY).agg(
        max_by("stock", "day").alias("on_hand"), sum_or_zero("units").alias("units_28d")
    )
    counted = status.filter(isnotnull("on_hand"))
    return counted.withColumn("on_hand", greatest("on_hand", lit(0)))


def stock_cover(
    spark: SparkSession,
    source: str,
    day: date = date(2024, 9, 30),
    excess_days: int = 90,
) -> DataFrame:
    """Compute days of cover, idle stock and excess stock per store.

    Stock is idle if the product has no net sales at that store in the last four weeks. For other
    products, excess stock is what would remain after `excess_days` at the same sales rate.
    """
    on_hand = col("on_hand")
    units_sold = greatest("units_28d", lit(0))
    surplus = greatest(on_hand - _units_needed(lit(excess_days)), lit(0))
    inventory = get_inventory_status(spark, source, day)
    return inventory.groupBy("location_code").agg(
        count("*").alias("products"),
        F.sum(on_hand).alias("units_on_hand"),
        sum_or_zero(when(units_sold == 0, on_hand)).alias("idle_units"),
        sum_or_zero(when(units_sold > 0, surplus)).alias("excess_units"),
        safe_divide(F.sum(on_hand) * DEMAND_WINDOW_DAYS, F.sum(units_sold)).alias(
            "days_of_cover"
        ),
    )


def reorder_proposals(
    spark: SparkSession,
    source: str,
    output: Output | None = None,
    planning_day: date = date(2024, 9, 30),
    safety_days: int = 7,
    assumed_leadtime: int = 14,
) -> DataFrame:
    """Propose orders where stock won't cover the fastest supplier's lead time plus `safety_days`.

    Demand is projected from the last four weeks of sales. Delisted products are excluded. Existing
    proposals for the same planning day are overwritten.
    """
    delisted = read_current(spark, source, PRODUCT, "is_delist").filter("is_delist")
    active_inventory = lookup_join(
        get_inventory_status(spark, source, planning_day),
        delisted,
        PRODUCT.key,
        "left_anti",
    )
    days_to_cover = (
        coalesce("leadtime", lit(assumed_leadtime)).cast("long") + safety_days
    )
    proposals = (
        lookup_join(active_inventory, get_fastest_suppliers(spark, source), PRODUCT.key)
        .withColumn("order_units", _units_needed(days_to_cover) - col("on_hand"))
        .filter(col("order_units") > 0)
    )
    return _publish_plan(proposals, output, "reorder_proposals", planning_day)


def stock_transfer_proposals(
    spark: SparkSession,
    source: str,
    output: Output | None = None,
    planning_day: date = date(2024, 9, 30),
) -> DataFrame:
    """Propose transfers of surplus stock to understocked stores in the same country.

    Stock above four weeks of sales is a surplus; the shortfall below two weeks is a deficit. Per
    product and country, surpluses are allocated to deficits, both in descending order of size.
    Existing proposals for the same planning day are overwritten.

    To avoid a pairwise join of stores, the running totals of surpluses and deficits are sorted
    together, and each interval between consecutive totals becomes one transfer.
    """
    countries = read_current(spark, source, LOCATION, "country").filter(
        all_not_null("country")
    )
    inventory = lookup_join(
        get_inventory_status(spark, source, planning_day),
        countries,
        LOCATION.key,
        "inner",
    )
    demand = greatest("units_28d", lit(0))
    surplus = col("on_hand") - demand
    deficit = ceil(demand / 2) - col("on_hand")
    imbalances = inventory.withColumns(
        {"gives": surplus > 0, "amount": greatest(surplus, deficit)}
    )
    partition_cols = ["product_code", "country"]
    allocation_window = Window.partitionBy(*partition_cols, "gives").orderBy(
        desc("amount"), "location_code"
    )
    boundary_window = Window.partitionBy(*partition_cols).orderBy(desc("end"))

    def get_interval_store(side_filter: Column) -> Column:
        return last(when(side_filter, col("location_code")), ignorenulls=True).over(
            boundary_window
        )

    candidates = imbalances.filter("amount > 0").repartition(*partition_cols)
    transfers = (
        candidates.withColumn("end", F.sum("amount").over(allocation_window))
        .select(
            "product_code",
            get_interval_store(col("gives")).alias("from_location_code"),
            get_interval_store(~col("gives")).alias("to_location_code"),
            "country",
            (col("end") - lead("end", default=0).over(boundary_window)).alias("units"),
        )
        .filter(
            all_not_null("from_location_code", "to_location_code") & (col("units") > 0)
        )
    )
    return _publish_plan(transfers, output, "stock_transfer_proposals", planning_day)


def _publish_plan(
    proposals: DataFrame, output: Output | None, table_name: str, day: date
) -> DataFrame:
    plan = proposals.withColumn("planning_day", lit(day))
    target = resolve_output(proposals.sparkSession, output).table(table_name)
    publish_partitions(plan, target, "planning_day", [day])
    return (
        read_written_table(plan, target)
        .filter(col("planning_day") == day)
        .drop("planning_day")
    )


def _units_needed(days: Column) -> Column:
    """Return the units needed to cover `days` at the `units_28d` sales rate, rounded up."""
    return ceil(
        col("units_28d").cast("decimal(12,0)") * days / DEMAND_WINDOW_DAYS
    ).cast("long")
