"""Regional reports: top products, revenue per passenger, and staff and space productivity.

Sales are attributed to the store's current region. Sales from unknown stores are excluded.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from lastword.feeds import (
    CASH_REGISTER_COUNT,
    EMPLOYEE_COUNT,
    LOCATION,
    LOCATION_AREA,
    PASSENGER,
    SALES,
)
from lastword.functions.days import day_id, month_id
from lastword.functions.values import sum_money, all_not_null, safe_divide
from lastword.operators.joins import lookup_join
from lastword.sources.tables import read_current


def read_store_regions(spark: SparkSession, source: str) -> DataFrame:
    return read_current(spark, source, LOCATION, "region_name").filter(
        all_not_null("region_name")
    )


def get_daily_passengers(spark: SparkSession, source: str) -> DataFrame:
    """Return passenger counts per region and `date_id`, summed over all directions."""
    counts = read_current(spark, source, PASSENGER, "passenger_count")
    passengers = F.sum("passenger_count").alias("passengers")
    return counts.groupBy("region_name", "date_id").agg(passengers)


def top_products_by_region(
    spark: SparkSession, source: str, places: int = 5
) -> DataFrame:
    """Return the top `places` products by units sold for each region and month."""
    sales = _read_sales_with_month(spark, source).filter(all_not_null("product_code"))
    product_units = (
        lookup_join(sales, read_store_regions(spark, source), LOCATION.key, "inner")
        .groupBy("region_name", "month_id", "product_code")
        .agg(F.sum("sales_quantity").alias("units"))
        .filter(col("units") > 0)
    )
    rank_window = Window.partitionBy("region_name", "month_id").orderBy(
        desc("units"), "product_code"
    )
    rank = row_number().over(rank_window).alias("sales_rank")
    ranked = product_units.select(
        "region_name", "month_id", rank, "product_code", "units"
    )
    return ranked.filter(col("sales_rank") <= places)


def revenue_per_passenger(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily revenue per passenger for each region and currency."""
    sales = read_current(spark, source, SALES, "sales_revenue", "currency_code")
    group_cols = ["sales_date", "currency_code"]
    store_revenue = (
        sales.filter(all_not_null("location_code", "sales_date", "sales_revenue"))
        .groupBy("location_code", *group_cols)
        .agg(F.sum("sales_revenue").alias("revenue"))
    )
    region_revenue = (
        lookup_join(
            store_revenue, read_store_regions(spark, source), LOCATION.key, "inner"
        )
        .groupBy("region_name", *group_cols)
        .agg(sum_money("revenue").alias("revenue"))
        .withColumn("date_id", day_id("sales_date"))
    )
    joined = lookup_join(
        region_revenue, get_daily_passengers(spark, source), ["region_name", "date_id"]
    )
    per_passenger = safe_divide(col("revenue"), col("passengers"))
    return joined.drop("date_id").withColumn("revenue_per_passenger", per_passenger)


def region_productivity(spark: SparkSession, source: str) -> DataFrame:
    """Compute each region's monthly units per sales employee, cash register and square metre."""
    regions = read_store_regions(spark, source)
    store_units = (
        _read_sales_with_month(spark, source)
        .groupBy("location_code", "month_id")
        .agg(F.sum("sales_quantity").alias("units"))
    )
    region_units = (
        lookup_join(store_units, regions, LOCATION.key, "inner")
        .groupBy("region_name", "month_id")
        .agg(F.sum("units").alias("units"))
    )
    staff = read_current(
        spark, source, EMPLOYEE_COUNT, "sales_staff_count"
    ).withColumnRenamed("sales_staff_count", "staff")
    registers = read_current(
        spark, source, CASH_REGISTER_COUNT, "count_of_cash_register"
    )
    region_registers = (
        lookup_join(registers, regions, LOCATION.key, "inner")
        .groupBy("region_name")
        .agg(F.sum("count_of_cash_register").alias("tills"))
    )
    region_area = (
        read_current(spark, source, LOCATION_AREA, "store_area_m2")
        .groupBy("region_name")
        .agg(F.sum("store_area_m2").alias("area_m2"))
    )
    report = lookup_join(region_units, staff, EMPLOYEE_COUNT.key)
    for lookup in (region_registers, region_area):
        report = lookup_join(report, lookup, ["region_name"])
    divisors = {
        "units_per_staff": "staff",
        "units_per_till": "tills",
        "units_per_m2": "area_m2",
    }
    return report.withColumns(
        {
            name: safe_divide(col("units"), col(divisor))
            for name, divisor in divisors.items()
        }
    )


def _read_sales_with_month(spark: SparkSession, source: str) -> DataFrame:
    sales = read_current(spark, source, SALES, "sales_quantity")
    valid_sales = sales.filter(
        all_not_null("location_code", "sales_date", "sales_quantity")
    )
    return valid_sales.withColumn("month_id", month_id("sales_date"))
