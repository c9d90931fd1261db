"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql.functions import col, when, xxhash64

from lastword import newest_per_key
from lastword.feeds import SALES
from lastword.operators.joins import lookup_join
from lastword.quality import conflicts
from lastword.reports import demand, pricing, regions, stock
from lastword.sources.tables import read_current
from tests.compare import executed_plan


def test_snapshot_partially_deduplicates_before_single_shuffle(spark, small_source):
    plan = executed_plan(read_current(spark, small_source, SALES, *SALES.payload))
    _, before_shuffle = plan.split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)


def test_pushes_down_key_filters_and_prunes_columns(spark, small_source):
    sales_df = read_current(spark, small_source, SALES, "sales_quantity")
    plan = executed_plan(sales_df.filter("location_code = 1001 AND sales_quantity > 1"))
    [scanned_columns] = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    [pushed_filters] = re.findall(r"PushedFilters: \[(.*?)\]", plan)
    assert re.findall(r"(\w+)#", scanned_columns) == [
        *SALES.key,
        "sales_quantity",
        "load_date",
    ]
    assert "location_code,1001" in pushed_filters
    assert "sales_quantity" not in pushed_filters


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (stock.stockout_spells, 2),
        (stock.implied_stock_receipts, 3),
        (demand.smoothed_demand, 2),
        (pricing.price_timeline, 3),
    ],
)
def test_time_series_reports_avoid_joins(spark, small_source, job, shuffles):
    plan = executed_plan(job(spark, small_source))
    assert "Join" not in plan
    assert plan.count("Exchange hashpartitioning") == shuffles


def test_top_n_limit_is_applied_before_shuffle(spark, small_source):
    plan = executed_plan(regions.top_products_by_region(spark, small_source))
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan)
    assert "BroadcastHashJoin" in plan


def test_uses_skew_join_when_lookup_table_is_too_large_to_broadcast(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 40,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    skewed_key = when(col("id") < 100_000, 0).otherwise(col("id") % 5000).alias("code")
    facts_df = spark.range(300_000, numPartitions=24).select(
        skewed_key, xxhash64("id").alias("value")
    )
    versions_df = spark.range(10_000).selectExpr("id div 2 AS code", "id AS load_date")
    joined_df = lookup_join(facts_df, newest_per_key(versions_df, ["code"]), ["code"])
    assert "skew=true" in executed_plan(
        joined_df.groupBy("code").max("value", "load_date")
    )


@pytest.mark.parametrize(
    ("job", "feeds"), [(conflicts.price_types_lost, 1), (pricing.promotion_uplift, 2)]
)
def test_reused_feeds_are_scanned_once(spark, small_source, job, feeds):
    assert executed_plan(job(spark, small_source)).count("FileScan") == feeds
