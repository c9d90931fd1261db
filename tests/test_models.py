"""Tests for the fitted models: holdout accuracy, data leakage and edge-case input."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from lastword.feeds import INVENTORY, SALES
from lastword.models.categories import product_category_suggestions
from lastword.models.forecast import build_demand_examples, demand_forecast
from lastword.models.lost_sales import lost_sales_estimate
from lastword.models.seasons import product_season_clusters
from lastword.models.stockout import build_stockout_examples, stockout_risk
from lastword.sources.tables import read_feed
from lastword.statements import load_sql
from tests.compare import assert_matches_sql, assert_rows_equal, run_sql
from tests.tables import table, write_source


def test_forecast_beats_naive_four_week_baseline(spark, large_source):
    forecasts = demand_forecast(spark, large_source).toPandas()
    error = (forecasts.forecast_units - forecasts.actual_units).abs().sum()
    assert error < 0.9 * (forecasts.baseline_units - forecasts.actual_units).abs().sum()


def test_forecast_beats_baseline_on_stationary_demand(spark, tmp_path):
    rng = np.random.default_rng(0)
    weeks = [date(2024, 9, 30) - timedelta(weeks=n) for n in range(44)]
    rows = [
        (product, store, day, int(units))
        for product in range(20)
        for store in range(10)
        for day, units in zip(weeks, rng.poisson(rng.uniform(1, 8), len(weeks)))
    ]
    forecasts = demand_forecast(
        spark, write_source(tmp_path, sales=[*rows, {}])
    ).toPandas()
    error = (forecasts.forecast_units - forecasts.actual_units).abs().sum()
    assert error < 0.9 * (forecasts.baseline_units - forecasts.actual_units).abs().sum()


def test_forecast_is_finite_for_every_series(spark, any_source):
    sql = f"""
        SELECT product_code, location_code,
            sum(if(sales_date BETWEEN '2024-09-03' AND '2024-09-30', sales_quantity, 0))::BIGINT
                AS actual_units,
            sum(if(sales_date BETWEEN '2024-08-06' AND '2024-09-02', sales_quantity, 0))::BIGINT
                AS baseline_units
        FROM ({load_sql("sales_current")})
        WHERE product_code IS NOT NULL AND location_code IS NOT NULL AND sales_quantity > 0
        GROUP BY ALL HAVING min(sales_date) <= '2024-09-02'
    """
    forecasts_df = demand_forecast(spark, any_source)
    assert_matches_sql(forecasts_df.drop("forecast_units"), sql, any_source)
    assert all(0 <= row.forecast_units < math.inf for row in forecasts_df.collect())


def test_training_examples_cover_full_history(spark):
    cutoff = date(2024, 9, 2)
    columns = "location_code long, product_code long, day date"
    rows = [
        (1, 1, cutoff - timedelta(age), n)
        for age, n in ((28 * 30 + 3, 4), (28 * 29 + 20, 9))
    ]
    sales_df = table(spark, f"{columns}, units int", rows)
    demand_df = build_demand_examples(sales_df, cutoff).orderBy(desc("origin"))
    assert demand_df.count() == 31
    features_df = demand_df.select(
        "origin", "label", "last_week", "last_period", "period_before", "usual"
    )
    assert features_df.take(2) == [
        (30, 9, 4, 4, 0, 4.0),
        (29, 0, 0, 9, 4, pytest.approx(13 * 28 / 32)),
    ]

    stock_df = table(
        spark, f"{columns}, stock int", [(*rows[0][:3], 6), (*rows[1][:3], 0)]
    )
    stockout_df = build_stockout_examples(stock_df, sales_df, cutoff)
    assert_rows_equal(
        stockout_df.select("origin", "on_hand", "ran_out"), [(60, 6, True)]
    )


def area_under_curve(scored):
    n_pos = scored.ran_out.sum()
    n_neg = (~scored.ran_out).sum()
    concordant_pairs = (
        scored.risk.rank()[scored.ran_out].sum() - n_pos * (n_pos + 1) / 2
    )
    return concordant_pairs / (n_pos * n_neg)


def test_stockout_risk_meets_auc_threshold(spark, large_source):
    assert area_under_curve(stockout_risk(spark, large_source).toPandas()) >= 0.8


def test_stockout_risk_detects_low_stock_relative_to_demand(spark, tmp_path):
    rng = random.Random(0)
    inventory, sales = [{}], [{}]
    for product in range(150):
        demand = rng.randint(5, 40)
        for start in (date(2024, 9, 16) - timedelta(14 * n) for n in range(10)):
            stock = rng.randint(1, 80)
            midpoint = start + timedelta(7)
            inventory.append((1, product, int(f"{start:%Y%m%d}"), stock))
            inventory.append(
                (1, product, int(f"{midpoint:%Y%m%d}"), max(stock - demand, 0))
            )
            sales.append((product, 1, midpoint, min(stock, demand)))
    scored_df = stockout_risk(
        spark, write_source(tmp_path, inventory=inventory, sales=sales)
    )
    assert area_under_curve(scored_df.toPandas()) >= 0.9


def test_stockout_risk_is_probability_for_every_in_stock_series(spark, any_source):
    sql = f"""
        SELECT location_code, product_code,
            arg_max(stock, day) FILTER (day <= '2024-09-16') AS on_hand,
            bool_or(stock <= 0 AND day BETWEEN '2024-09-17' AND '2024-09-30') AS ran_out
        FROM ({load_sql("stock_counts")})
        GROUP BY ALL HAVING on_hand > 0
    """
    scored_df = stockout_risk(spark, any_source)
    assert_matches_sql(scored_df.drop("risk"), sql, any_source)
    assert all(0 <= row.risk <= 1 for row in scored_df.collect())


@pytest.mark.parametrize(
    ("job", "prediction"),
    [(demand_forecast, "forecast_units"), (stockout_risk, "risk")],
)
def test_no_data_leakage_from_after_cutoff(
    spark, small_source, tmp_path, job, prediction
):
    cutoff = date(2024, 8, 1)
    for feed, cutoff_filter in (
        (SALES, col("sales_date") <= cutoff),
        (INVENTORY, col("date_id") <= 20240801),
    ):
        history_df = read_feed(spark, small_source, feed).where(cutoff_filter)
        history_df.write.parquet(str(tmp_path / feed.table))
    with_future, without_future = (
        {
            row[:2]: row[prediction]
            for row in job(spark, source, cutoff=cutoff).collect()
        }
        for source in (small_source, str(tmp_path))
    )
    assert len(set(without_future.values())) > 10
    assert with_future == pytest.approx(without_future, abs=1e-9)


@pytest.mark.parametrize("days_ago", [3, 40, 200])
def test_models_handle_single_row_input(spark, tmp_path, days_ago):
    day = date(2024, 9, 2) - timedelta(days_ago)
    source = write_source(
        tmp_path, sales=[(1, 1, day, 60)], inventory=[(1, 1, int(f"{day:%Y%m%d}"), 5)]
    )
    assert 0 <= demand_forecast(spark, source).first().forecast_units <= 60
    assert 0 < stockout_risk(spark, source).first().risk < 1
    assert_rows_equal(product_season_clusters(spark, source), [(1, 60, 0, 0.0)])


def compute_season_profiles_with_sql(source):
    sql = f"""
        SELECT product_code, month(sales_date) AS month, sum(sales_quantity)::DOUBLE AS units
        FROM ({load_sql("sales_current")})
        WHERE product_code IS NOT NULL AND sales_date IS NOT NULL AND sales_quantity > 0
        GROUP BY ALL
    """
    monthly = run_sql(sql, source).to_pandas()
    units = monthly.pivot(index="product_code", columns="month", values="units").fillna(
        0
    )
    units = units[units.sum(axis=1) >= 50]
    return units.div(units.sum(axis=1), axis=0)


def test_cluster_distances_are_measured_from_centroid(spark, any_source):
    profiles = compute_season_profiles_with_sql(any_source)
    clusters = (
        product_season_clusters(spark, any_source).orderBy("product_code").toPandas()
    )
    assert list(clusters.product_code) == list(profiles.index)
    assert set(clusters.cluster_id) <= {0, 1, 2, 3}
    centroids = profiles.groupby(clusters.cluster_id.to_numpy()).transform("mean")
    distances = ((profiles - centroids) ** 2).sum(axis=1) ** 0.5
    np.testing.assert_allclose(clusters.distance, distances, atol=1e-9)


def test_four_clusters_reduce_inertia_versus_single_cluster(
    spark, large_source, output
):
    profiles = compute_season_profiles_with_sql(large_source)
    clusters = product_season_clusters(spark, large_source, output).toPandas()
    assert (clusters.distance**2).sum() <= 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()
    assert spark.read.parquet(output.model("season_profiles")).count() == 4


def test_clustering_recovers_synthetic_seasonal_patterns(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (
            code,
            None,
            date(2024, month, 1),
            rng.randint(0, 9) + 60 * (month % 4 == code % 4),
        )
        for code in range(40)
        for month in range(1, 13)
    ]
    clusters = product_season_clusters(
        spark, write_source(tmp_path, sales=[*rows, {}])
    ).collect()
    assignments = {(row.product_code % 4, row.cluster_id) for row in clusters}
    assert sorted(cluster for _, cluster in assignments) == [0, 1, 2, 3]


def test_category_suggestions_meet_accuracy_threshold_on_new_products(
    spark, large_source
):
    suggestions = product_category_suggestions(spark, large_source).toPandas()
    assert suggestions.suggested_code.notna().all()
    labeled = suggestions.dropna()
    assert (labeled.category_code == labeled.suggested_code).mean() >= 0.7


def record(code, description, brand=None, category=None):
    return {
        "product_code": code,
        "product_desc": description,
        "product_brand": brand,
        "category_code": category,
        "create_date_id": 20200101,
    }


def test_category_suggestions_handle_mixed_case_long_text_and_fallback(spark, tmp_path):
    labeled = [record(1, "Dry Gin", "Oak", 7), record(2, "Soap", "Fern", 8)]
    labeled += [record(3, "Rose Soap", "Fern", 8), record(None, "Gin", "Oak", 9)]
    unlabeled = [record(4, "  GIN "), record(5, None, " oAK "), record(6, None)]
    unlabeled += [record(7, "filler " * 5000 + "gin")]
    source = write_source(tmp_path / "both", product=labeled + unlabeled)
    suggestions_df = product_category_suggestions(spark, source).drop("category_code")
    assert_rows_equal(suggestions_df, [(4, 7), (5, 7), (6, 8), (7, 7)])

    unlabeled_source = write_source(tmp_path / "untaught", product=unlabeled[:1])
    assert_rows_equal(
        product_category_suggestions(spark, unlabeled_source), [(4, None, None)]
    )


def test_lost_sales_match_worked_example(spark, tmp_path):
    counts = [
        (20240101, 9),
        (20240110, 0),
        (20240112, -1),
        (20240116, 9),
        (20240120, 4),
    ]
    source = write_source(
        tmp_path,
        inventory=[(1, 1, *count) for count in counts]
        + [(1, 2, 20240101, 0), (1, 2, 20240103, 0)],
        sales=[
            (1, 1, date(2024, 1, day), n)
            for day, n in ((1, 8), (10, 12), (13, 1), (16, 10))
        ],
    )
    assert_rows_equal(
        lost_sales_estimate(spark, source),
        [
            (1, 1, date(2024, 1, 11), date(2024, 1, 15), 5, 1, 10.0, 9.0, False),
            (1, 2, date(2024, 1, 2), date(2024, 1, 20), 19, 0, None, None, True),
        ],
    )


def test_ongoing_stockout_accrues_lost_sales_until_end_date(spark, tmp_path):
    future_row = (2, 2, 20991231, 7, "EA", datetime(2024, 1, 31))
    source = write_source(
        tmp_path,
        inventory=[
            (1, 1, 20240101, 45),
            (1, 1, 20240110, 0),
            (2, 2, 20240131, 7),
            future_row,
        ],
        sales=[(1, 1, date(2024, 1, day), 5) for day in range(1, 11)],
    )
    expected_stockout = (
        1,
        1,
        date(2024, 1, 11),
        date(2024, 1, 31),
        21,
        0,
        105.0,
        105.0,
        True,
    )
    assert_rows_equal(lost_sales_estimate(spark, source), [expected_stockout])
    assert (
        lost_sales_estimate(spark, source, date(2024, 1, 12)).first().lost_units == 10
    )


def test_lost_sales_recover_censored_demand_during_peak_traffic_and_promotion(
    spark, tmp_path
):
    # Synthetic sales where true demand is known but censored during stockouts.
    rng = random.Random(0)
    np_rng = np.random.default_rng(0)
    days = [date(2024, 1, 1) + timedelta(n) for n in range(120)]
    day_ids = [int(f"{day:%Y%m%d}") for day in days]
    passengers = [2000 if 50 <= n < 80 else 1000 for n in range(120)]
    promo_days = {*range(10, 20), *range(60, 64), *range(90, 100)}
    rows = {"sales": [], "inventory": []}
    censored_demand = 0
    for store in range(40):
        rate, has_stockout = rng.uniform(1, 5), store < 10
        stock = {0: 50, 119: 50} | ({55: 0, 70: 50} if has_stockout else {})
        rows["inventory"] += [
            (store, 1, day_ids[n], units) for n, units in stock.items()
        ]
        for n, day in enumerate(days):
            demand = int(
                np_rng.poisson(
                    rate * passengers[n] / 1000 * (3 if n in promo_days else 1)
                )
            )
            if has_stockout and 55 < n < 70:
                censored_demand += demand
            else:
                rows["sales"].append((1, store, day, demand))
    source = write_source(
        tmp_path,
        location=[
            {"location_code": store, "region_name": "Port"} for store in range(40)
        ],
        passenger=[
            (day_id, "Port", "ARRIVAL", n) for day_id, n in zip(day_ids, passengers)
        ],
        promotion=[(days[n], 1) for n in promo_days],
        **rows,
    )
    estimate = lost_sales_estimate(spark, source).agg(F.sum("lost_units")).first()[0]
    assert estimate == pytest.approx(censored_demand, rel=0.1)


def test_lost_sales_are_non_negative_and_stockouts_do_not_overlap(spark, any_source):
    periods = sorted(lost_sales_estimate(spark, any_source).collect())
    assert all(period.empty_days >= 1 for period in periods)
    assert all(0 <= (period.lost_units or 0) < math.inf for period in periods)
    assert all(
        a[:2] != b[:2] or a.last_day < b.first_day for a, b in zip(periods, periods[1:])
    )
