"""Tests for data quality checks and the error bounds of approximate aggregations."""

from datetime import date, datetime, timedelta

import pytest

from lastword.feeds import SALES, SUPPLIER
from lastword.plans.comments import approx_unique_authors
from lastword.quality import sketches
from lastword.quality.loads import (
    blanked_values,
    key_spelling_variants,
    load_volume_anomalies,
)
from lastword.quality.validation import sales_validation
from lastword.quality.verification import snapshot_verification
from lastword.sinks.publish import publish_table
from lastword.sources.tables import read_snapshot
from tests.compare import assert_rows_equal, run_sql
from tests.tables import (
    compute_expected_snapshot,
    generate_edge_case_rows,
    table,
    write_source,
)


@pytest.fixture(params=["large_source", "odd_source", "empty_source"])
def source(request):
    return request.getfixturevalue(request.param)


def approx_count(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_validation_quarantines_invalid_rows_and_snapshots_valid_rows(
    spark, tmp_path, output
):
    def is_valid(row):
        required_columns = (*SALES.key, "load_date", "sales_quantity", "sales_revenue")
        is_complete = all(row[name] is not None for name in required_columns)
        return is_complete and row["sales_date"] <= row["load_date"].date()

    rows = generate_edge_case_rows(SALES, 500)
    sales_validation(spark, write_source(tmp_path / "source", sales=rows), output)
    quarantine_df = spark.read.parquet(output.table("sales_quarantine"))
    assert_rows_equal(
        quarantine_df.drop("outcome"),
        [row.values() for row in rows if not is_valid(row)],
    )
    expected = compute_expected_snapshot(filter(is_valid, rows), SALES)
    assert_rows_equal(read_snapshot(spark, output.folder, SALES), expected)


def test_verification_detects_each_discrepancy_type(spark, tmp_path, output):
    raw_rows = [(key, None, "Ada", None, datetime(2024, 1, 1)) for key in range(1, 6)]
    source = write_source(tmp_path / "source", supplier=raw_rows)
    # Deliberately wrong: 1 matches, 2 is duplicated, 3 differs, 4 and 5 are missing, 9 is extra.
    published_rows = [(key, None, "Ada", None) for key in (1, 2, 2, 9)] + [
        (3, None, "Ada", 7)
    ]
    publish_table(
        table(spark, SUPPLIER.snapshot_schema, published_rows),
        output.snapshot(SUPPLIER),
    )
    discrepancies_df = snapshot_verification(spark, source, output, [SUPPLIER])
    assert_rows_equal(discrepancies_df, [("supplier", 5, 2, 1, 1, 1)])


def test_detects_missing_low_and_high_volume_loads(spark, tmp_path):
    volumes = dict.fromkeys(range(35), 10) | {29: 0, 30: 4, 31: 21, 32: 5, 33: 20}
    rows = [
        {"load_date": datetime(2024, 1, 1, 3) + timedelta(day)}
        for day, volume in volumes.items()
        for _ in range(volume)
    ]
    anomalies_df = load_volume_anomalies(
        spark, write_source(tmp_path, sales=rows), [SALES]
    )
    assert_rows_equal(
        anomalies_df.select("load_day", "finding"),
        [
            (date(2024, 1, 30), "missing"),
            (date(2024, 1, 31), "low"),
            (date(2024, 2, 1), "high"),
        ],
    )


def test_reports_every_day_of_long_outage_and_ignores_outlier_date(spark, tmp_path):
    missing_days = {*range(35, 56), 66}
    days = [day for day in range(80) if day not in missing_days for _ in range(10)] + [
        5000
    ]
    rows = [{"load_date": datetime(2024, 1, 1, 3) + timedelta(day)} for day in days]
    anomalies_df = load_volume_anomalies(
        spark, write_source(tmp_path, sales=rows), [SALES]
    )
    expected = [
        ("sales", date(2024, 1, 1) + timedelta(n), 0, 10, 10, "missing")
        for n in missing_days
    ]
    assert_rows_equal(anomalies_df, expected)


def test_detects_case_whitespace_and_unicode_normalization_variants(spark, tmp_path):
    variants = {
        "KAPIKULE": "Kapıkule",
        "İZMİR": "İzmir",
        "I\u0307zmir": "İzmir",
        " izmir ": "İzmir",
        "C\u0327es\u0327me": "Çeşme",
        "STRASSE": "Straße",
    }
    names = [
        *variants,
        *variants.values(),
        *variants.values(),
        "Cesme",
        "Gate ²",
        "Gate 2",
    ]
    source = write_source(tmp_path, employee_count=[(name,) for name in names])
    variants_df = key_spelling_variants(spark, source).select(
        "spelling", "usual_spelling"
    )
    assert_rows_equal(variants_df, variants.items())


def test_blanked_values_counts_only_values_overwritten_by_newer_null(spark, tmp_path):
    old_ts = datetime(2024, 1, 1)
    new_ts = datetime(2024, 2, 1)
    rows = [
        *((1, 1, "Ada", 4, old_ts), (1, 1, "Ada", None, new_ts)),
        *((2, 1, None, None, old_ts), (2, 1, "Bo", 5, new_ts)),
        *((3, 1, "Cy", 6, None), (3, 1, None, None, old_ts)),
        (4, 1, None, None, new_ts),
    ]
    blanked_df = blanked_values(
        spark, write_source(tmp_path, supplier=rows), [SUPPLIER]
    )
    assert_rows_equal(
        blanked_df, [("supplier", "leadtime", 2), ("supplier", "supplier_name", 1)]
    )


def test_approx_unique_authors_is_within_tolerance(spark, source):
    sql = "SELECT count(user_id) AS n, count(DISTINCT user_id) AS authors FROM events"
    [exact] = run_sql(sql, source).to_pylist()
    [estimate] = approx_unique_authors(spark, source).collect()
    assert tuple(estimate) == (exact["n"], approx_count(exact["authors"]))


def test_approx_keys_by_load_month_is_within_tolerance(spark, source):
    sql = """
        WITH keyed AS (
            SELECT strftime(load_date, '%Y%m')::INT AS month,
                (product_code, location_code, sales_date) AS k,
                min(month) OVER (PARTITION BY k) AS born
            FROM input_sales WHERE load_date IS NOT NULL
        )
        SELECT month, count(*) AS n, count(DISTINCT k) AS in_month,
            (sum(count(DISTINCT k) FILTER (born = month)) OVER (ORDER BY month))::BIGINT AS so_far
        FROM keyed GROUP BY month ORDER BY month
    """
    estimates = sorted(
        map(tuple, sketches.approx_keys_by_load_month(spark, source).collect())
    )
    assert estimates == [
        (
            row["month"],
            row["n"],
            approx_count(row["in_month"]),
            approx_count(row["so_far"]),
        )
        for row in run_sql(sql, source).to_pylist()
    ]


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, source):
    sql = """
        SELECT location_code,
            list(floor(epoch_us(load_date - sales_date::TIMESTAMP) / 3600e6)::BIGINT) AS lags
        FROM input_sales WHERE COLUMNS(['location_code', 'sales_date', 'load_date']) IS NOT NULL
        GROUP BY ALL
    """
    lags_by_store = {
        row["location_code"]: row["lags"] for row in run_sql(sql, source).to_pylist()
    }
    estimates = sketches.approx_delivery_lag(spark, source).collect()
    assert {row.location_code for row in estimates} == lags_by_store.keys()
    for store, row_count, *quantiles, max_lag in estimates:
        lags = lags_by_store[store]
        assert (row_count, max_lag) == (len(lags), max(lags))
        for probability, hours in zip((0.5, 0.9, 0.99), quantiles):
            assert hours in lags
            assert (
                sum(lag <= hours for lag in lags)
                >= (probability - 0.005) * len(lags) - 1
            )
            assert (
                sum(lag < hours for lag in lags)
                <= (probability + 0.005) * len(lags) + 1
            )


def get_hot_key_counts(spark, source):
    rows = sketches.approx_hot_keys(spark, source).collect()
    return {(row.column_name, row.code): row.estimated_rows for row in rows}


def test_hot_keys_include_frequent_codes_and_exclude_rare_codes(spark, source):
    sql = """
        SELECT name, code, count(*) AS n, (SELECT count(*) FROM input_sales) AS total
        FROM input_sales UNPIVOT INCLUDE NULLS (code FOR name IN (location_code, product_code))
        GROUP BY name, code
    """
    hot_key_counts = get_hot_key_counts(spark, source)
    for exact in run_sql(sql, source).to_pylist():
        estimate = hot_key_counts.pop((exact["name"], exact["code"]), None)
        if estimate is None:
            assert exact["n"] < 0.01 * exact["total"]
        else:
            assert exact["n"] >= 0.005 * exact["total"] >= abs(estimate - exact["n"])
    assert not hot_key_counts


def test_detects_hot_key_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    codes = [None if n % 100 == 0 else n for n in range(10 * sketches.CODES_TRACKED)]
    source = write_source(tmp_path, sales=[(code, 7) for code in codes])
    hot_key_counts = get_hot_key_counts(spark, source)
    assert hot_key_counts == {
        ("location_code", 7): 100_000,
        ("product_code", None): approx_count(1000),
    }
