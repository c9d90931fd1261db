"""Tests for reading feeds into their declared schema from different sources and formats."""

import random
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from lastword.feeds import (
    CASH_REGISTER_COUNT,
    LOCATION,
    PASSENGER,
    PRODUCT,
    PROMOTION,
    SALES,
    SUPPLIER,
)
from lastword.plans.formats import publish_csv_feed, publish_drifting_feed
from lastword.plans.snapshots import current_snapshots_run, supplier_current
from lastword.reports.sales import margin_rollup
from lastword.sources.layout import SchemaMismatchError, conform_to_schema
from lastword.sources.tables import read_feed
from lastword.sources.text_files import read_csv, write_csv
from lastword.sources.views import feed_views_sql, price_locations
from lastword.statements import load_sql
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.tables import (
    compute_expected_snapshot,
    write_landing_file,
    generate_edge_case_rows,
    table,
)

LOAD_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 123456)
SUPPLIER_HEADER = ",".join(SUPPLIER.schema.names)


def test_source_column_names_are_case_insensitive(spark):
    source_schema = """
        YolcuSayisi long, TarihID int, Acme_Region_Name string, giriscikis string,
        LOAD_DATE date, remark string
    """
    source_df = table(
        spark, source_schema, [(7, 20240101, "N", "IN", date(2024, 1, 2), "x")]
    )
    with pytest.raises(SchemaMismatchError, match="lacks the column region_name"):
        conform_to_schema(source_df, PASSENGER)
    conformed_df = conform_to_schema(
        source_df, replace(PASSENGER, source_names={"region_name": "ACME_region_name"})
    )
    assert conformed_df.schema == PASSENGER.schema
    assert_rows_equal(conformed_df, [(20240101, "N", "IN", 7, datetime(2024, 1, 2))])


@pytest.mark.parametrize("column", ["product_id", "load_date", "leadtime"])
def test_rejects_missing_column(spark, column):
    df = table(spark, SUPPLIER.schema, []).drop(column)
    with pytest.raises(SchemaMismatchError, match=column):
        conform_to_schema(df, SUPPLIER)
    if column not in SUPPLIER.payload:
        with pytest.raises(SchemaMismatchError, match=column):
            conform_to_schema(df, SUPPLIER, allow_drift=True)


def test_rejects_string_for_numeric_column_unless_drift_is_allowed(spark):
    df = spark.sql(
        "SELECT 1L location_code, '3' count_of_cash_register, NULL load_date"
    )
    with pytest.raises(SchemaMismatchError, match="is string, not int"):
        conform_to_schema(df, CASH_REGISTER_COUNT)
    assert_rows_equal(
        conform_to_schema(df, CASH_REGISTER_COUNT, allow_drift=True), [(1, 3, None)]
    )


@pytest.mark.parametrize("value", ["'three'", "2.5", "3000000000"])
def test_invalid_or_lossy_cast_raises(spark, configure, value):
    configure({"spark.sql.ansi.enabled": False})
    df = spark.sql(
        f"SELECT 1L location_code, {value} count_of_cash_register, NULL load_date"
    )
    with pytest.raises(Exception, match="has a value that is no int"):
        conform_to_schema(df, CASH_REGISTER_COUNT, allow_drift=True).collect()


def test_merges_deliveries_with_different_schemas_into_one_snapshot(
    spark, landing, output
):
    old_schema = "PRODUCT_ID int, SUPPLIER_CODE int, LEADTIME string, LOAD_DATE timestamp_ntz, NOTE string"
    old_df = table(
        spark,
        old_schema,
        [(1, 1, "9", LOAD_TIMESTAMP, "x"), (2, 1, "10", LOAD_TIMESTAMP, "y")],
    )
    old_df.write.parquet(f"{landing}/{SUPPLIER.table}/old")
    new_rows = [(1, 1, "Ada", 4, datetime(2025, 1, 1)), (2, 1, None, 9, LOAD_TIMESTAMP)]
    write_landing_file(landing, SUPPLIER, "new", new_rows)
    snapshot_df = publish_drifting_feed(spark, landing, SUPPLIER, output)
    assert_rows_equal(snapshot_df, [(1, 1, "Ada", 4), (2, 1, None, 10)])


def test_reads_feed_from_landing_zone_or_partitioned_directory(
    spark, landing, tmp_path
):
    rows = generate_edge_case_rows(SUPPLIER, 60)
    write_landing_file(landing, SUPPLIER, "first", rows[:30])
    write_landing_file(landing, SUPPLIER, "second", rows[30:])
    partitioned_writer = table(spark, SUPPLIER.schema, rows).write.partitionBy(
        "leadtime"
    )
    partitioned_writer.parquet(str(tmp_path / SUPPLIER.table))
    for source in (landing, str(tmp_path)):
        assert_rows_equal(
            supplier_current(spark, source), compute_expected_snapshot(rows, SUPPLIER)
        )


def test_reads_feed_from_catalog(spark, odd_source, tmp_path):
    spark.sql(f"CREATE DATABASE acme LOCATION '{tmp_path}'")
    read_feed(spark, odd_source, SUPPLIER).write.saveAsTable("acme.input_supplier")
    snapshot_df = supplier_current(spark, "catalog:acme")
    assert_matches_sql(snapshot_df, load_sql("supplier_current"), odd_source)


def test_reports_can_read_published_snapshots(spark, odd_source, output):
    current_snapshots_run(spark, odd_source, output, [SALES, PRODUCT])
    published_source = f"published:{output.folder}"
    assert_matches_sql(
        margin_rollup(spark, published_source), load_sql("margin_rollup"), odd_source
    )
    with pytest.raises(ValueError, match="needs the raw table"):
        read_feed(spark, published_source, SALES)


def test_missing_feed_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="input_location"):
        read_feed(spark, str(tmp_path), LOCATION)


def test_feed_views_support_ad_hoc_sql(spark, tmp_path):
    locations = [(1, "Harbour"), (1, "Harbour"), (None, None)]
    table(spark, "id long, name string", locations).write.parquet(
        f"{tmp_path}/input_price_location"
    )
    assert_rows_equal(price_locations(spark, str(tmp_path)), locations)
    sql = "SELECT count(name) FROM vw_price_location"
    assert_rows_equal(
        feed_views_sql(spark, str(tmp_path), sql, ["price_location"]), [(2,)]
    )


def test_csv_round_trip_preserves_values(spark, tmp_path):
    # Synthetic strings, deliberately built from characters and tokens that break CSV parsing.
    rng = random.Random(0)
    tokens = [
        *",\"\\\t\n\r #'a\0\ufeff\u2028",
        "\r\n",
        "\\N",
        "null",
        '""',
        "\U0001f381",
    ]
    texts = [None, "", "long " * 20_000, *tokens]
    texts += ["".join(rng.choices(tokens, k=rng.randint(2, 6))) for _ in range(2000)]
    rows = [
        row | {"promotion_code": rng.choice(texts[3:]), "promotion_description": text}
        for row, text in zip(generate_edge_case_rows(PROMOTION, len(texts)), texts)
    ]
    rows += [{}, {"discount_amount_sales": Decimal("-0.01"), "receipt_date": date.max}]
    original_df = table(spark, PROMOTION.schema, rows)
    write_csv(original_df.repartition(3), str(tmp_path / "csv"))
    assert_rows_equal(
        read_csv(spark, str(tmp_path / "csv"), PROMOTION), original_df.collect()
    )


def write_supplier_csv(landing, text):
    feed_dir = Path(landing, SUPPLIER.table)
    feed_dir.mkdir(parents=True)
    (feed_dir / "suppliers.csv").write_bytes(text.encode())


def test_reads_csv_with_crlf_and_uppercase_header(spark, landing):
    write_supplier_csv(
        landing, f'{SUPPLIER_HEADER.upper()}\r\n1,2,"",,2024-01-01 10:00:00\r\n'
    )
    assert_rows_equal(
        publish_csv_feed(spark, landing, SUPPLIER, crlf=True), [(1, 2, "", None)]
    )


# Synthetic CSV files, each deliberately malformed in one way.
MALFORMED_FILES = {
    "swapped header": "supplier_code,product_id,supplier_name,leadtime,load_date\n1,2,a,3,\n",
    "short header": "product_id,supplier_code\n1,2,a,3,\n",
    "no header": "1,2,a,3,\n4,5,b,6,\n",
    "short record": f"{SUPPLIER_HEADER}\n1,2,a\n",
    "long record": f"{SUPPLIER_HEADER}\n1,2,a,3,,extra\n",
    "text for a number": f"{SUPPLIER_HEADER}\n1,2,a,soon,\n",
    "stray quote": f'{SUPPLIER_HEADER}\n1,2,"a"b",3,\n',
}


@pytest.mark.parametrize("text", MALFORMED_FILES.values(), ids=MALFORMED_FILES)
def test_malformed_csv_fails_without_publishing(spark, landing, output, text):
    write_supplier_csv(landing, text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        publish_csv_feed(spark, landing, SUPPLIER, output)
    assert not Path(output.snapshot(SUPPLIER)).exists()
