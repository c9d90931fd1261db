"""Every reader rejects a file with a missing column, regardless of its position in the folder."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.types import StructField, StructType

from lastword.feeds import INVENTORY, PRODUCT_MARKET_PRICE, SALES
from lastword.plans.comments import store_average_upvotes
from lastword.plans.formats import publish_drifting_feed
from lastword.plans.snapshots import current_snapshots_run, publish_feed
from lastword.sources import footers
from lastword.sources.layout import SchemaMismatchError
from lastword.sources.tables import read_feed, read_snapshot
from lastword.streaming.current import follow_snapshot
from lastword.streaming.positions import follow_stock_on_hand
from tests.compare import assert_rows_equal
from tests.tables import table, write_rows


def drop_field(schema, column):
    return StructType([field for field in schema if field.name != column])


def test_validates_file_schemas_of_catalog_table(spark, tmp_path):
    spark.sql(f"CREATE DATABASE checked LOCATION '{tmp_path}'")
    df = table(spark, INVENTORY.schema, [(1, 1, 20240101, 5)])
    df.write.saveAsTable("checked.input_inventory", partitionBy="date_id")
    assert read_feed(spark, "catalog:checked", INVENTORY).count() == 1
    bad_schema = drop_field(drop_field(INVENTORY.schema, "date_id"), "location_code")
    write_rows(
        tmp_path / "input_inventory" / "date_id=20240101" / "z.parquet",
        bad_schema,
        [(2, 5)],
    )
    spark.catalog.refreshTable("checked.input_inventory")
    with pytest.raises(
        SchemaMismatchError, match="z.parquet lacks the column location_code"
    ):
        read_feed(spark, "catalog:checked", INVENTORY)


def test_reads_footers_on_executors_for_many_files(spark, landing, monkeypatch):
    monkeypatch.setattr(
        footers, "_footer", lambda *_: pytest.fail("read outside a task")
    )
    folder = Path(landing, SALES.table)
    for store in range(40):
        write_rows(
            folder / f"{store}.parquet", SALES.schema, [(1, store, date(2024, 1, 1))]
        )
    assert read_feed(spark, landing, SALES).count() == 40
    reversed_schema = StructType(SALES.schema.fields[::-1])
    write_rows(folder / "7.parquet", reversed_schema, [{"location_code": 7}])
    assert (
        read_feed(spark, landing, SALES).select("location_code").distinct().count()
        == 40
    )
    write_rows(
        folder / "9.parquet", drop_field(SALES.schema, "currency_code"), [(1, 9)]
    )
    with pytest.raises(
        SchemaMismatchError, match="lacks the column currency_code, in .*/9.parquet"
    ):
        read_feed(spark, landing, SALES)


def test_maps_source_column_names_in_streaming_and_batch(spark, landing, output):
    feed = PRODUCT_MARKET_PRICE
    load_date = datetime(2024, 1, 2)
    names = ["TarihID", "UrunKod", "FiyatLokasyonID", "PiyasaTLTutar", "LOAD_DATE"]
    source_schema = StructType(
        [StructField(n, f.dataType) for n, f in zip(names, feed.schema)]
    )
    rows = [(20240101, product, 5, Decimal(9), load_date) for product in range(3)]
    write_rows(Path(landing, feed.table, "a.parquet"), feed.schema, rows[:1])
    write_rows(Path(landing, feed.table, "b.parquet"), source_schema, rows[1:])
    follow_snapshot(spark, landing, output, feed).awaitTermination()
    assert_rows_equal(
        read_snapshot(spark, output.folder, feed), [row[:4] for row in rows]
    )
    assert_rows_equal(publish_feed(spark, landing, feed), [row[:4] for row in rows])


def test_comments_file_requires_configured_upvotes_field(spark, tmp_path, output):
    # Synthetic comment data.
    (tmp_path / "comments.json").write_text(
        '{"author": "ann", "ups": 3}\n{"author": "bo"}\n'
    )
    write_rows(
        tmp_path / "comments.parquet", StructType.fromDDL("ups double"), [(3.0,)]
    )
    for path in (f"{tmp_path}/comments.json", f"{tmp_path}/comments.parquet"):
        with pytest.raises(SchemaMismatchError, match="upvotes"):
            store_average_upvotes(spark, path, output)
        assert_rows_equal(
            store_average_upvotes(spark, path, output, upvotes_field="ups"), [(3.0,)]
        )
