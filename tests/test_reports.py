"""Example-based tests for the reports and their output tables."""

from datetime import date
from decimal import Decimal
from pathlib import Path

from lastword.reports import pricing, sales, stock
from tests.compare import assert_rows_equal
from tests.tables import write_source


def test_price_timeline_resumes_older_price_and_merges_equal_price_periods(
    spark, tmp_path
):
    periods = [
        (10, 20240101, 20240331),
        (8, 20240210, 20240229),
        (10, 20240315, 20240415),
        (99, 20240230, None),
        (12, 20240601, None),
    ]
    prices = [
        (1, "CITY", 1, "LIST", Decimal(n), "TL", start, end)
        for n, start, end in periods
    ]
    timeline_df = pricing.price_timeline(spark, write_source(tmp_path, price=prices))
    assert_rows_equal(
        timeline_df.select("from_date_id", "to_date_id", "price"),
        [
            (20240101, 20240209, 10),
            (20240210, 20240229, 8),
            (20240301, 20240415, 10),
            (20240601, 99991231, 12),
        ],
    )


def test_promotion_uplift_uses_previous_four_weeks_as_baseline(spark, tmp_path):
    units_by_day = {
        (1, 3): 999,
        (1, 4): 10,
        (1, 31): 4,
        (2, 1): 5,
        (2, 3): -1,
        (2, 4): 2,
        (2, 5): 999,
    }
    source = write_source(
        tmp_path,
        sales=[
            (1, None, date(2024, *day), units) for day, units in units_by_day.items()
        ],
        promotion=[(date(2024, 2, 1), 1, 77), (date(2024, 2, 4), 1, 77)],
    )
    uplift_df = pricing.promotion_uplift(spark, source)
    assert_rows_equal(
        uplift_df.select("promo_units", "base_units", "uplift"), [(6, 14, 3.0)]
    )


def test_abc_classes_split_exactly_at_revenue_share_thresholds(spark, tmp_path):
    revenues = {1: 80, 2: 15, 3: 5, 4: -3}
    rows = [
        {"product_code": code, "sales_revenue": Decimal(revenue), "currency_code": "TL"}
        for code, revenue in revenues.items()
    ]
    classes_df = sales.product_abc_classes(spark, write_source(tmp_path, sales=rows))
    assert_rows_equal(
        classes_df.select("product_code", "abc_class"), [(1, "A"), (2, "B"), (3, "C")]
    )


def test_sales_enriched_is_partitioned_by_month(spark, tmp_path, output):
    for days in ([date(2024, 1, 5)], [date(2024, 2, 1), date(2024, 2, 29), None]):
        source = write_source(
            tmp_path / f"{len(days)} days", sales=[(1, 1, day) for day in days]
        )
        sales.sales_enriched(spark, source, output)
    partitions = {
        path.name for path in Path(output.table("sales_enriched")).glob("*=*")
    }
    assert partitions == {"month_id=202402", "month_id=__HIVE_DEFAULT_PARTITION__"}


def test_reorder_proposals_overwrite_only_their_planning_day(spark, tmp_path, output):
    source = write_source(
        tmp_path / "source",
        inventory=[(1, 1, 20240901, 5), (1, 1, 20240920, -4)],
        sales=[(1, 1, date(2024, 9, 10), 29)],
    )
    first_day = date(2024, 9, 15)
    second_day = date(2024, 9, 30)
    stock.reorder_proposals(spark, source, output, first_day)
    stock.reorder_proposals(spark, source, output, second_day, assumed_leadtime=100)
    assert stock.reorder_proposals(spark, source, output, second_day).count() == 1
    stored_df = spark.read.parquet(output.table("reorder_proposals"))
    assert_rows_equal(
        stored_df.select("planning_day", "order_units"),
        [(first_day, 17), (second_day, 22)],
    )


def test_applies_price_with_latest_start_date(spark, tmp_path):
    prices = [
        (1, "CITY", 1, "LIST", Decimal(10), "TL", 20240101, None, 20231201),
        (1, "CITY", 1, "PROMO", Decimal(8), "TL", 20240110, 20240112, 20240101),
        (1, "CITY", 1, "MEMBER", Decimal(7), "TL", 20240110, 20240110, 20240105),
        (1, "PREORDER", 1, "LIST", Decimal(1), "TL", 20240111, None, 20240101),
        (1, "CITY", 1, "LIST", None, "TL", 20240113, None, 20240101),
    ]
    days = [date(2023, 12, 31), *(date(2024, 1, day) for day in (10, 12, 13, 14))]
    sales_rows = [
        (1, 1, d, 2, "EA", Decimal(15), None, "EUR" if d.day == 14 else "TL")
        for d in days
    ]
    stores = [{"location_code": 1, "channel": "CITY"}]
    source = write_source(tmp_path, price=prices, sales=sales_rows, location=stores)
    priced_df = pricing.sales_at_list_price(spark, source).orderBy("sales_date")
    assert priced_df.select("price_type", "shortfall").collect() == [
        (None, None),
        ("MEMBER", -1),
        ("PROMO", 1),
        ("LIST", 5),
        (None, None),
    ]


def test_stock_count_is_forward_filled_until_expiry_or_next_count(spark, tmp_path):
    inventory_rows = [
        (1, 1, 20240101, 5),
        (1, 1, 20240103, -1),
        (1, 2, 20240102, 7),
        (1, 2, 20240107, 0),
    ]
    positions_df = stock.daily_stock_positions(
        spark, write_source(tmp_path, inventory=inventory_rows), 3
    )
    expected = {
        1: (1, 1, 0, 5),
        2: (2, 1, 0, 12),
        3: (2, 1, 1, 6),
        4: (2, 0, 1, 6),
        5: (1, 0, 1, -1),
        7: (1, 1, 1, 0),
    }
    assert_rows_equal(
        positions_df, [(1, date(2024, 1, day), *row) for day, row in expected.items()]
    )


def test_implied_receipts_equal_stock_change_plus_units_sold(spark, tmp_path):
    inventory_rows = [
        (1, 1, 20240100 + day, n) for day, n in ((1, 10), (5, 4), (9, 20), (12, 17))
    ]
    sales_rows = [
        (1, 1, date(2024, 1, day), n) for day, n in ((1, 99), (2, 7), (5, -1), (9, 3))
    ]
    source = write_source(tmp_path, inventory=inventory_rows, sales=sales_rows)
    assert_rows_equal(
        stock.implied_stock_receipts(spark, source),
        [
            (1, 1, date(2024, 1, 9), date(2024, 1, 5), 16, 3, 19),
            (1, 1, date(2024, 1, 12), date(2024, 1, 9), -3, 0, -3),
        ],
    )


def test_stock_cover_reports_idle_and_excess_stock(spark, tmp_path):
    inventory_rows = [(1, 1, 20240929, 100), (1, 2, 20240929, 40), (1, 3, 20240929, -5)]
    sales_rows = [
        (product, 1, date(2024, 9, day), 28)
        for product, day in ((1, 3), (2, 2), (3, 30))
    ]
    cover_df = stock.stock_cover(
        spark, write_source(tmp_path, inventory=inventory_rows, sales=sales_rows)
    )
    assert_rows_equal(cover_df, [(1, 3, 140, 40, 10, 70.0)])


def test_transfers_allocate_surplus_to_shortages_in_order_within_country(
    spark, tmp_path
):
    # Store: (country, stock, demand). 1 and 2 have surpluses of 5 and 3; 3, 4 and 5 need 4, 4 and 1.
    stores = {
        1: ("A", 9, 4),
        2: ("A", 3, -2),
        3: ("A", 0, 7),
        4: ("A", 1, 10),
        5: ("A", -3, 1),
    }
    stores |= {6: ("B", 0, 8), 7: (None, 50, 0), 8: ("A", 3, 5)}
    source = write_source(
        tmp_path,
        location=[
            {"location_code": code, "country": row[0]} for code, row in stores.items()
        ],
        inventory=[(code, 1, 20240930, row[1]) for code, row in stores.items()],
        sales=[(1, code, date(2024, 9, 20), row[2]) for code, row in stores.items()],
    )
    transfers_df = stock.stock_transfer_proposals(spark, source)
    assert_rows_equal(
        transfers_df, [(1, 1, 3, "A", 4), (1, 1, 4, "A", 1), (1, 2, 4, "A", 3)]
    )
