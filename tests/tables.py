"""Helpers for building small test tables. All values are synthetic."""

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType
from pyspark.sql.pandas.types import to_arrow_schema

from lastword import feeds
from lastword.feeds import FEEDS, LOAD_DATE, Feed

EVENTS_SCHEMA = pa.schema(
    [("user_id", pa.int64()), ("value", pa.float64()), ("ts", pa.timestamp("us"))]
)

LOAD_TIMESTAMPS = [
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 6, 1),
    datetime(2024, 6, 7, 23, 59, 59, 999999),
    datetime(2024, 7, 1),
    datetime(2024, 9, 3, 3, 0, 0, 1),
    datetime(2024, 9, 3, 15),
    datetime(2024, 10, 1),
]
DAYS = [
    date(2023, 12, 31),
    date(2024, 2, 29),
    *(date(2024, 7, 1) + timedelta(weeks=week) for week in range(14)),
    date(2024, 9, 3),
    date(2024, 9, 17),
    date(2024, 10, 1),
]
INVALID_DAY_IDS = [
    0,
    -1,
    240315,
    18991231,
    20240230,
    20241301,
    20240100,
    99999999,
    -(2**31),
]
DAY_IDS = [int(f"{day:%Y%m%d}") for day in DAYS] * 2 + INVALID_DAY_IDS

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
TEXTS = ["a", "A", " a", "a ", "", "é", "e\u0301", "\uff5e", "\U0001f381"]

VALUES_BY_TYPE = {
    feeds.CODE: [1, 2, 3, 4, 2**62],
    feeds.INT: [-2, 0, 0, 1, 2, 3, 7, 40, 2**31 - 1],
    feeds.TEXT: TEXTS,
    feeds.DATE: DAYS,
    feeds.FLAG: [False, True],
    feeds.MONEY: [
        Decimal(v) for v in ("-5", "0", "0.01", "9.99", "10", "35.5", "999999999999.99")
    ],
    feeds.MEASURE: [Decimal(v) for v in ("0", "1.5", "9999999.99")],
    TimestampNTZType(): LOAD_TIMESTAMPS,
}
VALUES_BY_NAME = {
    "date_id": DAY_IDS,
    "start_date_id": [*DAY_IDS, 19000101, 99991231],
    "end_date_id": [*DAY_IDS, *[99991231, None] * 8],
    "update_date_id": [0, 20240101],
    "create_date_id": [20200101, 20231231, 20240101],
    "month_id": [202407, 202408, 202409, 202413],
    "channel": ["AIRPORT", "AIRPORT", "AIRPORT", "airport"],
    "region_name": ["North", "North", "north "],
    "currency": ["TL", "TL", "TL", "EUR"],
    "currency_code": ["TL", "TL", "TL", "EUR", "tl"],
}
MASTER_DATA_FEEDS = {feeds.PRODUCT, feeds.LOCATION}


def table(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(to_arrow_schema(schema), rows), schema)


def write_rows(path: Path, schema: StructType | pa.Schema, rows: Iterable) -> None:
    schema = to_arrow_schema(schema) if isinstance(schema, StructType) else schema
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def write_source(folder: Path, events: Iterable = (), **rows_by_feed: Iterable) -> str:
    """Write all source tables to `folder` and return its path. Unspecified tables are empty."""
    for feed in FEEDS:
        write_rows(
            folder / f"{feed.table}.parquet",
            feed.schema,
            rows_by_feed.get(feed.name, ()),
        )
    write_rows(folder / "events.parquet", EVENTS_SCHEMA, events)
    return str(folder)


def write_landing_file(
    landing: str, feed: Feed, delivery_name: str, rows: Iterable
) -> None:
    write_rows(
        Path(landing, feed.table, delivery_name, "rows.parquet"), feed.schema, rows
    )


def generate_edge_case_rows(feed: Feed, count: int, seed: int = 0) -> list[dict]:
    """Generate rows from small value pools so nulls, duplicates, ties and extremes are common."""
    rng = random.Random(f"{feed.name} {seed}")

    def sample_value(field: StructField) -> object:
        values = VALUES_BY_NAME.get(field.name) or VALUES_BY_TYPE[field.dataType]
        if feed in MASTER_DATA_FEEDS and field.name in feed.key:
            values = values[1:]
        return None if rng.random() < 0.08 else rng.choice(values)

    rows = []
    for _ in range(count):
        row = {field.name: sample_value(field) for field in feed.schema}
        if rows and rng.random() < 0.5:
            changed_columns = rng.sample(
                [*feed.payload, LOAD_DATE, LOAD_DATE], rng.randrange(3)
            )
            row = rng.choice(rows) | {name: row[name] for name in changed_columns}
        rows.append(row)
    return rows


def generate_edge_case_events(count: int) -> list[tuple]:
    rng = random.Random(0)
    upvotes = [None, float("nan"), float("inf"), float("-inf"), -3.0, 0.0, 1.5, 40.0]
    return [
        (
            rng.choice([None, *range(20)]),
            rng.choice(upvotes),
            rng.choice([None, *LOAD_TIMESTAMPS]),
        )
        for _ in range(count)
    ]


def compute_expected_snapshot(rows: Iterable[Mapping], feed: Feed) -> list[tuple]:
    """Compute the expected snapshot (the latest record per key) in plain Python."""

    def sort_key(row: Mapping) -> list[tuple]:
        return [
            (row[name] is not None, row[name]) for name in (LOAD_DATE, *feed.payload)
        ]

    latest_by_key = {
        tuple(row[name] for name in feed.key): row for row in sorted(rows, key=sort_key)
    }
    return [tuple(row[name] for name in feed.columns) for row in latest_by_key.values()]


def _to_arrow_table(schema: pa.Schema, rows: Iterable) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)
