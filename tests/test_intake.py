"""Tests for ingesting deliveries in each file format. The malformed files are synthetic."""

import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from lastword.feeds import CASH_REGISTER_COUNT
from lastword.plans.intake import intake_ledger, take_in_deliveries
from lastword.sources.tables import read_snapshot
from tests.compare import assert_rows_equal
from tests.tables import write_rows

COLUMN_NAMES = CASH_REGISTER_COUNT.schema.names
EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 2, 1, 0, 0, 0, 1)


def write_feed_file(landing, feed, relative_path, rows, columns=COLUMN_NAMES):
    path = Path(landing, feed.table, relative_path)
    path.parent.mkdir(parents=True, exist_ok=True)
    if feed.format == "parquet":
        types = [LongType(), LongType(), TimestampNTZType()]
        write_rows(path, StructType(list(map(StructField, columns, types))), rows)
    elif feed.format == "json":
        lines = (json.dumps(dict(zip(columns, row)), default=str) for row in rows)
        path.write_text("\n".join(lines) + "\n")
    else:
        lines = (
            ",".join("" if v is None else str(v) for v in row)
            for row in [columns, *rows]
        )
        path.write_text("\n".join(lines) + "\n")


@pytest.mark.parametrize("kind", ["parquet", "csv", "json"])
def test_invalid_file_quarantines_entire_delivery(spark, landing, output, kind):
    feed = replace(CASH_REGISTER_COUNT, format=kind)
    write_feed_file(
        landing, feed, "good +1%/a", [(1, 5, EARLY), (1, 5, EARLY), (2, 5, EARLY)]
    )
    write_feed_file(
        landing,
        feed,
        "good +1%/b",
        [(None, None, None)],
        [name.upper() for name in COLUMN_NAMES],
    )
    write_feed_file(landing, feed, "short/a", [(3, 1, LATE)])
    write_feed_file(landing, feed, "short/b", [(4, 2**40)], COLUMN_NAMES[:2])
    write_feed_file(landing, feed, "huge/a", [(2, 6, LATE), (5, 2**40, LATE)])
    write_feed_file(landing, feed, "empty", [])
    assert_rows_equal(
        take_in_deliveries(spark, landing, output, [feed]).drop("feed"),
        [
            (1, "good +1%", "accepted", 4, 3),
            (1, "short", "missing_column", 2, 0),
            (1, "huge", "wrong_type", 2, 0),
            (1, "empty", "accepted", 0, 0),
        ],
    )
    quarantined_rows = spark.read.parquet(
        output.table(f"quarantine_{feed.name}")
    ).collect()
    errors_by_location = {
        int(json.loads(row.record)["location_code"]): row.fault
        for row in quarantined_rows
    }
    assert errors_by_location == {
        2: None,
        3: None,
        4: "missing_column",
        5: "wrong_type",
    }

    write_feed_file(landing, feed, "again/a", [(2, 6, LATE), (1, 9, None)])
    second_run_ledger = take_in_deliveries(spark, landing, output, [feed])
    assert_rows_equal(second_run_ledger, [(2, feed.name, "again", "accepted", 2, 1)])
    assert take_in_deliveries(spark, landing, output, [feed]).isEmpty()
    assert intake_ledger(spark, output).count() == 5
    assert_rows_equal(
        read_snapshot(spark, output.folder, feed), [(1, 5), (2, 6), (None, None)]
    )


def test_corrupt_files_are_quarantined(spark, landing, output):
    feed_dir = Path(landing, CASH_REGISTER_COUNT.table)
    feed_dir.mkdir(parents=True)
    (feed_dir / "cut short").write_text("PAR1 and then nothing more")
    ledger = take_in_deliveries(spark, landing, output, [CASH_REGISTER_COUNT])
    assert_rows_equal(ledger.select("outcome", "row_count"), [("missing_column", 0)])
