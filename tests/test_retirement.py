"""Tests for product retirement: removal from all snapshots, archiving and blocking of reloads."""

from datetime import date, datetime

import pytest

from lastword.feeds import PRODUCT, SALES, SUPPLIER
from lastword.plans.retirement import (
    archived_rows,
    blocked_rows,
    retire_delisted_products,
)
from lastword.plans.snapshots import current_snapshots_run
from lastword.sources.tables import read_snapshot

FEEDS = [PRODUCT, SALES, SUPPLIER]
DAY = date(2024, 1, 1)
LATER = datetime(2024, 2, 1)


def codes(spark, output):
    return [
        {row[0] for row in read_snapshot(spark, output.folder, feed).collect()}
        for feed in FEEDS
    ]


def test_retirement_requires_refreshed_product_snapshot(spark, output):
    with pytest.raises(ValueError, match="refresh_snapshots"):
        retire_delisted_products(spark, output)
