"""Tests for versioned releases, which isolate readers and stay complete if a job is interrupted."""

from pathlib import Path

import pytest

from lastword import files
from lastword.feeds import LOCATION, SUPPLIER
from lastword.plans.upkeep import expendable_folders
from lastword.sinks.releases import CurrentRelease
from lastword.sources.tables import read_release
from lastword.streaming.current import follow_snapshot
from tests.tables import write_landing_file

FEEDS = [SUPPLIER, LOCATION]


def write_delivery(landing, delivery_id, feeds=FEEDS):
    for feed in feeds:
        write_landing_file(landing, feed, f"delivery-{delivery_id}", [(delivery_id,)])


def get_row_counts(release):
    return [read_release(release, feed).count() for feed in FEEDS]


def test_stream_publishes_releases(spark, landing, output):
    for delivery_id in (1, 2):
        write_delivery(landing, delivery_id)
        follow_snapshot(
            spark, landing, output, SUPPLIER, in_releases=True
        ).awaitTermination()
        assert (
            read_release(CurrentRelease(spark, output.folder), SUPPLIER).count()
            == delivery_id
        )
    assert not Path(output.snapshot(SUPPLIER)).exists()
