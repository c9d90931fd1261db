import os
from pathlib import Path

import pytest

from lastword import FEEDS, Output, build_session
from tests.tables import (
    MASTER_DATA_FEEDS,
    generate_edge_case_events,
    generate_edge_case_rows,
    write_source,
)

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    # Use a time zone where one of the synthetic load timestamps falls in a daylight saving gap.
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session(4, settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_folder():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_source(data_folder):
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="session")
def large_source(data_folder):
    return str(data_folder / "sf0.1")


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory):
    rows = {
        feed.name: generate_edge_case_rows(
            feed, 120 if feed in MASTER_DATA_FEEDS else 1500
        )
        for feed in FEEDS
    }
    return write_source(
        tmp_path_factory.mktemp("odd"), generate_edge_case_events(300), **rows
    )


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small_source", "odd_source", "empty_source"])
def any_source(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path):
    return Output(str(tmp_path / "output"), "acme")


@pytest.fixture
def landing(tmp_path):
    return str(tmp_path / "landing zone")
