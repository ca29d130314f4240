"""Shared test fixtures: a local Spark session and two export datasets."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_rows import generate_dirty_tables
from tests.support import sample_dir, write_export
from tillhouse.runtime import build_session

# Results must not depend on the session time zone, so the tests use one with daylight saving time.
TEST_SETTINGS = {
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def odd_export(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(tmp_path_factory.mktemp("odd"), **generate_dirty_tables(seed=1))


@pytest.fixture(scope="session", params=["sample", "odd"])
def any_export(request: pytest.FixtureRequest, odd_export: str) -> str:
    return odd_export if request.param == "odd" else sample_dir("sf0.001")
