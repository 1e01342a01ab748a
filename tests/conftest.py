import os
from pathlib import Path

import pytest

from snapdrift.session import build_session
from snapdrift.sources.warehouse import Warehouse
from tests.fleets import FleetBuilder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Results must not depend on the time zone. This one has a DST gap in the sample data.
            "spark.sql.session.timeZone": "Europe/Berlin",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory, preferring the variant with extra nulls and duplicates."""
    root = Path(os.environ["TEST_DATA_DIR"])
    return str(root / "odd" if (root / "odd").is_dir() else root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the largest sample's directory, for tests needing enough rows to evaluate a model."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture
def fleet(tmp_path) -> FleetBuilder:
    return FleetBuilder(tmp_path / "input")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "output"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE coalescing so that small inputs span many partitions, like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )
