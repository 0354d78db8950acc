import os
from pathlib import Path

import pytest

from ledgerloom import get_session
from ledgerloom.operators import joins
from ledgerloom.operators.timeline import MIN_SLICE_ROWS_SETTING
from tests import builders


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # A time zone with DST exposes any expression that converts away from wall-clock time.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Lower all size thresholds so that small tables get the same query plans as large ones."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    configure(
        {
            MIN_SLICE_ROWS_SETTING: 10,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return builders.write_data_folder(
        tmp_path_factory.mktemp("awkward"), **builders.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return builders.write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample bank", "awkward bank as if large"])
def folder(request) -> str:
    if request.param == "sample bank":
        return request.getfixturevalue("small_dir")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward_dir")
