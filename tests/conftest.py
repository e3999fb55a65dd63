import os
from pathlib import Path

import pytest

from pairplay import limits
from pairplay.session import build_session
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "pairplay-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return datasets.write_folder(
        tmp_path_factory.mktemp("awkward"), **datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return datasets.write_folder(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(datasets.SCHEMAS, [])
    )


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def at_scale(monkeypatch, configure):
    """Lower every threshold so that a few hundred rows exercise the same code paths as billions."""
    limit_overrides = {
        "BROADCAST_BYTES": 12 * 88,
        "BROADCAST_ROWS": 0,
        "TILE_SIDE": 16,
        "VECTORS_PER_CELL": 8,
        "SKEW_SAMPLE_FRACTION": 1.0,
        "ROWS_PER_GROUP": 4,
        "ROWS_PER_TASK": 100,
        "LINKS_PER_TASK": 3,
        "SWEPT_BYTES": 0,
    }
    for name, value in limit_overrides.items():
        monkeypatch.setattr(limits, name, value)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
