"""Fixtures for the shared Spark session and the test dataset directories."""

import os
from pathlib import Path

import pytest

from playstats.session import start_session
from tests import datasets


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            # DST skipped midnight in this zone on 2018-11-04, which exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Limit retained UI history, because the suite runs thousands of small jobs in a small heap.
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.retainedJobs": "50",
            "spark.ui.retainedStages": "50",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return datasets.write(tmp_path_factory.mktemp("awkward"), datasets.awkward())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return datasets.write(tmp_path_factory.mktemp("empty"), {})
