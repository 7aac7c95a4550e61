import os
from pathlib import Path

import pytest

from homeground.plans.study import sharing_first_steps
from homeground.session import CHECKPOINT_SETTING, build_session
from tests.odd_world import generate_edge_case_tables
from tests.support import SampleDataset, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--sample", help="folder under TEST_DATA_DIR on which to test all jobs"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session(
        "local[*, 2]", settings
    )  # Two attempts per task, so that retries can be tested.
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample(request):
    """Return the sample dataset for jobs that are checked against SQL or a reference parser."""
    return SampleDataset(
        Path(os.environ["TEST_DATA_DIR"])
        / (request.config.getoption("--sample", None) or "sf0.01")
    )


@pytest.fixture(scope="session")
def world(request, spark, tmp_path_factory):
    """Return the dataset for brute-force comparisons: generated edge cases, unless `--sample` is set."""
    if request.config.getoption("--sample", None):
        return request.getfixturevalue("sample")
    return write_tables(tmp_path_factory.mktemp("world"), **generate_edge_case_tables())


@pytest.fixture(scope="session", autouse=True)
def one_study_per_folder():
    """Reuse common upstream results across jobs on the same data directory to speed up the suite."""
    with sharing_first_steps():
        yield


@pytest.fixture
def tables(spark, tmp_path):
    """Return a factory that writes input tables from lists of dicts and returns a `SampleDataset`."""
    return lambda **rows_by_table: write_tables(tmp_path / "data", **rows_by_table)


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def apply_overrides(overrides):
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(settings):
    """Simulate large inputs by using many tasks, small Arrow batches and no automatic broadcast joins."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        }
    )
