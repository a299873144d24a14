"""Shared fixtures: a local Spark session and input datasets for end-to-end query tests."""

import os
from pathlib import Path

import pytest

from barlab.session import get_session
from tests import awkward_tables
from tests.support import Tables, queries_under_test

EDGE_CASE_DATASET = "awkward"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=f"sf0.01,{EDGE_CASE_DATASET}",
        help=f"folders below TEST_DATA_DIR to run whole queries on; '{EDGE_CASE_DATASET}' is built on the fly",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables").split(",")
        metafunc.parametrize("tables", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "barlab-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.driver.memory": "6g",
            # Tests run many short jobs, so the optimizing JIT compiler is not worth its overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Tables:
    data_dir = tmp_path_factory.mktemp(EDGE_CASE_DATASET)
    awkward_tables.write(data_dir)
    return Tables(spark, data_dir)


@pytest.fixture(scope="session")
def tables(request, spark) -> Tables:
    if request.param == EDGE_CASE_DATASET:
        data_dir = request.getfixturevalue(EDGE_CASE_DATASET).folder
    elif "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {request.param}", pytrace=False
        )
    else:
        data_dir = Path(os.environ["TEST_DATA_DIR"]) / request.param
    return Tables(spark, data_dir).run_ahead(queries_under_test(request))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = spark.conf.getAll
    changed_keys = set()

    def set_conf(settings):
        changed_keys.update(settings)
        for key, value in settings.items():
            spark.conf.set(key, value)

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)
        if key in original_conf:
            spark.conf.set(key, original_conf[key])


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small shuffles keep multiple partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
