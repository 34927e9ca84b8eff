import os

import pytest

from postloom.operators.actions import run_concurrently
from postloom.session import build_session
from postloom.sources.schemas import INPUT_SCHEMAS
from tests import odd_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # The DST gap on 2023-03-12 falls within the test data, exposing any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("postloom tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write small edge-case tables with nulls, ties, duplicates and unusual text."""
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        **odd_tables.generate_tables(int(os.environ.get("ODD_SEED", 1))),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write input tables that are all empty except for the search configs and the lexicon."""
    config_tables = {
        "search_configs": odd_tables.SEARCH_CONFIGS,
        "label_lexicon": odd_tables.LEXICON,
    }
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **{**dict.fromkeys(INPUT_SCHEMAS, []), **config_tables},
    )


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def on_all_data(spark, sample_dir, odd_dir, empty_dir):
    """Run ``check(spark, data_dir)`` on all three datasets concurrently, which takes little longer than one run."""
    data_dirs = [sample_dir, odd_dir, empty_dir]
    return lambda check: run_concurrently(
        spark, lambda path: check(spark.newSession(), path), data_dirs
    )
