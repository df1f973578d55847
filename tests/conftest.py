import os
from pathlib import Path

import pytest

from arpent import build_session
from arpent.queries import catalog
from tests.examples import make_line_records
from tests.hostile_data import AdversarialDataGenerator, write_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "arpent-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset so that tests catch time-zone-dependent results.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample data folders sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory) -> str:
    return AdversarialDataGenerator(1).write(tmp_path_factory.mktemp("hostile"))


@pytest.fixture(params=["sample_dir", "hostile_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def query(spark, tmp_path):
    """Run a catalog query on lines (with `make_line_records` defaults) and any other tables."""

    def run_query(name: str, lines: list[dict], **tables: list[dict]):
        folder = write_tables(
            tmp_path, mutation_lines=make_line_records(lines), **tables
        )
        return catalog()[name](spark, folder)

    return run_query
