import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests import made_up
from tripleloom.session import start_session
from tripleloom.sources.tables import TableFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "tripleloom tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a UTC+05:30 offset so that code depending on the session time zone fails.
            "spark.sql.session.timeZone": "Asia/Kolkata",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("odd"), made_up.odd_tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_tables", "odd_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(spark, tmp_path) -> TableFolder:
    return TableFolder(spark, str(tmp_path / "tables"))


@pytest.fixture(scope="module")
def started(request, spark):
    """Submit the queries of a module's selected tests concurrently, since Spark scheduling dominates their runtime."""

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    module_items = [
        item
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    cases = dict.fromkeys(
        (item.callspec.params["query"], item.callspec.params["data"])
        for item in module_items
    )
    pool = ThreadPoolExecutor(7)
    yield {
        (query, data): pool.submit(run_query, query, request.getfixturevalue(data))
        for query, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started, query, data):
    """Return the result of the test's ``query`` on the ``data`` dataset; see ``helpers.parametrize_datasets``."""
    return started[query, data].result()


@pytest.fixture
def data_dir(request, data) -> str:
    return request.getfixturevalue(data)
