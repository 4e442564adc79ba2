import os
from pathlib import Path

import pytest
from pyspark import cloudpickle

import tests
from lumavec.queries import discover_queries
from lumavec.session import build_session
from lumavec.workspace import create_scratch_database
from tests.support.odd_tables import write_empty_tables, write_odd_tables
from tests.support.settings import LOW_THRESHOLD_CONF, applied
from tests.support.tables import Tables

cloudpickle.register_pickle_by_value(tests)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="check the queries on this folder of tables instead",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("tables", None) or [
            "sf0.01",
            "odd",
            "empty",
        ]
        metafunc.parametrize("tables", datasets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "3g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.retainedExecutions": "1",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def tables(request, spark, data_root, tmp_path_factory):
    """Yield each dataset's standard tables. The "odd" edge cases use low thresholds to force every large-data code path."""
    scratch_dir = tmp_path_factory.mktemp("tables")
    session = spark.newSession()
    write_tables = {"odd": write_odd_tables, "empty": write_empty_tables}.get(
        request.param
    )
    if write_tables:
        write_tables(scratch_dir, models_from=data_root / "sf0.001")
    with applied(session, LOW_THRESHOLD_CONF if request.param == "odd" else {}):
        tables = Tables(
            session,
            scratch_dir if write_tables else data_root / request.param,
            scratch_dir,
        )
        selected_tests = " ".join(
            test.name for test in request.session.items if "tables" in test.fixturenames
        )
        tables.run_ahead(
            query
            for name, query in discover_queries().items()
            if name in selected_tests
        )
        yield tables


@pytest.fixture(params=[{}, LOW_THRESHOLD_CONF], ids=["broadcast", "shuffled"])
def either_path(request, spark):
    with applied(spark, request.param):
        yield


@pytest.fixture
def database(spark):
    return create_scratch_database(spark)
