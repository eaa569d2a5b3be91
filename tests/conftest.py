import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from termloom.queries import all_queries
from termloom.session import build_session
from termloom.streaming.runner import BATCH_BYTES_SETTING
from tests import odd_tables
from tests.helpers import NO_BROADCAST_SETTINGS, new_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def no_broadcast_spark(spark):
    """Return a session with broadcasting disabled and a non-UTC time zone."""
    return new_session(
        spark,
        {**NO_BROADCAST_SETTINGS, "spark.sql.session.timeZone": "Pacific/Auckland"},
    )


def get_test_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_tables():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_tables():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def setups(spark, no_broadcast_spark, sample_tables, larger_tables, tmp_path_factory):
    """Map each setup name to the session and table directory used to test queries."""
    edge_case_dir = odd_tables.write(tmp_path_factory.mktemp("odd"))
    single_file_batch_spark = new_session(spark, {BATCH_BYTES_SETTING: "1"})
    return {
        "sample": (spark, sample_tables),
        "larger": (spark, larger_tables),
        "odd": (spark, edge_case_dir),
        "odd-no-broadcast": (no_broadcast_spark, edge_case_dir),
        "odd-in-batches": (
            single_file_batch_spark,
            odd_tables.write(tmp_path_factory.mktemp("odd"), 3),
        ),
    }


@pytest.fixture(scope="session")
def query_runs(request, setups):
    """Submit all queries required by the selected tests to a thread pool.

    On small tables, Spark spends most of its time in single-threaded query planning.
    """

    def run_query(name, setup):
        return all_queries()[name](*setups[setup]).toArrow()

    specs = (getattr(item, "callspec", None) for item in request.session.items)
    cases = dict.fromkeys(
        spec.params["case"] for spec in specs if spec and "case" in spec.params
    )
    pool = ThreadPoolExecutor(min(6, os.cpu_count()))
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(query_runs, case):
    """Return the result of the test's ``case``, a (query name, setup) pair, as an Arrow table."""
    return query_runs[case].result()


@pytest.fixture
def tables(setups, case):
    """Return the input table directory for the test's ``case``."""
    return setups[case[1]][1]
