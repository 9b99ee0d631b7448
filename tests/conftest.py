import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from salesatlas.session import build_session
from salesatlas.storage.scratch import checkpoint_reliably
from salesatlas.storage.store import Store
from tests.support import awkward
from tests.support.frames import CLUSTER_LIKE_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    # The tests run thousands of tiny jobs, too short to benefit from the optimizing JIT compiler.
    java_options = (
        f"-XX:TieredStopAtLevel=1 -Dderby.stream.error.file={scratch_dir}/derby.log"
    )
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.driver.extraJavaOptions": f"{java_options} -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/Lima",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["generated", "awkward"])
def data_dir(request, spark, data_root, awkward_dir):
    """Yield the path of the smallest generated dataset or the handwritten edge-case dataset.

    The edge-case dataset runs with settings that produce cluster-like query plans.
    """
    if request.param == "generated":
        yield str(data_root / "sf0.001")
    else:
        with settings(spark, CLUSTER_LIKE_CONF):
            yield awkward_dir


@pytest.fixture(scope="session")
def finished_queries():
    return {}


@pytest.fixture
def result(request, spark, data_dir, query, finished_queries):
    """Return the result of running the test's `query` against its `data_dir`.

    A single query on small tables leaves most cores idle, so the first test in a module runs the
    queries for all of the module's selected tests concurrently.
    """
    if (query, data_dir) not in finished_queries:
        tests = (
            item for item in request.session.items if item.module is request.module
        )
        selected_queries = {
            test.callspec.params["query"]
            for test in tests
            if "result" in test.fixturenames
        }
        with ThreadPoolExecutor(5) as pool:
            for selected_query in selected_queries:
                future = pool.submit(
                    lambda query_fn: checkpoint_reliably(query_fn(spark, data_dir)),
                    selected_query,
                )
                finished_queries[selected_query, data_dir] = future
    return finished_queries[query, data_dir].result()


@pytest.fixture
def scattered(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
