import os
from contextlib import chdir

import pytest

from hirelake.plans.postings import PostingsTable
from hirelake.session import get_session
from hirelake.sources.store import TableStore
from tests.small_tables import awkward_tables, patterned_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny jobs, where the optimizing JIT only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.sql.codegen.cache.maxEntries": "5000",
        # Use a zone with daylight saving time to verify that results are time zone independent.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    # Start in another directory so that tasks cannot import the library, as on a cluster.
    with chdir(tmp_path_factory.mktemp("session")):
        session = get_session("hirelake-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables_dir() -> str:
    """Return a directory of generated input tables large enough for model training."""
    root = os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.01")


@pytest.fixture
def folder(request, spark, tmp_path_factory) -> str:
    if request.param == "generated":
        return request.getfixturevalue("tables_dir")
    factories = {
        "awkward": awkward_tables,
        "patterned": patterned_tables,
        "empty": dict,
    }
    return write_tables(
        tmp_path_factory.mktemp(request.param), **factories[request.param]()
    )


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def table(spark, tmp_path) -> PostingsTable:
    return PostingsTable(spark, str(tmp_path / "postings"))
