import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from bidloom.session import build_session
from tests.support.awkward import build_edge_case_site
from tests.support.build import SiteBuilder
from tests.support.model import Model

# Directory names under TEST_DATA_DIR, or "awkward<seed>" for generated edge-case tables.
DATASETS = os.environ.get("TEST_DATASETS", "awkward1").split(",")


class CollectedResult(list):
    """The collected rows of a DataFrame, along with its column types."""

    def __init__(self, df):
        super().__init__(df.collect())
        self.dtypes = df.dtypes


def get_dataset_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-Xms2g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a zone with daylight saving time to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path of the provided dataset at a scale factor large enough to evaluate a model."""
    return get_dataset_path("sf0.01")


@pytest.fixture(scope="session", params=DATASETS)
def data_dir(request, tmp_path_factory):
    if request.param.startswith("awkward"):
        return build_edge_case_site(request.param).write(
            tmp_path_factory.mktemp(request.param)
        )
    return get_dataset_path(request.param)


@pytest.fixture(scope="module")
def result_of(request, spark, data_dir):
    """Yield a lookup of collected query results. Small queries are latency-bound, so a module's queries run concurrently."""
    test_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {
        query: pool.submit(lambda query=query: CollectedResult(query(spark, data_dir)))
        for query in dict.fromkeys(params["query"] for params in test_params)
    }
    yield lambda query: futures[query].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def model_of():
    return cache(Model)


@pytest.fixture
def model(model_of, data_dir):
    return model_of(data_dir)


@pytest.fixture
def site():
    return SiteBuilder()
