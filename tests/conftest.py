"""Shared fixtures: a local SparkSession and the input tables for the query tests."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kitchenwatch.operators import skew
from kitchenwatch.queries.catalog import QUERIES
from kitchenwatch.schema import TABLE_SCHEMAS
from kitchenwatch.session import create_local_session
from tests import odd_rows
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_local_session(
        4,
        {
            # Allow one retry per task, since a cluster also retries failed tasks.
            "spark.master": "local[4,2]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def small_slices():
    """Lower the skew threshold so frequent keys in the small test tables count as hot keys."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "MIN_SLICE_ROWS", 1_000)
        yield


@pytest.fixture(scope="session")
def data_dir(spark, tmp_path_factory) -> str:
    """Copy the ``TEST_SCALE`` dataset (default: smallest), adding edge-case rows to every table."""
    source_dir = Path(os.environ["TEST_DATA_DIR"]) / os.environ.get(
        "TEST_SCALE", "sf0.001"
    )
    tables = {
        name: pq.read_table(source_dir / f"{name}.parquet").to_pylist()
        + odd_rows.ROWS[name]
        for name in TABLE_SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture(scope="module")
def started_queries(spark, data_dir, request):
    """Run a test module's queries concurrently, as they are latency-bound on small tables."""
    query_names = dict.fromkeys(
        test.callspec.params["query"]
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    )
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started_queries, query):
    """Return the result of the test's ``query`` on the shared tables as an Arrow table."""
    return started_queries[query].result()


@pytest.fixture
def tiny_slices(monkeypatch):
    """Lower the skew thresholds so a table of a few dozen rows can have a hot key."""
    monkeypatch.setattr(skew, "MIN_SLICE_ROWS", 2)
    monkeypatch.setattr(skew, "SAMPLED_ROWS_PER_SLICE", 4)


@pytest.fixture
def plain_shuffles(spark):
    """Disable AQE and auto-broadcast so even small tables use multi-partition shuffle joins."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)
