"""Shared fixtures, including one Spark session and one synthetic dataset for all tests."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from citygauge.session import build_session
from citygauge.settings import HOT_KEY_ROWS
from tests.brute_force.city import CityDataset
from tests.plans import before_storing
from tests.town import write_input_tables

SHUFFLE_PARTITIONS = "8"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "citygauge-tests",
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": SHUFFLE_PARTITIONS,
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Dates and timestamps must be in UTC regardless of the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def town(spark, tmp_path_factory):
    """Generate a small synthetic dataset that covers edge cases."""
    data_dir = tmp_path_factory.mktemp("town")
    write_input_tables(data_dir)
    return CityDataset(data_dir)


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the folder of the sample data sets")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def stored_plans():
    """Capture the query plan of every DataFrame checkpointed or written during a test."""
    plans = []
    with before_storing(plans.append):
        yield plans


@pytest.fixture(scope="module")
def as_if_huge(spark):
    """Force large-table code paths on small inputs: split hot keys and disable auto-broadcast joins."""
    overrides = {
        HOT_KEY_ROWS.name: "2",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name in overrides:
        spark.conf.unset(name)
    spark.conf.set("spark.sql.shuffle.partitions", SHUFFLE_PARTITIONS)


@pytest.fixture(scope="module")
def run_ahead(request):
    """Yield a function that submits ``fn(job)`` for the module's selected tests and returns futures by job.

    Query planning dominates the runtime on small tables, so running jobs concurrently is much faster.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    selected_jobs = [
        item.callspec.params.get("job") for item in tests if hasattr(item, "callspec")
    ]
    pool = ThreadPoolExecutor(4)
    yield lambda fn: {
        job: pool.submit(fn, job) for job in dict.fromkeys(selected_jobs) if job
    }
    pool.shutdown(cancel_futures=True)
