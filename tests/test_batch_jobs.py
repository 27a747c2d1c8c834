"""Test every batch job that has an exact result against its brute-force implementation."""

import re

import pytest

from citygauge.cli import jobs
from citygauge.operators.monitoring import Monitor
from citygauge.settings import CLOCK_TOLERANCE_MS
from citygauge.sources.tables import Tables
from tests.brute_force import reports
from tests.brute_force.city import CityDataset
from tests.compare import assert_same_rows
from tests.plans import before_storing, get_physical_plan

JOBS = {
    name: job
    for name, job in jobs().items()
    if ".plans." in job.__module__ and name in vars(reports)
}


def refuse_slow_operators(plan):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan.toString()
    )


@pytest.fixture(scope="module")
def results(spark, town, run_ahead):
    def run_job(job):
        result_df = JOBS[job](spark, town.folder)
        refuse_slow_operators(get_physical_plan(result_df))
        return result_df.toArrow()

    with before_storing(refuse_slow_operators):
        yield run_ahead(run_job)


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_brute_force(job, results, town):
    actual = results[job].result()
    assert actual.num_rows, "the town gives this job nothing to do"
    assert_same_rows(actual, getattr(reports, job)(town))


def test_monitor_details_match_brute_force_on_sample_data(spark, data_root):
    city = CityDataset(data_root / "sf0.001")
    tables = Tables(spark, city.folder)
    assert_same_rows(
        Monitor(tables.packet_log(), tables.configuration()).details(), city.details
    )


def test_clock_tolerance_is_read_from_session_config(spark, town):
    session = spark.newSession()
    session.conf.set(CLOCK_TOLERANCE_MS.name, "5000")
    report = (
        JOBS["clock_skew_report"](session, town.folder)
        .where("sector = 'water'")
        .collect()
    )
    samples = reports.of_sectors(town.samples, "water")
    n_behind = sum(sample.polled_ms - sample.time_ms > 5000 for sample in samples)
    assert sum(row.n_behind for row in report) == n_behind
