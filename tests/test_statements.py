"""Tests that each job matches its reference SQL, run in DuckDB on the sample data."""

import duckdb
import pyarrow as pa
import pytest

from citygauge import statements
from citygauge.cli import jobs
from citygauge.schemas import INPUT_TABLES
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def results(spark, folder, run_ahead):
    return run_ahead(lambda job: jobs()[job](spark, str(folder)).toArrow())


@pytest.mark.parametrize(
    "job", [name for name in jobs() if name in statements.SQL_FILES]
)
def test_job_matches_reference_sql(job, results, folder):
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder / table}.parquet'"
            )
        expected = pa.table(connection.sql(statements.load_statement(job)))
    actual = results[job].result()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected.to_pylist())
