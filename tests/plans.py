"""Helpers for inspecting physical plans, including those of a job's intermediate results."""

import re
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame


def get_physical_plan(df):
    """Return a DataFrame's physical plan before adaptive query execution modifies it."""
    plan = df._jdf.queryExecution().executedPlan()
    return plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan


def get_paths_to_leaves(plan):
    """Return every root-to-leaf path as a list of nodes, leftmost leaf first."""
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    return [
        [plan, *path] for child in children for path in get_paths_to_leaves(child)
    ] or [[plan]]


def get_plan_nodes(plan):
    """Return all nodes of a plan in pre-order."""
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    return [plan, *(node for child in children for node in get_plan_nodes(child))]


def get_executed_nodes(df):
    """Return all nodes of a DataFrame's executed plan, unwrapping adaptive query stages."""

    def walk(plan):
        if plan.nodeName() == "AdaptiveSparkPlan":
            return walk(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return walk(plan.plan())
        children = [plan.children().apply(i) for i in range(plan.children().size())]
        return [plan, *(node for child in children for node in walk(child))]

    return walk(df._jdf.queryExecution().executedPlan())


def run_with_scan_metrics(job, column):
    """Run `job` and return its result and the file and row counts of Parquet scans of `column`."""
    checkpointed_dfs = []
    original_checkpoint = DataFrame.checkpoint
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame,
            "checkpoint",
            lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
        )
        result_df = job()
    table = result_df.toArrow()
    scan_metrics = [
        node.metrics()
        for df in (*checkpointed_dfs, result_df)
        for node in get_executed_nodes(df)
        if node.nodeName().startswith("Scan parquet")
        and column in node.schema().fieldNames()
    ]
    assert scan_metrics
    totals = [
        sum(metrics.apply(name).value() for metrics in scan_metrics)
        for name in ("numFiles", "numOutputRows")
    ]
    return table, *totals


@contextmanager
def before_storing(inspect):
    """Call `inspect` with the physical plan before each checkpoint, Parquet write or table save."""

    def with_inspection(method):
        def wrapper(self, *args, **kwargs):
            inspect(
                get_physical_plan(
                    self._df if isinstance(self, DataFrameWriter) else self
                )
            )
            return method(self, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "checkpoint", with_inspection(DataFrame.checkpoint))
        for name in "parquet", "saveAsTable":
            patch.setattr(
                DataFrameWriter, name, with_inspection(getattr(DataFrameWriter, name))
            )
        yield


@contextmanager
def dying_at(folder_pattern):
    """Inject a failure after a Parquet write to a matching path, and expect the job to raise."""
    original_write = DataFrameWriter.parquet

    def write_then_fail(writer, path):
        original_write(writer, path)
        if re.search(folder_pattern, path):
            Path(path, "_SUCCESS").unlink()
            raise OSError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(DataFrameWriter, "parquet", write_then_fail)
        yield
