"""Helpers for adding columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown through them.

    Use this for large expressions that a later filter references. Catalyst pushes a filter through
    projections by inlining their expressions regardless of size, and the growth compounds across
    chained projections. It doesn't push a filter on a generator's output through the generator.
    """
    values = F.struct([value.alias(name) for name, value in columns.items()])
    other_columns = [name for name in df.columns if name not in columns]
    return df.withColumn("_once", F.explode(F.array(values))).selectExpr(
        *other_columns, "_once.*"
    )
