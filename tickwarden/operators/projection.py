"""Projections and unions that require no shuffle."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, even if downstream filters reference them.

    Predicate pushdown copies a projected expression into every filter, which would re-parse a payload
    for each check on it. Wrapping the expressions in a single-row generator acts as an optimization barrier.
    """
    computed_df = df.withColumn(
        "_once", F.struct(*(expr.alias(name) for name, expr in columns.items()))
    )
    return computed_df.selectExpr("* EXCEPT (_once)", "inline(array(_once))")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
