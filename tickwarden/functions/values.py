"""Validation checks, defaults and lookups for scalar values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: str) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity."""
    return F.expr(f"{value} IS NOT NULL AND abs({value}) < double('inf')")


def is_positive(value: str) -> Column:
    """Return true for finite values > 0, otherwise false. Supports Parquet predicate pushdown."""
    return F.expr(f"{value} IS NOT NULL AND {value} > 0 AND {value} < double('inf')")


def is_non_negative(value: str) -> Column:
    """Return true for finite values >= 0, otherwise false."""
    return F.expr(f"{value} IS NOT NULL AND {value} >= 0 AND {value} < double('inf')")


def null_to_empty(col_name: str) -> Column:
    """Replace nulls in a string column with '', keeping the column name."""
    return F.expr(f"coalesce({col_name}, '') AS {col_name}")


def mapped(key: Column, mapping: Mapping) -> Column:
    """Look up `key` in a small static mapping; null if it is not found."""
    lookup_map = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(lookup_map, key)


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check that evaluates to false or null; null if all checks pass."""
    return F.coalesce(
        *(F.when(check, None).otherwise(name) for name, check in checks.items())
    )


def sql_columns(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for `agg`, which has no `selectExpr` equivalent."""
    return [F.expr(expression) for expression in expressions]
