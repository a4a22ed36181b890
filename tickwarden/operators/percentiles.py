"""Exact percentiles for groups too large to hold in memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.operators.joins import null_safe_join
from tickwarden.operators.ordered import OrderedFrame, running_sum


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    quantiles: Mapping[str, float],
    sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute linearly interpolated `quantiles` of `value_expr` per key, plus optional `sums` of SQL expressions.

    Spark's `percentile` collects a group's values in one buffer. This reads the input once, ranks its distinct
    values across tasks, and passes only the two values around each target position to the final aggregate.
    """
    sums = sums or {}
    partial_sums = [F.expr(f"sum({expr}) AS {name}") for name, expr in sums.items()]
    counts_df = df.groupBy(*keys, F.expr(value_expr).alias("_value")).agg(
        F.expr(f"count({value_expr}) AS _count"), *partial_sums
    )
    ordered = OrderedFrame.of(counts_df, keys, ["_value"])
    sizes_df = ordered.rows.groupBy(*keys).agg(F.sum("_count").alias("_size"))
    ranked_df = null_safe_join(
        ordered.running(_through=running_sum("_count")).rows, sizes_df, keys
    )
    percentiles = [
        _interpolate_percentile(quantile).alias(name)
        for name, quantile in quantiles.items()
    ]
    return ranked_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in sums), *percentiles
    )


def _interpolate_percentile(quantile: float) -> Column:
    position = f"({quantile}D * (_size - 1))"
    lower = f"min(_value) FILTER (WHERE _through > floor({position}))"
    upper = f"min(_value) FILTER (WHERE _through > ceil({position}))"
    return F.expr(
        f"{lower} + max({position} - floor({position})) * ({upper} - {lower})"
    )
