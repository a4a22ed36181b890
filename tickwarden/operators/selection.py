"""Per-key deduplication and top-N selection. Rows are reduced map-side, before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row with the largest `order_by` value for each key."""
    return _select_row_per_key(df, keys, order_by, F.max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row with the smallest `order_by` value for each key."""
    return _select_row_per_key(df, keys, order_by, F.min_by)


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_fn: Callable
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected_df = df.groupBy(*keys).agg(
        agg_fn(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return selected_df.selectExpr(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows for each key, with a 1-based rank in `rank_col`."""
    return _filter_by_rank(
        df,
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
        n,
        rank_col,
    )


def top_n_distinct_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Like `top_n_per_key`, but return distinct rows. Only exact duplicates may tie on `order_by`.

    Deduplication runs after the rank filter, so few rows are shuffled.
    """
    return _filter_by_rank(
        df,
        F.dense_rank().over(Window.partitionBy(*keys).orderBy(*order_by)),
        n,
        rank_col,
    ).distinct()


def _filter_by_rank(
    df: DataFrame, rank_expr: Column, n: int, rank_col: str
) -> DataFrame:
    # Spark applies rank limits up to this threshold within each task, before the shuffle.
    df.sparkSession.conf.set(
        "spark.sql.optimizer.windowGroupLimitThreshold", (1 << 31) - 1
    )
    return df.withColumn(rank_col, rank_expr).filter(F.col(rank_col) <= n)
