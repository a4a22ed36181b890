"""As-of joins and trailing windows whose cost is linear in the row count, regardless of event density."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.times import interval_sql, to_micros, window_start
from tickwarden.operators.joins import null_safe_join
from tickwarden.operators.ordered import (
    OrderedFrame,
    RunningAggregate,
    running_max,
    running_min,
)
from tickwarden.workspace import materialize


def asof_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    order: Sequence[str],
    name: str,
    within: timedelta | None = None,
    forward: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before `at`, as the struct `name`.

    `order` is the right side's time column followed by any tie-breakers. With `forward`, match the earliest
    right row at or after `at` instead. The struct is null if there is no match, or none within the
    tolerance `within`.

    Both sides are unioned into one ordered sequence, which avoids join fan-out.
    """
    fields = [
        *order,
        *(column for column in right_df.columns if column not in {*keys, *order}),
    ]
    tagged_right = right_df.dropna(subset=list(keys)).selectExpr(
        *keys,
        f"{order[0]} AS _at",
        "false AS _is_row",
        f"struct({', '.join(fields)}) AS _version",
    )
    # The hash acts as a salt, spreading rows with the same key and timestamp across slices.
    tagged_left = left_df.selectExpr(
        "*", f"{at} AS _at", "true AS _is_row", "hash(*) AS _spread"
    )
    combined = tagged_left.unionByName(tagged_right, allowMissingColumns=True)
    ordered = OrderedFrame.of(
        combined, keys, [F.desc("_at") if forward else "_at", "_is_row", "_spread"]
    )
    nearest = running_min("_version") if forward else running_max("_version")
    matched = ordered.running(_match=nearest).rows.filter("_is_row")
    in_tolerance = (
        "true"
        if within is None
        else f"abs(_at - _match.{order[0]}) <= {interval_sql(within)}"
    )
    return matched.selectExpr(
        *left_df.columns, f"if({in_tolerance}, _match, NULL) AS {name}"
    )


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    width: timedelta,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add per-key aggregates over the trailing window (row time - width, row time].

    Time is bucketed into blocks of `width`. Each window frame is a prefix of the row's block plus a suffix
    of the previous block, and both are running aggregates. Nothing is subtracted, so sums keep their
    precision, and min and max cost no more than sums.
    """
    block_keys = [*keys, "_block"]
    bucketed = df.withColumns(
        {
            "_block": window_start(time_col, width),
            "_offset": F.expr(f"pmod(unix_micros({time_col}), {to_micros(width)}L)"),
        }
    )
    prefixes = (
        OrderedFrame.of(bucketed, block_keys, ["_offset"])
        .running_with_ties(**aggregates)
        .rows
    )

    shifted = bucketed.select(
        *keys,
        F.expr(f"_block + {interval_sql(width)} AS _block"),
        "_offset",
        F.lit(True).alias("_is_lent"),
        *(agg.value.alias(f"_lent_{name}") for name, agg in aggregates.items()),
    )
    combined = prefixes.withColumn("_is_lent", F.lit(False)).unionByName(
        shifted, allowMissingColumns=True
    )
    suffixes = OrderedFrame.of(
        combined, block_keys, [F.desc("_offset"), "_is_lent"]
    ).running(
        **{
            f"_tail_{name}": agg._replace(value=F.col(f"_lent_{name}"))
            for name, agg in aggregates.items()
        }
    )
    return suffixes.rows.filter("NOT _is_lent").select(
        *df.columns,
        *(
            agg.merge(F.col(f"_tail_{name}"), F.col(name)).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def range_join_min(
    ranges: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    start: str,
    end: str,
    longest: timedelta,
    name: str,
) -> DataFrame:
    """Add to each range the minimum `value` of the `events` with the same key and a `time` from `start` to `end`.

    `ranges` must be distinct and no longer than `longest`. Time is bucketed into power-of-two blocks, so that
    each range is a suffix of one block plus a prefix of the next. Both are running minima, which avoids
    joining ranges to individual events.
    """
    max_level = to_micros(longest).bit_length()
    start_us = f"unix_micros({start})"
    end_us = f"unix_micros({end})"
    segment_keys = [*keys, "_level", "_block", "_is_head"]

    def split_segments(df: DataFrame, suffix_at: str, prefix_at: str) -> DataFrame:
        stack_args = f"shiftright({suffix_at}, _level), false, -{suffix_at}, shiftright({prefix_at}, _level), true, {prefix_at}"
        return df.selectExpr(
            "*", f"stack(2, {stack_args}) AS (_block, _is_head, _reach)"
        )

    probes = split_segments(
        ranges.selectExpr(
            "*", f"least(length(bin({start_us} ^ {end_us})) - 1, {max_level}) AS _level"
        ),
        start_us,
        end_us,
    )
    probes = materialize(probes.withColumn("_is_probe", F.lit(True)))
    coarse_blocks = probes.selectExpr(
        *keys, f"shiftright(_block, {max_level} - _level) AS _stretch"
    ).distinct()
    bucketed = events.selectExpr(
        *keys, "value AS _value", "unix_micros(time) AS _at"
    ).dropna()
    bucketed = bucketed.withColumn("_stretch", F.shiftright("_at", max_level))
    candidates = null_safe_join(
        bucketed, coarse_blocks, [*keys, "_stretch"], "left_semi"
    )
    event_segments = split_segments(
        candidates.selectExpr("*", f"explode(sequence(0, {max_level})) AS _level"),
        "_at",
        "_at",
    )
    matched = null_safe_join(
        event_segments,
        probes.select(*segment_keys).distinct(),
        segment_keys,
        "left_semi",
    )

    ordered = OrderedFrame.of(
        probes.unionByName(matched, allowMissingColumns=True),
        segment_keys,
        ["_reach", "_is_probe"],
    )
    segment_minima = ordered.running(_least=running_min("_value")).rows.filter(
        "_is_probe"
    )
    return segment_minima.groupBy(*ranges.columns).agg(F.min("_least").alias(name))
