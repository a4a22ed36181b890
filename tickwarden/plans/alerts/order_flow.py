"""Alerts for users with abnormally high order placement, cancellation or execution rates."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.times import MINUTE, window_start
from tickwarden.functions.values import sql_columns
from tickwarden.operators.ordered import running_sum
from tickwarden.operators.projection import union_by_name
from tickwarden.operators.selection import earliest_per_key
from tickwarden.operators.temporal import with_trailing_aggregates
from tickwarden.plans.ingest.order_events import parse_order_events
from tickwarden.plans.market.trades import valid_fills
from tickwarden.plans.risk.orders import ORDER_IDS_PER_RUN, user_fills
from tickwarden.sinks.layout import partition_by_hash
from tickwarden.sinks.merge import insert_new, replace_rows, read_matching_keys, upsert
from tickwarden.sinks.table import Batch, Table
from tickwarden.sources.broker import ORDER_CANCEL_TOPIC
from tickwarden.sources.feeds import RAW_MESSAGES, TRADES, USER_ORDERS, Source
from tickwarden.sources.messages import read_message_stream
from tickwarden.streaming.runner import DEFAULT_RUN_OPTIONS, Pace, run_once, run_stream
from tickwarden.streaming.views import WindowedView
from tickwarden.workspace import materialize

ORDER_ID_LAYOUT = partition_by_hash(
    f"order_id div {ORDER_IDS_PER_RUN}", "order_id", buckets=1024
)


def order_velocity_view(
    max_orders: int = 10, width: timedelta = MINUTE
) -> WindowedView:
    """Build a view of new orders whose user placed more than `max_orders` in the trailing `width`."""

    def select_new_orders(orders: DataFrame) -> DataFrame:
        return orders.filter("status = 'NEW'").select(
            "event_id", "user_id", "order_id", "event_time"
        )

    def detect_high_velocity(new_orders: DataFrame) -> DataFrame:
        counts = with_trailing_aggregates(
            new_orders,
            ["user_id"],
            "event_time",
            width,
            recent_orders=running_sum("1L"),
        )
        return counts.filter(F.col("recent_orders") > max_orders)

    return WindowedView(
        select=select_new_orders,
        identity=USER_ORDERS.identity,
        summarize=detect_high_velocity,
        keys=["user_id"],
        result_time="event_time",
        block=width,
        blocks_back=1,
    )


def aggressive_cancels_view(
    min_cancels: int = 5, min_ratio: float = 0.75, width: timedelta = 5 * MINUTE
) -> WindowedView:
    """Build a view of windows where a user's futures cancels reach `min_cancels` and `min_ratio` of their creates."""

    def select_order_actions(messages: DataFrame) -> DataFrame:
        return (
            parse_order_events(messages)
            .filter("order_id != ''")
            .select(
                "user_id",
                window_start("event_time", width),
                "order_id",
                (F.col("topic") == ORDER_CANCEL_TOPIC).alias("is_cancel"),
            )
        )

    def detect_aggressive_cancels(actions: DataFrame) -> DataFrame:
        counts = actions.groupBy("user_id", "window_start").agg(
            *sql_columns(
                "count_if(NOT is_cancel) AS created", "count_if(is_cancel) AS canceled"
            )
        )
        flagged = counts.filter(
            F.col("canceled")
            >= F.greatest(F.lit(min_cancels), min_ratio * F.col("created"))
        )
        return flagged.withColumn("cancel_ratio", F.try_divide("canceled", "created"))

    # Deduplicate by order rather than by message so that producer retries are also counted only once.
    return WindowedView(
        select=select_order_actions,
        identity=["user_id", "window_start", "order_id", "is_cancel"],
        summarize=detect_aggressive_cancels,
        keys=["user_id"],
        fact_time="window_start",
        block=width,
    )


def excessive_executions_view(
    max_fills: int = 20, width: timedelta = 5 * MINUTE, slide: timedelta = MINUTE
) -> WindowedView:
    """Build a view over `user_fills` of the sliding windows in which a user has more than `max_fills` fills."""
    if width % slide:
        raise ValueError(
            "the width of the sliding window must be a multiple of its step"
        )

    def select_fills(fills: DataFrame) -> DataFrame:
        return fills.selectExpr(
            "event_id",
            "user_id",
            "event_time",
            "symbol",
            "taker",
            "price * quantity AS notional",
        )

    def detect_excessive_fills(fills: DataFrame) -> DataFrame:
        # Pre-aggregate fills per slide interval before expanding them into overlapping windows.
        subtotals = fills.groupBy(
            "user_id", "symbol", window_start("event_time", slide).alias("step")
        ).agg(
            *sql_columns(
                "count(*) AS fills",
                "count_if(taker) AS taker_fills",
                "sum(notional) AS notional",
            )
        )
        sliding_window = F.window(
            "step",
            f"{width.total_seconds()} seconds",
            f"{slide.total_seconds()} seconds",
        )
        window_totals = subtotals.groupBy(
            "user_id", sliding_window.start.alias("window_start")
        ).agg(
            *sql_columns(
                "sum(fills) AS fills",
                "sum(taker_fills) AS taker_fills",
                "count(DISTINCT symbol) AS symbols",
                "sum(notional) AS notional",
            )
        )
        return window_totals.filter(F.col("fills") > max_fills)

    return WindowedView(
        select=select_fills,
        identity=TRADES.identity,
        summarize=detect_excessive_fills,
        keys=["user_id"],
        block=width,
        blocks_ahead=1,
    )


def stream_order_velocity(
    spark: SparkSession,
    source: Source | str,
    target: str,
    checkpoint: str,
    pace: Pace = DEFAULT_RUN_OPTIONS,
    **limits,
) -> DataFrame:
    """Incrementally maintain `order_velocity_view(**limits)` under `target` and return its results."""
    return order_velocity_view(**limits).run(
        USER_ORDERS.stream(spark, source), target, checkpoint, pace
    )


def stream_aggressive_cancels(
    spark: SparkSession,
    source: Source | str,
    target: str,
    checkpoint: str,
    pace: Pace = DEFAULT_RUN_OPTIONS,
    **limits,
) -> DataFrame:
    """Incrementally maintain `aggressive_cancels_view(**limits)` under `target` and return its results."""
    return aggressive_cancels_view(**limits).run(
        read_message_stream(spark, source), target, checkpoint, pace
    )


def stream_excessive_executions(
    spark: SparkSession,
    source: Source | str,
    orders: Source | str,
    target: str,
    checkpoint: str,
    pace: Pace = DEFAULT_RUN_OPTIONS,
    **limits,
) -> DataFrame:
    """Incrementally maintain `excessive_executions_view(**limits)` under `target` and return its results.

    Trades and `orders` may arrive out of order. Fills are stored by order ID and attributed to a user once the
    order's first event is known. They are reassigned if an earlier event arrives later with a different user.
    """
    state = excessive_executions_view(**limits).open(spark, target)
    fills, owners = (
        Table(spark, f"{target}/{name}", ORDER_ID_LAYOUT)
        for name in ("fills", "owners")
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        insert_new(
            fills,
            batch_df.dropna(subset=["fill"]).select("fill.*"),
            TRADES.identity,
            batch,
        )
        upsert(
            owners,
            batch_df.dropna(subset=["event"]).select("event.*"),
            ["order_id"],
            _first_event_per_order,
            batch,
        )
        if not state.results.exists:
            state.facts.append(
                state.view.select(user_fills(fills.read(), owners.read())), batch
            )
            state.results.append(state.view.summarize(state.facts.read()), batch)
        elif not state.results.holds(batch):
            affected_order_ids = (
                fills.added_by(batch)
                .select("order_id")
                .union(owners.added_by(batch).select("order_id"))
            )
            affected_fills = materialize(
                read_matching_keys(fills, affected_order_ids, ["order_id"])
            )
            new_facts = state.view.select(
                user_fills(
                    affected_fills,
                    read_matching_keys(owners, affected_fills, ["order_id"]),
                )
            )
            replace_rows(
                state.facts,
                read_matching_keys(state.facts, affected_fills, TRADES.identity),
                new_facts,
                batch,
            )
            changed_facts = state.facts.added_by(batch).union(
                state.facts.removed_by(batch)
            )
            state.view.refresh(changed_facts, state.facts, state.results, batch)

    fill_stream = (
        valid_fills(TRADES.stream(spark, source))
        .dropna(subset=["order_id"])
        .drop("metadata", "received_at")
    )
    order_stream = USER_ORDERS.stream(spark, orders).selectExpr(
        "struct(order_id, user_id, event_time, event_id) AS event"
    )
    run_stream(
        union_by_name([fill_stream.selectExpr("struct(*) AS fill"), order_stream]),
        process_batch,
        checkpoint,
        pace,
    )
    return state.results.read()


def _first_event_per_order(events: DataFrame) -> DataFrame:
    return earliest_per_key(events, ["order_id"], ["event_time", "event_id"])


def order_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose user placed more than ten new orders in the trailing minute."""
    return run_once(stream_order_velocity, spark, USER_ORDERS.location(data_dir))


def aggressive_cancels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute windows where a user has at least five cancels and a cancel-to-create ratio of 75% or more."""
    return run_once(stream_aggressive_cancels, spark, RAW_MESSAGES.location(data_dir))


def excessive_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sliding five-minute windows in which a user has more than twenty fills."""
    return run_once(
        stream_excessive_executions,
        spark,
        TRADES.location(data_dir),
        USER_ORDERS.location(data_dir),
    )
