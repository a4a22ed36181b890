"""Fill attribution and reconciliation, current order state, and open order exposure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.values import is_finite, sql_columns
from tickwarden.operators.joins import null_safe_join
from tickwarden.plans.ingest.order_events import parse_order_events
from tickwarden.plans.market.trades import valid_fills
from tickwarden.plans.risk.accounts import current_accounts
from tickwarden.sinks.layout import by_day, partition_by_hash
from tickwarden.sinks.merge import insert_new, upsert
from tickwarden.sinks.table import Batch, Table
from tickwarden.sources.broker import ORDER_CANCEL_TOPIC
from tickwarden.sources.feeds import (
    RAW_MESSAGES,
    TRADES,
    USER_ACCOUNTS,
    USER_ORDERS,
    Source,
)
from tickwarden.sources.messages import deduplicate_messages
from tickwarden.streaming.runner import DEFAULT_RUN_OPTIONS, Pace, run_once, run_stream

# Consecutive order IDs share a bucket, so a batch of recent orders reads only a few buckets.
ORDER_IDS_PER_RUN = 1_000_000
STATE_COLUMNS = ("user_id", "symbol", "side", "quantity", "filled_quantity", "status")


def user_fills(trades: DataFrame, orders: DataFrame) -> DataFrame:
    """Deduplicate valid fills and add the `user_id` from each order's first event. Unmatched fills are dropped."""
    fills = (
        valid_fills(trades)
        .filter("order_id IS NOT NULL")
        .drop("metadata", "received_at")
        .distinct()
    )
    order_owners = orders.groupBy("order_id").agg(
        F.expr("min_by(user_id, struct(event_time, event_id)) AS user_id")
    )
    return null_safe_join(fills, order_owners, ["order_id"], "inner")


def read_user_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trade and order feeds under `data_dir` and return their `user_fills`."""
    return user_fills(TRADES.read(spark, data_dir), USER_ORDERS.read(spark, data_dir))


def reconcile_fills(
    orders: DataFrame, trades: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Find orders whose reported and executed quantities differ, and classify each reconciliation break."""
    max_filled = F.max(F.when(is_finite("filled_quantity"), F.col("filled_quantity")))
    reported = orders.groupBy("order_id").agg(
        F.coalesce(max_filled, F.lit(0.0)).alias("reported_quantity")
    )
    fills = (
        valid_fills(trades)
        .filter("order_id IS NOT NULL")
        .select("event_id", "order_id", "quantity")
        .distinct()
    )
    executed = fills.groupBy("order_id").agg(
        *sql_columns("sum(quantity) AS executed_quantity", "count(*) AS fills")
    )
    joined = reported.join(executed, "order_id", "full").fillna(
        0, ["executed_quantity", "fills"]
    )
    return joined.selectExpr(
        "order_id",
        f"""CASE WHEN reported_quantity IS NULL THEN 'unknown_order'
                 WHEN reported_quantity - executed_quantity > {tolerance}D THEN 'missing_trades'
                 WHEN executed_quantity - reported_quantity > {tolerance}D THEN 'unreported_fills'
            END AS break_kind""",
        "reported_quantity",
        "executed_quantity",
        "fills",
    ).filter("break_kind IS NOT NULL")


def leverage_exposure(events: DataFrame, account_changes: DataFrame) -> DataFrame:
    """Sum margin and notional of uncancelled futures orders per user and symbol, and count leverage breaches."""
    terms_expr = "struct(user_id, symbol, leverage, margin_amount, engine_price * engine_amount AS notional)"
    events_with_id = events.filter("order_id != ''")
    orders = events_with_id.groupBy("order_id").agg(
        *sql_columns(
            f"min_by({terms_expr}, message_id) AS terms",
            f"bool_or(topic = '{ORDER_CANCEL_TOPIC}') AS canceled",
        )
    )
    leverage_limits = current_accounts(account_changes).selectExpr(
        "user_id", "risk_config.max_leverage AS allowed"
    )
    with_limits = null_safe_join(
        orders.filter("NOT canceled").select("terms.*"), leverage_limits, ["user_id"]
    )
    return with_limits.groupBy("user_id", "symbol").agg(
        *sql_columns(
            "count(*) AS open_orders",
            "sum(margin_amount) AS margin",
            "sum(notional) AS notional",
            "max(leverage) AS top_leverage",
            "max(allowed) AS allowed_leverage",
            "count_if(leverage > allowed) AS over_limit",
        )
    )


def _event_states(events: DataFrame) -> DataFrame:
    """Convert each event to an order state row based on that event alone."""
    return events.selectExpr(
        "order_id",
        *STATE_COLUMNS,
        "event_time AS created_at",
        "event_time AS updated_at",
        "1L AS event_count",
        "(status IN ('NEW', 'PARTIALLY_FILLED')) IS TRUE AS is_open",
        "event_id AS last_event_id",
    )


def _merge_states(states: DataFrame) -> DataFrame:
    state_struct = F.struct(
        *states.drop("order_id", "created_at", "event_count").columns
    )
    merged = states.groupBy("order_id").agg(
        F.max_by(state_struct, F.struct("updated_at", "last_event_id")).alias("last"),
        *sql_columns(
            "min(created_at) AS created_at", "sum(event_count) AS event_count"
        ),
    )
    return merged.select("*", "last.*").select(*states.columns)


def stream_order_state(
    spark: SparkSession,
    source: Source | str,
    target: str,
    checkpoint: str,
    pace: Pace = DEFAULT_RUN_OPTIONS,
    buckets: int = 1024,
) -> DataFrame:
    """Upsert order events into `target/orders`, one row per order, and return that table."""
    events_table = Table(spark, f"{target}/events", by_day("event_time", "event_time"))
    orders_table = Table(
        spark,
        f"{target}/orders",
        partition_by_hash(
            f"order_id div {ORDER_IDS_PER_RUN}", "order_id", buckets=buckets
        ),
    )

    def process_batch(events: DataFrame, batch: Batch) -> None:
        insert_new(events_table, events, USER_ORDERS.identity, batch)
        upsert(
            orders_table,
            _event_states(events_table.added_by(batch)),
            ["order_id"],
            _merge_states,
            batch,
        )

    events = USER_ORDERS.stream(spark, source).select(
        "event_id", "event_time", "order_id", *STATE_COLUMNS
    )
    run_stream(events, process_batch, checkpoint, pace)
    return orders_table.read().drop("last_event_id")


def upsert_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all order events and return the current state of each order."""
    return run_once(stream_order_state, spark, USER_ORDERS.location(data_dir))


def reconcile_order_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the order feed against the trade feed and return mismatched orders."""
    return reconcile_fills(
        USER_ORDERS.read(spark, data_dir), TRADES.read(spark, data_dir)
    )


def open_leverage_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute open futures exposure per user and symbol, and count orders above the user's leverage limit."""
    events = parse_order_events(
        deduplicate_messages(RAW_MESSAGES.read(spark, data_dir))
    )
    return leverage_exposure(events, USER_ACCOUNTS.read(spark, data_dir))
