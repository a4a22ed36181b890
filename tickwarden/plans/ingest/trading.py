"""Ingest trade executions and order API events into tables partitioned by month and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.values import (
    first_failed_check,
    is_non_negative,
    is_positive,
    mapped,
)
from tickwarden.sinks.layout import partition_by_month_and_day
from tickwarden.sources.feeds import TRADES, USER_ORDERS, Source
from tickwarden.streaming.ingest import (
    IngestJob,
    Route,
    select_accepted,
    build_quarantine_route,
)
from tickwarden.streaming.runner import DEFAULT_RUN_OPTIONS, Pace, run_once

# Maps each trade or order side to its stored code.
SIDE_CODES = {"BUY": 1, "SELL": 2}
ORDER_NUMERIC_COLUMNS = ("price", "quantity", "filled_quantity")

STORED_TRADES = Route(
    "trades",
    partition_by_month_and_day("event_time", "symbol", "event_time"),
    TRADES.identity,
    select_accepted(
        "event_id",
        "event_time",
        "symbol",
        "trade_id",
        "price",
        "quantity",
        "side",
        "side_code",
        "coalesce(taker, false) AS taker",
        "coalesce(order_id, 0) AS order_id",
        "coalesce(metadata, '') AS metadata",
    ),
)
STORED_ORDERS = Route(
    "user_orders",
    partition_by_month_and_day("event_time", "user_id", "event_time"),
    USER_ORDERS.identity,
    select_accepted(
        "event_id",
        "event_time",
        "user_id",
        "order_id",
        "symbol",
        "side",
        "side_code",
        "coalesce(order_type, '') AS order_type",
        *(f"coalesce({name}, 0D) AS {name}" for name in ORDER_NUMERIC_COLUMNS),
        "coalesce(status, '') AS status",
        "coalesce(metadata, '') AS metadata",
    ),
)
QUARANTINE = build_quarantine_route("event_time", ["event_id"])


def check_trades(trades: DataFrame) -> DataFrame:
    """Validate trade executions, adding `side_code` and a rejection `reason` (null if valid)."""
    checks = {
        f"{name} is not a positive number": is_positive(name)
        for name in ("price", "quantity")
    }
    return _validate_rows(trades, checks)


def check_user_orders(orders: DataFrame) -> DataFrame:
    """Validate order events, adding `side_code` and a rejection `reason`. Null numeric values are allowed."""
    checks = {
        f"{name} is negative or not finite": is_non_negative(f"nvl({name}, 0)")
        for name in ORDER_NUMERIC_COLUMNS
    }
    return _validate_rows(orders, checks)


def _validate_rows(df: DataFrame, numeric_checks: dict) -> DataFrame:
    reason = first_failed_check(
        {"side is not BUY or SELL": F.col("side").isin(*SIDE_CODES), **numeric_checks}
    )
    return df.withColumns(
        {"side_code": mapped(F.col("side"), SIDE_CODES), "reason": reason}
    )


def stream_trades(
    spark: SparkSession,
    source: Source | str,
    target: str,
    checkpoint: str,
    pace: Pace = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Stream trade executions into `target/trades` and `target/quarantine`, and return the stored trades."""
    trades_table, _ = IngestJob(TRADES, check_trades, [STORED_TRADES, QUARANTINE]).run(
        spark, source, target, checkpoint, pace
    )
    return trades_table.read()


def stream_user_orders(
    spark: SparkSession,
    source: Source | str,
    target: str,
    checkpoint: str,
    pace: Pace = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Stream order events into `target/user_orders` and `target/quarantine`, and return the stored events."""
    job = IngestJob(USER_ORDERS, check_user_orders, [STORED_ORDERS, QUARANTINE])
    orders_table, _ = job.run(spark, source, target, checkpoint, pace)
    return orders_table.read()


def ingest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate valid trade executions."""
    return run_once(stream_trades, spark, TRADES.location(data_dir))


def ingest_user_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate valid order API events, filling missing values with defaults."""
    return run_once(stream_user_orders, spark, USER_ORDERS.location(data_dir))
