"""Spoofing detection: orders placed to move the price rather than to trade."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.times import MINUTE, interval_sql
from tickwarden.functions.values import is_positive, sql_columns
from tickwarden.operators.temporal import range_join_min
from tickwarden.plans.risk.orders import read_user_fills, user_fills
from tickwarden.sources.feeds import MARGIN_ORDERS, MARGIN_TRADES, USER_ORDERS


def detect_spoofing(
    orders: DataFrame,
    fills: DataFrame,
    max_lifetime: timedelta = MINUTE,
    min_ratio: float = 2.0,
) -> DataFrame:
    """Find orders cancelled unfilled within `max_lifetime` whose user traded the opposite side while they were open.

    Each order is joined to the smallest such fill and must be at least `min_ratio` times that fill's quantity.
    """
    placement = (
        "struct(event_time AS placed_at, event_id, user_id, symbol, side, quantity)"
    )
    lifecycles = orders.groupBy("order_id").agg(
        *sql_columns(
            f"min({placement}) FILTER (WHERE status = 'NEW') AS placement",
            "min(event_time) FILTER (WHERE status = 'CANCELED') AS canceled_at",
        ),
        F.bool_or(is_positive("filled_quantity")).alias("was_filled"),
    )
    short_lived = (
        lifecycles.filter(
            f"NOT was_filled AND canceled_at <= placement.placed_at + {interval_sql(max_lifetime)}"
        )
        .select("order_id", "placement.*", "canceled_at")
        .filter(is_positive("quantity") & F.expr("placed_at <= canceled_at"))
    )
    opposite_fills = fills.selectExpr(
        "user_id",
        "symbol",
        "if(side = 'BUY', 'SELL', 'BUY') AS side",
        "event_time AS time",
        "struct(quantity, event_id) AS value",
    )
    join_keys = ["user_id", "symbol", "side"]
    matched = range_join_min(
        short_lived,
        opposite_fills,
        join_keys,
        start="placed_at",
        end="canceled_at",
        longest=max_lifetime,
        name="fill",
    )
    return matched.filter(f"quantity >= {min_ratio}D * fill.quantity").selectExpr(
        "order_id",
        *join_keys,
        "quantity",
        "placed_at",
        "canceled_at",
        "fill.event_id AS fill_event_id",
        "fill.quantity AS fill_quantity",
    )


def spoofed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find large orders cancelled within a minute, after their user got a smaller fill on the opposite side."""
    return detect_spoofing(
        USER_ORDERS.read(spark, data_dir), read_user_fills(spark, data_dir)
    )


def spoofed_margin_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run spoofing detection on the margin engine's orders."""
    orders = MARGIN_ORDERS.read(spark, data_dir)
    return detect_spoofing(
        orders, user_fills(MARGIN_TRADES.read(spark, data_dir), orders)
    )
