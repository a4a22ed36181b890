"""User positions and profit and loss (PnL), derived from fills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.values import sql_columns
from tickwarden.operators.joins import null_safe_join
from tickwarden.plans.market.trades import valid_fills
from tickwarden.plans.risk.orders import read_user_fills
from tickwarden.sources.feeds import TRADES


def closing_positions(fills: DataFrame, trades: DataFrame) -> DataFrame:
    """Compute each user's end-of-day net position per symbol, for every day they traded it.

    `exposure` marks the position to market at the closing price, and `profit` adds the cumulative net cash
    flow from fills. Holdings before the first fill are unknown and assumed to be zero.
    """
    event_day = F.to_date("event_time").alias("event_day")
    signed_qty = "if(side = 'BUY', quantity, -quantity)"
    daily_totals = fills.groupBy("user_id", "symbol", event_day).agg(
        *sql_columns(
            "count(*) AS fills",
            f"sum({signed_qty}) AS net_bought",
            f"sum({signed_qty} * price) AS paid",
        )
    )
    # There is one row per user, symbol and day, so window partitions stay small even for market makers.
    window = "OVER (PARTITION BY user_id, symbol ORDER BY event_day)"
    positions = daily_totals.selectExpr(
        "* EXCEPT (paid)",
        f"sum(net_bought) {window} AS position",
        f"sum(paid) {window} AS cost",
    )
    close_price = F.expr("max_by(price, struct(event_time, event_id)) AS close_price")
    daily_closes = valid_fills(trades).groupBy("symbol", event_day).agg(close_price)
    return null_safe_join(positions, daily_closes, ["symbol", "event_day"]).selectExpr(
        "* EXCEPT (cost)",
        "position * close_price AS exposure",
        "position * close_price - cost AS profit",
    )


def daily_user_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's position, exposure and profit per symbol at the end of each trading day."""
    return closing_positions(
        read_user_fills(spark, data_dir), TRADES.read(spark, data_dir)
    )
