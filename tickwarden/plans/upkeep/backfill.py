"""Backfill the trades table after an outage by replaying retained trade messages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.times import DAY, get_time_bounds
from tickwarden.functions.values import sql_columns
from tickwarden.plans.ingest.trading import STORED_TRADES, check_trades
from tickwarden.sinks.merge import insert_new
from tickwarden.sinks.table import Table
from tickwarden.sources.feeds import TRADES
from tickwarden.workspace import new_scratch_path

OUTAGE_LENGTH = 10 * DAY
REPLAY_OVERLAP = 7 * DAY


def load_trades(table: Table, trades: DataFrame) -> None:
    """Atomically insert the valid trades missing from the table, each into its event month's partition."""
    insert_new(table, STORED_TRADES.pick(check_trades(trades)), STORED_TRADES.identity)


def replay_trades(
    table: Table, retained_trades: DataFrame, start_time: datetime
) -> DataFrame:
    """Replay trades received at or after `start_time` into the table, and report daily row counts before and after.

    The replay is idempotent: it may overlap stored data and is safe to rerun after an interruption.
    """
    event_day = F.to_date("event_time").alias("event_day")
    stats_before = (
        table.read().groupBy(event_day).agg(F.count("*").alias("rows_before"))
    )
    load_trades(table, retained_trades.filter(F.col("received_at") >= start_time))
    stats_after = (
        table.read()
        .groupBy(event_day)
        .agg(
            *sql_columns("count(*) AS rows_after", "sum(price * quantity) AS notional")
        )
    )
    return (
        stats_after.join(stats_before, "event_day", "left")
        .fillna(0, ["rows_before"])
        .selectExpr(
            "event_day",
            "rows_before",
            "rows_after - rows_before AS rows_added",
            "rows_after",
            "notional",
        )
    )


def backfill_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a table that is missing the last ten days, replaying from a week before the outage."""
    trades = TRADES.read(spark, data_dir)
    outage_start = get_time_bounds(trades, "received_at")[1] - OUTAGE_LENGTH
    table = STORED_TRADES.table(spark, new_scratch_path(spark, "backfill"))
    load_trades(table, trades.filter(F.col("received_at") < outage_start))
    return replay_trades(table, trades, outage_start - REPLAY_OVERLAP)
