"""Data retention: fact rows expire after 30 days and telemetry after 72 hours."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.times import DAY, HOUR, get_time_bounds
from tickwarden.sinks.layout import by_day, by_month
from tickwarden.sinks.table import Table
from tickwarden.sources.feeds import FEEDS, TRADES
from tickwarden.workspace import new_scratch_path, run_concurrently

FACT_RETENTION = 30 * DAY
TELEMETRY_RETENTION = 72 * HOUR
FACT_TABLES = (
    "trades",
    "user_orders",
    "book_updates",
    "frontend_actions",
    "fund_transfers",
    "social_posts",
)
TELEMETRY_TABLES = ("log_records", "trace_spans", "metric_points")
RETENTION_PERIODS = dict.fromkeys(FACT_TABLES, FACT_RETENTION) | dict.fromkeys(
    TELEMETRY_TABLES, TELEMETRY_RETENTION
)
REPORT_SCHEMA = (
    "table_name string, event_day date, rows_kept bigint, rows_expired bigint"
)


def expire_tables(
    spark: SparkSession,
    tables: Mapping[str, Table],
    as_of: datetime,
    retention_periods: Mapping[str, timedelta] = RETENTION_PERIODS,
) -> DataFrame:
    """Delete rows whose retention period has elapsed at `as_of` from time-partitioned tables.

    Returns retained and expired row counts per table and day. Tables without a retention period are skipped.
    """
    tasks = [
        partial(
            _delete_expired_rows, name, tables[name], as_of - retention_periods[name]
        )
        for name in tables
        if name in retention_periods
    ]
    return spark.createDataFrame(
        [row for report_rows in run_concurrently(spark, tasks) for row in report_rows],
        REPORT_SCHEMA,
    )


def _delete_expired_rows(name: str, table: Table, cutoff: datetime) -> list[tuple]:
    """Atomically drop partitions that are fully expired at `cutoff` and rewrite the partially expired one."""
    if table.layout.time is None:
        raise ValueError(f"{name} is not partitioned by time")
    event_time = F.expr(table.layout.time)
    event_day = F.to_date(event_time).alias("day")
    daily_counts = (
        table.read()
        .groupBy(event_day, F.expr(table.layout.expression).alias("partition"))
        .agg(F.count("*").alias("rows"), F.count_if(event_time <= cutoff).alias("due"))
        .collect()
    )
    affected_partitions = {row.partition for row in daily_counts if row.due}
    if affected_partitions:
        partitions_to_rewrite = affected_partitions & {
            row.partition for row in daily_counts if row.due < row.rows
        }
        table.replace(
            table.read(partitions_to_rewrite).filter(event_time > cutoff),
            affected_partitions,
        )
        table.release()
    retained_counts = dict(table.read().groupBy(event_day).count().collect())
    return [
        (
            name,
            row.day,
            retained_counts.get(row.day, 0),
            row.rows - retained_counts.get(row.day, 0),
        )
        for row in daily_counts
    ]


def apply_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention to stored copies of the feeds as of the latest trade, and report what expired."""
    scratch_dir = new_scratch_path(spark, "retention")

    def copy_feed_to_table(name: str) -> Table:
        feed = FEEDS[name]
        partitioning = by_month if name in FACT_TABLES else by_day
        table = Table(spark, f"{scratch_dir}/{name}", partitioning(feed.time))
        table.append(feed.read(spark, data_dir))
        return table

    tables = dict(
        zip(
            RETENTION_PERIODS,
            run_concurrently(
                spark, [partial(copy_feed_to_table, name) for name in RETENTION_PERIODS]
            ),
        )
    )
    _, latest_trade_time = get_time_bounds(TRADES.read(spark, data_dir), "event_time")
    return expire_tables(spark, tables, latest_trade_time)
