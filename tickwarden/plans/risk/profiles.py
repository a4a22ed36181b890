"""Pre-aggregated user profiles and features, so that dashboards and models need not join fact tables.

Both tables union all activity types before aggregating, which avoids join fan-out.
"""

from collections.abc import Collection
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwarden.functions.times import DAY
from tickwarden.functions.values import is_positive, sql_columns
from tickwarden.operators.projection import union_by_name
from tickwarden.plans.risk.activity import logins, placements_and_cancels, withdrawals
from tickwarden.plans.risk.orders import user_fills
from tickwarden.sinks.layout import PartitionLayout, by_day
from tickwarden.sinks.table import Table
from tickwarden.sources.feeds import (
    FRONTEND_ACTIONS,
    FUND_TRANSFERS,
    TRADES,
    USER_ORDERS,
)
from tickwarden.workspace import new_scratch_path

PROFILES_LAYOUT = by_day("timestamp(event_day)", "user_id")
FEATURES_LAYOUT = by_day("as_of", "user_id")
HISTORY_DAYS = 30


def daily_profiles(
    orders: DataFrame, fills: DataFrame, transfers: DataFrame, actions: DataFrame
) -> DataFrame:
    """Aggregate orders, fills, transfers and logins per user and active day. `fills` comes from `user_fills`."""
    valid_usd = F.when(is_positive("usd_value"), F.col("usd_value")).alias("usd")
    user_transfers = transfers.filter(
        "kind IN ('deposit', 'withdrawal') AND user_id IS NOT NULL"
    )
    activity = union_by_name(
        [
            placements_and_cancels(orders).drop("symbol").distinct(),
            fills.selectExpr("user_id", "event_time", "price * quantity AS notional"),
            user_transfers.select(
                "transfer_id", "user_id", "event_time", "kind", valid_usd
            ).distinct(),
            logins(actions).distinct().withColumn("kind", F.lit("login")),
        ]
    )
    return activity.groupBy("user_id", F.to_date("event_time").alias("event_day")).agg(
        *sql_columns(
            "count_if(is_placement) AS orders_placed",
            "count_if(NOT is_placement) AS orders_canceled",
            "count(notional) AS fills",
            "sum(nvl(notional, 0)) AS traded_notional",
            "count_if(kind = 'deposit') AS deposits",
            "sum(if(kind = 'deposit', nvl(usd, 0), 0)) AS deposited_usd",
            "count_if(kind = 'withdrawal') AS withdrawals",
            "sum(if(kind = 'withdrawal', nvl(usd, 0), 0)) AS withdrawn_usd",
            "count_if(kind = 'login') AS logins",
            "count(DISTINCT client_ip) AS login_ips",
        )
    )


def point_in_time_features(
    orders: DataFrame, transfers: DataFrame, actions: DataFrame
) -> DataFrame:
    """Compute user features as of midnight at the end of each active day, without leaking future data.

    Activity is pre-aggregated per user and day, so window partitions stay small even for the busiest user.
    """
    order_events = placements_and_cancels(orders)
    login_events = logins(actions)
    events = union_by_name(
        [
            order_events.drop("symbol").distinct(),
            withdrawals(transfers).distinct(),
            login_events.drop("client_ip")
            .distinct()
            .withColumn("is_login", F.lit(True)),
        ]
    )
    activity = union_by_name(
        [
            events.withColumn("day", F.expr("unix_date(to_date(event_time))")),
            _distinct_count_changes(order_events.filter("is_placement"), "symbol"),
            _distinct_count_changes(login_events, "client_ip"),
        ]
    )
    daily_totals = activity.groupBy("user_id", "day").agg(
        *sql_columns(
            "count(event_time) AS events",
            "count_if(is_placement AND hour(event_time) = 23) AS last_hour_orders",
            "count_if(is_placement) AS orders",
            "count_if(NOT is_placement) AS cancels",
            "sum(nvl(usd_value, 0)) AS withdrawn",
            "max(nvl(usd_value, 0)) AS largest",
            "count_if(is_login) AS logins",
            "sum(nvl(symbol_change, 0)) AS symbol_change",
            "sum(nvl(client_ip_change, 0)) AS client_ip_change",
        )
    )
    cumulative_window = "OVER (PARTITION BY user_id ORDER BY day)"
    trailing_window = (
        f"OVER (PARTITION BY user_id ORDER BY day RANGE {HISTORY_DAYS - 1} PRECEDING)"
    )
    features = daily_totals.selectExpr(
        "user_id",
        "timestamp(date_from_unix_date(day + 1)) AS as_of",
        "last_hour_orders AS orders_1h",
        "orders AS orders_1d",
        f"sum(orders) {trailing_window} AS orders_30d",
        "cancels AS cancels_1d",
        f"sum(cancels) {trailing_window} AS cancels_30d",
        f"sum(symbol_change) {cumulative_window} AS symbols_30d",
        "withdrawn AS withdrawn_usd_1d",
        f"sum(withdrawn) {trailing_window} AS withdrawn_usd_30d",
        f"max(largest) {trailing_window} AS max_withdrawal_30d",
        "logins AS logins_1d",
        f"sum(logins) {trailing_window} AS logins_30d",
        f"sum(client_ip_change) {cumulative_window} AS login_ips_30d",
        "events",
    )
    return features.filter("events > 0").drop("events")


def _distinct_count_changes(df: DataFrame, value_col: str) -> DataFrame:
    """Return +1/-1 deltas whose running sum by day is the user's rolling distinct count of `value_col`.

    A value counts from each day it is used until its next use or until it expires after `HISTORY_DAYS`.
    """
    usage_days = (
        df.selectExpr("user_id", value_col, "unix_date(to_date(event_time)) AS used")
        .dropna()
        .distinct()
    )
    next_usage_day = F.lead("used").over(
        Window.partitionBy("user_id", value_col).orderBy("used")
    )
    intervals = usage_days.withColumn(
        "ended", F.least(next_usage_day, F.col("used") + HISTORY_DAYS)
    )
    return intervals.selectExpr(
        "user_id", f"stack(2, used, 1, ended, -1) AS (day, {value_col}_change)"
    )


def build_daily_profiles(
    spark: SparkSession,
    data_dir: str,
    target: str,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Rebuild the given days (default: all) of the profile table at `target`, and return the full table."""
    orders = USER_ORDERS.read(spark, data_dir)
    orders_in_range, trades, transfers, actions = (
        _filter_date_range(feed.read(spark, data_dir), days, back=0)
        for feed in (USER_ORDERS, TRADES, FUND_TRANSFERS, FRONTEND_ACTIONS)
    )
    # A fill's order may predate the date range, so look up its user in the unfiltered orders.
    profiles = daily_profiles(
        orders_in_range, user_fills(trades, orders), transfers, actions
    )
    return _overwrite_days(profiles, target, PROFILES_LAYOUT, days)


def build_feature_store(
    spark: SparkSession,
    data_dir: str,
    target: str,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Rebuild the given `as_of` days (default: all) of the feature table at `target`, and return the full table."""
    inputs = (
        _filter_date_range(feed.read(spark, data_dir), days, back=HISTORY_DAYS)
        for feed in (USER_ORDERS, FUND_TRANSFERS, FRONTEND_ACTIONS)
    )
    return _overwrite_days(
        point_in_time_features(*inputs), target, FEATURES_LAYOUT, days
    )


def _filter_date_range(
    df: DataFrame, days: Collection[date] | None, back: int
) -> DataFrame:
    """Filter to the date range spanned by `days`, plus a lookback of `back` days."""
    if not days:
        return df
    start, end = (
        datetime.combine(day, time(), UTC)
        for day in (min(days) - back * DAY, max(days) + DAY)
    )
    return df.filter((F.col("event_time") >= start) & (F.col("event_time") < end))


def _overwrite_days(
    df: DataFrame, target: str, layout: PartitionLayout, days: Collection[date] | None
) -> DataFrame:
    table = Table(df.sparkSession, target, layout)
    if days is None:
        table.replace(df)
    else:
        filtered = df.filter(F.to_date(F.expr(layout.time)).isin(list(days)))
        table.replace(filtered, [f"{day:%Y%m%d}" for day in days])
    return table.read()


def daily_user_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily activity profile for each user."""
    return build_daily_profiles(spark, data_dir, new_scratch_path(spark, "profiles"))


def user_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's 1-hour, 1-day and 30-day features as of the end of each active day."""
    return build_feature_store(spark, data_dir, new_scratch_path(spark, "features"))
