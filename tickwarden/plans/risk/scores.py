"""Risk scores from 0 to 100 for the user and token dashboards."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.operators.projection import union_by_name
from tickwarden.plans.alerts.account_takeover import suspect_withdrawals
from tickwarden.plans.alerts.liquidity import liquidity_drops
from tickwarden.plans.market.trades import TOKEN_SYMBOL_EXPR, taker_trades
from tickwarden.plans.risk.orders import read_user_fills
from tickwarden.plans.risk.profiles import daily_profiles
from tickwarden.plans.risk.wash_trading import self_match_counts
from tickwarden.plans.social.labels import harmonize_labels
from tickwarden.sinks.layout import partition_by_hash, by_month
from tickwarden.sinks.table import Table
from tickwarden.sources.feeds import (
    BOOK_UPDATES,
    FRONTEND_ACTIONS,
    FUND_TRANSFERS,
    SOCIAL_POSTS,
    TRADES,
    USER_ORDERS,
)
from tickwarden.workspace import materialize, new_scratch_path

USER_WEIGHTS = {
    "cancel_share": 0.5,
    "outflow_share": 0.4,
    "self_matches": 0.25,
    "new_ip_withdrawals": 1.0,
}
TOKEN_WEIGHTS = {"negative_share": 0.8, "price_range": 4.0, "liquidity_alerts": 0.15}
USER_SCORES_LAYOUT = partition_by_hash("user_id", "user_id")
TOKEN_SCORES_LAYOUT = by_month("timestamp(event_day)", "token_symbol", "event_day")


def risk_score(weights: Mapping[str, float]) -> Column:
    """Return `100 * (1 - exp(-x))`, where x is the weighted sum of non-negative signals.

    The score is 0 only when all signals are 0, increases with each signal, and never exceeds 100.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(f"every weight must be a positive number: {dict(weights)}")
    weighted_sum = sum(
        F.col(signal) * float(weight) for signal, weight in weights.items()
    )
    return 100 * F.abs(F.expm1(-weighted_sum))


def user_totals(
    orders: DataFrame, fills: DataFrame, transfers: DataFrame, actions: DataFrame
) -> DataFrame:
    """Aggregate daily profile totals, `active_days` and the `USER_WEIGHTS` signals per active user."""
    fills = materialize(fills)
    metrics = union_by_name(
        [
            daily_profiles(orders, fills, transfers, actions).selectExpr(
                "* EXCEPT (event_day)", "1 AS active_days"
            ),
            self_match_counts(fills).select("user_id", "self_matches"),
            suspect_withdrawals(actions, transfers).selectExpr(
                "user_id", "alerts AS new_ip_withdrawals"
            ),
        ]
    )
    sum_exprs = [
        F.expr(f"nvl(sum({name}), 0) AS {name}")
        for name in metrics.drop("user_id").columns
    ]
    totals = metrics.groupBy("user_id").agg(*sum_exprs)
    return totals.selectExpr(
        "*",
        "nvl(try_divide(orders_canceled, orders_placed + orders_canceled), 0) AS cancel_share",
        "nvl(try_divide(withdrawn_usd, withdrawn_usd + deposited_usd), 0) AS outflow_share",
    )


def read_user_activity(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Read orders, user fills, transfers and frontend actions from `data_dir`."""
    return (
        USER_ORDERS.read(spark, data_dir),
        read_user_fills(spark, data_dir),
        FUND_TRANSFERS.read(spark, data_dir),
        FRONTEND_ACTIONS.read(spark, data_dir),
    )


def token_signals(
    posts: DataFrame, trades: DataFrame, book_updates: DataFrame
) -> DataFrame:
    """Compute the negative post share, maximum price range and liquidity alert count per token and day."""
    join_keys = ["token_symbol", "event_day"]
    token = F.expr(f"{TOKEN_SYMBOL_EXPR} AS token_symbol")
    day = F.expr("to_date(event_time) AS event_day")
    negative_shares = (
        harmonize_labels(posts)
        .filter("label IS NOT NULL AND token_symbol != ''")
        .distinct()
        .groupBy("token_symbol", day)
        .agg(F.expr("count_if(label = 'NEG') / count(*) AS negative_share"))
    )
    price_ranges = (
        taker_trades(trades)
        .groupBy("symbol", day)
        .agg(F.expr("(max(price) - min(price)) / min(price) AS price_range"))
        .groupBy(token, "event_day")
        .agg(F.max("price_range").alias("price_range"))
    )
    alert_counts = (
        liquidity_drops(book_updates)
        .groupBy(token, F.to_date("window_start").alias("event_day"))
        .agg(F.count("*").alias("liquidity_alerts"))
    )
    return (
        negative_shares.join(price_ranges, join_keys, "full")
        .join(alert_counts, join_keys, "full")
        .fillna(0)
    )


def build_user_scores(
    spark: SparkSession,
    data_dir: str,
    target: str,
    weights: Mapping[str, float] = USER_WEIGHTS,
) -> DataFrame:
    """Overwrite the user score table at `target` and return its contents."""
    score = risk_score(weights).alias("risk_score")
    table = Table(spark, target, USER_SCORES_LAYOUT)
    table.replace(
        user_totals(*read_user_activity(spark, data_dir)).select(
            "user_id", *USER_WEIGHTS, score
        )
    )
    return table.read()


def build_token_scores(
    spark: SparkSession,
    data_dir: str,
    target: str,
    weights: Mapping[str, float] = TOKEN_WEIGHTS,
) -> DataFrame:
    """Overwrite the token score table at `target` and return its contents."""
    score = risk_score(weights).alias("risk_score")
    signals = token_signals(
        *(feed.read(spark, data_dir) for feed in (SOCIAL_POSTS, TRADES, BOOK_UPDATES))
    )
    table = Table(spark, target, TOKEN_SCORES_LAYOUT)
    table.replace(signals.select("*", score))
    return table.read()


def user_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's risk from cancellations, fund outflow, self-matches and suspicious withdrawals."""
    return build_user_scores(spark, data_dir, new_scratch_path(spark, "user_scores"))


def token_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each token's daily risk from negative sentiment, price range and liquidity alerts."""
    return build_token_scores(spark, data_dir, new_scratch_path(spark, "token_scores"))
