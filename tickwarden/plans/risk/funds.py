"""Withdrawal limit breaches, linked account detection and on-chain fund tracing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.values import is_positive, sql_columns
from tickwarden.operators.components import connected_components
from tickwarden.operators.joins import null_safe_join
from tickwarden.operators.ordered import OrderedFrame, running_sum
from tickwarden.operators.reachability import earliest_arrivals
from tickwarden.plans.risk.accounts import with_account_asof
from tickwarden.plans.risk.activity import (
    LARGE_WITHDRAWAL_USD,
    large_withdrawals,
    logins,
    withdrawals,
)
from tickwarden.sources.feeds import FRONTEND_ACTIONS, FUND_TRANSFERS, USER_ACCOUNTS
from tickwarden.workspace import materialize


def limit_breaches(transfers: DataFrame, account_changes: DataFrame) -> DataFrame:
    """Find withdrawals where the user's running daily total exceeds the limit in effect at event time."""
    dated_withdrawals = (
        withdrawals(transfers).distinct().withColumn("day", F.to_date("event_time"))
    )
    running_totals = OrderedFrame.of(
        dated_withdrawals, ["user_id", "day"], ["event_time", "transfer_id"]
    ).running(day_total_usd=running_sum("usd_value"))
    with_limits = with_account_asof(
        running_totals.rows, account_changes, "event_time"
    ).selectExpr(
        "transfer_id",
        "user_id",
        "event_time",
        "usd_value",
        "day_total_usd",
        "account.risk_config.daily_withdrawal_limit AS daily_limit",
    )
    return with_limits.filter("day_total_usd > daily_limit")


def account_groups(
    actions: DataFrame, transfers: DataFrame, max_users: int = 20
) -> DataFrame:
    """Group users into connected components by shared login IPs or withdrawal addresses.

    Identifiers shared by more than `max_users` users, such as an office network or another exchange's
    wallet, are treated as public and ignored because they do not indicate common ownership.
    """
    id_cols = ["network", "address"]
    login_ips = logins(actions).selectExpr(
        "user_id", "string(NULL) AS network", "client_ip AS address"
    )
    destinations = transfers.filter("kind = 'withdrawal'").selectExpr(
        "user_id", "network", "lower(to_address)"
    )
    usages = (
        login_ips.union(destinations)
        .filter("user_id IS NOT NULL AND address != ''")
        .distinct()
    )
    user_counts = usages.groupBy(*id_cols).agg(
        *sql_columns("count(*) AS users", "min(user_id) AS first_user")
    )
    # Link each user to the identifier's lowest user ID to connect them without generating all pairs.
    shared_ids = user_counts.filter(F.col("users").between(2, max_users))
    edges = materialize(
        null_safe_join(usages, shared_ids, id_cols, "inner").selectExpr(
            "user_id AS node", "first_user"
        )
    )
    return (
        connected_components(edges)
        .join(edges.groupBy("node").count(), "node")
        .selectExpr(
            "node AS user_id",
            "component AS group_id",
            "size AS group_size",
            "count AS shared_identifiers",
        )
    )


def trace_fund_flows(
    transfers: DataFrame, min_usd: float = LARGE_WITHDRAWAL_USD
) -> DataFrame:
    """Find addresses reachable from large withdrawals, and count deposits from each since it was first reached."""
    node_keys = ["graph", "node"]
    normalized = transfers.withColumnRenamed("network", "graph").withColumns(
        {
            col_name: F.expr(f"nullif(lower({col_name}), '')")
            for col_name in ("from_address", "to_address")
        }
    )
    seeds = large_withdrawals(normalized, min_usd).selectExpr(
        "graph", "to_address AS node", "event_time AS reached_at"
    )
    edges = normalized.filter(
        (F.col("kind") == "onchain") & is_positive("amount")
    ).selectExpr(
        "graph",
        "event_time AS hop_time",
        "from_address AS node",
        "to_address AS next_node",
    )
    reachable = earliest_arrivals(seeds.dropna(), edges.dropna().distinct())

    seed_nodes = seeds.selectExpr(*node_keys, "true AS is_direct").distinct()
    deposits = normalized.filter("kind = 'deposit'").selectExpr(
        "transfer_id", "graph", "from_address AS node", "event_time"
    )
    redeposits = null_safe_join(
        deposits.distinct(), reachable, node_keys, "inner"
    ).filter("event_time >= reached_at")
    traced = reachable.join(seed_nodes, node_keys, "left").join(
        redeposits.groupBy(*node_keys).count(), node_keys, "left"
    )
    return traced.selectExpr(
        "graph AS network",
        "node AS address",
        "reached_at AS first_reached_at",
        "coalesce(is_direct, false) AS is_direct",
        "coalesce(count, 0) AS deposits_after",
    )


def withdrawal_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find withdrawals that breach the user's daily limit."""
    return limit_breaches(
        FUND_TRANSFERS.read(spark, data_dir), USER_ACCOUNTS.read(spark, data_dir)
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that are likely under common control, with their group IDs."""
    return account_groups(
        FRONTEND_ACTIONS.read(spark, data_dir), FUND_TRANSFERS.read(spark, data_dir)
    )


def follow_withdrawn_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses downstream of withdrawals of 10,000 USD or more."""
    return trace_fund_flows(FUND_TRANSFERS.read(spark, data_dir))
