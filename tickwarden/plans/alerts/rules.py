"""Scheduled job that evaluates all risk rules and writes to a single alert table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickwarden.functions.times import MINUTE, window_start
from tickwarden.functions.values import sql_columns
from tickwarden.operators.projection import union_by_name
from tickwarden.plans.alerts.account_takeover import TakeoverRule, suspect_withdrawals
from tickwarden.plans.alerts.liquidity import liquidity_drops
from tickwarden.plans.alerts.order_flow import order_velocity_view
from tickwarden.plans.alerts.recording import record_alerts
from tickwarden.plans.risk.orders import user_fills
from tickwarden.plans.risk.wash_trading import self_matches_per_minute
from tickwarden.plans.social.buzz import negative_spikes_view
from tickwarden.sources.feeds import (
    BOOK_UPDATES,
    FRONTEND_ACTIONS,
    FUND_TRANSFERS,
    SOCIAL_POSTS,
    TRADES,
    USER_ORDERS,
    Feed,
)
from tickwarden.workspace import new_scratch_path

ALERT_KEYS = ("rule_name", "entity_id", "window_start")


@dataclass(frozen=True)
class RiskRule:
    """A rule whose `find` takes one DataFrame per feed, plus keyword thresholds, and returns findings.

    `entity`, `time` and `value` name the finding columns used to build the alert. `findings` is a SQL
    expression for the number of findings that each row represents.
    """

    name: str
    feeds: Sequence[Feed]
    find: Callable[..., DataFrame]
    entity_type: str
    entity: str
    time: str
    value: str
    findings: str = "1"


RISK_RULES = (
    RiskRule(
        "new_ip_withdrawal_alerts",
        [FRONTEND_ACTIONS, FUND_TRANSFERS],
        lambda actions, transfers, **limits: suspect_withdrawals(
            actions, transfers, TakeoverRule(**limits)
        ),
        entity_type="user",
        entity="user_id",
        time="event_time",
        value="usd_value",
        findings="alerts",
    ),
    RiskRule(
        "self_matched_trades",
        [TRADES, USER_ORDERS],
        lambda trades, orders: self_matches_per_minute(user_fills(trades, orders)),
        entity_type="user",
        entity="user_id",
        time="window_start",
        value="notional",
        findings="self_matches",
    ),
    RiskRule(
        "order_velocity_alerts",
        [USER_ORDERS],
        lambda orders, **limits: order_velocity_view(**limits).compute(orders),
        entity_type="user",
        entity="user_id",
        time="event_time",
        value="recent_orders",
    ),
    RiskRule(
        "negative_buzz_spikes",
        [SOCIAL_POSTS],
        lambda posts, **limits: negative_spikes_view(**limits).compute(posts),
        entity_type="token",
        entity="token_symbol",
        time="window_start",
        value="negative_posts",
    ),
    RiskRule(
        "liquidity_drop_alerts",
        [BOOK_UPDATES],
        liquidity_drops,
        entity_type="symbol",
        entity="symbol",
        time="window_start",
        value="volume",
    ),
)


def run_risk_rules(
    spark: SparkSession,
    data_dir: str,
    target: str,
    rules: Sequence[RiskRule] = RISK_RULES,
    thresholds: Mapping[str, Mapping[str, object]] | None = None,
) -> DataFrame:
    """Record findings under `target` as one alert per rule, entity and minute, and return the active alerts.

    `thresholds` maps rule names to keyword arguments, e.g. `{"order_velocity_alerts": {"max_orders": 30}}`.
    """
    thresholds = thresholds or {}
    if not rules:
        raise ValueError("there are no rules to run")
    if unknown_rules := thresholds.keys() - {rule.name for rule in rules}:
        raise ValueError(
            f"thresholds are given for rules that are not run: {sorted(unknown_rules)}"
        )

    def evaluate_rule(rule: RiskRule) -> DataFrame:
        findings = rule.find(
            *(feed.read(spark, data_dir) for feed in rule.feeds),
            **thresholds.get(rule.name, {}),
        )
        return findings.selectExpr(
            f"'{rule.name}' AS rule_name",
            f"'{rule.entity_type}' AS entity_type",
            f"string({rule.entity}) AS entity_id",
            f"{rule.time} AS found_at",
            f"double({rule.value}) AS value",
            f"bigint({rule.findings}) AS findings",
        )

    alerts = (
        union_by_name(map(evaluate_rule, rules))
        .groupBy(
            "rule_name", "entity_type", "entity_id", window_start("found_at", MINUTE)
        )
        .agg(*sql_columns("sum(findings) AS findings", "max(value) AS observed"))
    )
    return record_alerts(alerts, ALERT_KEYS, target, [rule.name for rule in rules])


def evaluate_alert_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the findings of all five risk rules, aggregated by rule, entity and minute."""
    return run_risk_rules(spark, data_dir, new_scratch_path(spark, "risk_alerts"))
