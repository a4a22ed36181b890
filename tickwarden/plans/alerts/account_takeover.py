"""Account takeover detection: a login from a new IP address followed shortly by a large withdrawal."""

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwarden.functions.times import (
    DAY,
    HOUR,
    interval_sql,
    seconds_between,
    window_start,
)
from tickwarden.functions.values import sql_columns
from tickwarden.operators.joins import null_safe_join, salted_join
from tickwarden.operators.ordered import OrderedFrame, running_sum
from tickwarden.operators.projection import union_by_name
from tickwarden.operators.selection import top_n_per_key
from tickwarden.plans.risk.activity import (
    LARGE_WITHDRAWAL_USD,
    large_withdrawals,
    logins,
)
from tickwarden.sinks.layout import partition_by_hash
from tickwarden.sinks.merge import diff_rows, insert_new, read_matching_keys, upsert
from tickwarden.sinks.table import Batch, Table
from tickwarden.sources.feeds import FRONTEND_ACTIONS, FUND_TRANSFERS, Source
from tickwarden.streaming.runner import DEFAULT_RUN_OPTIONS, Pace, run_once, run_stream
from tickwarden.streaming.views import WindowedView
from tickwarden.workspace import materialize

USER_IP_KEYS = ("user_id", "client_ip")
IP_USAGE_KEYS = (*USER_IP_KEYS, "window_start")
IP_USAGE_LAYOUT = partition_by_hash("user_id", "user_id")


@dataclass(frozen=True)
class TakeoverRule:
    """Fires on a withdrawal of at least `min_usd` less than `within` after a login from a new IP.

    An IP is new if the user has not used it in the lookback period `memory` and has used a different IP before.
    """

    min_usd: float = LARGE_WITHDRAWAL_USD
    within: timedelta = HOUR
    memory: timedelta = 30 * DAY

    def events(self, actions: DataFrame, transfers: DataFrame) -> DataFrame:
        """Union logins and large withdrawals, in batch or streaming mode. Only logins have a `client_ip`."""
        withdrawals = large_withdrawals(transfers, self.min_usd).select(
            "transfer_id", "user_id", "event_time", "usd_value"
        )
        return (
            logins(actions)
            .dropna()
            .unionByName(withdrawals.dropna(), allowMissingColumns=True)
        )

    def alerts(self, events: DataFrame, new_ips: DataFrame) -> DataFrame:
        """Return one row per login matching `new_ips` and subsequent large withdrawal. `events` must be distinct."""
        next_window = window_start(
            f"login_time + {interval_sql(self.within)}", self.within
        )
        new_logins = (
            _new_ip_logins(events, new_ips)
            .selectExpr(
                "event_id AS login_event_id", *USER_IP_KEYS, "event_time AS login_time"
            )
            .withColumn(
                "window",
                F.explode(
                    F.array(window_start("login_time", self.within), next_window)
                ),
            )
        )
        withdrawals = (
            events.filter("transfer_id IS NOT NULL")
            .selectExpr(
                "transfer_id", "user_id", "event_time AS withdrawal_time", "usd_value"
            )
            .withColumn("window", window_start("withdrawal_time", self.within))
        )
        return (
            salted_join(new_logins, withdrawals, ["user_id", "window"])
            .filter(
                f"withdrawal_time >= login_time AND withdrawal_time < login_time + {interval_sql(self.within)}"
            )
            .select(
                "login_event_id",
                "transfer_id",
                *USER_IP_KEYS,
                "login_time",
                "withdrawal_time",
                "usd_value",
            )
            .withColumn("gap_seconds", seconds_between("login_time", "withdrawal_time"))
        )

    def uses(self, events: DataFrame) -> DataFrame:
        """Return one IP usage row per login, in tumbling windows of length `memory`, for `_merge_ip_usage`.

        Only an IP's first login in a window can be new, so its first and last timestamps are sufficient.
        """
        all_logins = events.filter("client_ip IS NOT NULL").withColumn(
            "last_time", F.col("event_time")
        )
        return all_logins.select(
            *USER_IP_KEYS,
            window_start("event_time", self.memory),
            "event_time",
            "last_time",
        )

    def arrivals(self, ip_usage: DataFrame) -> DataFrame:
        """Return the user, IP and `event_time` of new-IP logins, given each user's full merged IP usage history."""
        last_seen = F.lag("last_time").over(
            Window.partitionBy(*USER_IP_KEYS).orderBy("window_start")
        )
        candidates = ip_usage.withColumn("last_use", last_seen).filter(
            f"last_use IS NULL OR event_time > last_use + {interval_sql(self.memory)}"
        )
        # A user's first two IPs are enough to tell whether they have used a different IP before.
        first_two = top_n_per_key(
            candidates.filter("last_use IS NULL"),
            ["user_id"],
            ["event_time", "client_ip"],
            2,
            "place",
        )
        earliest_ips = first_two.groupBy("user_id").agg(
            F.expr("collect_list(struct(client_ip, event_time)) AS origins")
        )
        new_ips = null_safe_join(candidates, earliest_ips, ["user_id"], "inner").filter(
            "exists(origins, origin -> origin.client_ip != client_ip AND origin.event_time < event_time)"
        )
        return new_ips.select(*USER_IP_KEYS, "event_time")


def _new_ip_logins(events: DataFrame, new_ips: DataFrame) -> DataFrame:
    return null_safe_join(
        events.filter("client_ip IS NOT NULL"),
        new_ips,
        [*USER_IP_KEYS, "event_time"],
        "left_semi",
    )


def _merge_ip_usage(uses: DataFrame) -> DataFrame:
    return uses.groupBy(*IP_USAGE_KEYS).agg(
        *sql_columns("min(event_time) AS event_time", "max(last_time) AS last_time")
    )


DEFAULT_RULE = TakeoverRule()


def suspect_withdrawals(
    actions: DataFrame, transfers: DataFrame, rule: TakeoverRule = DEFAULT_RULE
) -> DataFrame:
    """Evaluate the rule over full tables and return the flagged withdrawals, each with its `alerts` count.

    Each new-IP login adds 1 when it occurs and subtracts 1 when it expires, so a running sum counts
    login-withdrawal pairs without joining them.
    """
    events = rule.events(actions, transfers).distinct()
    delta_expr = f"stack(2, event_time, 1L, event_time + {interval_sql(rule.within)}, -1L) AS (event_time, change)"
    deltas = _new_ip_logins(
        events, rule.arrivals(_merge_ip_usage(rule.uses(events)))
    ).selectExpr("user_id", delta_expr)
    timeline = union_by_name([deltas, events.filter("transfer_id IS NOT NULL")])
    running_counts = (
        OrderedFrame.of(timeline, ["user_id"], ["event_time", "transfer_id"])
        .running(alerts=running_sum("change"))
        .rows
    )
    flagged = running_counts.filter("transfer_id IS NOT NULL AND alerts > 0")
    return flagged.select("transfer_id", "user_id", "event_time", "usd_value", "alerts")


def stream_takeover_alerts(
    spark: SparkSession,
    actions: Source | str,
    transfers: Source | str,
    target: str,
    checkpoint: str,
    pace: Pace = DEFAULT_RUN_OPTIONS,
    rule: TakeoverRule = DEFAULT_RULE,
) -> DataFrame:
    """Incrementally maintain the rule's alerts under `target`. A late login can add or retract an alert.

    IP usage history is stored in `target/addresses`. A micro-batch reads stored events only for the
    hours around its own events and around logins whose new-IP status it changes.
    """
    view = WindowedView(
        identity=["event_id", "transfer_id"],
        summarize=lambda events: rule.alerts(events, rule.arrivals(usage_table.read())),
        keys=["user_id"],
        result_time="login_time",
        block=rule.within,
        blocks_ahead=1,
    )
    view_tables = view.open(spark, target)
    usage_table = Table(spark, f"{target}/addresses", IP_USAGE_LAYOUT)

    def process_batch(events: DataFrame, batch: Batch) -> None:
        insert_new(view_tables.facts, events, view.identity, batch)
        new_events = view_tables.facts.added_by(batch)
        upsert(
            usage_table, rule.uses(new_events), IP_USAGE_KEYS, _merge_ip_usage, batch
        )
        if not view_tables.results.exists:
            view_tables.results.append(view.summarize(view_tables.facts.read()), batch)
        elif not view_tables.results.holds(batch):
            current_usage = materialize(
                read_matching_keys(usage_table, new_events, ["user_id"])
            )
            previous_usage = current_usage.exceptAll(usage_table.added_by(batch)).union(
                usage_table.removed_by(batch)
            )
            new_ips = materialize(rule.arrivals(current_usage))
            affected = new_events.unionByName(
                diff_rows(rule.arrivals(previous_usage), new_ips),
                allowMissingColumns=True,
            )
            batch_view = replace(
                view,
                summarize=lambda window_events: rule.alerts(window_events, new_ips),
            )
            batch_view.refresh(affected, view_tables.facts, view_tables.results, batch)

    events = rule.events(
        FRONTEND_ACTIONS.stream(spark, actions), FUND_TRANSFERS.stream(spark, transfers)
    )
    run_stream(events, process_batch, checkpoint, pace)
    return view_tables.results.read()


def new_ip_withdrawal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return withdrawals of 10,000 USD or more within an hour of a login from a new IP."""
    sources = FRONTEND_ACTIONS.location(data_dir), FUND_TRANSFERS.location(data_dir)
    return run_once(stream_takeover_alerts, spark, *sources)
