"""On-call noise reduction: cooldown suppression of repeated alerts, incident grouping and escalation."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.times import MINUTE, interval_sql, seconds_between
from tickwarden.functions.values import sql_columns
from tickwarden.operators.forests import resolve_roots
from tickwarden.operators.ordered import OrderedFrame, running_max, running_sum
from tickwarden.operators.percentiles import exact_percentiles
from tickwarden.operators.projection import union_by_name
from tickwarden.operators.temporal import asof_join
from tickwarden.plans.alerts.delivery import ALERT_ORDER, SUBJECT_KEYS
from tickwarden.sources.feeds import ALERT_EVENTS, Source
from tickwarden.streaming.runner import DEFAULT_RUN_OPTIONS, Pace, run_once
from tickwarden.streaming.views import ReplayedView
from tickwarden.workspace import materialize

DEFAULT_COOLDOWN = 10 * MINUTE


def apply_cooldown(
    firing_alerts: DataFrame, cooldown: timedelta = DEFAULT_COOLDOWN
) -> DataFrame:
    """Return the alerts to send, where each suppresses others with the same rule and entity for `cooldown`.

    `firing_alerts` must be distinct. Whether an alert is sent depends on the previous sent alert, but a key
    does not have to be processed in a single task. Each alert timestamp points to the first timestamp after
    its cooldown. Alerts are sent at the timestamps on the path from the key's earliest one, which pointer
    doubling finds in parallel.
    """
    if cooldown <= timedelta(0):
        raise ValueError("the cooldown must be longer than nothing")
    cooldown_sql = interval_sql(cooldown)
    alert_counts = firing_alerts.groupBy(*SUBJECT_KEYS, "emitted_at").agg(
        *sql_columns("min(alert_id) AS alert_id", "count(*) AS alerts")
    )
    # A sentinel row with no alerts, one cooldown before the first alert, marks the start of the path.
    sentinels = firing_alerts.groupBy(*SUBJECT_KEYS).agg(
        F.expr(f"min(emitted_at) - {cooldown_sql} AS emitted_at")
    )
    timeline = OrderedFrame.of(
        union_by_name([alert_counts, sentinels]), SUBJECT_KEYS, [F.desc("emitted_at")]
    )
    running_counts = timeline.running(from_here=running_sum("alerts")).rows
    linked = asof_join(
        running_counts,
        running_counts,
        SUBJECT_KEYS,
        at=f"emitted_at + {cooldown_sql}",
        order=["emitted_at"],
        name="next",
        forward=True,
    )
    nodes = linked.selectExpr(
        *SUBJECT_KEYS,
        "emitted_at AS node",
        "next.emitted_at AS parent",
        "if(alert_id IS NULL, 1L, 0L) AS weight",
        "alert_id",
        "from_here - nvl(next.from_here, 0) - 1 AS suppressed",
    )
    sent_alerts = resolve_roots(nodes, SUBJECT_KEYS).filter(
        "subtree_weight > 0 AND alert_id IS NOT NULL"
    )
    return sent_alerts.selectExpr(
        "alert_id", *SUBJECT_KEYS, "node AS emitted_at", "suppressed"
    )


def suppression_view(cooldown: timedelta = DEFAULT_COOLDOWN) -> ReplayedView:
    """Build a view of `apply_cooldown` over the alerts topic.

    A late alert triggers a replay from the last alert sent before it.
    """
    return ReplayedView(
        select=lambda alerts: alerts.filter("alert_state = 'firing'").select(
            *SUBJECT_KEYS, *ALERT_ORDER
        ),
        identity=ALERT_EVENTS.identity,
        summarize=lambda firing_alerts: apply_cooldown(firing_alerts, cooldown),
        keys=SUBJECT_KEYS,
        fact_time="emitted_at",
        result_time="emitted_at",
        run_start="emitted_at",
        reach=cooldown,
    )


def stream_alert_suppression(
    spark: SparkSession,
    source: Source | str,
    target: str,
    checkpoint: str,
    pace: Pace = DEFAULT_RUN_OPTIONS,
    cooldown: timedelta = DEFAULT_COOLDOWN,
) -> DataFrame:
    """Incrementally maintain `suppression_view` under `target`, and return its results."""
    return suppression_view(cooldown).run(
        ALERT_EVENTS.stream(spark, source), target, checkpoint, pace
    )


def group_into_incidents(
    alerts: DataFrame,
    max_gap: timedelta = 30 * MINUTE,
    escalate_after: timedelta = 30 * MINUTE,
) -> DataFrame:
    """Sessionize firing alerts into incidents per rule and entity, ending at a resolution or a gap over `max_gap`.

    An incident escalates at its first alert that is critical or fires at least `escalate_after` after it opened.
    """
    alert_states = alerts.filter("alert_state IN ('firing', 'resolved')").selectExpr(
        *SUBJECT_KEYS,
        *ALERT_ORDER,
        "alert_state = 'firing' AS fires",
        "severity <=> 'critical' AS is_critical",
    )
    is_continuation = f"previous.fires AND emitted_at <= previous.emitted_at + {interval_sql(max_gap)}"
    sessionized = (
        OrderedFrame.of(alert_states.distinct(), SUBJECT_KEYS, ALERT_ORDER)
        .before(previous=running_max("struct(emitted_at, alert_id, fires)"))
        .running(
            opener=running_max(
                f"if(fires AND ({is_continuation}) IS NOT TRUE, struct(emitted_at, alert_id), NULL)"
            )
        )
        .rows.filter("fires OR previous.fires")
        .selectExpr(
            "*", "opener.alert_id AS incident_id", "opener.emitted_at AS opened_at"
        )
    )
    should_escalate = f"fires AND (is_critical OR emitted_at >= opened_at + {interval_sql(escalate_after)})"
    return sessionized.groupBy("incident_id", *SUBJECT_KEYS, "opened_at").agg(
        *sql_columns(
            "max(emitted_at) FILTER (WHERE fires) AS last_fired_at",
            "count_if(fires) AS alerts",
            "min(emitted_at) FILTER (WHERE NOT fires) AS resolved_at",
            f"min(emitted_at) FILTER (WHERE {should_escalate}) AS escalated_at",
        )
    )


def rule_performance(incidents: DataFrame) -> DataFrame:
    """Compute each rule's incident count, alerts per incident, escalation and resolution rates, and time to resolution."""
    totals = incidents.groupBy("rule_name").agg(
        *sql_columns(
            "count(*) AS incidents",
            "avg(alerts) AS alerts_per_incident",
            "count(escalated_at) / count(*) AS escalated_share",
            "count(resolved_at) / count(*) AS resolved_share",
        )
    )
    durations = incidents.withColumn(
        "seconds", seconds_between("opened_at", "resolved_at")
    )
    percentiles = {"p50_resolve_seconds": 0.5, "p95_resolve_seconds": 0.95}
    return totals.join(
        exact_percentiles(durations, ["rule_name"], "seconds", percentiles),
        "rule_name",
        "left",
    )


def suppress_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts sent under a ten-minute cooldown, each with the number of alerts it suppressed."""
    return run_once(stream_alert_suppression, spark, ALERT_EVENTS.location(data_dir))


def escalate_alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alerts into incidents, with their resolution and escalation times."""
    return group_into_incidents(ALERT_EVENTS.read(spark, data_dir))


def alert_rule_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert volume and time to resolution per rule, to identify rules that need tuning."""
    return rule_performance(materialize(escalate_alert_incidents(spark, data_dir)))
