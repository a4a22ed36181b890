"""Browser session summaries, gap-based sessionization and per-session backend activity."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tickwarden.functions.times import MINUTE, interval_sql, window_start
from tickwarden.functions.values import sql_columns
from tickwarden.operators.joins import null_safe_join
from tickwarden.operators.ordered import OrderedFrame, running_max
from tickwarden.plans.telemetry.severity import IS_ERROR
from tickwarden.plans.telemetry.spans import HAS_FAILED, deduplicate_spans
from tickwarden.sources.feeds import FRONTEND_ACTIONS, LOG_RECORDS, TRACE_SPANS, Source
from tickwarden.streaming.runner import DEFAULT_RUN_OPTIONS, Pace, run_once
from tickwarden.streaming.views import ReplayedView

DEFAULT_GAP = 30 * MINUTE
EVENT_SORT_KEY = "struct(event_time, event_id)"
FIRST_USER = (
    f"min_by(user_id, {EVENT_SORT_KEY}) FILTER (WHERE user_id IS NOT NULL) AS user_id"
)


def _session_events(actions: DataFrame) -> DataFrame:
    return actions.filter("session_id != ''").select(
        "session_id", "event_time", "event_id", "user_id", "event_type"
    )


def session_summaries(actions: DataFrame) -> DataFrame:
    """Return each session's user, duration, activity and order funnel progress (`funnel_step`, 0 to 4)."""
    events = _session_events(actions)
    sessions = events.distinct().groupBy("session_id")
    summaries = sessions.agg(
        *sql_columns(
            FIRST_USER,
            "min(event_time) AS started_at",
            "max(event_time) AS ended_at",
            "(unix_micros(max(event_time)) - unix_micros(min(event_time))) / 1e6 AS duration_seconds",
            "count(*) AS event_count",
            "count_if(event_type = 'error') AS errors",
            f"min_by(event_type, {EVENT_SORT_KEY}) AS first_event",
            f"max_by(event_type, {EVENT_SORT_KEY}) AS last_event",
            "bool_or(event_type = 'login') AS logged_in",
        )
    )
    return summaries.join(
        _funnel_step_positions(events), "session_id", "left"
    ).selectExpr(
        *summaries.drop("logged_in").columns,
        """CASE WHEN submitted_form > first_view THEN 4 WHEN last_form > first_view THEN 3
                WHEN first_view IS NOT NULL THEN 2 WHEN logged_in THEN 1 ELSE 0 END AS funnel_step""",
    )


def _funnel_step_positions(events: DataFrame) -> DataFrame:
    """Return the event sort keys that determine a session's progress through login, page view, order form and submit.

    The funnel is matched from both ends: the first view after the first login must precede the last form before
    the last submit. This takes two aggregations and avoids collecting all events of an unbounded bot session.
    """
    boundary_events = events.filter("event_type IN ('login', 'order_submit')")
    bounds = boundary_events.groupBy("session_id").agg(
        *sql_columns(
            f"min({EVENT_SORT_KEY}) FILTER (WHERE event_type = 'login') AS login",
            f"max({EVENT_SORT_KEY}) FILTER (WHERE event_type = 'order_submit') AS submit",
        )
    )
    mid_funnel_events = null_safe_join(
        events.filter("event_type IN ('page_view', 'order_form')"),
        bounds,
        ["session_id"],
        "inner",
    )
    return mid_funnel_events.groupBy("session_id").agg(
        *sql_columns(
            f"min({EVENT_SORT_KEY}) FILTER (WHERE event_type = 'page_view' AND {EVENT_SORT_KEY} > login) AS first_view",
            f"max({EVENT_SORT_KEY}) FILTER (WHERE event_type = 'order_form') AS last_form",
            f"max({EVENT_SORT_KEY}) FILTER (WHERE event_type = 'order_form' AND {EVENT_SORT_KEY} < submit) AS submitted_form",
        )
    )


def gap_sessions_view(gap: timedelta = DEFAULT_GAP) -> ReplayedView:
    """Build a view of user sessions split on inactivity longer than `gap`. A late event can merge two sessions."""

    def select_user_events(actions: DataFrame) -> DataFrame:
        return actions.filter("user_id IS NOT NULL").selectExpr(
            "event_id", "user_id", "event_time", "nullif(session_id, '') AS session_id"
        )

    def sessionize(events: DataFrame) -> DataFrame:
        # A user's events within one `gap`-sized window always share a session, so pre-aggregate per window.
        partial_sessions = events.groupBy(
            "user_id", window_start("event_time", gap), "session_id"
        ).agg(
            *sql_columns(
                "min(event_time) AS first_time",
                "max(event_time) AS last_time",
                "count(*) AS events",
            )
        )
        sessionized = (
            OrderedFrame.of(partial_sessions, ["user_id"], ["first_time", "session_id"])
            .before(seen_until=running_max("last_time"))
            .running(
                started_at=running_max(
                    f"if(first_time <= seen_until + {interval_sql(gap)}, NULL, first_time)"
                )
            )
        )
        return sessionized.rows.groupBy("user_id", "started_at").agg(
            *sql_columns(
                "max(last_time) AS ended_at",
                "sum(events) AS event_count",
                "count(DISTINCT session_id) AS browser_sessions",
            )
        )

    return ReplayedView(
        select=select_user_events,
        identity=FRONTEND_ACTIONS.identity,
        summarize=sessionize,
        keys=["user_id"],
        result_time="ended_at",
        run_start="started_at",
        reach=gap,
    )


def stream_gap_sessions(
    spark: SparkSession,
    source: Source | str,
    target: str,
    checkpoint: str,
    pace: Pace = DEFAULT_RUN_OPTIONS,
    gap: timedelta = DEFAULT_GAP,
) -> DataFrame:
    """Incrementally maintain `gap_sessions_view` under `target` and return its results, including open sessions."""
    return gap_sessions_view(gap).run(
        FRONTEND_ACTIONS.stream(spark, source), target, checkpoint, pace
    )


def session_backend_activity(
    actions: DataFrame, spans: DataFrame, logs: DataFrame
) -> DataFrame:
    """Count backend traces, spans and errors per session. Each source is aggregated before it is joined."""
    span_statuses = deduplicate_spans(spans, "status_code")
    traces = span_statuses.groupBy("trace_id").agg(
        *sql_columns("count(*) AS spans", f"bool_or({HAS_FAILED}) AS failed")
    )
    error_counts = (
        logs.filter(f"{IS_ERROR} AND trace_id IS NOT NULL").groupBy("trace_id").count()
    )
    session_trace_ids = spans.selectExpr(
        "span_attributes['session.id'] AS session_id", "trace_id"
    ).filter("session_id != ''")
    session_traces = null_safe_join(
        session_trace_ids.distinct(),
        traces.join(error_counts, "trace_id", "left"),
        ["trace_id"],
    )
    backend_stats = session_traces.groupBy("session_id").agg(
        *sql_columns(
            "count(*) AS traces",
            "sum(spans) AS spans",
            "count_if(failed) AS failed_traces",
            "sum(nvl(count, 0)) AS error_logs",
        )
    )
    events = _session_events(actions).drop("event_type").distinct()
    browser_stats = events.groupBy("session_id").agg(
        *sql_columns(FIRST_USER, "count(*) AS browser_events")
    )
    return browser_stats.join(backend_stats, "session_id", "right").fillna(
        0, ["browser_events"]
    )


def frontend_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary of each browser session."""
    return session_summaries(FRONTEND_ACTIONS.read(spark, data_dir))


def sessionize_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sessions, split on inactivity gaps of more than thirty minutes."""
    return run_once(stream_gap_sessions, spark, FRONTEND_ACTIONS.location(data_dir))


def session_backend_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return browser sessions with failure counts for their backend calls."""
    return session_backend_activity(
        *(
            feed.read(spark, data_dir)
            for feed in (FRONTEND_ACTIONS, TRACE_SPANS, LOG_RECORDS)
        )
    )
