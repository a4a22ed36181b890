"""Registry of queries, table builds and streaming jobs by name, used by the CLI and the tests."""

from collections.abc import Callable

from tickwarden.plans.alerts.account_takeover import (
    new_ip_withdrawal_alerts,
    stream_takeover_alerts,
)
from tickwarden.plans.alerts.delivery import (
    compact_alerts,
    deliver_alerts,
    stream_alert_compaction,
    stream_alert_delivery,
)
from tickwarden.plans.alerts.incidents import (
    alert_rule_performance,
    escalate_alert_incidents,
    stream_alert_suppression,
    suppress_alerts,
)
from tickwarden.plans.alerts.liquidity import (
    liquidity_drop_alerts,
    stream_liquidity,
    stream_liquidity_alerts,
)
from tickwarden.plans.alerts.live import live_order_bursts, stream_bursts
from tickwarden.plans.alerts.operations import saved_search_alerts, system_warnings
from tickwarden.plans.alerts.order_flow import (
    aggressive_cancels,
    excessive_executions,
    order_velocity_alerts,
    stream_aggressive_cancels,
    stream_excessive_executions,
    stream_order_velocity,
)
from tickwarden.plans.alerts.rules import evaluate_alert_rules, run_risk_rules
from tickwarden.plans.frontend.sessions import (
    frontend_sessions,
    session_backend_errors,
    sessionize_by_gap,
    stream_gap_sessions,
)
from tickwarden.plans.frontend.usage import approx_active_users, frontend_property_stats
from tickwarden.plans.ingest.frontend_actions import (
    ingest_frontend_actions,
    stream_frontend_actions,
)
from tickwarden.plans.ingest.fund_transfers import (
    ingest_fund_transfers,
    stream_fund_transfers,
)
from tickwarden.plans.ingest.logs import (
    ingest_logs,
    ingest_session_replays,
    stream_logs,
    stream_session_replays,
)
from tickwarden.plans.ingest.market_ticks import (
    ingest_market_ticks,
    stream_market_ticks,
)
from tickwarden.plans.ingest.order_events import (
    ingest_order_events,
    stream_order_events,
)
from tickwarden.plans.ingest.social_sentiment import (
    ingest_social_sentiment,
    stream_social_sentiment,
)
from tickwarden.plans.ingest.telemetry import (
    ingest_metric_points,
    ingest_trace_spans,
    stream_metric_points,
    stream_trace_spans,
)
from tickwarden.plans.ingest.trading import (
    ingest_trades,
    ingest_user_orders,
    stream_trades,
    stream_user_orders,
)
from tickwarden.plans.market.book_analysis import (
    book_changes_beyond_threshold,
    book_top_levels,
    crossed_book_periods,
    sample_book_snapshots,
    trade_price_vs_book,
)
from tickwarden.plans.market.book_tables import (
    book_deltas_100ms,
    compress_order_book,
    rebuild_order_book,
    stream_current_book,
    stream_net_deltas,
    stream_top_of_book,
)
from tickwarden.plans.market.candles import tick_candles
from tickwarden.plans.market.trades import (
    refresh_trade_aggregates,
    rolling_trade_metrics,
    stream_trade_bars,
    stream_volume_anomalies,
    trade_volume_anomalies,
)
from tickwarden.plans.risk.accounts import upsert_user_accounts
from tickwarden.plans.risk.funds import (
    follow_withdrawn_funds,
    linked_accounts,
    withdrawal_limit_breaches,
)
from tickwarden.plans.risk.models import train_user_risk_model, user_anomaly_scores
from tickwarden.plans.risk.orders import (
    open_leverage_exposure,
    reconcile_order_fills,
    stream_order_state,
    upsert_order_state,
)
from tickwarden.plans.risk.positions import daily_user_positions
from tickwarden.plans.risk.profiles import (
    build_daily_profiles,
    build_feature_store,
    daily_user_risk_profile,
    user_feature_store,
)
from tickwarden.plans.risk.round_trips import wash_trade_round_trips
from tickwarden.plans.risk.scores import (
    build_token_scores,
    build_user_scores,
    token_risk_scores,
    user_risk_scores,
)
from tickwarden.plans.risk.spoofing import spoofed_margin_orders, spoofed_orders
from tickwarden.plans.risk.wash_trading import self_matched_trades, wash_trading_rings
from tickwarden.plans.social.annotation import (
    annotate_posts_within_budget,
    build_annotations,
    score_posts_hosted_model,
)
from tickwarden.plans.social.buzz import (
    buzz_volume,
    negative_buzz_spikes,
    sentiment_return_correlation,
    stream_buzz_volume,
    stream_negative_spikes,
)
from tickwarden.plans.social.classifier import train_sentiment_classifier
from tickwarden.plans.social.embeddings import (
    cluster_post_topics,
    similar_posts,
    split_post_embeddings,
)
from tickwarden.plans.social.labels import harmonize_sentiment_labels
from tickwarden.plans.social.redaction import redact_social_posts
from tickwarden.plans.social.scoring import score_social_posts, stream_post_scoring
from tickwarden.plans.social.selection import (
    batch_posts_for_scoring,
    prioritize_posts,
    sample_posts,
)
from tickwarden.plans.telemetry.charts import chart_route_latency, chart_top_groups
from tickwarden.plans.telemetry.latency import (
    approx_latency_quantiles,
    db_query_patterns,
    event_deltas,
    list_slowest_spans,
    service_performance,
)
from tickwarden.plans.telemetry.log_exports import (
    extract_log_attributes,
    unpack_log_exports,
)
from tickwarden.plans.telemetry.logs import (
    approx_frequent_attribute_values,
    live_tail_logs,
    log_patterns,
    stream_log_tail,
)
from tickwarden.plans.telemetry.metrics import (
    counter_rates,
    gauge_last_values,
    histogram_quantiles,
    stream_gauges,
)
from tickwarden.plans.telemetry.search import search_logs_by_property, search_telemetry
from tickwarden.plans.telemetry.severity import infer_log_severity
from tickwarden.plans.telemetry.stored import (
    build_dashboard,
    chart_stored_telemetry,
    export_log_search,
    query_stored_logs,
)
from tickwarden.plans.telemetry.trace_tail import live_trace_search, stream_trace_tail
from tickwarden.plans.telemetry.traces import (
    correlate_logs_with_spans,
    operation_self_time,
    service_dependencies,
    slow_spans_host_load,
    span_tree,
)
from tickwarden.plans.upkeep.backfill import backfill_trades
from tickwarden.plans.upkeep.exports import export_logs_csv, export_trades_json_lines
from tickwarden.plans.upkeep.monitoring import (
    monitor_ingest_streams,
    stream_business_feeds,
)
from tickwarden.plans.upkeep.rejects import rejected_message_report
from tickwarden.plans.upkeep.retention import apply_retention
from tickwarden.plans.upkeep.topics import (
    consumer_lag,
    ingest_health,
    message_offset_gaps,
    payload_field_profile,
    peek_topics,
    stream_topic_health,
    stream_topic_peek,
)


def _index_by_name(*functions: Callable) -> dict[str, Callable]:
    return {function.__name__: function for function in functions}


QUERIES = _index_by_name(
    new_ip_withdrawal_alerts,
    deliver_alerts,
    compact_alerts,
    suppress_alerts,
    escalate_alert_incidents,
    alert_rule_performance,
    liquidity_drop_alerts,
    stream_liquidity_alerts,
    live_order_bursts,
    system_warnings,
    saved_search_alerts,
    order_velocity_alerts,
    aggressive_cancels,
    excessive_executions,
    evaluate_alert_rules,
    frontend_sessions,
    sessionize_by_gap,
    session_backend_errors,
    frontend_property_stats,
    approx_active_users,
    ingest_frontend_actions,
    ingest_fund_transfers,
    ingest_logs,
    ingest_session_replays,
    ingest_market_ticks,
    ingest_order_events,
    ingest_social_sentiment,
    ingest_trace_spans,
    ingest_metric_points,
    ingest_trades,
    ingest_user_orders,
    book_top_levels,
    book_changes_beyond_threshold,
    sample_book_snapshots,
    trade_price_vs_book,
    crossed_book_periods,
    compress_order_book,
    book_deltas_100ms,
    rebuild_order_book,
    tick_candles,
    refresh_trade_aggregates,
    rolling_trade_metrics,
    trade_volume_anomalies,
    upsert_user_accounts,
    withdrawal_limit_breaches,
    linked_accounts,
    follow_withdrawn_funds,
    train_user_risk_model,
    user_anomaly_scores,
    upsert_order_state,
    reconcile_order_fills,
    open_leverage_exposure,
    daily_user_positions,
    daily_user_risk_profile,
    user_feature_store,
    wash_trade_round_trips,
    user_risk_scores,
    token_risk_scores,
    spoofed_orders,
    spoofed_margin_orders,
    self_matched_trades,
    wash_trading_rings,
    buzz_volume,
    negative_buzz_spikes,
    sentiment_return_correlation,
    train_sentiment_classifier,
    split_post_embeddings,
    similar_posts,
    cluster_post_topics,
    score_posts_hosted_model,
    annotate_posts_within_budget,
    harmonize_sentiment_labels,
    redact_social_posts,
    score_social_posts,
    batch_posts_for_scoring,
    prioritize_posts,
    sample_posts,
    chart_top_groups,
    chart_route_latency,
    list_slowest_spans,
    service_performance,
    approx_latency_quantiles,
    db_query_patterns,
    event_deltas,
    unpack_log_exports,
    extract_log_attributes,
    live_tail_logs,
    log_patterns,
    approx_frequent_attribute_values,
    gauge_last_values,
    counter_rates,
    histogram_quantiles,
    search_telemetry,
    search_logs_by_property,
    infer_log_severity,
    query_stored_logs,
    chart_stored_telemetry,
    live_trace_search,
    span_tree,
    service_dependencies,
    operation_self_time,
    correlate_logs_with_spans,
    slow_spans_host_load,
    backfill_trades,
    export_logs_csv,
    export_trades_json_lines,
    rejected_message_report,
    apply_retention,
    ingest_health,
    peek_topics,
    message_offset_gaps,
    payload_field_profile,
    consumer_lag,
    monitor_ingest_streams,
)

BUILDS = _index_by_name(
    run_risk_rules,
    build_daily_profiles,
    build_feature_store,
    build_user_scores,
    build_token_scores,
    build_annotations,
    export_log_search,
    build_dashboard,
)

STREAMS = _index_by_name(
    stream_takeover_alerts,
    stream_alert_delivery,
    stream_alert_compaction,
    stream_alert_suppression,
    stream_bursts,
    stream_order_velocity,
    stream_aggressive_cancels,
    stream_excessive_executions,
    stream_gap_sessions,
    stream_frontend_actions,
    stream_fund_transfers,
    stream_logs,
    stream_session_replays,
    stream_market_ticks,
    stream_order_events,
    stream_social_sentiment,
    stream_trace_spans,
    stream_metric_points,
    stream_trades,
    stream_user_orders,
    stream_top_of_book,
    stream_net_deltas,
    stream_current_book,
    stream_trade_bars,
    stream_volume_anomalies,
    stream_order_state,
    stream_buzz_volume,
    stream_negative_spikes,
    stream_post_scoring,
    stream_log_tail,
    stream_gauges,
    stream_topic_health,
    stream_topic_peek,
    stream_liquidity,
    stream_trace_tail,
    stream_business_feeds,
)
