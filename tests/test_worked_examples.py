"""Tests for analytics queries on small inputs with hand-calculated expected results."""

from datetime import date

import pytest

from tests.support import at, column_values, sorted_rows
from tickwarden.operators.ordered import SLICE, OrderedFrame
from tickwarden.plans.alerts.incidents import alert_rule_performance
from tickwarden.plans.alerts.live import live_order_bursts
from tickwarden.plans.market.book_analysis import crossed_book_periods
from tickwarden.plans.risk.positions import daily_user_positions
from tickwarden.plans.risk.round_trips import detect_round_trips
from tickwarden.plans.risk.spoofing import spoofed_margin_orders, spoofed_orders
from tickwarden.plans.telemetry.charts import chart_route_latency
from tickwarden.plans.telemetry.logs import log_patterns
from tickwarden.plans.telemetry.traces import operation_self_time
from tickwarden.sources import feeds

MS = 1_000_000


@pytest.mark.parametrize(
    ("query", "orders", "trades"),
    [
        (spoofed_orders, feeds.USER_ORDERS, feeds.TRADES),
        (spoofed_margin_orders, feeds.MARGIN_ORDERS, feeds.MARGIN_TRADES),
    ],
)
def test_spoofing_is_detected_despite_later_large_fill(
    spark, landing, query, orders, trades
):
    transitions = [
        (1, "NEW", 0),
        (1, "CANCELED", 50),
        (2, "NEW", 15),
        (2, "CANCELED", 50),
        (9, "NEW", -99),
    ]
    events = [
        {"order_id": order_id, "status": status, "event_time": at(second)}
        for order_id, status, second in transitions
    ]
    landing.add(orders, events, user_id=7, symbol="A", side="BUY", quantity=100.0)
    fills = [
        {"event_time": at(second), "quantity": quantity}
        for second, quantity in ((-1, 1), (10, 10), (20, 60))
    ]
    landing.add(trades, fills, order_id=9, symbol="A", side="SELL", price=1.0)
    assert sorted_rows(query(spark, landing.dir), "order_id", "fill_quantity") == [
        (1, 10.0)
    ]


def test_round_trips_for_skewed_user_are_matched_across_slices(
    spark_at_scale, monkeypatch
):
    ordered_frames, original_of = [], OrderedFrame.of
    monkeypatch.setattr(
        OrderedFrame,
        "of",
        lambda *args: ordered_frames.append(original_of(*args)) or ordered_frames[-1],
    )
    constant_cols = "7L AS user_id", "'A' AS symbol", "2D AS price", "3D AS quantity"
    varying_cols = (
        "if(id < 3000, 'BUY', 'SELL') AS side",
        "timestamp_millis(99000 + id) AS event_time",
    )
    fills = spark_at_scale.range(4000).selectExpr(
        "id AS event_id", "id AS trade_id", *varying_cols, *constant_cols
    )
    assert sorted_rows(detect_round_trips(fills), "event_id", "reversal_event_id") == [
        (buy_id, 3000) for buy_id in range(3000)
    ]
    assert (
        max(column_values(ordered_frames[0].sliced.groupBy(SLICE).count(), "count"))
        < 4000 / 3
    )


def test_alert_rule_performance(spark, landing):
    events = [
        ("a", 0, "firing"),
        ("a", 30, "firing"),
        ("a", 60, "resolved"),
        ("b", 0, "firing"),
        ("b", 160, "resolved"),
    ]
    alerts = [
        {"entity": entity, "emitted_at": at(second), "alert_state": state}
        for entity, second, state in events
    ]
    alerts += [
        {"entity": entity, "alert_state": "firing", "severity": "critical"}
        for entity in "cd"
    ]
    landing.add(feeds.ALERT_EVENTS, alerts, rule_name="margin")
    assert sorted_rows(alert_rule_performance(spark, landing.dir)) == [
        ("margin", 4, 1.25, 0.5, 0.5, 110.0, 155.0)
    ]


def test_route_latency_within_time_range(spark, landing):
    requests = [
        ("/a", 0, 2, "Ok"),
        ("/a", 0.5, 4, "Error"),
        ("/b", 1, 9, "Ok"),
        ("/b", 2, 1, "Ok"),
    ]
    spans = [
        {
            "span_id": str(hour),
            "span_attributes": [("http.route", route)],
            "start_time": at(hours=hour),
            "duration_ns": duration_ms * MS,
            "status_code": status,
        }
        for route, hour, duration_ms, status in requests
    ]
    landing.add(feeds.TRACE_SPANS, spans + spans[:1], trace_id="t")
    assert sorted_rows(
        chart_route_latency(spark, landing.dir, since=at(), until=at(hours=2))
    ) == [
        (1, at(), "/a", 2, 1, 1, 2.0, 3.0, 4.0),
        (1, at(hours=1), "/a", 0, 0, 0, None, None, None),
        (2, at(), "/b", 0, 0, 0, None, None, None),
        (2, at(hours=1), "/b", 1, 0, 1, 9.0, 9.0, 9.0),
    ]


def test_crossed_book_periods(spark, landing):
    changes = [
        ("asks", 99, 1),
        ("bids", 99, 1),
        ("bids", 101, 1),
        ("asks", 99, 0),
        ("asks", 101, 1),
    ]
    updates = [
        {"event_time": at(second), side: [{"price": price, "qty": qty}]}
        for second, (side, price, qty) in enumerate(changes)
    ]
    landing.add(feeds.BOOK_UPDATES, updates, symbol="A", update_type="delta")
    expected = [("A", 2, at(1), at(3), 2, 200.0), ("A", 5, at(4), None, 1, 0.0)]
    assert sorted_rows(crossed_book_periods(spark, landing.dir)) == expected


def test_positions_are_marked_to_market_at_daily_close(spark, landing):
    landing.add(feeds.USER_ORDERS, [{"order_id": 1, "user_id": 7}])
    fills = [(0, 1, "BUY", 10, 5), (1, 2, "BUY", 1, 6), (24, 1, "SELL", 4, 8)]
    trades = [
        {
            "event_time": at(hours=hour),
            "order_id": order_id,
            "side": side,
            "quantity": quantity,
            "price": price,
        }
        for hour, order_id, side, quantity, price in fills
    ]
    landing.add(feeds.TRADES, trades, symbol="A")
    result = sorted_rows(
        daily_user_positions(spark, landing.dir),
        "event_day",
        "position",
        "exposure",
        "profit",
    )
    assert result == [
        (date(2026, 3, 1), 10.0, 60.0, 10.0),
        (date(2026, 3, 2), 6.0, 48.0, 30.0),
    ]


def test_burst_requires_more_than_ten_distinct_orders_per_minute(spark, landing):
    orders = [{"user_id": 1}] * 11 + [
        {"user_id": 2, "event_id": 100 + i % 10} for i in range(12)
    ]
    landing.add(
        feeds.USER_ORDERS, [*orders, {"user_id": 2, "event_time": at(60)}], status="NEW"
    )
    assert sorted_rows(live_order_bursts(spark, landing.dir)) == [(1, at(), 11)]


def test_log_lines_that_differ_in_values_share_a_pattern(spark, landing):
    lines = [
        ('order 17 by "ann" failed', 17),
        ('order  x9 by "" failed', 9),
        ("order failed", 9),
    ]
    logs = [{"body": body, "severity_number": severity} for body, severity in lines]
    landing.add(feeds.LOG_RECORDS, logs, time_unix_nano=0)
    result = sorted_rows(
        log_patterns(spark, landing.dir), "pattern", "logs", "error_logs"
    )
    assert result == [("order ? by ? failed", 2, 1), ("order failed", 1, 0)]


def test_self_time_merges_overlapping_child_spans_and_clips_to_parent(spark, landing):
    children = [
        {
            "span_id": str(start_ms),
            "parent_span_id": "top",
            "start_time": at(start_ms / 1000),
            "duration_ns": duration_ms * MS,
        }
        for start_ms, duration_ms in ((10, 30), (20, 30), (90, 50))
    ]
    parent = {"span_id": "top", "span_name": "outer", "duration_ns": 100 * MS}
    landing.add(feeds.TRACE_SPANS, [parent, *children], trace_id="t", span_name="inner")
    expected = [("", "inner", 3, 110.0, 110.0), ("", "outer", 1, 100.0, 50.0)]
    assert sorted_rows(operation_self_time(spark, landing.dir)) == expected
