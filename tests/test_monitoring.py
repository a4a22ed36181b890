"""Tests for the stream progress journal and the monitoring report for concurrent streams."""

from tests.support import at, column_values, run_reference_query, sorted_rows, run_sql
from tickwarden.plans.ingest import trading
from tickwarden.plans.upkeep.monitoring import (
    BUSINESS_STREAMS,
    monitor_ingest_streams,
    stream_business_feeds,
)
from tickwarden.sources.feeds import TRADES, USER_ORDERS
from tickwarden.streaming.journal import read_progress
from tickwarden.streaming.runner import Pace

TOPICS = {
    "ingest_order_events": "futures.%",
    "ingest_market_ticks": "market%",
    "ingest_social_sentiment": "social%",
}


def test_report_reconciles_row_counts(spark, awkward_dir):
    report = {
        row["stream_name"]: row
        for row in monitor_ingest_streams(spark, awkward_dir).toArrow().to_pylist()
    }
    assert len(report) == 7
    for stream in BUSINESS_STREAMS:
        row, topic_filter = report[stream.name], (
            f"topic LIKE '{TOPICS[stream.name]}'" if stream.name in TOPICS else "true"
        )
        agg_exprs = (
            f"count(*), count(DISTINCT {stream.feed.identity[0]}), max(received_at)"
        )
        source_stats = run_sql(
            f"SELECT {agg_exprs} FROM {stream.feed.name} WHERE {topic_filter}",
            awkward_dir,
        )
        ((read_count, distinct_count, last_received_at),) = sorted_rows(source_stats)
        expected = run_reference_query(stream.name, awkward_dir)
        assert (row["rows_read"], row["rows_stored"], row["last_received_at"]) == (
            read_count,
            len(expected),
            last_received_at,
        )
        assert (row["batches"], row["failures"], row["last_error"]) == (
            1,
            0,
            None,
        ) and row["busy_ms"] > 0
        if stream.name != "ingest_market_ticks":
            accepted_count = (
                sum(expected["reports"].to_pylist())
                if "reports" in expected.schema.names
                else len(expected)
            )
            assert row["rows_rejected"] == distinct_count - accepted_count


def test_failed_stream_restarts_without_double_counting(
    spark, landing, places, monkeypatch
):
    errors = ["second fault", "first fault"]
    original_check_trades = trading.check_trades

    def flaky_check_trades(df):
        if errors:
            raise OSError(errors.pop())
        return original_check_trades(df)

    def add_trades_and_run(**trade):
        landing.add(TRADES, [trade, {"side": "?"}], side="BUY", price=1.0, quantity=1.0)
        return stream_business_feeds(
            spark, landing.dir, *places, Pace(attempts=1, retry_seconds=0), streams
        )

    monkeypatch.setattr(trading, "check_trades", flaky_check_trades)
    streams = [
        stream for stream in BUSINESS_STREAMS if stream.feed in (TRADES, USER_ORDERS)
    ]
    landing.add(USER_ORDERS, [{"event_id": 99}] * 2, side="BUY")
    add_trades_and_run()
    assert sorted_rows(add_trades_and_run(received_at=at(5)).drop("busy_ms")) == [
        ("ingest_trades", 4, 2, 2, at(5), 2, 2, "second fault"),
        ("ingest_user_orders", 2, 1, 0, at(), 1, 0, None),
    ]
    offsets = column_values(
        read_progress(spark, f"{places[0]}/journal"), "source_position"
    )
    assert offsets == ['{"logOffset":0}', '{"logOffset":0}', '{"logOffset":1}']


def test_missing_source_is_reported_without_stopping_other_streams(
    spark, landing, places
):
    streams = [
        stream for stream in BUSINESS_STREAMS if stream.feed in (TRADES, USER_ORDERS)
    ]
    landing.add(USER_ORDERS, [{"side": "BUY"}])
    report = stream_business_feeds(
        spark, landing.dir, *places, Pace(retry_seconds=0), streams, restarts=1
    )
    assert sorted_rows(report, "rows_stored", "failures") == [(0, 2), (1, 0)]
