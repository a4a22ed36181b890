"""Tests for the result updates, published messages and I/O cost of incremental micro-batches."""

import json
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import at, column_values, sorted_rows
from tickwarden.plans.alerts.account_takeover import stream_takeover_alerts
from tickwarden.plans.alerts.liquidity import stream_liquidity
from tickwarden.plans.alerts.order_flow import stream_excessive_executions
from tickwarden.plans.market.book_tables import stream_top_of_book
from tickwarden.sources.feeds import (
    BOOK_UPDATES,
    FRONTEND_ACTIONS,
    FUND_TRANSFERS,
    TRADES,
    USER_ORDERS,
)


def count_stored_rows(table_path: str) -> int:
    return sum(
        pq.read_metadata(path).num_rows for path in Path(table_path).rglob("*.parquet")
    )


def corrupt_other_partitions(table_path: str, *days: str) -> None:
    """Corrupt the Parquet files outside the given day partitions so that reading any of them fails."""
    for path in Path(table_path).rglob("*.parquet"):
        if path.parent.name.removeprefix("day=") not in days:
            path.write_bytes(b"not to be read")


def read_messages(outbox_dir: str) -> list[dict]:
    message_files = sorted(Path(outbox_dir).glob("*/*.json"))
    return [
        json.loads(line)
        for path in message_files
        for line in path.read_text().splitlines()
    ]


def make_bid_update(event_time, price: float, qty: float, symbol: str = "A") -> dict:
    return {
        "event_time": event_time,
        "symbol": symbol,
        "update_type": "delta",
        "bids": [{"price": price, "qty": qty}],
    }


def test_delta_after_month_without_snapshots_reads_one_partition_and_writes_one_row(
    spark, landing, places
):
    history = [
        make_bid_update(at(days=day), 100 + day, 1, symbol)
        for day in range(30)
        for symbol in "AB"
    ]
    stream_top_of_book(spark, landing.add(BOOK_UPDATES, history), *places, depth=2)
    corrupt_other_partitions(f"{places[0]}/archive", "20260330")

    new_updates = [
        make_bid_update(at(days=29, hours=1), 129, 0),
        make_bid_update(at(days=29), 5, 1, "NEW"),
    ]
    top_of_book = stream_top_of_book(
        spark, landing.add(BOOK_UPDATES, new_updates), *places, depth=2
    )
    assert count_stored_rows(f"{places[0]}/top_of_book") == len(history) + len(
        new_updates
    )
    assert column_values(top_of_book, "bids", "window_start")[-1] == (
        (128.0, 1.0),
        (127.0, 1.0),
    )


def test_late_login_reads_only_partitions_with_affected_alerts(spark, landing, places):
    def run(logins: list[tuple], withdrawal_days=()):
        rows = [
            {"event_time": at(days=day), "client_ip": f"192.0.2.{host}"}
            for day, host in logins
        ]
        actions = landing.add(FRONTEND_ACTIONS, rows, user_id=7, event_type="login")
        rows = [{"event_time": at(60, days=day)} for day in withdrawal_days]
        transfers = landing.add(
            FUND_TRANSFERS, rows, user_id=7, kind="withdrawal", usd_value=1e6
        )
        return column_values(
            stream_takeover_alerts(spark, actions, transfers, *places), "login_time"
        )

    assert run([(day, 2 if day == 20 else 1) for day in range(30)], range(30)) == [
        at(days=20)
    ]
    corrupt_other_partitions(
        f"{places[0]}/facts", "20260310", "20260311", "20260320", "20260321"
    )
    assert run([(10, 2)]) == [at(days=10)]
    assert count_stored_rows(f"{places[0]}/results") == 3


def test_fills_join_late_order_and_are_reassigned_when_owner_changes(
    spark, landing, places
):
    def run(*events):
        alerts = stream_excessive_executions(
            spark, trades, landing.add(USER_ORDERS, events, order_id=1), *places
        )
        return column_values(alerts, "user_id")

    trades = landing.add(
        TRADES, [{}] * 21, order_id=1, symbol="A", side="BUY", price=1.0, quantity=1.0
    )
    assert run() == []
    assert run({"user_id": 7}) == [7] * 5
    assert run({"user_id": 8, "event_time": at(-1)}) == [8] * 5


def test_late_updates_change_and_withdraw_liquidity_alerts(spark, landing, places):
    def run(*updates):
        return sorted_rows(
            stream_liquidity(spark, landing.add(BOOK_UPDATES, updates), *places),
            "observed",
            "threshold",
        )

    assert run(
        make_bid_update(at(), 100, 10), make_bid_update(at(hours=1), 100, 2)
    ) == [(2.0, 5.0)]
    assert run(make_bid_update(at(1), 99, 2)) == [(4.0, 6.0)]
    assert run(make_bid_update(at(1, hours=1), 98, 2)) == []
    assert [alert["change"] for alert in read_messages(f"{places[0]}/alerts")] == [
        "raised",
        "changed",
        "withdrawn",
    ]
    assert [alert["observed"] for alert in read_messages(f"{places[0]}/outbox")] == [
        2.0
    ]
