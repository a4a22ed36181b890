"""Tests that streams produce the same rows regardless of input batching, ordering and restarts."""

import json
import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import at, column_values
from tickwarden.plans.alerts.live import ORDER_BURSTS, stream_bursts
from tickwarden.plans.market.trades import stream_trade_bars
from tickwarden.plans.telemetry.logs import stream_log_tail
from tickwarden.sources.feeds import LOG_RECORDS, TRADES, USER_ORDERS
from tickwarden.streaming.journal import read_errors


def remove_last_commit(checkpoint: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the last batch was written, forcing a replay."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint / "commits").glob("[0-9]*")
    )
    (checkpoint / "commits" / str(last_batch_id)).unlink()
    (checkpoint / "commits" / f".{last_batch_id}.crc").unlink()


def undo_last_write(target: Path) -> None:
    """Delete the latest table version and outbox batch to simulate a crash before the last batch's final write."""
    version_file = max(
        target.glob("*/_versions/*.json"), key=lambda path: path.stat().st_mtime_ns
    )
    version_file.unlink()
    version_file.with_name(f".{version_file.name}.crc").unlink()
    for batch_dir in sorted(target.glob("outbox/*"))[-1:]:
        shutil.rmtree(batch_dir)


def test_burst_stream_restores_counts_after_restart_and_expires_old_windows(
    spark, landing, places
):
    rule = replace(ORDER_BURSTS, max_events=2)

    def run(*rows):
        source = landing.add(USER_ORDERS, rows, user_id=7, status="NEW")
        return column_values(stream_bursts(spark, source, *places, rule=rule), "events")

    assert run({"event_id": 101}, {"event_id": 102}, {"event_id": 102}) == []
    assert run({"event_id": 101}, {"event_id": 103}) == [3]
    assert run({"event_id": 104}, {"event_time": at(hours=1)}) == [4]
    assert run({"event_id": 105}) == [4]
    assert column_values(read_errors(spark, f"{places[0]}/journal"), "rows_lost") == [1]
    (outbox_file,) = Path(places[0]).glob("outbox/*/*.json")
    assert json.loads(outbox_file.read_text())["events"] == 3


def test_log_tail_returns_only_records_after_nanosecond_cursor(spark, landing, places):
    source = landing.add(
        LOG_RECORDS, [{"time_unix_nano": nanos} for nanos in (9, 10, 11, 11)]
    )
    assert column_values(
        stream_log_tail(spark, source, *places, cursor=10), "time_unix_nano"
    ) == [11, 11]


def test_late_trade_rewrites_bars_only_in_its_day_partition(spark, landing, places):
    def run(*days):
        rows = [{"event_time": at(days=day)} for day in days]
        source = landing.add(
            TRADES, rows, symbol="A", side="BUY", taker=True, price=1.0, quantity=1.0
        )
        return stream_trade_bars(spark, source, *places)

    before, after = run(0, 1, 2), run(1)
    assert column_values(after, "trade_count", "window_start") == [1, 2, 1]
    assert {
        path.split("/")[-2] for path in {*before.inputFiles()} ^ {*after.inputFiles()}
    } == {"day=20260302"}
