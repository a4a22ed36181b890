"""Tests for streaming sources, triggers, retries and graceful shutdown."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import product
from queue import Queue

import pytest

from tests.support import START, at, column_values, sorted_rows
from tickwarden.plans.ingest.trading import stream_trades
from tickwarden.plans.market.book_tables import stream_current_book
from tickwarden.sinks.table import Table
from tickwarden.sources import broker
from tickwarden.sources.feeds import RAW_MESSAGES, TRADES, Source
from tickwarden.streaming.runner import Pace, run_stream

TIMEOUT_SECONDS = 60
RECORD_SCHEMA = (
    "value binary, topic string, partition int, offset bigint, timestamp timestamp"
)
TRADE = {
    "symbol": "AAA-USD",
    "trade_id": 1,
    "side": "BUY",
    "price": 2.0,
    "quantity": 3.0,
}


def test_failed_flush_is_retried_with_same_batch(spark, landing, places):
    attempts = []

    def flaky_flush(batch_df, batch):
        attempts.append((batch, batch_df.count()))
        if len(attempts) < 3:
            raise OSError("storage is away")

    run_stream(
        TRADES.stream(spark, landing.add(TRADES, [{}, {}])),
        flaky_flush,
        places[1],
        Pace(retry_seconds=0),
    )
    assert len(attempts) == 3 and len(set(attempts)) == 1


def test_exhausted_retries_fail_stream_without_data_loss(spark, landing, places):
    def failing_flush(batch_df, batch):
        raise OSError("storage is away")

    source = landing.add(TRADES, [TRADE])
    with pytest.raises(Exception, match="storage is away"):
        run_stream(
            TRADES.stream(spark, source),
            failing_flush,
            places[1],
            Pace(retry_seconds=0),
        )
    assert stream_trades(spark, source, *places).count() == 1


def test_new_files_flush_immediately_and_stop_completes_pending_batch(
    spark, landing, places
):
    flushed_counts = Queue()
    options = Pace(follow=True, flush_rows=3, flush_seconds=3600)

    def flush(batch_df, batch):
        if batch.number == 3:
            options.stop.set()
            time.sleep(1)
        flushed_counts.put(batch_df.count())

    stream = TRADES.stream(spark, landing.add(TRADES, [{}]))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(run_stream, stream, flush, places[1], options)
        try:
            assert flushed_counts.get(timeout=TIMEOUT_SECONDS) == 1
            for size in (1, 50, 2):
                landing.add(TRADES, [{}] * size)
                assert flushed_counts.get(timeout=TIMEOUT_SECONDS) == size
        finally:
            options.stop.set()
        future.result(TIMEOUT_SECONDS)


def test_follow_mode_applies_flush_thresholds_to_kafka_source():
    source = Source("broker.example:9092", "kafka", {"subscribe": "ticks"})
    expected_options = {
        "minOffsetsPerTrigger": "1000",
        "maxTriggerDelay": "2000ms",
        "subscribe": "ticks",
    }
    assert Pace(follow=True).applied_to(source).options == expected_options
    assert Pace().applied_to(source) == source


def test_empty_source_yields_empty_table_until_files_arrive(spark, tmp_path, places):
    input_dir = tmp_path / "json"
    input_dir.mkdir()
    source = Source(str(input_dir), "json", {"maxFilesPerTrigger": "1"})
    assert stream_trades(spark, source, *places).isEmpty()
    for name in ("a", "copy"):
        (input_dir / name).write_text(
            json.dumps({**TRADE, "event_id": 7, "event_time": START.isoformat()})
        )
    assert column_values(stream_trades(spark, source, *places), "event_id") == [7]


def test_json_book_levels_are_parsed_as_price_quantity_pairs(spark, tmp_path, places):
    update = {
        "update_id": 1,
        "event_time": START.isoformat(),
        "symbol": "A",
        "update_type": "snapshot",
    }
    (tmp_path / "book.json").write_text(
        json.dumps({**update, "bids": [[9.5, 2], [9]], "asks": [[10, 1]]})
    )
    book = stream_current_book(
        spark, Source(str(tmp_path / "book.json"), "json"), *places
    )
    assert sorted_rows(book, "side", "price", "qty") == [
        ("ask", 10.0, 1.0),
        ("bid", 9.5, 2.0),
    ]


def test_lost_checkpoint_does_not_create_duplicates(spark, landing, places):
    target, checkpoint = places
    stream_trades(spark, landing.add(TRADES, [TRADE]), target, checkpoint)
    assert column_values(
        stream_trades(spark, landing.add(TRADES, [TRADE]), target, f"{checkpoint}-new"),
        "event_id",
    ) == [1, 2]


def test_broker_records_get_one_id_per_topic_partition_offset(spark):
    positions = list(product(broker.TOPICS, (0, 11), (0, 2**40)))
    records = spark.createDataFrame(
        [("é".encode(), *position, START) for position in positions * 2], RECORD_SCHEMA
    )
    messages = broker.to_raw_messages(records)
    assert messages.dtypes == spark.createDataFrame([], RAW_MESSAGES.schema).dtypes
    assert len(set(sorted_rows(messages, "message_id"))) == len(positions)
    assert set(column_values(messages, "payload")) == {"é"}


def test_broker_records_are_parsed_with_feed_schema(spark):
    value = json.dumps(
        {**TRADE, "event_id": 7, "event_time": at(1.5).isoformat()}
    ).encode()
    records = [(value, "trades", 0, 0, START), (value[:-1], "trades", 0, 1, START)]
    parsed_df = TRADES.parse(
        broker.to_json_lines(spark.createDataFrame(records, RECORD_SCHEMA))
    )
    assert sorted_rows(
        parsed_df.filter("unreadable IS NULL"), "event_id", "event_time", "price"
    ) == [(7, at(1.5), 2.0)]
    assert column_values(
        parsed_df.dropna(subset=["unreadable"]).select("unreadable.*"), "origin"
    ) == ["trades/0/1"]


def test_malformed_lines_are_quarantined_verbatim_and_valid_lines_are_stored(
    spark, tmp_path, places
):
    valid_line = json.dumps({**TRADE, "event_id": 7, "event_time": START.isoformat()})
    # Intentionally malformed lines, mapped to their expected rejection reasons.
    malformed = {
        valid_line[:20]: "message is not JSON",
        valid_line + "x": "message is not JSON",
        "{}": "event_id is missing",
    }
    malformed[valid_line.replace("2.0", '"two"')] = "message does not fit the schema"
    (tmp_path / "trades.json").write_text("\n".join([*malformed, valid_line, "{}"]))
    stored_df = stream_trades(
        spark, Source(str(tmp_path / "trades.json"), "json"), *places
    )
    assert column_values(stored_df, "event_id") == [7]
    quarantined = sorted_rows(
        Table(spark, f"{places[0]}/unreadable").read(), "text", "reason"
    )
    assert quarantined == sorted([*malformed.items(), ("{}", malformed["{}"])])
