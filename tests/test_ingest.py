"""Tests for ingest validation and quarantine. All malformed payloads are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import START, at, column_values, sorted_rows
from tickwarden.functions.json_values import parse_strict_json
from tickwarden.plans.ingest import market_ticks, order_events
from tickwarden.plans.ingest.frontend_actions import stream_frontend_actions
from tickwarden.plans.ingest.fund_transfers import stream_fund_transfers
from tickwarden.plans.ingest.social_sentiment import check_sentiment
from tickwarden.plans.upkeep.rejects import rejected_message_report
from tickwarden.sources.broker import (
    LOG_TOPIC,
    ORDER_CANCEL_TOPIC,
    ORDER_CREATE_TOPIC,
    SENTIMENT_TOPIC,
    TICKER_TOPIC,
)
from tickwarden.sources.feeds import FRONTEND_ACTIONS, FUND_TRANSFERS, RAW_MESSAGES

TICK = {"s": "AAA-USD", "E": 1772323200999, "c": "1", "o": "2", "h": "3", "l": "4"}


def write_messages(landing, topic: str, payloads) -> str:
    texts = [
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
        for payload in payloads
    ]
    return landing.add(RAW_MESSAGES, [{"payload": text} for text in texts], topic=topic)


def test_parse_strict_json(spark):
    cases = {
        ' {"a":1}\n': '{"a":1}',
        '{"a":1,"a":{"b":1,"b":2}}': '{"a":{"b":2}}',
        "[]": "[]",
        "17": "17",
        **dict.fromkeys(
            [
                "",
                " ",
                '{"a":1} x',
                '{"a":1}]',
                '{"a":1},{"b":2}',
                '{"a":1},7]',
                "{'a':1}",
                None,
            ]
        ),
        **dict.fromkeys(
            [
                '{"a":NaN}',
                '{"a":01}',
                '{"a":1,}',
                '{"a":"\t"}',
                "{a:1}",
                '{"a":1',
                '["',
                "[1",
            ]
        ),
    }
    input_df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert (
        dict(
            input_df.withColumn("value", parse_strict_json("text"))
            .selectExpr("text", "to_json(value)")
            .collect()
        )
        == cases
    )


def test_order_timestamp_parsing(spark, landing):
    valid = [
        *(
            "2026-03-01T00:00:00.999Z",
            "2026-03-01 00:00:00",
            "2026-03-01T07:00:00+07:00",
            "2026-02-28T22:30:00-0130",
        ),
        *(
            "1772323200",
            "1772323200999",
            1772323200,
            "20260301000000",
            "01 Mar 2026 00:00:00",
        ),
    ]
    invalid = [
        "",
        "soon",
        None,
        "2026-03-01",
        "2026-02-30 00:00:00",
        "20261301000000",
        "177232320",
        "1772323200\n",
    ]
    source = write_messages(
        landing, ORDER_CREATE_TOPIC, [{"timestamp": text} for text in valid + invalid]
    )
    checked_df = order_events.check_order_events(RAW_MESSAGES.load(spark, source))
    assert column_values(checked_df, "event_time", "message_id") == [START] * len(
        valid
    ) + [None] * len(invalid)


def test_every_order_message_is_stored_or_quarantined(spark, landing, places):
    valid = [
        {},
        {"userId": str(2**63 - 1), "leverage": 2**32 - 1, "fee": "-1e-2"},
        {"userId": 5.0, "fee": None},
    ]
    valid[2]["leverage"] = "0.250e2"
    invalid = [
        {"userId": 2**63},
        {"leverage": 2**32},
        {"feeAssetId": -1},
        {"userId": 1.5},
    ]
    invalid += [
        {"userId": value}
        for value in (
            1e-30,
            -1e-30,
            "1e-999",
            "1." + "0" * 40 + "1",
            "15e-1",
            "1e99999999999",
        )
    ]
    invalid += [{"fee": value} for value in ("NaN", "1e999", "1d", "", True, [1])]
    payloads = [{"timestamp": "1772323200", **fields} for fields in valid + invalid] + [
        "[]",
        None,
    ]
    orders = order_events.stream_order_events(
        spark, write_messages(landing, ORDER_CANCEL_TOPIC, payloads), *places
    )
    assert sorted_rows(
        orders, "message_id", "user_id", "leverage", "fee", "symbol", "engine_action"
    ) == [
        (1, 0, None, 0.0, "", None),
        (2, 2**63 - 1, 2**32 - 1, -0.01, "", None),
        (3, 5, 25, 0.0, "", None),
    ]
    rejected = order_events.QUARANTINE.table(spark, places[0]).read()
    invalid_fields = [
        reason.split()[0] for reason in column_values(rejected, "reason", "message_id")
    ]
    assert invalid_fields == [name for fields in invalid for name in fields] + [
        "payload",
        "payload",
    ]
    assert column_values(rejected, "payload", "message_id")[-2:] == ["[]", None]


def test_invalid_ticker_items_and_frames_are_quarantined_without_dropping_valid_items(
    spark, landing, places
):
    sparse_tick = {**TICK, "c": "12abc", "v": "", "q": 2.5, "e": "tag"}
    items = [
        {**TICK, "c": "NaN"},
        sparse_tick,
        {**TICK, "E": 10**18},
        {**TICK, "s": None},
        5,
    ]
    frames = [items, {"data": [TICK]}, {"result": None}, [], {"data": 5}, "oops", None]
    ticks = market_ticks.stream_market_ticks(
        spark, write_messages(landing, TICKER_TOPIC, frames), *places
    )
    assert sorted_rows(
        ticks,
        "message_id",
        "item_no",
        "event_time",
        "close_price",
        "base_volume",
        "quote_volume",
    ) == [
        (1, 1, START, 12.0, 0.0, 2.5),
        (2, 0, START, 1.0, 0.0, 0.0),
    ]
    assert [
        json.loads(text) for text in column_values(ticks, "payload", "message_id")
    ] == [sparse_tick, TICK]
    rejected = sorted_rows(
        market_ticks.QUARANTINE.table(spark, places[0]).read(), "message_id", "item_no"
    )
    assert rejected == [(1, 0), (1, 2), (1, 3), (1, 4), (5, None), (6, None), (7, None)]


def test_sentiment_accepts_only_known_label_names_or_codes(spark, landing):
    labels = ["NEG", 0, 1, "neg", "1", 2, True, None, 2**40]
    source = write_messages(
        landing,
        SENTIMENT_TOPIC,
        [{"event_time": 0, "sentiment_label": label} for label in labels],
    )
    valid_df = check_sentiment(RAW_MESSAGES.load(spark, source)).filter(
        "reason IS NULL"
    )
    assert sorted_rows(valid_df, "sentiment_label", "label_code", "buzz") == [
        ("NEG", -1, 0),
        ("NEU", 0, 0),
        ("POS", 1, 0),
    ]


def test_user_id_and_client_ip_are_not_written_in_plaintext(spark, landing, places):
    rows = [{"session_id": "s"}, {"session_id": ""}]
    source = landing.add(
        FRONTEND_ACTIONS,
        rows,
        event_type="login",
        user_id=987654321,
        client_ip="192.0.2.77",
    )
    assert stream_frontend_actions(spark, source, *places).count() == 1
    written_rows = [
        row
        for path in Path(places[0]).rglob("*.parquet")
        for row in pq.read_table(path).to_pylist()
    ]
    assert (
        len(written_rows) == 2
        and "987654321" not in str(written_rows)
        and "192.0.2.77" not in str(written_rows)
    )


def test_earlier_report_moves_transfer_to_previous_month(spark, landing, places):
    report = {
        "kind": "onchain",
        "network": "n",
        "from_address": "a",
        "to_address": "b",
        "asset": "A",
        "amount": 1.0,
    }
    stream_fund_transfers(
        spark,
        landing.add(FUND_TRANSFERS, [report], transfer_id=9, tx_hash="0xAB"),
        *places
    )
    source = landing.add(
        FUND_TRANSFERS, [report] * 2, transfer_id=3, tx_hash="0xab", event_time=at(-1)
    )
    transfers = stream_fund_transfers(spark, source, *places)
    assert sorted_rows(transfers, "transfer_id", "event_time", "reports") == [
        (3, at(-1), 2)
    ]


def test_rejects_are_reported_by_topic_and_reason(spark, landing):
    write_messages(
        landing,
        ORDER_CREATE_TOPIC,
        [{"timestamp": "1772323200"}, {}, {}, {"timestamp": "soon"}],
    )
    write_messages(landing, TICKER_TOPIC, [[TICK, {**TICK, "c": None}]])
    write_messages(landing, SENTIMENT_TOPIC, [{"event_time": 0, "sentiment_label": 0}])
    landing.add(RAW_MESSAGES, [{}, {}], message_id=99, topic=LOG_TOPIC)
    assert sorted_rows(
        rejected_message_report(spark, landing.dir).drop("event_day")
    ) == [
        (ORDER_CREATE_TOPIC, "timestamp is missing", 2, 0.5, 2),
        (ORDER_CREATE_TOPIC, "timestamp is not a readable time", 1, 0.25, 4),
        (TICKER_TOPIC, "c is not a finite number", 1, 0.5, 5),
        (LOG_TOPIC, "payload is not one JSON object", 1, 1.0, 99),
    ]
