"""Synthetic edge-case feeds: low-cardinality keys, clustered and tied timestamps, boundary values and invalid data.

All addresses, handles, phone numbers and malformed payloads are synthetic test data.
"""

import hashlib
import json
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from random import Random

from tests.support import LandingZone, at
from tickwarden.functions.times import EPOCH, to_micros
from tickwarden.sources import broker
from tickwarden.sources.feeds import FEEDS

NAN, INF = float("nan"), float("inf")
BAD_NUMBERS = (None, NAN, INF, -INF, 0.0, -1.0)
ROWS = {
    "user_accounts": 60,
    "fund_transfers": 300,
    "frontend_actions": 700,
    "trades": 1200,
    "raw_messages": 900,
}
DEFAULT_ROWS = 500
TEXT_PIECES = (
    *(
        "good",
        "crash",
        "rally",
        "not",
        "flat",
        "naïve",
        "暴落",
        "🚀",
        " ",
        "\u00a0",
        "\t",
        " ",
        "\u200b",
        "\n",
    ),
    *(
        "a.b@mail.example",
        "x@y.z9@w.example",
        "@someone",
        "https://site.example/a?b=@c",
        "10.0.0.1234",
        "+1-555-0100",
    ),
)
LOG_BODIES = (
    *(
        None,
        "",
        "Ledger TIMEOUT",
        "ledger timeouts",
        "ledger read_timeout",
        "timeout,ledger",
        "éledger timeouté",
    ),
    *("a Connection Reset", "connection  reset", 'say "hi"\nthen go'),
)
STATEMENTS = (
    *(
        "SELECT * FROM t_1 WHERE a = 1.5 AND b = 'it''s'",
        "select *\tfrom t_1  where a = 2 and b = ''",
        "x = 'open",
    ),
    *("IN (1, 2,3)", "in ( 'a' )", "f(1, x) 1.5x v1.5 _7 É", "'a''"),
)


class _RowGenerator:
    """Random row generator with one method per feed, each returning a single row."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.ids = count(1)

    def pick(self, *values):
        return self.random.choice(values)

    def mostly(self, common_value, *rare_values):
        return common_value if self.random.random() < 0.9 else self.pick(*rare_values)

    def key(self, cardinality: int) -> int:
        """Return a skewed key in `range(cardinality)`. The hot key 0 gets over a third of the rows."""
        return 0 if self.random.random() < 0.35 else self.random.randrange(cardinality)

    def id(self) -> int:
        """Return a unique, non-monotonic ID."""
        return next(self.ids) * 7919 % 1_000_003

    def time(self) -> datetime:
        hour = self.pick(0, 0, 0, 0, 0, 1, -1, -24, -48, -72, -25, -720, -721)
        second = self.pick(0, 1, 5, 30, 60, 60, 90, 120, 300, 600, 1200, 1800, 3599)
        return at(
            hours=hour,
            seconds=second,
            microseconds=self.pick(0, 0, 0, 1, -1, 100_000, 250_000),
        )

    def symbol(self) -> str:
        return ("AAA-USD", "AAA-EUR", "BBB-USD", "C/C C", "")[self.key(5)]

    def text(self) -> str | None:
        pieces = self.random.choices(TEXT_PIECES, k=self.random.randrange(6))
        return self.mostly(self.pick(" ", " ", "").join(pieces), None)

    def raw_messages(self) -> dict:
        topic = self.pick(*broker.TOPICS, broker.ORDER_CANCEL_TOPIC)
        payload_factories = {
            broker.TICKER_TOPIC: self.ticker_frame,
            broker.SENTIMENT_TOPIC: self.scored_post,
            broker.LOG_TOPIC: self.log_request,
        }
        payload = json.dumps(
            payload_factories.get(topic, self.order_message)(), ensure_ascii=False
        )
        received_at = self.time()
        return {
            "message_id": self.id(),
            "topic": topic,
            "partition_no": self.key(2),
            "message_offset": self.random.randrange(150),
            "produced_at": received_at
            - timedelta(seconds=self.pick(-1, 0.0005, 60, 60.000001)),
            "payload": self.mostly(
                payload,
                None,
                "",
                "17",
                "[]",
                "{}",
                payload[:-1],
                payload + "]",
                payload * 2,
            ),
            "received_at": received_at,
        }

    def sparse(self, **fields) -> dict:
        return {
            name: value for name, value in fields.items() if self.random.random() < 0.95
        }

    def order_message(self) -> dict:
        time = self.time()
        timestamps = (
            time.isoformat(),
            f"{time:%Y%m%d%H%M%S}",
            f"{time:%d %b %Y %H:%M:%S}",
            f"{int(time.timestamp())}999",
        )
        return self.sparse(
            orderId=self.mostly(f"F{self.random.randrange(150)}", "", None),
            userId=self.mostly(self.key(2), "3", -1, 2**63, 1.5),
            symbol=self.symbol(),
            enginePrice=self.mostly(2.5, "3.25", "market", None),
            engineAmount=self.pick(1, 2.0),
            leverage=self.mostly(self.pick(5, 10, 20), None, 2**32, 2**32 - 1),
            marginAmount=0.5,
            timestamp=self.mostly(self.pick(*timestamps), "soon", None),
        )

    def ticker_frame(self) -> list | dict:
        tickers = [
            self.sparse(
                E=self.mostly(
                    int(self.time().timestamp() * 1000), "1772323200000", 1.5
                ),
                s=self.mostly(self.symbol(), 7),
                **{
                    name: self.mostly(
                        str(self.key(9) + 1), "1.5usd", 2.25, "NaN", "", None
                    )
                    for name in "cohlvq"
                },
            )
            for _ in range(self.random.randrange(4))
        ]
        return self.pick(tickers, [*tickers, 5, None], {"data": tickers})

    def scored_post(self) -> dict:
        time = self.time()
        return self.sparse(
            source=self.pick("forum", "news", None),
            token_symbol=self.pick("AAA", "BBB"),
            event_time=self.mostly(
                f"{time:%Y-%m-%d %H:%M:%S}", int(time.timestamp()), time.isoformat()
            ),
            text=self.text(),
            sentiment_score=self.mostly(self.pick(0.1, -0.7, 3), "0.5", None),
            sentiment_label=self.mostly(
                self.pick("NEG", "POS", 0), "neg", "1", 2, True
            ),
            buzz=self.mostly(self.pick(1, 5), 0, -3, 2**31, 2**31 - 1, "1"),
        )

    def tagged_value(self, depth: int = 0) -> dict:
        text = self.pick("", "a", 'é"\n')
        scalar_values = (
            {"stringValue": text},
            {"intValue": "42"},
            {"doubleValue": 0.5},
            {"boolValue": True},
        )
        if depth > 2 or self.random.random() < 0.6:
            return self.pick(*scalar_values)
        array_value = {"arrayValue": {"values": [self.tagged_value(depth + 1)]}}
        return self.pick(
            array_value, {"kvlistValue": {"values": self.tagged_attributes(depth + 1)}}
        )

    def tagged_attributes(self, depth: int = 0) -> list[dict]:
        keys = self.random.choices(
            ["a", "A", "b", "service.name", "rr-web.event"], k=self.random.randrange(4)
        )
        return [{"key": key, "value": self.tagged_value(depth)} for key in keys]

    def log_request(self) -> dict:
        def make_record() -> dict:
            text = self.pick(
                "interrupt",
                "DEBUG: fatal",
                'x {"a": {"b": [1, {}], "c": null}} y',
                '{"a": 1}{"b": 2}',
            )
            return self.sparse(
                timeUnixNano=str(to_micros(self.time() - EPOCH) * 1000 + self.key(3)),
                attributes=self.tagged_attributes(),
                body=self.pick({"stringValue": text}, self.tagged_value()),
                **self.pick(
                    {},
                    {},
                    {"severityText": "WARNING"},
                    {"severity_number": 9, "traceId": "t1"},
                ),
            )

        def make_list(factory) -> list:
            return [factory() for _ in range(self.random.randrange(3))]

        def make_resource_logs() -> dict:
            scopes = make_list(lambda: self.sparse(logRecords=make_list(make_record)))
            return self.sparse(
                resource={"attributes": self.tagged_attributes()}, scopeLogs=scopes
            )

        return {"resourceLogs": make_list(make_resource_logs)}

    def book_updates(self) -> dict:
        update_type = self.mostly("delta", "snapshot", "delta", "test")
        symbol = self.symbol()

        def make_levels(direction: int) -> list | None:
            levels = [
                {
                    "price": self.mostly(
                        100 + direction * self.random.randrange(-1, 18) / 8,
                        *BAD_NUMBERS,
                    ),
                    "qty": self.mostly(
                        self.pick(0.0, 1.0, 2.0, 4.0, 64.0), *BAD_NUMBERS
                    ),
                }
                for _ in range(
                    self.random.randrange(20 if update_type == "snapshot" else 4)
                )
            ]
            return self.mostly(levels, None, [*levels, None])

        # One symbol never gets a snapshot, so its order book depends on its full history.
        update_type = "delta" if symbol == "AAA-EUR" else update_type
        sides = {"bids": make_levels(-1), "asks": make_levels(1)}
        return {
            "update_id": self.id(),
            "event_time": self.time(),
            "symbol": symbol,
            "update_type": update_type,
            **sides,
        }

    def trades(self) -> dict:
        time = self.time()
        return {
            "event_id": self.id(),
            "event_time": time,
            "symbol": self.symbol(),
            "trade_id": self.mostly(self.random.randrange(500), 0),
            "price": self.mostly(
                self.pick(200.0, 201.0, 201.5, 199.0, 230.0), *BAD_NUMBERS
            ),
            "quantity": self.mostly(
                self.pick(100.0, 101.0, 99.0, 102.0, 7.0), *BAD_NUMBERS
            ),
            "side": self.mostly(self.pick("BUY", "SELL"), "buy", "SELL ", None),
            "taker": self.mostly(self.pick(True, False), None),
            "order_id": self.mostly(self.key(220), None),
            "metadata": self.pick(None, "", '{"a":"\u2028é"}\r\n'),
            "received_at": time + timedelta(days=self.pick(0, 0, 15, 20)),
        }

    def user_orders(self) -> dict:
        # Some events belong to short-lived, unfilled orders from the most active user.
        short_lived_order = {
            "order_id": 300 + self.key(40),
            "user_id": 0,
            "event_time": at(30 * self.key(4)),
            "filled_quantity": 0,
        }
        return {
            "event_id": self.id(),
            "event_time": self.time(),
            "user_id": self.key(25),
            "order_id": self.key(200),
            "symbol": self.symbol(),
            "side": self.mostly(self.pick("BUY", "SELL"), "Buy", None),
            "order_type": self.pick("LIMIT", None),
            **{
                name: self.mostly(100.0, *BAD_NUMBERS)
                for name in ("price", "quantity", "filled_quantity")
            },
            "status": self.mostly(
                self.pick("NEW", "NEW", "CANCELED", "PARTIALLY_FILLED"), "new", None
            ),
            **self.pick({}, {}, short_lived_order),
        }

    def frontend_actions(self) -> dict:
        properties = (
            '{"page":"/a","perf":{"load_ms":12}}',
            '{"page":7,"perf":{"load_ms":1.5e1}}',
            '{"Page":"/b"}',
        )
        edge_case_properties = None, "[]", '{"page":"/a"} x', '{"perf":{"load_ms":"3"}}'
        event_types = (
            "login",
            "login",
            "page_view",
            "order_form",
            "order_submit",
            "error",
        )
        return {
            "event_id": self.id(),
            "event_time": self.time(),
            "session_id": self.mostly(f"s{self.key(60)}", "", None),
            "user_id": self.mostly(self.key(60), None),
            "event_type": self.mostly(self.pick(*event_types), "", None),
            "properties": self.mostly(self.pick(*properties), *edge_case_properties),
            "metadata": self.pick('{"device":"phone"}', '{"device":null}', "{", None),
            "client_ip": self.mostly(f"192.0.2.{self.key(150)}", "", None),
        }

    def fund_transfers(self) -> dict:
        addresses = {
            name: self.mostly(f"0x{self.pick('a', 'A')}{self.key(60)}", "", None)
            for name in ("from_address", "to_address")
        }
        return {
            "transfer_id": self.id(),
            "event_time": self.time(),
            "kind": self.mostly(
                self.pick("deposit", "withdrawal", "onchain", "onchain"), "gift"
            ),
            "user_id": self.mostly(self.key(25), None),
            "network": self.mostly("one", "two"),
            "tx_hash": self.mostly(self.pick("0xf", "0xF"), "", None),
            "asset": "AAA",
            "amount": self.mostly(1.0, *BAD_NUMBERS),
            "usd_value": self.mostly(self.pick(5000.0, 9999.5, 10_000.0), *BAD_NUMBERS),
            **addresses,
        }

    def social_posts(self) -> dict:
        vector = [float(self.random.randrange(-4, 5)) for _ in range(16)]
        invalid_vectors = (
            None,
            [],
            vector[1:],
            [0.0] * 16,
            [NAN, *vector[1:]],
            [None, *vector[1:]],
        )
        return {
            "post_id": self.id(),
            "event_time": self.time(),
            "token_symbol": self.mostly(self.pick("AAA", "AAA", "BBB"), "", None),
            "source": self.pick("forum", "news"),
            "author": self.pick("ann", "", None),
            "text": self.text(),
            "engagement": self.pick(None, 0, 3, -1),
            "sentiment_score": self.mostly(
                self.pick(-1.0, -0.5, -0.05, 0.05, 0.25, 1.0), 1.5, *BAD_NUMBERS
            ),
            "sentiment_label": self.pick(
                "NEG", " Positive ", "neutral", "\tneg", "bad", None
            ),
            "embedding": self.mostly(
                self.pick(vector, vector, [1.0] * 16), *invalid_vectors
            ),
        }

    def user_accounts(self) -> dict:
        risk_config = {
            "daily_withdrawal_limit": self.mostly(10_000.0, None),
            "max_leverage": self.mostly(10, None),
        }
        return {
            "change_id": self.id(),
            "user_id": self.key(20),
            "updated_at": self.time(),
            "deleted": self.pick(False, False, False, True),
            "tier": self.pick("pro", "basic", None),
            "risk_config": self.mostly(risk_config, None),
            "fraud_label": self.pick(0, 1, 2, None),
        }

    def alert_events(self) -> dict:
        return {
            "alert_id": self.id(),
            "emitted_at": self.pick(
                self.time(), at(minutes=2 * self.random.randrange(200))
            ),
            "rule_name": self.mostly("margin", "Margin"),
            "entity": f"user:{self.key(5)}",
            "user_id": self.mostly(self.key(25), None),
            "alert_state": self.mostly("firing", "resolved", "resolved", "FIRING"),
            "severity": self.mostly("warning", "critical", None),
            "observed": self.pick(1.0, None, NAN),
            "details": self.pick("{}", None),
        }

    def attributes(self, **values) -> list | None:
        entries = [
            (name.replace("__", "."), self.mostly(value, None))
            for name, value in self.sparse(**values).items()
        ]
        return self.mostly(entries, None, [])

    def log_records(self) -> dict:
        return {
            "time_unix_nano": to_micros(self.time() - EPOCH) * 1000
            + self.pick(0, 1, 999),
            "service_name": self.mostly(
                self.pick("ledger", "ledger", "auth"), "", None
            ),
            "severity_text": self.pick("ERROR", "err", "info", None),
            "severity_number": self.pick(0, 9, 9, 16, 17, 20, 21, None),
            "body": self.pick(*LOG_BODIES),
            "trace_id": self.mostly(f"t{self.key(14)}", "", None),
            "span_id": self.mostly(f"p{self.key(200)}", "", None),
            "resource_attributes": self.attributes(
                service__name="ledger",
                deployment__environment=self.pick("production", "Staging"),
                http__status_code="503",
            ),
            "log_attributes": self.attributes(
                note='it\'s \\ "so"',
                client__id=f"c{self.key(30)}",
                http__status_code=self.pick("200", "250"),
            ),
        }

    def trace_spans(self) -> dict:
        trace = self.key(12)
        span = self.random.randrange(25 if trace else 150)
        return {
            "trace_id": f"t{trace}",
            "span_id": f"p{span}",
            "parent_span_id": self.mostly(
                f"p{span - self.mostly(1, 0, -1, 2)}", "", None
            ),
            "start_time": self.time(),
            "duration_ns": self.mostly(
                500_000 * self.pick(1, 3, 5, 200, 201, 900), None, 0, -5
            ),
            "service_name": self.mostly(
                self.pick("ledger", "ledger", "auth"), "", None
            ),
            "span_name": self.pick("call", "call", "ledger timeout"),
            "span_kind": self.pick("Server", "Client", None),
            "status_code": self.mostly("Ok", "Error", "Error", "error", None),
            "resource_attributes": self.attributes(
                host__name=f"h{self.key(3)}", build=self.pick("Canary", "stable")
            ),
            "span_attributes": self.attributes(
                session__id=f"s{self.key(80)}",
                db__statement=self.pick(*STATEMENTS),
                http__route=f"/r{self.key(8)}",
            ),
        }

    def metric_points(self) -> dict:
        invalid_bounds = (
            None,
            [],
            [1.0, 1.0],
            [2.0, 1.0],
            [1.0, INF],
            [None, 1.0],
            [1.0, NAN],
        )
        counts = [self.pick(0, 0, 1, 10) for _ in range(3)]
        return {
            "metric_name": self.mostly("cpu.utilization", "other"),
            "metric_kind": self.mostly(
                self.pick("gauge", "sum", "histogram"), "summary"
            ),
            "host_name": f"h{self.key(2)}",
            "series_labels": self.pick(None, "", "a=b"),
            "point_time": self.time(),
            "reading": self.mostly(float(self.random.randrange(10)), *BAD_NUMBERS),
            "bucket_counts": self.mostly(
                counts, None, counts[1:], [1, None, 1], [1, -1, 1]
            ),
            "explicit_bounds": self.mostly(
                self.pick([1.0, 5.0], [-2.0, 3.0]), *invalid_bounds
            ),
        }

    def margin_orders(self) -> dict:
        return self.user_orders() | {"symbol": "AAA-USD"}

    def margin_trades(self) -> dict:
        return self.trades() | {"event_time": at(15 * self.key(8))}

    def model_replies(self) -> dict:
        text = " ".join(self.random.choices(TEXT_PIECES[:8], k=self.pick(0, 1, 2, 2)))
        return {
            "reply_id": self.id(),
            "text_hash": hashlib.sha256(text.encode()).hexdigest(),
            "http_status": self.pick(200, 200, 200, 429, None),
            "sentiment_score": self.mostly(
                self.pick(-1.0, -0.05, 0.05, 1.0), 1.5, *BAD_NUMBERS
            ),
            "tokens_count": self.mostly(self.key(3), -1, None),
            "embedding": self.pick([0.5], [], None),
        }

    def broker_offsets(self) -> dict:
        return {
            "poll_id": self.id(),
            "polled_at": self.time(),
            "topic": self.pick(*broker.TOPICS, "unread"),
            "partition_no": self.key(3),
            "end_offset": self.mostly(self.random.randrange(200), None, -1, 0),
        }


def write_edge_case_data(output_dir: Path, seed: int = 0) -> str:
    """Write every feed to `output_dir` and return its path. Most feeds have 10% of their rows duplicated."""
    generator = _RowGenerator(seed)
    landing = LandingZone(output_dir)
    for name, feed in FEEDS.items():
        rows = [getattr(generator, name)() for _ in range(ROWS.get(name, DEFAULT_ROWS))]
        if feed.identity:
            rows = list(
                {
                    tuple(row[column] for column in feed.identity): row for row in rows
                }.values()
            )
        if name not in ("user_accounts", "model_replies"):
            rows += generator.random.sample(rows, len(rows) // 10)
        generator.random.shuffle(rows)
        landing.add(feed, rows)
    return landing.dir
