"""Ingest futures order create and cancel messages from two topics into one month-partitioned table."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickwarden.functions.json_values import DECIMAL_NUMBER, parse_strict_json
from tickwarden.functions.times import best_effort_time
from tickwarden.functions.values import first_failed_check
from tickwarden.operators.projection import with_columns_once
from tickwarden.sinks.layout import partition_by_month_and_day
from tickwarden.sources.broker import ORDER_CANCEL_TOPIC, ORDER_CREATE_TOPIC
from tickwarden.sources.feeds import RAW_MESSAGES, Source
from tickwarden.streaming.ingest import (
    IngestJob,
    Route,
    select_accepted,
    build_quarantine_route,
)
from tickwarden.streaming.runner import DEFAULT_RUN_OPTIONS, Pace, run_once

UINT32_MAX = 2**32 - 1
INT64_MAX = 2**63 - 1
NUMBER_PATTERN = rf"^{DECIMAL_NUMBER}\z"
NUMBER_PARTS_PATTERN = r"^[+-]?(\d*)\.?(\d*)[eE]?(.*)"


class FieldType(NamedTuple):
    """A payload field type. `read` parses the raw string (null if invalid), and `default` is a SQL expression."""

    name: str
    read: Callable[[Column], Column]
    default: str


def _parse_finite_number(text: Column) -> Column:
    number = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def _parse_bounded_integer(limit: int, text: Column) -> Column:
    # Fast path: plain digits are by far the most common format and need no decimal arithmetic.
    integer = F.when(text.rlike(r"^\d++\z"), text.try_cast("bigint")).when(
        text.rlike(NUMBER_PATTERN) & _is_integral(text),
        text.try_cast("decimal(38,0)").try_cast("bigint"),
    )
    return F.when(integer.between(0, limit), integer)


def _is_integral(text: Column) -> Column:
    """Check, without rounding, whether a numeric string is an integer once its exponent is applied."""
    integer_part, fraction, exponent = (
        F.regexp_extract(text, NUMBER_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    digit_count = F.length(F.rtrim(F.concat(integer_part, fraction), F.lit("0")))
    return (digit_count == 0) | (
        digit_count
        <= F.length(integer_part) + F.coalesce(exponent.try_cast("double"), F.lit(0))
    )


TEXT = FieldType("text", lambda text: text, "''")
AMOUNT = FieldType("finite number", _parse_finite_number, "0D")
ID = FieldType("63-bit integer", partial(_parse_bounded_integer, INT64_MAX), "0L")
COUNT = FieldType(
    "32-bit unsigned integer", partial(_parse_bounded_integer, UINT32_MAX), "0L"
)
TIME = FieldType("readable time", best_effort_time, "NULL")

# Order message fields: output column name -> (payload field name, type). Only create messages include an
# action and leverage, so those two stay null when missing while other fields get a default value.
ORDER_FIELDS = {
    "order_id": ("orderId", TEXT),
    "user_id": ("userId", ID),
    "symbol": ("symbol", TEXT),
    "engine_action": ("engineAction", TEXT._replace(default="NULL")),
    "engine_side": ("engineSide", TEXT),
    "engine_type": ("engineType", TEXT),
    "engine_stop": ("engineStop", TEXT),
    "engine_price": ("enginePrice", AMOUNT),
    "engine_amount": ("engineAmount", AMOUNT),
    "engine_funds": ("engineFunds", AMOUNT),
    "engine_stop_price": ("engineStopPrice", AMOUNT),
    "fee": ("fee", AMOUNT),
    "fee_asset_id": ("feeAssetId", COUNT),
    "quote_asset_id": ("quoteAssetId", COUNT),
    "leverage": ("leverage", COUNT._replace(default="NULL")),
    "margin_amount": ("marginAmount", AMOUNT),
    "event_time": ("timestamp", TIME),
}
# Numbers may be quoted, so every field is read as a string first.
MESSAGE_SCHEMA = StructType(
    [StructField(field, StringType()) for field, _ in ORDER_FIELDS.values()]
)

ORDERS = Route(
    "orders",
    partition_by_month_and_day("event_time", "symbol", "event_time", "order_id"),
    RAW_MESSAGES.identity,
    select_accepted(
        "message_id",
        "topic",
        *(
            f"coalesce({column}, {field_type.default}) AS {column}"
            for column, (_, field_type) in ORDER_FIELDS.items()
        ),
    ),
)
QUARANTINE = build_quarantine_route(
    "produced_at", RAW_MESSAGES.identity, "topic", "payload"
)


def check_order_events(messages: DataFrame) -> DataFrame:
    """Parse messages from both order topics into typed columns and add a rejection `reason` (null if valid)."""
    messages = messages.filter(
        F.col("topic").isin(ORDER_CREATE_TOPIC, ORDER_CANCEL_TOPIC)
    )
    parsed = with_columns_once(
        messages, sent=parse_strict_json("payload").try_cast(MESSAGE_SCHEMA)
    )
    raw_fields = F.col("sent")
    typed = parsed.withColumns(
        {
            column: field_type.read(raw_fields[field])
            for column, (field, field_type) in ORDER_FIELDS.items()
        }
    )
    checks = {
        "payload is not one JSON object": F.expr("sent IS NOT NULL"),
        "timestamp is missing": F.expr("sent.timestamp IS NOT NULL"),
        **{
            f"{field} is not a {field_type.name}": F.expr(
                f"sent.{field} IS NULL OR {column} IS NOT NULL"
            )
            for column, (field, field_type) in ORDER_FIELDS.items()
            if field_type.name != TEXT.name
        },
    }
    return with_columns_once(typed, reason=first_failed_check(checks)).drop("sent")


def parse_order_events(messages: DataFrame) -> DataFrame:
    """Parse valid order events from raw messages without deduplicating them."""
    return ORDERS.pick(check_order_events(messages))


def stream_order_events(
    spark: SparkSession,
    source: Source | str,
    target: str,
    checkpoint: str,
    pace: Pace = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Stream raw messages into `target/orders` and `target/quarantine`, and return the stored orders."""
    job = IngestJob(
        RAW_MESSAGES,
        check_order_events,
        [ORDERS, QUARANTINE],
        [ORDER_CREATE_TOPIC, ORDER_CANCEL_TOPIC],
    )
    orders_table, _ = job.run(spark, source, target, checkpoint, pace)
    return orders_table.read()


def ingest_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated futures order messages as typed rows."""
    return run_once(stream_order_events, spark, RAW_MESSAGES.location(data_dir))
