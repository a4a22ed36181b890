"""Ingest ticker frames (arrays of 24-hour summaries) as one typed row per item."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.json_values import (
    DECIMAL_NUMBER,
    as_integer,
    as_string,
    is_absent,
    is_object,
    extract_object_fields,
    parse_strict_json,
)
from tickwarden.functions.times import from_epoch_seconds
from tickwarden.functions.values import first_failed_check, is_finite
from tickwarden.operators.projection import with_columns_once
from tickwarden.sinks.layout import partition_by_month_and_day
from tickwarden.sources.broker import TICKER_TOPIC
from tickwarden.sources.feeds import RAW_MESSAGES, Source
from tickwarden.streaming.ingest import (
    IngestJob,
    Route,
    select_accepted,
    build_quarantine_route,
)
from tickwarden.streaming.runner import DEFAULT_RUN_OPTIONS, Pace, run_once

# Numeric ticker fields: output column name -> payload field name.
PRICES = {"close_price": "c", "open_price": "o", "high_price": "h", "low_price": "l"}
VOLUMES = {"base_volume": "v", "quote_volume": "q"}

IDENTITY = ("message_id", "item_no")
TICKS = Route(
    "ticks",
    partition_by_month_and_day("event_time", "symbol", "event_time"),
    IDENTITY,
    select_accepted(
        *IDENTITY,
        "symbol",
        "event_time",
        *PRICES,
        *VOLUMES,
        "0L AS trade_count",
        "payload",
    ),
)
QUARANTINE = build_quarantine_route("produced_at", IDENTITY, "payload")


def check_ticks(messages: DataFrame) -> DataFrame:
    """Return one row per ticker item or malformed frame (null `item_no`), with a rejection `reason` if invalid."""
    items = with_columns_once(
        _explode_frames(messages),
        sent=extract_object_fields(
            F.col("item"), ["s", "E", *PRICES.values(), *VOLUMES.values()]
        ),
    )
    typed = with_columns_once(
        items,
        symbol=as_string(F.col("sent.s")),
        event_time=from_epoch_seconds(F.floor(as_integer(F.col("sent.E")) / 1000)),
        **{
            column: _parse_leading_number(f"string(sent.{field})")
            for column, field in PRICES.items()
        },
        **{
            column: _parse_leading_number(f"nvl(nullif(string(sent.{field}), ''), '0')")
            for column, field in VOLUMES.items()
        },
    )
    checks = {
        "frame is not a list of items": F.expr("item_no IS NOT NULL"),
        "s is not a string": F.expr("symbol IS NOT NULL"),
        "E is not epoch milliseconds": F.expr("event_time IS NOT NULL"),
        **{
            f"{field} is not a finite number": is_finite(column)
            for column, field in (PRICES | VOLUMES).items()
        },
    }
    audit_columns = {
        "reason": first_failed_check(checks),
        "payload": F.expr("coalesce(to_json(item), payload)"),
    }
    return typed.withColumns(audit_columns).drop("item", "sent")


def _explode_frames(messages: DataFrame) -> DataFrame:
    """Explode frames into one row per item. Objects without `data` are subscription responses and are dropped."""
    frames = with_columns_once(
        messages.filter(F.col("topic") == TICKER_TOPIC),
        frame=parse_strict_json("payload"),
    )
    frame = F.col("frame")
    data = F.try_variant_get(frame, "$.data", "variant")
    items = F.coalesce(data, frame).try_cast("array<variant>")
    return (
        with_columns_once(
            frames.filter(~(is_object(frame) & is_absent(data))), items=items
        )
        .filter("items IS NULL OR size(items) > 0")
        .withColumn("payload", F.expr("if(items IS NULL, payload, NULL)"))
        .selectExpr(
            "message_id",
            "topic",
            "produced_at",
            "payload",
            "posexplode_outer(items) AS (item_no, item)",
        )
    )


def _parse_leading_number(text_expr: str) -> Column:
    """Parse the leading decimal number of a string, ignoring any suffix such as a unit."""
    return F.regexp_extract(F.expr(text_expr), rf"^\s*({DECIMAL_NUMBER})", 1).try_cast(
        "double"
    )


def parse_ticks(messages: DataFrame) -> DataFrame:
    """Parse valid ticks from raw messages without deduplicating them."""
    return TICKS.pick(check_ticks(messages))


def stream_market_ticks(
    spark: SparkSession,
    source: Source | str,
    target: str,
    checkpoint: str,
    pace: Pace = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Stream raw messages into `target/ticks` and `target/quarantine`, and return the stored ticks.

    With `Pace(follow=True)`, this runs continuously and flushes at 1000 pending frames or within 2 seconds.
    """
    job = IngestJob(RAW_MESSAGES, check_ticks, [TICKS, QUARANTINE], [TICKER_TOPIC])
    ticks_table, _ = job.run(spark, source, target, checkpoint, pace)
    return ticks_table.read()


def ingest_market_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated ticker items as typed rows."""
    return run_once(stream_market_ticks, spark, RAW_MESSAGES.location(data_dir))
