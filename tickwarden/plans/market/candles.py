"""Build OHLC candles from market ticks."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.times import DAY, HOUR, MINUTE, window_start
from tickwarden.functions.values import sql_columns
from tickwarden.plans.ingest.market_ticks import parse_ticks
from tickwarden.sources.feeds import RAW_MESSAGES
from tickwarden.sources.messages import deduplicate_messages

GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}


def build_candles(
    ticks: DataFrame, grains: Mapping[str, timedelta] = GRAINS
) -> DataFrame:
    """Build OHLC candles per symbol and grain from the last price of deduplicated ticks.

    A tick's own open, high, low and volumes are rolling 24-hour values, so a candle uses only its last
    tick's volumes. Ticks are aggregated once at the finest grain and then rolled up, so every grain must be
    a multiple of the finest.
    """
    tick_struct_sql = "struct(event_time, message_id, item_no, close_price, base_volume, quote_volume) AS tick"
    single_tick_candles = ticks.selectExpr("symbol", tick_struct_sql).selectExpr(
        "symbol",
        "tick.event_time AS window_start",
        "tick AS first",
        "tick AS last",
        "tick.close_price AS high_price",
        "tick.close_price AS low_price",
        "1L AS ticks",
    )
    base_candles = _merge_candles(
        single_tick_candles, window_start("window_start", min(grains.values()))
    )
    windows = [
        F.struct(F.lit(grain).alias("grain"), window_start("window_start", width))
        for grain, width in grains.items()
    ]
    exploded_candles = base_candles.select(
        *base_candles.drop("window_start").columns, F.inline(F.array(*windows))
    )
    return _merge_candles(exploded_candles, "grain", "window_start").selectExpr(
        "symbol",
        "grain",
        "window_start",
        "first.close_price AS open_price",
        "high_price",
        "low_price",
        "last.close_price AS close_price",
        "last.base_volume AS base_volume_24h",
        "last.quote_volume AS quote_volume_24h",
        "ticks",
    )


def _merge_candles(candles: DataFrame, *window_keys: Column | str) -> DataFrame:
    return candles.groupBy("symbol", *window_keys).agg(
        *sql_columns(
            "min(first) AS first",
            "max(last) AS last",
            "max(high_price) AS high_price",
            "min(low_price) AS low_price",
            "sum(ticks) AS ticks",
        )
    )


def tick_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build minute, hour and day candles per symbol."""
    return build_candles(
        parse_ticks(deduplicate_messages(RAW_MESSAGES.read(spark, data_dir)))
    )
