"""Alerts on sudden drops in order book depth and on wide bid-ask spreads."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwarden.functions.times import MINUTE, window_start
from tickwarden.operators.selection import latest_per_key
from tickwarden.plans.alerts.recording import record_alerts
from tickwarden.plans.market.book_analysis import MID_PRICE
from tickwarden.plans.market.book_replay import DEFAULT_DEPTH, closing_quotes
from tickwarden.plans.market.book_stream import BookStream
from tickwarden.sinks.layout import by_month
from tickwarden.sinks.merge import diff_rows
from tickwarden.sinks.outbox import publish, read_outbox_batch
from tickwarden.sinks.table import Batch, Table
from tickwarden.sources.feeds import BOOK_UPDATES, Source
from tickwarden.streaming.runner import DEFAULT_RUN_OPTIONS, Pace, run_once, run_stream
from tickwarden.workspace import new_scratch_path

MIN_RETAINED_VOLUME_RATIO = 0.5
MAX_SPREAD_BPS = 50.0
ALERT_KEYS = ("rule_name", "symbol", "window_start")
ALERTS_LAYOUT = by_month("window_start", "symbol", "window_start")


def liquidity_drops(
    updates: DataFrame,
    min_kept_share: float = MIN_RETAINED_VOLUME_RATIO,
    max_spread_bps: float = MAX_SPREAD_BPS,
    width: timedelta = MINUTE,
) -> DataFrame:
    """Return the windows in which an order book closes with a volume drop or a spread above `max_spread_bps`.

    A volume drop means the top levels hold less than `min_kept_share` of their previous closing volume.
    """
    closes = closing_quotes(
        updates, window_start("event_time", width)
    ).withColumnRenamed("period", "window_start")
    return _filter_liquidity_drops(closes, min_kept_share, max_spread_bps).drop(
        "update_id"
    )


def _filter_liquidity_drops(
    quotes: DataFrame, min_kept_share: float, max_spread_bps: float
) -> DataFrame:
    closes = quotes.selectExpr(
        "*",
        "bid_volume + ask_volume AS volume",
        f"1e4 * (best_ask - best_bid) / {MID_PRICE} AS spread_bps",
    )
    # Each symbol has one closing quote per window, regardless of its update count.
    previous_volume = F.lag("volume", 1, 0.0).over(
        Window.partitionBy("symbol").orderBy("window_start")
    )
    flagged = closes.select(
        "symbol",
        "window_start",
        "volume",
        previous_volume.alias("previous_volume"),
        "spread_bps",
        (F.col("volume") < min_kept_share * previous_volume).alias("volume_drop"),
        F.coalesce(F.col("spread_bps") > max_spread_bps, F.lit(False)).alias(
            "wide_spread"
        ),
        "update_id",
    )
    return flagged.filter("volume_drop OR wide_spread")


def record_liquidity_drops(updates: DataFrame, target: str, **kwargs) -> DataFrame:
    """Store `liquidity_drops` under `target`, publish the new alerts, and return the active alerts."""
    return record_alerts(
        liquidity_drops(updates, **kwargs), ["symbol", "window_start"], target
    )


def stream_liquidity(
    spark: SparkSession,
    source: Source | str,
    target: str,
    checkpoint: str,
    pace: Pace = DEFAULT_RUN_OPTIONS,
    min_kept_share: float = MIN_RETAINED_VOLUME_RATIO,
    max_spread_bps: float = MAX_SPREAD_BPS,
) -> DataFrame:
    """Raise one alert per condition, symbol and minute from the order book stream, and return the active alerts.

    After each micro-batch, alert changes (`raised`, `changed` or `withdrawn`) are published to `target/alerts`.
    They are then appended to `target/history`, and raised alerts are published to `target/outbox` for delivery.
    """

    def build_alerts(closes: DataFrame) -> DataFrame:
        quotes = closes.selectExpr(
            "*",
            *(f"get({side}s, 0).price AS best_{side}" for side in ("bid", "ask")),
            *(
                f"aggregate({side}s.qty, 0D, (sum, qty) -> sum + qty) AS {side}_volume"
                for side in ("bid", "ask")
            ),
        )
        conditions = f"""stack(2,
            'volume_drop', volume_drop, volume, {min_kept_share}D * previous_volume,
            'wide_spread', wide_spread, spread_bps, {max_spread_bps}D) AS (rule_name, holds, observed, threshold)"""
        raised = (
            _filter_liquidity_drops(quotes, min_kept_share, max_spread_bps)
            .selectExpr("*", conditions)
            .filter("holds")
        )
        return raised.selectExpr(
            *ALERT_KEYS, "observed", "threshold", "update_id AS last_update_id"
        )

    active_alerts = Table(spark, f"{target}/standing", ALERTS_LAYOUT)
    history = Table(spark, f"{target}/history", ALERTS_LAYOUT)
    book_stream = BookStream(
        spark, target, active_alerts, build_alerts, MINUTE, DEFAULT_DEPTH
    )

    def process_batch(updates: DataFrame, batch: Batch) -> None:
        book_stream.absorb(updates, batch)
        changes = _build_alert_changes(active_alerts, batch)
        publish(changes, f"{target}/alerts", batch.label)
        history.append(
            read_outbox_batch(spark, f"{target}/alerts", batch.label, changes.schema),
            batch,
        )
        publish(
            history.added_by(batch).filter("change = 'raised'"),
            f"{target}/outbox",
            batch.label,
        )

    run_stream(BOOK_UPDATES.stream(spark, source), process_batch, checkpoint, pace)
    latest_revisions = latest_per_key(history.read(), ALERT_KEYS, ["revision"])
    return latest_revisions.filter("change != 'withdrawn'").drop("change", "revision")


def _build_alert_changes(active_alerts: Table, batch: Batch) -> DataFrame:
    """Return each alert affected by the batch, with its latest values, `change` type and an increasing `revision`."""
    changes = diff_rows(active_alerts.removed_by(batch), active_alerts.added_by(batch))
    merged = changes.groupBy(*ALERT_KEYS).agg(
        F.max_by(
            F.struct(*changes.drop(*ALERT_KEYS, "_is_new").columns), "_is_new"
        ).alias("figures"),
        F.expr(
            "if(count(*) > 1, 'changed', if(max(_is_new), 'raised', 'withdrawn')) AS change"
        ),
    )
    return merged.selectExpr(
        *ALERT_KEYS, "figures.*", "change", f"{active_alerts.version}L AS revision"
    )


def liquidity_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minutes in which a book's top-10 volume fell by over half or its spread closed above 50 basis points."""
    return record_liquidity_drops(
        BOOK_UPDATES.read(spark, data_dir), new_scratch_path(spark, "liquidity_drops")
    )


def stream_liquidity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active volume and spread alerts after the streaming job has processed the order book feed."""
    return run_once(stream_liquidity, spark, BOOK_UPDATES.location(data_dir))
