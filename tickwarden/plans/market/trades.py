"""OHLCV bars, rolling metrics and volume anomalies from the trade feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwarden.functions.times import HOUR, MINUTE, to_micros, window_start
from tickwarden.functions.values import is_positive, sql_columns
from tickwarden.operators.ordered import running_max, running_min, running_sum
from tickwarden.operators.temporal import with_trailing_aggregates
from tickwarden.sinks.layout import by_day, by_month
from tickwarden.sinks.table import Batch, Table
from tickwarden.sources.feeds import TRADES, Source
from tickwarden.streaming.runner import DEFAULT_RUN_OPTIONS, Pace, run_once, run_stream
from tickwarden.streaming.views import WindowedView

# Market symbols have the format `TOKEN-QUOTE`.
TOKEN_SYMBOL_EXPR = "substring_index(symbol, '-', 1)"
ANOMALIES_LAYOUT = by_month("window_start", "symbol", "window_start")


def valid_fills(trades: DataFrame) -> DataFrame:
    """Filter the trade feed to rows with a valid side and a positive price and quantity. Does not deduplicate."""
    return trades.filter(
        F.col("side").isin("BUY", "SELL")
        & is_positive("price")
        & is_positive("quantity")
    )


def taker_trades(trades: DataFrame) -> DataFrame:
    """Select valid taker fills, since including maker fills would double-count trades. Does not deduplicate."""
    return (
        valid_fills(trades)
        .filter("taker")
        .select("event_id", "symbol", "event_time", "side", "price", "quantity")
    )


def trade_bars_view(width: timedelta = MINUTE) -> WindowedView:
    """Build a view of OHLCV bars per symbol and window."""

    def aggregate_bars(trades: DataFrame) -> DataFrame:
        return trades.groupBy("symbol", window_start("event_time", width)).agg(
            *sql_columns(
                "min_by(price, struct(event_time, event_id)) AS open_price",
                "max(price) AS high_price",
                "min(price) AS low_price",
                "max_by(price, struct(event_time, event_id)) AS close_price",
                "count(*) AS trade_count",
                "sum(quantity) AS volume",
                "sum(if(side = 'BUY', quantity, 0)) AS buy_volume",
                "sum(price * quantity) AS notional",
                "sum(price * quantity) / sum(quantity) AS vwap",
            )
        )

    return WindowedView(
        select=taker_trades,
        identity=TRADES.identity,
        summarize=aggregate_bars,
        keys=["symbol"],
        block=width,
        partitioning=by_day if width < HOUR else by_month,
        results_name="bars",
    )


def rolling_metrics(trades: DataFrame, width: timedelta = HOUR) -> DataFrame:
    """For each trade, compute its symbol's trade count, volume, prices and buy share over the trailing `width`."""
    windowed = with_trailing_aggregates(
        taker_trades(trades).distinct(),
        ["symbol"],
        "event_time",
        width,
        trade_count=running_sum("1L"),
        volume=running_sum("quantity"),
        notional=running_sum("price * quantity"),
        buy_volume=running_sum("if(side = 'BUY', quantity, 0)"),
        high_price=running_max("price"),
        low_price=running_min("price"),
    )
    return windowed.selectExpr(
        "event_id",
        "symbol",
        "event_time",
        "trade_count",
        "volume",
        "notional / volume AS vwap",
        "high_price",
        "low_price",
        "buy_volume / volume AS buy_share",
    )


def volume_anomalies(
    hourly_bars: DataFrame, baseline_hours: int = 24, min_z_score: float = 3.0
) -> DataFrame:
    """Detect hourly volume spikes by z-score against a trailing baseline. Missing hours count as zero volume."""
    # A symbol has at most one bar per hour, so window partitions stay small even for the busiest symbol.
    hour_micros = F.unix_micros("window_start")
    symbol_window = Window.partitionBy("symbol").orderBy(hour_micros)
    baseline_micros = baseline_hours * to_micros(HOUR)
    windowed = hourly_bars.select(
        "symbol",
        "window_start",
        "volume",
        F.collect_list("volume")
        .over(symbol_window.rangeBetween(-baseline_micros, -1))
        .alias("traded"),
        (hour_micros - F.min(hour_micros).over(symbol_window) >= baseline_micros).alias(
            "has_history"
        ),
    )
    mean_expr = "aggregate(baseline, 0D, (sum, x) -> sum + x) / size(baseline)"
    variance_expr = "aggregate(baseline, 0D, (sum, x) -> sum + pow(x - baseline_mean, 2)) / size(baseline)"
    return (
        windowed.withColumn(
            "baseline",
            F.expr(f"traded || array_repeat(0D, {baseline_hours} - size(traded))"),
        )
        .filter("has_history AND array_min(baseline) < array_max(baseline)")
        .withColumn("baseline_mean", F.expr(mean_expr))
        .withColumn("baseline_stddev", F.sqrt(F.expr(variance_expr)))
        .withColumn(
            "z_score", F.expr("try_divide(volume - baseline_mean, baseline_stddev)")
        )
        .filter(F.col("z_score") > min_z_score)
        .drop("traded", "has_history", "baseline")
    )


def stream_trade_bars(
    spark: SparkSession,
    source: Source | str,
    target: str,
    checkpoint: str,
    pace: Pace = DEFAULT_RUN_OPTIONS,
    width: timedelta = MINUTE,
) -> DataFrame:
    """Incrementally update and return `target/bars`, rewriting only partitions with new trades."""
    return trade_bars_view(width).run(
        TRADES.stream(spark, source), target, checkpoint, pace
    )


def stream_volume_anomalies(
    spark: SparkSession,
    source: Source | str,
    target: str,
    checkpoint: str,
    pace: Pace = DEFAULT_RUN_OPTIONS,
    baseline_hours: int = 24,
    min_z_score: float = 3.0,
) -> DataFrame:
    """Update hourly bars and `target/anomalies` from the trade stream, and return the anomalies.

    A late trade can change a symbol's first hour, so anomalies are fully recomputed from the small bar table.
    """
    hourly_view = trade_bars_view(HOUR).open(spark, target)
    anomalies_table = Table(spark, f"{target}/anomalies", ANOMALIES_LAYOUT)

    def process_batch(trades: DataFrame, batch: Batch) -> None:
        hourly_view.absorb(trades, batch)
        anomalies_table.release()
        anomalies_table.replace(
            volume_anomalies(hourly_view.results.read(), baseline_hours, min_z_score),
            batch=batch,
        )

    run_stream(
        taker_trades(TRADES.stream(spark, source)), process_batch, checkpoint, pace
    )
    return anomalies_table.read()


def refresh_trade_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute trade bars so that dashboards do not have to scan raw trades."""
    return run_once(stream_trade_bars, spark, TRADES.location(data_dir))


def rolling_trade_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with its symbol's metrics over the trailing hour."""
    return rolling_metrics(TRADES.read(spark, data_dir))


def trade_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a symbol's volume is over three standard deviations above its prior 24-hour mean."""
    return run_once(stream_volume_anomalies, spark, TRADES.location(data_dir))
