"""The venue's feeds and their explicit schemas. Schema inference is never used."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.json_values import parse_strict_json
from tickwarden.functions.times import (
    EPOCH,
    as_utc,
    in_range,
    to_micros,
    nanos_to_timestamp_sql,
)
from tickwarden.functions.values import first_failed_check
from tickwarden.operators.projection import with_columns_once
from tickwarden.session import configure
from tickwarden.sinks.folder import Folder
from tickwarden.sources import broker

# Split a file backlog into micro-batches of at most this size, so a failure only reprocesses one batch.
MAX_BATCH_BYTES = 256 << 30
PRICE_LEVELS_TYPE = "array<struct<price:double,qty:double>>"
PRICE_LEVEL_PAIRS_TYPE = "array<array<double>>"
UNREADABLE = "unreadable"
LOG_TIME = nanos_to_timestamp_sql("time_unix_nano")


@dataclass(frozen=True)
class Source:
    """A streaming source: a path to `parquet` or `json` files, or `kafka` bootstrap servers.

    `options`, such as `subscribe` or `maxFilesPerTrigger`, are passed to Spark's stream reader.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, source: Self | str) -> Self:
        """Coerce `source` to a `Source`, treating a plain path as a Parquet file or directory."""
        return source if isinstance(source, cls) else cls(str(source))


@dataclass(frozen=True)
class Feed:
    """A feed definition: its schema, event-time SQL expression and deduplication key (`identity`)."""

    name: str
    schema: str
    time: str | None
    identity: tuple[str, ...] = ()

    def location(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(
        self,
        spark: SparkSession,
        data_dir: str,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        """Read this feed under `data_dir` from `since` (inclusive) to `until` (exclusive), including duplicates."""
        df = self.load(spark, self.location(data_dir))
        if self.time != LOG_TIME:
            return (
                df.filter(in_range(self.time, since, until)) if since or until else df
            )
        # Predicate pushdown can only skip files if the filter is on the stored nanosecond column.
        for comparison, bound in ((">=", since), ("<", until)):
            df = (
                df.filter(
                    f"time_unix_nano {comparison} {to_micros(as_utc(bound) - EPOCH) * 1000}"
                )
                if bound
                else df
            )
        return df

    def load(self, spark: SparkSession, location: str) -> DataFrame:
        """Batch-read a Parquet file or directory with this feed's schema."""
        return configure(spark).read.schema(self.schema).parquet(str(location))

    def stream(
        self, spark: SparkSession, source: Source | str, keep_unreadable: bool = False
    ) -> DataFrame:
        """Read the feed as a stream. Malformed JSON messages never fail the stream.

        They are dropped by default. With `keep_unreadable`, each becomes a row whose `UNREADABLE` column
        holds its `origin`, `text` and failure `reason`.
        """
        source = Source.of(source)
        reader = configure(spark).readStream.options(**source.options)
        if source.format == "kafka":
            if "minPartitions" not in source.options:
                # Without this, a topic's busiest partition would be parsed by a single task.
                reader = reader.option(
                    "minPartitions", spark.sparkContext.defaultParallelism
                )
            kafka_df = (
                reader.format("kafka")
                .option("kafka.bootstrap.servers", source.location)
                .load()
            )
            if self is RAW_MESSAGES:
                return broker.to_raw_messages(kafka_df)
            lines_df = broker.to_json_lines(kafka_df)
        else:
            if not source.options.keys() & {"maxFilesPerTrigger", "maxBytesPerTrigger"}:
                reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
            path = _resolve_stream_path(spark, source.location)
            if source.format != "json":
                return reader.load(path, source.format, self.schema)
            lines_df = (
                reader.text(path)
                .filter("value != ''")
                .selectExpr("_metadata.file_path AS origin", "value AS text")
            )
        parsed_df = self.parse(lines_df)
        return (
            parsed_df
            if keep_unreadable
            else parsed_df.filter(F.col(UNREADABLE).isNull()).drop(UNREADABLE)
        )

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Parse each JSON `text` into the feed's columns, plus an `UNREADABLE` column that is null for valid rows."""
        # JSON encodes an order book level as a `[price, qty]` pair.
        schema = f"{self.schema.replace(PRICE_LEVELS_TYPE, PRICE_LEVEL_PAIRS_TYPE)}, _corrupt_record string"
        lines_df = lines_df.selectExpr("struct(origin, text) AS _line")
        parsed_df = with_columns_once(lines_df, _row=F.from_json("_line.text", schema))
        checks = {
            "message is not JSON": parse_strict_json("_line.text").isNotNull(),
            "message does not fit the schema": F.col("_corrupt_record").isNull(),
            **{f"{name} is missing": F.col(name).isNotNull() for name in self.identity},
            "time is missing": F.expr(self.time or "true").isNotNull(),
        }
        checked_df = with_columns_once(
            parsed_df.select("_line", "_row.*"), _reason=first_failed_check(checks)
        )
        error_struct = "CAST(struct(_line.origin, _line.text, _reason) AS struct<origin:string,text:string,reason:string>)"
        error_expr = f"nvl2(_reason, {error_struct}, NULL) AS {UNREADABLE}"
        return _convert_levels_to_structs(
            checked_df.selectExpr(
                "* EXCEPT (_line, _corrupt_record, _reason)", error_expr
            )
        )


def _convert_levels_to_structs(df: DataFrame) -> DataFrame:
    pair_to_struct = "pair -> struct(get(pair, 0) AS price, get(pair, 1) AS qty)"
    level_columns = [
        name for name, dtype in df.dtypes if dtype == PRICE_LEVEL_PAIRS_TYPE
    ]
    return df.withColumns(
        {name: F.expr(f"transform({name}, {pair_to_struct})") for name in level_columns}
    )


def _resolve_stream_path(spark: SparkSession, location: str) -> str:
    """Convert a single-file path to a glob, since file streams only accept directories and glob patterns."""
    parent, _, name = location.rstrip("/").rpartition("/")
    folder = Folder(spark, parent or ".")
    return folder.child(f"{{{name}}}") if folder.has_file(name) else location


RAW_MESSAGES = Feed(
    "raw_messages",
    """message_id bigint, topic string, partition_no int, message_offset bigint, produced_at timestamp,
    payload string, received_at timestamp""",
    time="produced_at",
    identity=("message_id",),
)
BOOK_UPDATES = Feed(
    "book_updates",
    f"""update_id bigint, event_time timestamp, symbol string, bids {PRICE_LEVELS_TYPE}, asks {PRICE_LEVELS_TYPE},
    update_type string, metadata string, received_at timestamp""",
    time="event_time",
    identity=("update_id",),
)
TRADES = Feed(
    "trades",
    """event_id bigint, event_time timestamp, symbol string, trade_id bigint, price double, quantity double,
    side string, taker boolean, order_id bigint, metadata string, received_at timestamp""",
    time="event_time",
    identity=("event_id",),
)
USER_ORDERS = Feed(
    "user_orders",
    """event_id bigint, event_time timestamp, user_id bigint, order_id bigint, symbol string, side string,
    order_type string, price double, quantity double, filled_quantity double, status string,
    metadata string, received_at timestamp""",
    time="event_time",
    identity=("event_id",),
)
FRONTEND_ACTIONS = Feed(
    "frontend_actions",
    """event_id bigint, event_time timestamp, session_id string, user_id bigint, event_type string,
    element string, properties string, metadata string, client_ip string, received_at timestamp""",
    time="event_time",
    identity=("event_id",),
)
FUND_TRANSFERS = Feed(
    "fund_transfers",
    """transfer_id bigint, event_time timestamp, kind string, user_id bigint, network string, tx_hash string,
    from_address string, to_address string, asset string, amount double, usd_value double,
    received_at timestamp""",
    time="event_time",
    identity=("transfer_id",),
)
SOCIAL_POSTS = Feed(
    "social_posts",
    """post_id bigint, event_time timestamp, token_symbol string, source string, language string,
    author string, text string, engagement bigint, sentiment_score float, sentiment_label string,
    embedding array<float>, received_at timestamp""",
    time="event_time",
    identity=("post_id",),
)
USER_ACCOUNTS = Feed(
    "user_accounts",
    """change_id bigint, user_id bigint, updated_at timestamp, deleted boolean, tier string, status string,
    country string, risk_config struct<daily_withdrawal_limit:double,max_leverage:int>, fraud_label int""",
    time="updated_at",
    identity=("change_id",),
)
ALERT_EVENTS = Feed(
    "alert_events",
    """alert_id bigint, emitted_at timestamp, rule_name string, entity string, user_id bigint,
    alert_state string, severity string, observed double, threshold double, details string,
    received_at timestamp""",
    time="emitted_at",
    identity=("alert_id",),
)
LOG_RECORDS = Feed(
    "log_records",
    """time_unix_nano bigint, service_name string, severity_text string, severity_number int, body string,
    trace_id string, span_id string, resource_attributes map<string,string>,
    log_attributes map<string,string>""",
    time=LOG_TIME,
)
TRACE_SPANS = Feed(
    "trace_spans",
    """trace_id string, span_id string, parent_span_id string, start_time timestamp, duration_ns bigint,
    service_name string, span_name string, span_kind string, status_code string, status_message string,
    resource_attributes map<string,string>, span_attributes map<string,string>""",
    time="start_time",
    identity=("trace_id", "span_id"),
)
METRIC_POINTS = Feed(
    "metric_points",
    """metric_name string, metric_kind string, host_name string, series_labels string, point_time timestamp,
    reading double, bucket_counts array<bigint>, explicit_bounds array<double>""",
    time="point_time",
)
MARGIN_ORDERS = replace(USER_ORDERS, name="margin_orders")
MARGIN_TRADES = replace(TRADES, name="margin_trades")
MODEL_REPLIES = Feed(
    "model_replies",
    """reply_id bigint, text_hash string, http_status int, latency_ms bigint, sentiment_score double,
    tokens_count bigint, embedding array<float>""",
    time=None,
    identity=("reply_id",),
)
BROKER_OFFSETS = Feed(
    "broker_offsets",
    "poll_id bigint, polled_at timestamp, topic string, partition_no int, end_offset bigint",
    time="polled_at",
    identity=("poll_id",),
)

FEEDS = {
    feed.name: feed
    for feed in (
        RAW_MESSAGES,
        BOOK_UPDATES,
        TRADES,
        USER_ORDERS,
        FRONTEND_ACTIONS,
        FUND_TRANSFERS,
        SOCIAL_POSTS,
        USER_ACCOUNTS,
        ALERT_EVENTS,
        LOG_RECORDS,
        TRACE_SPANS,
        METRIC_POINTS,
        MARGIN_ORDERS,
        MARGIN_TRADES,
        MODEL_REPLIES,
        BROKER_OFFSETS,
    )
}
