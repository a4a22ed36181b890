"""Exports for downstream systems: logs as CSV, and trades as JSON Lines insert batches."""

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.operators.ordered import OrderedFrame
from tickwarden.sinks.folder import Folder
from tickwarden.sinks.outbox import JSON_OPTIONS
from tickwarden.sources.feeds import LOG_RECORDS, TRADES
from tickwarden.workspace import new_scratch_path

DEFAULT_RESOURCE = {"deployment.environment": "production", "service.name": "ledger"}
PATH_SAFE_SYMBOL = "replace(replace(url_encode(symbol), '*', '%2A'), '%', '~')"


def format_csv_line() -> Column:
    """Format a log's severity text, severity number, body and attributes as a CSV line. Only text fields are quoted."""
    entries = F.transform(
        F.sort_array(F.map_entries("log_attributes")),
        lambda entry: F.concat_ws(
            ":", _quote_map_string(entry.key), _quote_map_string(entry.value)
        ),
    )
    attributes = F.concat(F.lit("{"), F.concat_ws(",", entries), F.lit("}"))
    severity_number = F.expr("string(nvl(severity_number, 0))")
    return F.concat_ws(
        ",",
        _quote_csv_field(F.col("severity_text")),
        severity_number,
        _quote_csv_field(F.col("body")),
        _quote_csv_field(attributes),
    )


def _quote_csv_field(text: Column) -> Column:
    return F.concat_ws(
        "", F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
    )


def _quote_map_string(text: Column) -> Column:
    return F.concat_ws(
        "", F.lit("'"), F.regexp_replace(text, r"['\\]", r"\\$0"), F.lit("'")
    )


def write_logs_csv(
    logs: DataFrame, target: str, resource: Mapping[str, str] = DEFAULT_RESOURCE
) -> DataFrame:
    """Write the logs matching the `resource` attributes to the new directory `target` in time order, and return the lines."""
    for key, value in resource.items():
        logs = logs.filter(F.col("resource_attributes")[key] == value)
    lines = logs.select("time_unix_nano", format_csv_line().alias("csv_line"))
    return write_lines(lines, lines.columns, target)


def write_lines(lines: DataFrame, sort_cols: Sequence[str], target: str) -> DataFrame:
    """Write `csv_line` sorted by `sort_cols` across files in filename order, and return the rows with their `line_no`."""
    numbered_lines = (
        OrderedFrame.of(lines, [], sort_cols)
        .numbered("line_no")
        .rows.select("line_no", *lines.columns)
    )
    numbered_lines.orderBy("line_no").select("csv_line").write.text(target)
    return numbered_lines


def write_trade_batches(
    trades: DataFrame, target: str, batch_rows: int = 1000
) -> DataFrame:
    """Export deduplicated trades by symbol and month in files of up to `batch_rows` lines, and return the exported rows.

    `target/batches` contains only this export, as plain JSON Lines that any reader can load. The previous
    export is archived under `target/_replaced` rather than deleted.
    """
    payload_cols = trades.drop("event_id", "received_at").columns
    distinct_trades = trades.dropDuplicates(["event_id"]).withColumn(
        "event_month", F.date_format("event_time", "yyyyMM")
    )
    numbered_trades = (
        OrderedFrame.of(
            distinct_trades, ["symbol", "event_month"], ["event_time", "event_id"]
        )
        .numbered("row_no")
        .rows
    )
    batched_trades = numbered_trades.selectExpr(
        "event_id",
        "event_month",
        f"(row_no - 1) div {batch_rows} AS batch_no",
        *payload_cols,
    )

    # Repartition so that one task writes a whole batch. Files roll over at the batch size, so each holds one batch.
    partitioned_trades = batched_trades.withColumn(
        "series", F.expr(f"concat(event_month, '-', {PATH_SAFE_SYMBOL})")
    )
    partitioned_trades = partitioned_trades.repartition(
        "series", "batch_no"
    ).sortWithinPartitions("series", "event_time", "event_id")
    folder = Folder(trades.sparkSession, target)
    run_id = uuid.uuid4().hex
    writer = partitioned_trades.write.partitionBy("series").options(
        maxRecordsPerFile=batch_rows, **JSON_OPTIONS
    )
    writer.json(folder.child(f"_draft-{run_id}"))
    if folder.has("batches"):
        folder.move("batches", f"_replaced/{run_id}")
    folder.move(f"_draft-{run_id}", "batches")
    return trades.sparkSession.read.load(
        folder.child("batches"), "json", batched_trades.schema, **JSON_OPTIONS
    ).drop("series")


def export_logs_csv(
    spark: SparkSession,
    data_dir: str,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Export the production ledger service's logs as CSV and return the numbered lines."""
    return write_logs_csv(
        LOG_RECORDS.read(spark, data_dir, since, until),
        new_scratch_path(spark, "logs_csv"),
    )


def export_trades_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all trades as JSON Lines batches of at most 1000 rows, and read them back."""
    return write_trade_batches(
        TRADES.read(spark, data_dir), new_scratch_path(spark, "trade_batches")
    )
