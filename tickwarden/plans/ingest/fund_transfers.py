"""Ingest deposits, withdrawals and crawled on-chain transfers into one month-partitioned table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.values import first_failed_check, is_positive
from tickwarden.sinks.layout import partition_by_hash, partition_by_month_and_day
from tickwarden.sinks.merge import upsert
from tickwarden.sinks.table import Batch, Table
from tickwarden.sources.feeds import FUND_TRANSFERS, Source
from tickwarden.streaming.ingest import (
    IngestJob,
    Route,
    select_accepted,
    build_quarantine_route,
)
from tickwarden.streaming.runner import DEFAULT_RUN_OPTIONS, Pace, run_once

HEX_COLUMNS = ("tx_hash", "from_address", "to_address")
# Deduplicate on a natural key because crawlers report the same on-chain transfer under different IDs.
TRANSFER_KEY = ("network", *HEX_COLUMNS, "asset", "amount")

REPORTS = Route(
    "reports",
    partition_by_month_and_day("event_time", "event_time"),
    FUND_TRANSFERS.identity,
    select_accepted("*"),
)
QUARANTINE = build_quarantine_route("event_time", FUND_TRANSFERS.identity)
TRANSFERS_LAYOUT = partition_by_month_and_day("event_time", "user_id", "event_time")
ONCHAIN_LAYOUT = partition_by_hash("tx_hash", "tx_hash")


def check_transfers(transfers: DataFrame) -> DataFrame:
    """Lowercase hashes and addresses, and add a rejection `reason` (null for valid reports)."""
    is_onchain = F.col("kind") == "onchain"
    checks = {
        "amount is not a positive number": is_positive("amount"),
        "kind is unknown": F.col("kind").isin("deposit", "withdrawal", "onchain"),
        "user is missing": is_onchain | F.col("user_id").isNotNull(),
        "hash or address is missing": ~is_onchain | F.concat(*HEX_COLUMNS).isNotNull(),
    }
    normalized = transfers.withColumns(
        {name: F.expr(f"nullif(lower({name}), '')") for name in HEX_COLUMNS}
    )
    return normalized.withColumn("reason", first_failed_check(checks))


def _deduplicate_transfers(transfers: DataFrame) -> DataFrame:
    """Return the report with the smallest ID for each transfer, along with the total report count."""
    first_report = F.min_by(F.struct(*transfers.drop("reports").columns), "transfer_id")
    deduplicated = transfers.groupBy(*TRANSFER_KEY).agg(
        first_report.alias("first"), F.sum("reports").alias("reports")
    )
    return deduplicated.select("first.*", "reports")


def stream_fund_transfers(
    spark: SparkSession,
    source: Source | str,
    target: str,
    checkpoint: str,
    pace: Pace = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Incrementally maintain and return `target/transfers`. All valid reports are retained in `target/reports`.

    Duplicate reports can be months apart, so they are deduplicated in `target/onchain`, which is hash-partitioned
    on `tx_hash`. Its changes are then applied to the transfers table without having to read that table.
    """
    onchain_table = Table(spark, f"{target}/onchain", ONCHAIN_LAYOUT)
    transfers_table = Table(spark, f"{target}/transfers", TRANSFERS_LAYOUT)

    def merge_batch(tables: list[Table], batch: Batch) -> None:
        new_reports = (
            tables[0]
            .added_by(batch)
            .selectExpr("* EXCEPT (received_at, reason)", "1L AS reports")
        )
        upsert(
            onchain_table,
            new_reports.filter("kind = 'onchain'"),
            TRANSFER_KEY,
            _deduplicate_transfers,
            batch,
        )
        inserts = new_reports.filter("kind != 'onchain'").unionByName(
            onchain_table.added_by(batch)
        )
        transfers_table.amend(inserts, onchain_table.removed_by(batch), batch)

    IngestJob(FUND_TRANSFERS, check_transfers, [REPORTS, QUARANTINE]).run(
        spark, source, target, checkpoint, pace, merge_batch
    )
    return transfers_table.read()


def ingest_fund_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid fund transfers, with on-chain reports deduplicated to one row per transfer."""
    return run_once(stream_fund_transfers, spark, FUND_TRANSFERS.location(data_dir))
