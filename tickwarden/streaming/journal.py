"""Record stream progress and errors in two tables that any number of streams can share.

Each entry is a small, atomically written JSON file, so streams need no locking and a replayed batch
does not duplicate its entry.
"""

import json
import uuid
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickwarden.sinks.folder import Folder
from tickwarden.sinks.table import Batch

PROGRESS_SCHEMA = """stream_name string, batch_no bigint, recorded_at timestamp, source_position string, rows_read bigint,
    last_received_at timestamp, duration_ms bigint"""
ERROR_SCHEMA = "stream_name string, batch_no bigint, recorded_at timestamp, message string, rows_lost bigint"


@dataclass(frozen=True)
class Journal:
    """Writes a named stream's entries to the `progress` and `errors` tables under `folder`."""

    folder: str
    stream_name: str

    def record_batch(self, spark: SparkSession, batch: Batch, **metrics) -> None:
        self._record(
            spark,
            f"progress/{self.stream_name}/{batch.label}",
            batch_no=batch.number,
            **metrics,
        )

    def record_failure(
        self, spark: SparkSession, error: Exception, batch: Batch | None = None
    ) -> None:
        name = f"errors/{self.stream_name}/{uuid.uuid4().hex}"
        self._record(
            spark,
            name,
            batch_no=batch and batch.number,
            message=str(error) or type(error).__name__,
        )

    def record_late_rows(
        self, spark: SparkSession, batch: Batch, row_count: int
    ) -> None:
        name = f"errors/{self.stream_name}/{batch.label}"
        self._record(
            spark,
            name,
            batch_no=batch.number,
            message="rows came after their window closed",
            rows_lost=row_count,
        )

    def _record(self, spark: SparkSession, name: str, **fields) -> None:
        entry = {
            "stream_name": self.stream_name,
            "recorded_at": datetime.now(UTC),
            **fields,
        }
        with suppress(FileExistsError):
            Folder(spark, self.folder).create_text(
                f"{name}.json", json.dumps(entry, default=datetime.isoformat)
            )


def read_progress(spark: SparkSession, journal_dir: str) -> DataFrame:
    """Return one row per completed batch."""
    return _read(spark, journal_dir, "progress", PROGRESS_SCHEMA)


def read_errors(spark: SparkSession, journal_dir: str) -> DataFrame:
    """Return one row per failed attempt, plus one with `rows_lost` per batch in which a watermark dropped rows."""
    return _read(spark, journal_dir, "errors", ERROR_SCHEMA)


def _read(
    spark: SparkSession, journal_dir: str, table_name: str, schema: str
) -> DataFrame:
    paths = (
        [f"{journal_dir}/{table_name}"]
        if Folder(spark, journal_dir).has(table_name)
        else []
    )
    return spark.read.load(paths, "json", schema, recursiveFileLookup=True)
