"""Partitioned Parquet tables backed by a commit log.

Spark writes each change to a new directory, which becomes visible once a commit record references it. The
record also tracks the last micro-batch of each stream, which makes replays idempotent.

    trades/load-3f9c1a2b77de/month=202602/day=20260209/part-00000.zstd.parquet
    trades/_versions/0000000007.json

Corrections are merge-on-read: deleted rows are written to an `undo` directory and subtracted at read time
until `compact` rewrites the partition.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterable
from dataclasses import asdict
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickwarden.functions.times import MICROSECOND, format_day, in_range
from tickwarden.session import configure
from tickwarden.sinks.folder import Folder
from tickwarden.sinks.layout import PartitionLayout

LOAD, UNDO = "load", "undo"


class Batch(NamedTuple):
    """A micro-batch identifier that is stable across restarts and replays."""

    stream_id: str
    number: int

    @property
    def label(self) -> str:
        """A name for the batch's output that sorts in batch order within its stream."""
        return f"{self.stream_id}-{self.number:010d}"


class Table:
    """A snapshot of a stored table at the version that was current when it was opened or last written.

    A table supports one writer at a time. A write against a stale version fails and can be retried.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: PartitionLayout | None = None
    ):
        """`layout` is required to create a table. An existing table loads its layout from the commit record."""
        self.spark = configure(spark)
        self._folder = Folder(spark, path)
        self._written: set[str] = set()
        self._open()
        stored_layout = (
            PartitionLayout(**self._record["layout"]) if self.exists else layout
        )
        if stored_layout is None:
            raise FileNotFoundError(f"no table at {path}")
        self.layout = layout or stored_layout
        if self.layout.expression != stored_layout.expression:
            raise ValueError(f"{path} is partitioned by {stored_layout.expression}")

    @staticmethod
    def is_at(spark: SparkSession, path: str) -> bool:
        return Folder(spark, path).has(_record(1))

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def partitions(self) -> list[str]:
        return sorted(set(map(_parse_partition_value, self._record["folders"])))

    def last_batch(self, stream_id: str) -> Batch | None:
        progress = self._record["streams"].get(stream_id)
        return progress and Batch(stream_id, progress["batch"])

    def holds(self, batch: Batch | None) -> bool:
        """Return whether the micro-batch has already been committed."""
        last_committed = batch and self.last_batch(batch.stream_id)
        return bool(last_committed) and last_committed.number >= batch.number

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        folders = self._folders(partitions)
        amended = self._folders(
            {_parse_partition_value(name) for name in folders if name.startswith(UNDO)}
        )
        df = self._scan(folders - amended, LOAD)
        return (
            df.union(self._scan(amended, LOAD).exceptAll(self._scan(amended, UNDO)))
            if amended
            else df
        )

    def read_between(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read rows from `since` (inclusive) to `until` (exclusive), pruning partitions outside that range."""
        first_day = since and format_day(since)
        last_day = until and format_day(until - MICROSECOND)
        partitions = [
            name
            for name in self.partitions
            if (first_day or name)[: len(name)] <= name <= (last_day or name)
        ]
        return self.read(partitions).filter(in_range(self.layout.time, since, until))

    def added_by(self, batch: Batch) -> DataFrame:
        """Return the rows written by the stream's latest micro-batch. The result is the same on replay."""
        return self._scan(self._record["streams"][batch.stream_id]["folders"], LOAD)

    def removed_by(self, batch: Batch) -> DataFrame:
        """Return the rows that the stream's latest micro-batch deleted through `amend`."""
        return self._scan(self._record["streams"][batch.stream_id]["folders"], UNDO)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append `df`, unless `batch` has already been committed."""
        self.replace(df, (), batch)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Atomically truncate the given partitions (all by default) and append `df`."""
        if not self.holds(batch):
            self._commit(
                df.schema, self._write(df, LOAD), self._folders(partitions), batch
            )

    def amend(
        self, added_df: DataFrame, removed_df: DataFrame, batch: Batch | None = None
    ) -> None:
        """Atomically insert `added_df` and delete the existing rows in `removed_df`."""
        if not self.holds(batch):
            self._commit(
                added_df.schema,
                self._write(added_df, LOAD) + self._write(removed_df, UNDO),
                set(),
                batch,
            )

    def compact(self, partitions: Collection[str]) -> None:
        """Rewrite any of the given partitions that span multiple directories. A stream may write concurrently."""
        fragmented = [
            partition for partition in partitions if len(self._folders([partition])) > 1
        ]
        if fragmented:
            df = self.read(fragmented)
            replaced = self._folders(fragmented)
            written = self._write(df, LOAD)
            self._open()
            if replaced <= self._folders():
                self._commit(df.schema, written, replaced, None)

    def release(self) -> None:
        """Delete the directories written by this instance that are no longer referenced."""
        for name in self._written - self._needed():
            self._folder.discard(name)
            self._written.remove(name)

    def unused_folders(self) -> list[str]:
        """List unreferenced directories for the table's owner to clean up.

        Call this only when no writer is active, since an in-progress write is also unreferenced.
        """
        return [
            self._folder.child(name)
            for name in sorted(set(self._partition_folders("*")) - self._needed())
        ]

    def _open(self) -> None:
        """Load the latest commit record. Versions are contiguous, so a binary search avoids listing them."""
        self.version = bisect_left(
            range(1, 1 << 32),
            True,
            key=lambda version: not self._folder.has(_record(version)),
        )
        empty_record = {"folders": [], "streams": {}}
        self._record = (
            json.loads(self._folder.read_text(_record(self.version)))
            if self.exists
            else empty_record
        )

    def _commit(
        self,
        schema: StructType,
        written: list[str],
        replaced: set[str],
        batch: Batch | None,
    ) -> None:
        progress = (
            {batch.stream_id: {"batch": batch.number, "folders": written}}
            if batch
            else {}
        )
        record = {
            "schema": schema.jsonValue(),
            "layout": asdict(self.layout),
            "folders": sorted(self._folders().union(written) - replaced),
            "streams": self._record["streams"] | progress,
        }
        try:
            self._folder.create_text(_record(self.version + 1), json.dumps(record))
        except FileExistsError:
            self._open()
            raise
        self.version, self._record = self.version + 1, record

    def _write(self, df: DataFrame, prefix: str) -> list[str]:
        name = f"{prefix}-{uuid.uuid4().hex[:12]}"
        self.layout.write(df, self._folder.child(name))
        written = self._partition_folders(name)
        self._written.update(written)
        return written

    def _scan(self, folders: Iterable[str], prefix: str) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"no table at {self._folder.path}")
        paths = [
            self._folder.child(name)
            for name in sorted(folders)
            if name.startswith(prefix)
        ]
        return self.spark.read.schema(
            StructType.fromJson(self._record["schema"])
        ).parquet(*paths)

    def _folders(self, partitions: Collection[str] | None = None) -> set[str]:
        return {
            name
            for name in self._record["folders"]
            if partitions is None or _parse_partition_value(name) in partitions
        }

    def _needed(self) -> set[str]:
        """Return the directories in the current version, plus those that a replayed batch would read."""
        return self._folders().union(
            *(stream["folders"] for stream in self._record["streams"].values())
        )

    def _partition_folders(self, root_pattern: str) -> list[str]:
        return self._folder.matching(
            "/".join([root_pattern, *(f"{level}=*" for level in self.layout.levels)])
        )


def _record(version: int) -> str:
    return f"_versions/{version:010d}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
