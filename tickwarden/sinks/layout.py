"""Table layouts: directory partitioning and sort order within files."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 16


@dataclass(frozen=True)
class PartitionLayout:
    """A layout that writes rows to `<partition>=<expression>` directories, sorted by `order`.

    `expression` and `time` are SQL expressions. `time` is set only for time-partitioned tables. With
    `under_months`, the partition directories are nested under monthly directories.
    """

    partition: str
    expression: str
    order: tuple[str, ...] = ()
    time: str | None = None
    under_months: bool = False

    @property
    def levels(self) -> dict[str, str]:
        """The partition columns and their SQL expressions, outermost first."""
        month_levels = by_month(self.time).levels if self.under_months else {}
        return month_levels | {self.partition: self.expression}

    def write(self, df: DataFrame, path: str) -> None:
        """Write `df` to a new directory as a small number of evenly sized, sorted Parquet files."""
        partitioned_df = df.withColumns(
            {name: F.expr(expression) for name, expression in self.levels.items()}
        )
        # Rebalancing splits a large partition across write tasks according to its size.
        sorted_df = partitioned_df.hint(
            "rebalance", self.partition
        ).sortWithinPartitions(*self.levels, *self.order)
        sorted_df.write.parquet(path, partitionBy=list(self.levels), compression="zstd")


def by_day(time: str, *order: str) -> PartitionLayout:
    return PartitionLayout("day", f"date_format({time}, 'yyyyMMdd')", order, time)


def by_month(time: str, *order: str) -> PartitionLayout:
    return PartitionLayout("month", f"date_format({time}, 'yyyyMM')", order, time)


def partition_by_month_and_day(time: str, *order: str) -> PartitionLayout:
    """Partition by month, then day, for tables large enough to need daily lookups, compaction and retention."""
    return replace(by_day(time, *order), under_months=True)


def partition_by_hash(
    key: str, *order: str, buckets: int = DEFAULT_BUCKETS
) -> PartitionLayout:
    """Partition by key hash, for current-state tables that are queried by key rather than by time."""
    return PartitionLayout("bucket", f"string(pmod(xxhash64({key}), {buckets}))", order)
