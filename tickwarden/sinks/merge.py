"""Row-level changes to stored tables: insert-if-absent, delete-and-insert and upsert.

Each operation prunes the scan to the partitions and hours that can contain a match, filters the
existing rows to the incoming keys first, and writes only the rows that changed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.times import HOUR, to_micros, window_start
from tickwarden.operators.joins import null_safe_join
from tickwarden.sinks.table import Batch, Table
from tickwarden.workspace import cached

Combine = Callable[[DataFrame], DataFrame]


def read_matching_partitions(table: Table, rows: DataFrame) -> DataFrame:
    """Read the partitions that `rows` map to, limited to their time ranges if the table is time-partitioned."""
    time_expr = table.layout.time
    if time_expr is None:
        return table.read(_collect_partition_values(table, rows))
    time_micros = F.expr(f"unix_micros({time_expr})")
    hourly_bounds = rows.groupBy(
        window_start(time_expr, HOUR), F.expr(table.layout.expression)
    )
    hourly_bounds = (
        hourly_bounds.agg(F.min(time_micros), F.max(time_micros))
        .drop("window_start")
        .dropna()
        .collect()
    )

    ranges = []
    for _, start, end in sorted(hourly_bounds):
        if ranges and start - ranges[-1][1] < to_micros(HOUR):
            start = ranges.pop()[0]
        ranges.append((start, end))
    predicate = " OR ".join(
        f"{time_expr} BETWEEN timestamp_micros({low}) AND timestamp_micros({high})"
        for low, high in ranges
    )
    return table.read({partition for partition, _, _ in hourly_bounds}).filter(
        predicate or "false"
    )


def read_matching_keys(table: Table, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Read the existing rows whose keys appear in `rows`.

    Given any one row of a key, `read_matching_partitions` must find all of that key's rows.
    """
    return null_safe_join(
        read_matching_partitions(table, rows),
        rows.select(*keys).distinct(),
        keys,
        "left_semi",
    )


def filter_new_rows(
    table: Table, rows: DataFrame, identity: Sequence[str]
) -> DataFrame:
    """Deduplicate `rows` on `identity` and return those not already in the table.

    Duplicates share a timestamp, so the original is found in the same time range however late a
    duplicate arrives. The table is therefore the only deduplication state, and retention bounds its size.
    """
    deduplicated_df = rows.dropDuplicates(list(identity))
    if not table.exists:
        return deduplicated_df
    return null_safe_join(
        deduplicated_df,
        read_matching_keys(table, rows, identity).select(*identity),
        identity,
        "left_anti",
    )


def insert_new(
    table: Table, rows: DataFrame, identity: Sequence[str], batch: Batch | None = None
) -> None:
    """Append the rows that are not already in the table. See `filter_new_rows`."""
    if not table.holds(batch):
        table.append(filter_new_rows(table, rows, identity), batch)


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the symmetric difference of two deduplicated DataFrames, with `_is_new` marking rows from `new_df`."""
    union_df = new_df.withColumn("_is_new", F.lit(True)).unionByName(
        old_df.withColumn("_is_new", F.lit(False))
    )
    counts_df = union_df.groupBy(*new_df.columns).agg(
        F.max("_is_new").alias("_is_new"), F.count("*").alias("_sides")
    )
    return counts_df.filter("_sides = 1").drop("_sides")


def replace_rows(
    table: Table, existing_df: DataFrame, rows: DataFrame, batch: Batch | None = None
) -> None:
    """Replace the rows in `existing_df` with `rows`, which must be distinct. Unchanged rows are not rewritten."""
    if not table.holds(batch):
        with cached(diff_rows(existing_df, rows)) as changes_df:
            added_df, removed_df = (
                changes_df.filter(predicate).drop("_is_new")
                for predicate in ("_is_new", "NOT _is_new")
            )
            table.amend(added_df, removed_df, batch)


def upsert(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    combine: Combine | None = None,
    batch: Batch | None = None,
) -> None:
    """Merge rows into a table by key.

    `combine` reduces each key's incoming and existing rows to the rows to store. Without it, incoming
    rows replace existing ones.
    """
    if table.holds(batch):
        return
    rows = combine(rows) if combine else rows
    if not table.exists:
        table.append(rows, batch)
        return
    with cached(rows):
        existing_df = read_matching_keys(table, rows, keys)
        replace_rows(
            table,
            existing_df,
            combine(rows.unionByName(existing_df)) if combine else rows,
            batch,
        )


def merge_and_overwrite_partitions(
    table: Table, rows: DataFrame, combine: Combine, batch: Batch | None = None
) -> None:
    """Upsert by overwriting the affected partitions. Intended for bounded state that changes in every batch."""
    if table.holds(batch):
        return
    if not table.exists:
        table.append(combine(rows), batch)
        return
    table.release()
    with cached(combine(rows)) as updates_df:
        partitions = _collect_partition_values(table, updates_df)
        table.replace(
            combine(updates_df.unionByName(table.read(partitions))), partitions, batch
        )


def _collect_partition_values(table: Table, rows: DataFrame) -> list[str]:
    return [
        partition
        for (partition,) in rows.selectExpr(table.layout.expression)
        .distinct()
        .collect()
    ]
