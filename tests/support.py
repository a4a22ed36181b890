"""Helpers for building small test inputs and comparing results."""

import math
import os
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickwarden.plans.definitions import sql_definitions
from tickwarden.sources.feeds import FEEDS, Feed

START = datetime(2026, 3, 1, tzinfo=UTC)


def data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(seconds=seconds, **timedelta_kwargs)


class LandingZone:
    """A data directory that tests append rows to, writing one Parquet file per call."""

    def __init__(self, root_dir: Path):
        self.dir = str(root_dir)
        self._numbers = count(1)

    def add(self, feed: Feed, rows: Iterable[dict] = (), **defaults) -> str:
        """Append rows and return the feed's path. By default, IDs auto-increment and timestamps are `START`."""
        schema = to_arrow_schema(StructType.fromDDL(feed.schema))
        timestamps = {
            field.name: START for field in schema if pa.types.is_timestamp(field.type)
        }
        id_cols = [
            name for name in feed.identity if schema.field(name).type == pa.int64()
        ]
        records = [
            {
                **timestamps,
                **{name: next(self._numbers) for name in id_cols},
                **defaults,
                **row,
            }
            for row in rows
        ]
        return self.add_table(feed, pa.Table.from_pylist(records, schema))

    def add_table(self, feed: Feed, table: pa.Table) -> str:
        feed_dir = Path(feed.location(self.dir))
        feed_dir.mkdir(parents=True, exist_ok=True)
        filename = f"part-{len(list(feed_dir.iterdir())):04d}.parquet"
        # Write to a hidden file and rename it, so a running stream never reads a partial file.
        pq.write_table(table, feed_dir / f"_{filename}")
        (feed_dir / f"_{filename}").rename(feed_dir / filename)
        return str(feed_dir)


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run DuckDB SQL against the feeds in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for feed in FEEDS.values():
            path = Path(feed.location(input_dir))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(feed.name)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(name: str, input_dir: str) -> pa.Table:
    """Run the named `.sql` reference query against a data directory."""
    return run_sql(sql_definitions([name])[name], input_dir)


def sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting `columns`. Lists and structs also become tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    return sorted(
        map(_as_tuples, table.to_pylist()),
        key=lambda row: (_sort_key(row, False), _sort_key(row, True)),
    )


def column_values(result: DataFrame, column: str, order: str | None = None) -> list:
    """Return a column's values, sorted by the `order` column if given and otherwise by value."""
    return [row[-1] for row in sorted_rows(result, *([order] if order else []), column)]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and floating-point rounding."""
    assert actual.schema.names == expected.schema.names
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    records_written = 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange":
            records_written += node.metrics().apply("shuffleRecordsWritten").value()
        stack.extend(node.children().apply(i) for i in range(node.children().size()))
    return records_written


def _as_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_as_tuples, value)) if isinstance(value, list) else value


def _sort_key(value, include_floats: bool) -> tuple:
    if isinstance(value, tuple):
        return 1, tuple(_sort_key(item, include_floats) for item in value)
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) or not include_floats else (1, value)
    return (0, 0) if value is None else (1, value)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
