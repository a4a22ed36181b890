"""Tests that table writes are atomic, idempotent per batch and limited to the affected data."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import at, column_values, sorted_rows
from tickwarden.sinks.layout import by_day, by_month, partition_by_month_and_day
from tickwarden.sinks.merge import insert_new, upsert
from tickwarden.sinks.outbox import read_outbox_stream, publish
from tickwarden.sinks.table import Batch, Table

LAYOUT = by_day("time", "id")


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, tmp_path / "a table", LAYOUT)


@pytest.fixture
def rows(spark):
    """Return a factory that builds a DataFrame from (id, day offset, note) tuples."""
    return lambda *records: spark.createDataFrame(
        [(id_, at(days=day), note) for id_, day, note in records],
        "id bigint, time timestamp, note string",
    )


def test_rows_are_partitioned_and_sorted(either_spark, tmp_path):
    table = Table(either_spark, tmp_path, LAYOUT)
    table.append(
        either_spark.range(100).selectExpr(
            "-id AS id", "timestamp_seconds(id % 2 * 86400) AS time"
        )
    )
    assert table.partitions == ["19700101", "19700102"]
    ids_per_file = [
        pq.read_table(path, columns=["id"])["id"].to_pylist()
        for path in tmp_path.glob("load-*/day=*/*.parquet")
    ]
    assert sum(map(len, ids_per_file)) == 100 and all(
        ids == sorted(ids) for ids in ids_per_file
    )


def test_replayed_batch_is_written_once(table, rows):
    for batch in (Batch("a", 0), Batch("a", 1), Batch("a", 1), Batch("b", 0)):
        table.append(rows((batch.number, 0, batch.stream_id)), batch)
    assert sorted_rows(table.read(), "note", "id") == [("a", 0), ("a", 1), ("b", 0)]
    assert sorted_rows(table.added_by(Batch("a", 1)), "note", "id") == [("a", 1)]


def test_failed_write_leaves_table_unchanged(spark, table, rows, tmp_path):
    table.append(rows((1, 0, "kept")))
    failing_df = rows((1, 0, "new"), (2, 1, "new")).withColumn(
        "note", F.expr("if(id = 2, raise_error('lost'), note)")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert column_values(Table(spark, tmp_path / "a table", LAYOUT).read(), "note") == [
        "kept"
    ]


def test_write_on_stale_version_fails_and_can_be_retried(spark, table, rows, tmp_path):
    Table(spark, tmp_path / "a table", LAYOUT).append(rows((1, 0, "theirs")))
    with pytest.raises(FileExistsError):
        table.append(rows((2, 0, "ours")))
    table.append(rows((2, 0, "ours")))
    assert column_values(table.read(), "id") == [1, 2]


def test_replace_with_empty_dataframe_clears_partitions(table, rows):
    table.append(rows((1, 0, ""), (2, 1, "")))
    table.replace(rows(), ["20260301"])
    assert column_values(table.read(), "id") == [2]
    table.replace(rows())
    assert table.read().columns == ["id", "time", "note"] and table.read().isEmpty()


def test_table_persists_layout_and_rejects_mismatch(spark, table, rows, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path / "a table")
    table.append(rows((1, 0, "")))
    assert Table(spark, tmp_path / "a table").layout.time == "time"
    with pytest.raises(ValueError, match="partitioned by"):
        Table(spark, tmp_path / "a table", by_month("time"))


def test_release_deletes_only_unused_folders_from_current_run(
    spark, table, rows, tmp_path
):
    table.append(rows((1, 0, "earlier run")))
    reopened_table = Table(spark, tmp_path / "a table", LAYOUT)
    reopened_table.replace(rows((1, 0, "this run")))
    reopened_table.replace(rows((1, 0, "current")))
    reopened_table.release()
    assert column_values(
        spark.read.parquet(*reopened_table.unused_folders()), "note"
    ) == ["earlier run"]
    assert column_values(reopened_table.read(), "note") == ["current"]


def test_insert_new_skips_existing_and_duplicate_rows(table, rows):
    insert_new(table, rows((1, 0, None), (1, 0, None)), ["id", "note"])
    insert_new(table, rows((1, 0, None), (2, 40, None)), ["id", "note"])
    insert_new(table, rows(), ["id", "note"])
    assert column_values(table.read(), "id") == [1, 2]


def test_upsert_writes_only_changed_rows(table, rows):
    upsert(table, rows((1, 0, "old"), (2, 0, "old"), (3, 1, "old")), ["id"])
    original_files = set(table.read().inputFiles())
    upsert(
        table,
        rows((1, 0, "new"), (2, 0, "old"), (4, 1, "new")),
        ["id"],
        batch=Batch("a", 0),
    )
    assert column_values(table.read(), "note", "id") == ["new", "old", "old", "new"]
    assert original_files < set(table.read().inputFiles())
    assert column_values(table.added_by(Batch("a", 0)), "id") == [1, 4]
    assert column_values(table.removed_by(Batch("a", 0)), "id") == [1]
    upsert(table, rows((1, 0, "old")), ["id"])
    assert column_values(table.read(), "note", "id") == ["old", "old", "old", "new"]


def test_compacting_closed_partition_preserves_concurrent_stream_writes(
    spark, table, rows, tmp_path
):
    for i in range(3):
        upsert(table, rows((0, 0, str(i)), (i + 1, 0, "")), ["id"], batch=Batch("a", i))
    compactor = Table(spark, tmp_path / "a table")
    table.append(rows((4, 0, ""), (5, 1, "")), Batch("a", 3))
    compactor.compact(["20260301"])
    assert len(compactor.read().inputFiles()) == 3
    assert sorted_rows(compactor.read(), "id", "note") == [
        (0, "2"),
        *((i, "") for i in range(1, 6)),
    ]
    assert column_values(compactor.added_by(Batch("a", 3)), "id") == [4, 5]


def test_read_between_prunes_nested_month_and_day_partitions(spark, rows, tmp_path):
    table = Table(spark, tmp_path, partition_by_month_and_day("time"))
    table.append(rows(*((i, i / 2, "") for i in range(-4, 6))))
    result = table.read_between(at(hours=-12), at(days=1))
    assert column_values(result, "id") == [-1, 0, 1]
    partition_dirs = {"/".join(path.split("/")[-3:-1]) for path in result.inputFiles()}
    assert partition_dirs == {"month=202602/day=20260228", "month=202603/day=20260301"}


def test_outbox_batch_is_published_once(rows, tmp_path: Path):
    publish(rows((1, 0, None)), tmp_path, "first")
    publish(rows((2, 0, None)), tmp_path, "first")
    messages = [
        json.loads(line)
        for path in tmp_path.glob("*/*.json")
        for line in path.read_text().splitlines()
    ]
    assert messages == [{"id": 1, "time": "2026-03-01T00:00:00.000000Z", "note": None}]


def test_outbox_stream_emits_keyed_records_and_skips_uncommitted_batches(
    spark, rows, tmp_path, places
):
    target, checkpoint = places
    publish(rows((1, 0, "sent")), tmp_path / "outbox", "first")
    rows((2, 0, "unfinished")).write.json(str(tmp_path / "outbox" / "_draft"))
    writer = read_outbox_stream(
        spark, tmp_path / "outbox", ["note", "id"]
    ).writeStream.trigger(availableNow=True)
    writer.start(target, "parquet", checkpointLocation=checkpoint).awaitTermination()
    ((key, value),) = spark.read.parquet(target).collect()
    assert key == '["sent","1"]' and json.loads(value)["id"] == 1
