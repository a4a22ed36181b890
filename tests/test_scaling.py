"""Tests for the query plan and scratch space behavior needed to scale to large inputs."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import data_dir, sorted_rows
from tickwarden.operators.joins import bloom_prefilter, null_safe_join, salted_join
from tickwarden.plans.market.book_analysis import book_top_levels
from tickwarden.plans.market.trades import taker_trades
from tickwarden.plans.risk.wash_trading import (
    self_match_counts,
    self_matches_per_minute,
)
from tickwarden.plans.telemetry.search import search_logs_by_property
from tickwarden.plans.telemetry.severity import infer_log_severity
from tickwarden.sources.feeds import TRADES
from tickwarden.workspace import materialize, scratch_space, get_shared_folder


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_join_with_aggregate_splits_skewed_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 5 > 0, 0, id) AS key", "md5(string(id)) AS load"
    )
    joined = null_safe_join(df, df.groupBy("key").count(), ["key"])
    assert len(joined.collect()) == 60_000
    assert "skew=true" in plan(joined)


def test_salted_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(300).selectExpr("0 AS key", "id")
    joined = salted_join(df, df.withColumnRenamed("id", "other"), ["key"])
    partition_sizes = [
        size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 300**2
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


@pytest.mark.parametrize(("words", "most"), [(1, 10_000), (1024, 1300)])
def test_bloom_prefilter_has_no_false_negatives_even_when_saturated(spark, words, most):
    candidates = bloom_prefilter(
        spark.range(10_000), spark.range(0, 10_000, 10), ["id"], words
    )
    assert (
        candidates.filter("id % 10 = 0").count() == 1000 and candidates.count() <= most
    )


def test_self_matches_are_counted_without_a_join(spark):
    sides = spark.range(200_000).selectExpr("if(id % 2 = 0, 'BUY', 'SELL') AS side")
    counts = self_match_counts(
        sides.selectExpr("side", "1 AS trade_id", "'A' AS symbol", "7 AS user_id")
    )
    assert "Join" not in plan(counts) and counts.first().self_matches == 100_000**2


def test_self_matches_per_minute_aggregates_fills_before_pairing(spark):
    fills = spark.range(200_000).selectExpr(
        "1 AS trade_id",
        "'A' AS symbol",
        "7 AS user_id",
        "if(id % 2 = 0, 'BUY', 'SELL') AS side",
        "timestamp_seconds(if(id < 20000, 0, 60) + id % 60) AS event_time",
        "if(id = 0, 5D, 2D) AS price",
        "CASE id WHEN 0 THEN 4D WHEN 199999 THEN 3D ELSE 1D END AS quantity",
    )
    per_minute = sorted_rows(self_matches_per_minute(fills), "self_matches", "notional")
    assert per_minute == [(10_000**2, 5.0), (100_000**2 - 10_000**2, 15.0)]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark):
    scan = plan(taker_trades(TRADES.read(spark, data_dir("sf0.001")))).splitlines()[-1]
    assert "PushedFilters: [IsNotNull" in scan and "metadata" not in scan


def test_severity_udf_only_receives_payloads_spark_cannot_parse(spark):
    plan_text = plan(infer_log_severity(spark, data_dir("sf0.001")))
    (udf_node,) = (line for line in plan_text.splitlines() if "Python" in line)
    assert plan_text.count("Exchange") == 1 and re.search(
        r"if \(isnull\(request#\d+\)\) payload#\d+ else null", udf_node
    )


@pytest.mark.parametrize(
    ("query", "shuffles"), [(search_logs_by_property, 0), (book_top_levels, 1)]
)
def test_row_wise_jobs_avoid_python_udfs_and_shuffle_only_to_deduplicate(
    spark, query, shuffles
):
    plan_text = plan(query(spark, data_dir("sf0.001")))
    assert plan_text.count("Exchange") == shuffles and "Python" not in plan_text


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(5)).inputFiles()
    )


def test_scratch_space_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(5))
    with scratch_space(spark):
        (file,) = materialize(spark.range(5, numPartitions=1)).inputFiles()
        assert Path(file.removeprefix("file:")).exists()
    assert not Path(file.removeprefix("file:")).exists()
    assert outer_df.count() == 5


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
