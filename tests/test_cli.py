"""Tests for the command-line interface."""

from tests.support import assert_same_rows, data_dir, run_reference_query
from tickwarden.catalog import BUILDS, QUERIES, STREAMS
from tickwarden.cli import main
from tickwarden.plans.ingest.trading import STORED_TRADES
from tickwarden.sinks.table import Table
from tickwarden.sources.feeds import TRADES


def test_list_describes_every_job(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=2)[1:] for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == {*QUERIES, *BUILDS, *STREAMS}


def test_query_writes_result_to_output_path(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    output_dir = str(tmp_path / "result")
    main(["query", "service_dependencies", input_dir, "--output", output_dir])
    assert_same_rows(
        spark.read.parquet(output_dir),
        run_reference_query("service_dependencies", input_dir),
    )


def test_stream_writes_to_target_tables(spark, places):
    input_dir, (target, checkpoint) = data_dir("sf0.001"), places
    main(
        [
            "stream",
            "stream_trades",
            TRADES.location(input_dir),
            "--target",
            target,
            "--checkpoint",
            checkpoint,
        ]
    )
    assert_same_rows(
        STORED_TRADES.table(spark, target).read(),
        run_reference_query("ingest_trades", input_dir),
    )


def test_build_and_expire_table(spark, tmp_path, capsys):
    input_dir = data_dir("sf0.001")
    target = str(tmp_path)
    main(["build", "build_daily_profiles", input_dir, "--target", target])
    snapshot = Table(spark, target)
    assert_same_rows(
        snapshot.read(), run_reference_query("daily_user_risk_profile", input_dir)
    )

    main(["expire", target, "--hours", "1"])
    assert (
        Table(spark, target).read().filter("event_day < current_date() - 1").isEmpty()
    )
    assert capsys.readouterr().out.count("unused") == len(snapshot.partitions) - len(
        Table(spark, target).partitions
    )
