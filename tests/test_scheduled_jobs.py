"""Tests for the output and idempotency of batch jobs that write to storage."""

import csv
import io
import json
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.support import (
    START,
    assert_same_rows,
    at,
    column_values,
    run_reference_query,
    sorted_rows,
)
from tickwarden.functions.times import DAY
from tickwarden.plans.alerts import recording
from tickwarden.plans.alerts.operations import (
    SEARCH_RULES,
    SEARCH_SOURCES,
    run_search_rules,
)
from tickwarden.plans.alerts.rules import RISK_RULES, run_risk_rules
from tickwarden.plans.ingest.trading import STORED_TRADES
from tickwarden.plans.risk.accounts import upsert_account_changes
from tickwarden.plans.risk.profiles import build_daily_profiles, build_feature_store
from tickwarden.plans.risk.scores import risk_score
from tickwarden.plans.upkeep.backfill import load_trades, replay_trades
from tickwarden.plans.upkeep.exports import write_logs_csv, write_trade_batches
from tickwarden.plans.upkeep.retention import expire_tables
from tickwarden.sinks.layout import by_day
from tickwarden.sinks.table import Table
from tickwarden.sources.feeds import (
    LOG_RECORDS,
    SOCIAL_POSTS,
    TRADES,
    USER_ACCOUNTS,
    USER_ORDERS,
)

TRADE = {
    "symbol": "AAA-USD",
    "trade_id": 1,
    "side": "BUY",
    "price": 2.0,
    "quantity": 3.0,
}


def read_outbox_messages(target: Path) -> list[dict]:
    return [
        json.loads(line)
        for path in target.glob("outbox/*/*.json")
        for line in path.read_text().splitlines()
    ]


def test_rules_publish_each_alert_exactly_once_after_interruption(
    spark, landing, tmp_path, monkeypatch
):
    def run():
        rules = [rule for rule in RISK_RULES if rule.name == "order_velocity_alerts"]
        return run_risk_rules(
            spark,
            landing.dir,
            str(tmp_path),
            rules,
            {"order_velocity_alerts": {"max_orders": 1}},
        )

    def interrupt_publish(*_):
        raise InterruptedError

    landing.add(USER_ORDERS, [{"user_id": 1}] * 2, status="NEW")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(recording, "publish", interrupt_publish)
        run()
    landing.add(
        USER_ORDERS, [{"user_id": 1}, {"user_id": 2}, {"user_id": 2}], status="NEW"
    )
    for _ in range(2):
        assert sorted_rows(run(), "entity_id", "findings", "observed") == [
            ("1", 3, 3.0),
            ("2", 2, 2.0),
        ]
        assert sorted(
            alert["entity_id"] for alert in read_outbox_messages(tmp_path)
        ) == ["1", "2"]


def test_alert_invalidated_by_late_data_is_withdrawn(spark, landing, tmp_path):
    def run(name: str, **thresholds):
        rules = [rule for rule in RISK_RULES if rule.name == name]
        return column_values(
            run_risk_rules(
                spark, landing.dir, str(tmp_path), rules, {name: thresholds}
            ),
            "rule_name",
        )

    landing.add(USER_ORDERS, [{"user_id": 1}] * 2, status="NEW")
    landing.add(
        SOCIAL_POSTS,
        [{}] * 5 + [{"event_time": at(1800)}] * 20,
        token_symbol="AAA",
        sentiment_label="NEG",
    )
    run("order_velocity_alerts", max_orders=1)
    assert run("negative_buzz_spikes") == [
        "negative_buzz_spikes",
        "order_velocity_alerts",
    ]
    landing.add(SOCIAL_POSTS, [{}] * 5, token_symbol="AAA", sentiment_label="NEG")
    assert run("negative_buzz_spikes") == ["order_velocity_alerts"]
    assert len(read_outbox_messages(tmp_path)) == 2


def test_thresholds_for_unknown_rules_are_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="typo"):
        run_risk_rules(spark, str(tmp_path), str(tmp_path), thresholds={"typo": {}})


@pytest.mark.parametrize(
    "mistake",
    [
        {"source": "metrics"},
        {"comparison": "~"},
        {"window": timedelta(0)},
        {"threshold": float("nan")},
        {"filter": "no_such_column > 1"},
        {"filter": "body =="},
        {"measure": "severity_number"},
    ],
)
def test_invalid_search_rule_fails_run_before_any_write(
    spark, awkward_dir, tmp_path, mistake
):
    sources = {
        name: feed.read(spark, awkward_dir) for name, feed in SEARCH_SOURCES.items()
    }
    with pytest.raises(ValueError, match="rule 'wrong'"):
        run_search_rules(
            sources,
            str(tmp_path),
            [*SEARCH_RULES, replace(SEARCH_RULES[0], name="wrong", **mistake)],
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("build", "definition"),
    [
        (build_daily_profiles, "daily_user_risk_profile"),
        (build_feature_store, "user_feature_store"),
    ],
)
def test_rebuilding_a_day_overwrites_only_its_partition(
    spark, awkward_dir, tmp_path, build, definition
):
    original_files = set(build(spark, awkward_dir, tmp_path).inputFiles())
    rebuilt = build(spark, awkward_dir, tmp_path, [START.date()])
    assert {
        path.split("/")[-2] for path in original_files ^ set(rebuilt.inputFiles())
    } == {"day=20260301"}
    assert_same_rows(rebuilt, run_reference_query(definition, awkward_dir))


def test_account_upserts_are_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    changes = USER_ACCOUNTS.read(spark, awkward_dir)
    for predicate in ("deleted", "NOT deleted", "updated_at < '2026-03-01'"):
        users = upsert_account_changes(changes.filter(predicate), tmp_path)
    assert_same_rows(users, run_reference_query("upsert_user_accounts", awkward_dir))


def test_risk_scores_increase_monotonically_from_0_to_100(spark):
    signals = spark.createDataFrame([(0.0,), (1e-30,), (0.5,), (1e9,)], "signal double")
    scores = column_values(
        signals.withColumn("score", risk_score({"signal": 2})), "score", "signal"
    )
    assert 0 == scores[0] < scores[1] < scores[2] < scores[3] == 100
    with pytest.raises(ValueError, match="positive"):
        risk_score({"signal": 0})


def test_trade_replay_is_idempotent(spark, landing, tmp_path):
    table = STORED_TRADES.table(spark, tmp_path)
    load_trades(table, TRADES.load(spark, landing.add(TRADES, [TRADE])))
    retained = TRADES.load(
        spark,
        landing.add(
            TRADES, [{}, {"event_time": at(-1)}, {"received_at": at(-1)}], **TRADE
        ),
    )
    late_day = date(2026, 2, 28)
    on_time_day = date(2026, 3, 1)
    assert sorted_rows(replay_trades(table, retained, START)) == [
        (late_day, 0, 1, 1, 6.0),
        (on_time_day, 1, 1, 2, 12.0),
    ]
    assert column_values(replay_trades(table, retained, START), "rows_added") == [0, 0]
    assert table.partitions == ["20260228", "20260301"]


def test_retention_deletes_expired_rows_without_rewriting_recent_partitions(
    spark, tmp_path
):
    times = [
        at(days=-1),
        at(hours=12),
        at(hours=12, microseconds=1),
        at(days=1),
        at(days=99),
    ]
    tables = {
        name: Table(spark, tmp_path / name, by_day("time"))
        for name in ("facts", "forever")
    }
    for table in tables.values():
        table.append(
            spark.createDataFrame([(time,) for time in times], "time timestamp")
        )
    recent_files = set(tables["facts"].read(["20260302"]).inputFiles())

    def run_retention():
        return expire_tables(spark, tables, at(days=30, hours=12), {"facts": 30 * DAY})

    assert [row[2:] for row in sorted_rows(run_retention())] == [
        (0, 1),
        (1, 1),
        (1, 0),
        (1, 0),
    ]
    assert column_values(tables["facts"].read(), "time") == times[2:]
    assert (
        recent_files < set(tables["facts"].read().inputFiles())
        and tables["forever"].version == 1
    )
    assert (
        column_values(run_retention(), "rows_expired") == [0, 0, 0]
        and tables["facts"].version == 2
    )


def test_expired_folders_from_previous_run_are_reported_as_unused(spark, tmp_path):
    Table(spark, tmp_path, by_day("time")).append(
        spark.createDataFrame([(at(days=-1),), (at(1),)], "time timestamp")
    )
    table = Table(spark, tmp_path)
    expire_tables(spark, {"facts": table}, at(days=30), {"facts": 30 * DAY})
    assert column_values(Table(spark, tmp_path).read(), "time") == [at(1)]
    assert [Path(folder).name for folder in table.unused_folders()] == ["day=20260228"]


def test_csv_export_writes_logs_in_time_order(either_spark, landing, tmp_path):
    body = 'one, "two"\nthré'
    logs = [{"time_unix_nano": -i, "severity_number": i} for i in range(200)]
    source = landing.add(
        LOG_RECORDS, logs, body=body, log_attributes=[("b", "it's"), ("a", None)]
    )
    write_logs_csv(
        LOG_RECORDS.load(either_spark, source), str(tmp_path / "csv"), resource={}
    )
    content = "".join(
        path.read_text(encoding="utf-8")
        for path in sorted((tmp_path / "csv").glob("part-*"))
    )
    expected = [
        ["", str(i), body, r"{'a':'','b':'it\'s'}"] for i in reversed(range(200))
    ]
    assert list(csv.reader(io.StringIO(content))) == expected


def test_trade_export_writes_one_file_per_batch_and_overwrites_on_rerun(
    either_spark, landing, tmp_path
):
    rows = [{}] * 25 + [{"symbol": "BBB-USD"}, {"event_time": at(-1)}]
    trades = TRADES.load(either_spark, landing.add(TRADES, rows, **TRADE))
    write_trade_batches(trades, tmp_path / "export", batch_rows=10)
    file_lines = [
        path.read_text().splitlines()
        for path in (tmp_path / "export").glob("batches/*/*.json")
    ]
    batches = sorted(
        [json.loads(line)["event_id"] for line in lines] for lines in file_lines
    )
    assert batches == [
        list(range(1, 11)),
        list(range(11, 21)),
        list(range(21, 26)),
        [26],
        [27],
    ]
    assert column_values(
        write_trade_batches(trades.filter("event_id = 3"), tmp_path / "export"),
        "event_id",
    ) == [3]
    (file,) = (tmp_path / "export" / "batches").rglob("*.json")
    assert json.loads(file.read_text())["event_id"] == 3
