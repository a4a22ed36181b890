"""Tests for searches, exports and dashboards over ingested tables. All log records are synthetic."""

import json
from collections import defaultdict

import numpy as np
import pytest

from tests.support import at, column_values, data_dir, run_reference_query, sorted_rows
from tests.test_log_exports import write_log_records, encode_any_value
from tickwarden.cli import main
from tickwarden.functions.times import EPOCH, HOUR, to_micros
from tickwarden.plans.ingest.logs import ingest_logs, stream_logs
from tickwarden.plans.telemetry.charts import chart_logs
from tickwarden.plans.telemetry.search import (
    SearchError,
    search_logs_by_property,
    search_properties,
)
from tickwarden.plans.telemetry.stored import (
    DEFAULT_START_TIME,
    DEFAULT_END_TIME,
    chart_stored_telemetry,
    query_stored_logs,
    read_telemetry_table,
)
from tickwarden.plans.telemetry.trace_tail import live_trace_search
from tickwarden.sources.feeds import LOG_RECORDS, TRACE_SPANS


def epoch_nanos(**offset: float) -> int:
    return to_micros(at(**offset) - EPOCH) * 1000


@pytest.fixture(scope="module")
def sample_logs(spark) -> list[dict]:
    logs = ingest_logs(spark, data_dir("sf0.01")).toArrow().to_pylist()
    return [
        log
        for log in logs
        if DEFAULT_START_TIME <= log["event_time"] < DEFAULT_END_TIME
    ]


def test_incrementally_ingested_logs_can_be_searched_charted_and_exported(
    spark, landing, places, tmp_path
):
    for days in ((0, 1), (1.5, 2)):
        bodies = {
            day: encode_any_value("error " + json.dumps({"leg": {"day": day}}))
            for day in days
        }
        records = [
            {"timeUnixNano": epoch_nanos(days=day), "body": body}
            for day, body in bodies.items()
        ]
        stream_logs(spark, write_log_records(landing, records), *places)
    table_path = f"{places[0]}/logs"
    logs = read_telemetry_table(spark, table_path, at(days=1), at(days=2))
    assert {path.split("/")[-2] for path in logs.inputFiles()} == {"day=20260302"}
    assert column_values(
        search_properties(logs, "level:err leg.day:.5"), "time_unix_nano"
    ) == [epoch_nanos(days=1.5)]
    assert set(column_values(chart_logs(logs, "leg.day"), "series_name")) == {
        "1",
        "1.5",
    }

    cli_args = [
        "--set",
        "search",
        "level:err -leg.day:2",
        "--set",
        "since",
        "2026-03-02T01:00+01:00",
    ]
    main(
        [
            "build",
            "export_log_search",
            table_path,
            "--target",
            str(tmp_path / "csv"),
            *cli_args,
        ]
    )
    lines = "".join(
        path.read_text() for path in sorted(tmp_path.glob("csv/part-*"))
    ).splitlines()
    assert [line.rpartition(",")[2] for line in lines] == [
        "\"{'leg.day':'1'}\"",
        "\"{'leg.day':'1.5'}\"",
    ]
    with pytest.raises(SystemExit, match="no parameter"):
        main(
            [
                "build",
                "export_log_search",
                table_path,
                "--target",
                str(tmp_path / "other"),
                "--set",
                "typo",
                "1",
            ]
        )


def test_sample_search_results_match_python_reference(spark, sample_logs):
    def matches_search(log: dict) -> bool:
        attributes = {
            entry["key"]: entry["value"]
            for entry in log["resource_attributes"] + log["log_attributes"]
        }
        return (
            "50" in attributes.get("http.status", "")
            and "debug" not in log["severity_text"]
        )

    hits = sorted(
        (log["time_unix_nano"], log["message_id"], log["record_no"])
        for log in sample_logs
        if matches_search(log)
    )
    result = sorted_rows(
        query_stored_logs(spark, data_dir("sf0.01")),
        "line_no",
        "message_id",
        "record_no",
    )
    assert hits and result == [
        (line_no, *hit[1:]) for line_no, hit in enumerate(hits, 1)
    ]


def test_sample_dashboard_panels_match_python_reference(spark, sample_logs):
    input_dir = data_dir("sf0.01")
    values_by_bucket = defaultdict(list)
    errors = [log for log in sample_logs if log["severity_number"] >= 17]
    rows = [("error_logs", log["service_name"], log["event_time"], 1) for log in errors]
    columns = "span_kind", "service_name", "start_time", "duration_ns"
    spans = sorted_rows(run_reference_query("ingest_trace_spans", input_dir), *columns)
    rows += [("p95_latency", *span[1:]) for span in spans if span[0] == "Server"]
    columns = "metric_kind", "metric_name", "host_name", "point_time", "reading"
    points = sorted_rows(
        run_reference_query("ingest_metric_points", input_dir), *columns
    )
    rows += [
        ("cpu_load", *point[2:])
        for point in points
        if point[:2] == ("gauge", "cpu.utilization")
    ]
    for panel, series, time, value in rows:
        if DEFAULT_START_TIME <= time < DEFAULT_END_TIME:
            values_by_bucket[panel, series, time - (time - EPOCH) % HOUR].append(value)

    result = sorted_rows(chart_stored_telemetry(spark, input_dir))
    assert {row[0] for row in result} == {"error_logs", "p95_latency", "cpu_load"}
    expected_buckets = {
        (*key[:2], DEFAULT_START_TIME + hour * HOUR)
        for key in values_by_bucket
        for hour in range(60)
    }
    assert [row[:3] for row in result] == sorted(expected_buckets)
    aggregators = {
        "error_logs": len,
        "p95_latency": lambda values: np.quantile(values, 0.95) / 1e6,
        "cpu_load": np.mean,
    }
    for panel, series, hour, sample_count, observed in result:
        values = values_by_bucket[panel, series, hour]
        assert sample_count == len(values)
        assert observed == (
            pytest.approx(aggregators[panel](values))
            if values or panel == "error_logs"
            else None
        )


def test_raw_log_and_trace_searches_filter_by_time_range(spark, landing):
    times = [
        epoch_nanos() - 1,
        epoch_nanos(),
        epoch_nanos(seconds=1) - 1,
        epoch_nanos(seconds=1),
    ]
    landing.add(
        LOG_RECORDS, [{"time_unix_nano": time} for time in times], severity_text="error"
    )
    matched_logs = search_logs_by_property(spark, landing.dir, "level:err", at(), at(1))
    assert column_values(matched_logs, "time_unix_nano") == times[1:3]

    spans = [
        {
            "span_id": str(second),
            "start_time": at(second),
            "parent_span_id": "0" * second,
        }
        for second in range(3)
    ]
    landing.add(TRACE_SPANS, spans, trace_id="t", span_name="pay")
    matched_traces = live_trace_search(
        spark, landing.dir, "name:PAY", since=at(1), until=at(2)
    )
    assert sorted_rows(matched_traces, "span_id", "root_name", "matches", "spans") == [
        ("1", "pay", 1, 3)
    ]
    with pytest.raises(SearchError, match="field:value"):
        live_trace_search(spark, landing.dir, "pay")
