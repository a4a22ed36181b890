"""Tests for log export unpacking, routing, attribute extraction and severity inference. All logs are synthetic."""

import json

import pyarrow.parquet as pq
import pytest

from tests.support import column_values, data_dir, sorted_rows
from tickwarden.plans.ingest import logs
from tickwarden.plans.telemetry.log_exports import (
    extract_log_attributes,
    log_records,
    unpack_log_exports,
    parse_export_requests,
)
from tickwarden.plans.telemetry.severity import infer_log_severity
from tickwarden.sources.broker import LOG_TOPIC
from tickwarden.sources.feeds import RAW_MESSAGES


def encode_any_value(value) -> dict:
    match value:
        case dict():
            return {"kvlistValue": {"values": attributes(value)}}
        case list():
            return {
                "arrayValue": {"values": [encode_any_value(item) for item in value]}
            }
        case bool():
            return {"boolValue": value}
        case int():
            return {"intValue": str(value)}
    return {"doubleValue" if isinstance(value, float) else "stringValue": value}


def attributes(values: dict) -> list[dict]:
    return [
        {"key": key, "value": encode_any_value(value)} for key, value in values.items()
    ]


def write_log_records(
    landing, records: list[dict], resource: dict | None = None
) -> str:
    resource_log = {
        "resource": {"attributes": attributes(resource or {})},
        "scopeLogs": [{"logRecords": records}],
    }
    return landing.add(
        RAW_MESSAGES,
        [{"payload": json.dumps({"resourceLogs": [resource_log]})}],
        topic=LOG_TOPIC,
    )


def test_body_fields_are_merged_into_attributes(spark, landing):
    nested_json = '{"n":' * 30 + "1" + "}" * 30
    cases = [
        ('{"order":{"legs":2},"open":false}', {}, {"order.legs": "2", "open": "false"}),
        ('{"fee":0.50,"big":1e3}', {}, {"fee": "0.5", "big": "1000"}),
        ('{"id":12345678901234567890}', {}, {"id": "12345678901234567890"}),
        ('before {"side":"buy"}', {"kept": True}, {"side": "buy", "kept": "true"}),
        ('{"side":"buy"} after', {}, {"side": "buy"}),
        ('} {\nfirst {"a":\r1} here\n{"b":2}', {}, {"a": "1"}),
        ('{"a":1,"a":2,"A":null,"none":{}}', {"none": "gone"}, {"a": "2", "A": ""}),
        ('{"list":[1.0,{"z":1,"é":"\\u00e9"}]}', {}, {"list": '[1,{"z":1,"é":"é"}]'}),
        ('{"text":"{\\"a\\":1}"}', {}, {"text": '{"a":1}'}),
        (
            '{"http":{"code":1}}',
            {"http": {"verb": "GET"}, "http.code": "old"},
            {"http.code": "1"},
        ),
        (
            '{"peer.zone":"new"}',
            {"peer": {"zone": "old", "port": 1}},
            {"peer.zone": "new", "peer.port": "1"},
        ),
        (nested_json, {}, {".".join("n" * 30): "1"}),
        (
            {"http": {"code": 1}},
            {"http": {"verb": "GET"}},
            {"http": '{"code":1}', "http.verb": "GET"},
        ),
        ({"user-id": "7", "ok": True}, {"ok": False}, {"user-id": "7", "ok": "true"}),
        (404, {"peer": {"zone": "a"}}, {"peer.zone": "a"}),
    ]
    unparsed_bodies = [
        "[tag] plain",
        "{tag} plain",
        "a {b {c} d",
        "{'a':1}",
        '{"a":NaN}',
    ]
    unparsed_bodies += ['{"a":1} and {"b":2}', '{"a":1},{"b":2}', '{\n"a":1\n}']
    cases += [(body, {"own": "x"}, {"own": "x"}) for body in unparsed_bodies]
    for depth in (1100, 50_000):
        body = '{"top":true,' + '"n":{' * depth + '"n":1' + "}" * depth + "}"
        cases.append(
            (
                body,
                {"own": "x"},
                {"own": "x", "top": "true", ".".join("n" * (depth + 1)): "1"},
            )
        )
    write_log_records(
        landing,
        [
            {"body": encode_any_value(body), "attributes": attributes(log_attrs)}
            for body, log_attrs, _ in cases
        ],
    )
    extracted = column_values(
        extract_log_attributes(spark, landing.dir), "log_attributes", "record_no"
    )
    assert extracted == [tuple(sorted(expected.items())) for *_, expected in cases]


def test_values_exceeding_spark_nesting_limit_do_not_drop_records(spark, landing):
    nested_value = (
        '{"kvlistValue":{"values":[{"key":"n]","value":' * 3000
        + '{"intValue":"7"}'
        + "}]}}" * 3000
    )
    records = [
        {"body": encode_any_value("fatal")},
        {"attributes": [{"key": "a", "value": "DEEP"}], "body": "DEEP"},
    ]
    payload = json.dumps(
        {"resourceLogs": [{"scopeLogs": [{"logRecords": records}]}]}
    ).replace('"DEEP"', nested_value)
    landing.add(
        RAW_MESSAGES,
        [{"payload": payload}, {"payload": payload.replace('"7"', "'7'")}],
        topic=LOG_TOPIC,
    )
    expected_json = '{"n]":' * 3000 + "7" + "}" * 3000
    unpacked = sorted_rows(
        unpack_log_exports(spark, landing.dir), "body", "log_attributes"
    )
    assert unpacked == [("fatal", ()), (expected_json, (("a", expected_json),))]
    assert sorted_rows(extract_log_attributes(spark, landing.dir))[1][2][0] == (
        "a" + ".n]" * 3000,
        "7",
    )
    assert column_values(infer_log_severity(spark, landing.dir), "severity_text") == [
        "fatal",
        "info",
    ]


def test_flat_attributes_are_rendered_without_python_udf(spark, landing):
    flat_attrs = {"text": "é", "on": True, "count": -12, "share": 0.25, "whole": 2.0}
    source = write_log_records(
        landing,
        [{"attributes": attributes(flat_attrs | {"tiny": 1e-7, "list": [1]})}],
        flat_attrs,
    )
    ((rendered, nested),) = sorted_rows(
        log_records(RAW_MESSAGES.load(spark, source)).select("attributes.*")
    )
    assert dict(rendered) == {
        "text": "é",
        "on": "true",
        "count": "-12",
        "share": "0.25",
        "whole": "2",
    }
    assert [entry["key"] for entry in json.loads(nested)] == ["tiny", "list"]
    assert (
        dict(
            column_values(unpack_log_exports(spark, landing.dir), "log_attributes")[0]
        )["tiny"]
        == "0.0000001"
    )


def test_severity_is_inferred_from_the_first_keyword(spark, landing):
    bodies_by_level = {
        ("fatal", 21): [
            "ALERT: vault open",
            "[t-1] critical disk",
            "Emerg now",
            "[FATAL] an error follows",
        ],
        ("error", 17): ["error: no fill", "err 19", "interrupt", "🚀" * 253 + "error"],
        ("warn", 13): ["a=1, notice: slow", "warn: slow"],
        ("debug", 5): ["debug: last error cleared", "dbug: n=1"],
        ("trace", 1): ["a trace of it"],
        ("info", 9): ["all quiet", "", "x" * 254 + "error", {"message": "error"}, 7],
    }
    cases = [
        ({"body": encode_any_value(body)}, (*level, True))
        for level, examples in bodies_by_level.items()
        for body in examples
    ]
    cases += [
        ({}, ("info", 9, True)),
        (
            {
                "body": encode_any_value("error"),
                "severity_number": 0,
                "severity_text": "DeBuG",
            },
            ("debug", 0, False),
        ),
        ({"body": encode_any_value("error"), "severity_number": 9}, ("", 9, False)),
        ({"severityNumber": 13, "severityText": "WARNING"}, ("warning", 13, False)),
        ({"severity_number": 21, "severity_text": "CRITICAL"}, ("critical", 21, False)),
    ]
    write_log_records(landing, [record for record, _ in cases])
    assert [row[2:] for row in sorted_rows(infer_log_severity(spark, landing.dir))] == [
        level for _, level in cases
    ]


def test_records_are_routed_before_they_are_transformed(spark, landing, places):
    body = encode_any_value('Error {"rr-web.event":"in the body"}')
    replay = {
        "body": body,
        "severity_text": "Info",
        "attributes": attributes({"rr-web.event": "", "a": {"b": 1}}),
    }
    write_log_records(
        landing,
        [{"body": body, "timeUnixNano": "1999"}, replay],
        {"rr-web.event": "in the resource"},
    )
    source = landing.add(
        RAW_MESSAGES,
        [{"payload": "[]"}, {"payload": None}, {"payload": "{}"}],
        topic=LOG_TOPIC,
    )

    stored_df = logs.stream_logs(spark, source, *places)
    assert sorted_rows(
        stored_df.selectExpr("record_no", "severity_text", "unix_micros(event_time)")
    ) == [(0, "error", 1)]
    sessions = logs.SESSIONS.table(spark, places[0]).read()
    assert sorted_rows(
        sessions, "record_no", "replay_event", "severity_text", "log_attributes"
    ) == [(1, "", "Info", (("a", '{"b":1}'), ("rr-web.event", "")))]
    assert column_values(
        logs.QUARANTINE_ROUTE.table(spark, places[0]).read(), "payload"
    ) == [None, "[]"]


def test_malformed_requests_are_quarantined_idempotently(spark, landing, tmp_path):
    write_log_records(landing, [{}])
    messages = RAW_MESSAGES.load(
        spark, landing.add(RAW_MESSAGES, [{"payload": "{"}], topic=LOG_TOPIC)
    )
    for _ in range(2):
        assert parse_export_requests(messages, tmp_path).count() == 1
    rejects = logs.QUARANTINE_ROUTE.table(spark, tmp_path).read()
    assert sorted_rows(rejects, "payload", "reason") == [
        ("{", "payload is not one JSON object")
    ]


def decode_any_value(value: dict):
    ((value_type, content),) = value.items()
    if value_type == "kvlistValue":
        return {
            entry["key"]: decode_any_value(entry["value"])
            for entry in content["values"]
        }
    if value_type == "arrayValue":
        return [decode_any_value(item) for item in content["values"]]
    return int(content) if value_type == "intValue" else content


def text(value) -> str:
    if value is None or isinstance(value, str):
        return value or ""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def to_sorted_entries(values: dict) -> tuple:
    return tuple(sorted((key, text(value)) for key, value in values.items()))


def merge_attributes(log_attrs: dict, body) -> dict:
    lines = (
        [line for line in body.split("\n") if "}" in line.partition("{")[2]]
        if isinstance(body, str)
        else []
    )
    try:
        body_attrs = json.loads(
            lines[0][lines[0].index("{") : lines[0].rindex("}") + 1]
        )
    except (IndexError, ValueError):
        body_attrs = {}
    pairs = [
        (key, value) for key, value in log_attrs.items() if key not in body_attrs
    ] + list(body_attrs.items())
    flat_attrs = {}
    while pairs:
        key, value = pairs.pop(0)
        if isinstance(value, dict):
            pairs[:0] = [
                (f"{key}.{child_key}", child_value)
                for child_key, child_value in value.items()
            ]
        else:
            flat_attrs[key] = value
    return flat_attrs | (body if isinstance(body, dict) else {})


def read_reference_records(input_dir: str) -> dict[tuple, tuple]:
    """Return each record's timestamp, resource attributes, log attributes and body, keyed by (message ID, record number)."""
    records = {}
    for message in pq.read_table(
        RAW_MESSAGES.location(input_dir), filters=[("topic", "=", LOG_TOPIC)]
    ).to_pylist():
        try:
            resource_logs = json.loads(message["payload"]).get("resourceLogs", [])
        except (TypeError, ValueError, AttributeError):
            continue
        scopes = [
            (resource_log, scope)
            for resource_log in resource_logs
            for scope in resource_log.get("scopeLogs", [])
        ]
        flat_records = [
            (resource_log, record)
            for resource_log, scope in scopes
            for record in scope.get("logRecords", [])
        ]
        for record_no, (resource_log, record) in enumerate(flat_records):
            resource_attrs, log_attrs = (
                decode_any_value(
                    {"kvlistValue": {"values": container.get("attributes", [])}}
                )
                for container in (resource_log.get("resource", {}), record)
            )
            body = decode_any_value(record["body"]) if record.get("body") else None
            records[message["message_id"], record_no] = (
                int(record.get("timeUnixNano", 0)),
                resource_attrs,
                log_attrs,
                body,
            )
    return dict(sorted(records.items()))


@pytest.mark.parametrize("use_sample", [True, False])
def test_log_queries_match_reference_implementation(spark, awkward_dir, use_sample):
    input_dir = data_dir("sf0.01") if use_sample else awkward_dir
    raw_rows, enriched_rows, is_replay = [], [], []
    for key, (time, resource_attrs, log_attrs, body) in read_reference_records(
        input_dir
    ).items():
        common_fields = (
            *key,
            time,
            text(resource_attrs.get("service.name")),
            to_sorted_entries(resource_attrs),
            text(body),
        )
        raw_rows.append((*common_fields, to_sorted_entries(log_attrs)))
        enriched_rows.append(
            (*common_fields, to_sorted_entries(merge_attributes(log_attrs, body)))
        )
        is_replay.append(logs.REPLAY_KEY in log_attrs)

    columns = (
        *logs.IDENTITY,
        "time_unix_nano",
        "service_name",
        "resource_attributes",
        "body",
        "log_attributes",
    )
    assert sorted_rows(unpack_log_exports(spark, input_dir), *columns) == raw_rows
    assert sorted_rows(extract_log_attributes(spark, input_dir)) == [
        (*row[:2], row[-1]) for row in enriched_rows
    ]
    expected_logs = [row for row, replay in zip(enriched_rows, is_replay) if not replay]
    assert sorted_rows(logs.ingest_logs(spark, input_dir), *columns) == expected_logs
    expected_replays = [row for row, replay in zip(raw_rows, is_replay) if replay]
    assert (
        sorted_rows(logs.ingest_session_replays(spark, input_dir), *columns)
        == expected_replays
    )
