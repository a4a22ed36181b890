"""Tests for search expression parsing and matching."""

import pytest

from tests.support import column_values
from tickwarden.plans.telemetry.search import (
    SearchError,
    matches_properties,
    matches_text,
)
from tickwarden.sources.feeds import LOG_RECORDS

BODIES = ["disk full", "Disk-slow (a.b)", "disks full", "net  down", None]


@pytest.mark.parametrize(
    ("search", "found"),
    [
        ("disk", [0, 1]),
        ("disk full", [0]),
        ("disk AND full OR net", [0, 3]),
        ("disk AND (full OR net)", [0]),
        ("-disk", [2, 3]),
        ("NOT (disk OR net) full", [2]),
        ("disk-slow", [1]),
        ('"isk"', [0, 1, 2]),
        ('"net down"', []),
        ('"(a.b)" OR d.sk', [1]),
    ],
)
def test_text_search(spark, search, found):
    logs = spark.createDataFrame(list(enumerate(BODIES)), "id int, body string")
    assert column_values(logs.filter(matches_text("body", search)), "id") == found


@pytest.mark.parametrize(
    ("search", "found"),
    [
        ("service:AUTH", [1]),
        ("zone:east", [2]),
        ("-zone:west", [2, 3]),
        ('url:"a b:c" OR level:warn', [1, 3]),
    ],
)
def test_property_search(spark, landing, search, found):
    east_attrs = [("zone", "east")]
    rows = [
        {
            "service_name": "auth-2",
            "log_attributes": [("zone", "west"), ("url", "a b:c")],
            "resource_attributes": east_attrs,
        },
        {"log_attributes": [("zone", None)], "resource_attributes": east_attrs},
        {"severity_text": "Warning"},
    ]
    source = landing.add(
        LOG_RECORDS, [{"time_unix_nano": n, **row} for n, row in enumerate(rows, 1)]
    )
    assert (
        column_values(
            LOG_RECORDS.load(spark, source).filter(matches_properties(search)),
            "time_unix_nano",
        )
        == found
    )


@pytest.mark.parametrize(
    "search",
    [
        "",
        "level",
        "level:",
        ":err",
        "a:b OR",
        "AND a:b",
        "(a:b",
        "a:b)",
        'a:"b',
        "-",
        "()",
    ],
)
def test_malformed_searches_are_rejected(spark, search):
    with pytest.raises(SearchError):
        matches_properties(search)
