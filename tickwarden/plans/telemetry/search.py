"""Full-text and `field:value` search over logs and spans.

Adjacent terms are combined with `AND`, which is optional and binds tighter than `OR`. Parentheses group
terms, and a leading `-` or `NOT` negates. Each search compiles to a single filter on the scan.
"""

import re
from collections import deque
from collections.abc import Callable, Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.sources.feeds import LOG_RECORDS, TRACE_SPANS

DEFAULT_TEXT_SEARCH = '(ledger AND timeout) OR "connection reset"'
DEFAULT_PROPERTY_SEARCH = (
    "level:err http.status_code:50 -deployment.environment:staging"
)

TOKEN_PATTERN = re.compile(r'[()-]|(?:[^\s()"]|"[^"]*")+')
END_TOKEN = ""


class SearchFields(NamedTuple):
    """Maps search fields to `columns`. Other fields are looked up in `attributes`, then in the resource attributes."""

    columns: Mapping[str, str]
    attributes: str

    def value(self, field: str) -> Column:
        if field in self.columns:
            return F.col(self.columns[field])
        return F.coalesce(
            F.col(self.attributes)[field], F.col("resource_attributes")[field]
        )


LOG_FIELDS = SearchFields(
    {"level": "severity_text", "service": "service_name"}, "log_attributes"
)
SPAN_FIELDS = SearchFields(
    {"status": "status_code", "service": "service_name", "name": "span_name"},
    "span_attributes",
)


class SearchError(ValueError):
    """Raised when a search expression cannot be parsed."""


def parse_search_condition(
    search: str, build_term_condition: Callable[[str], Column]
) -> Column:
    """Parse a search expression into a filter condition, calling `build_term_condition` for each term."""
    if search.count('"') % 2:
        raise SearchError(f"a quote is not closed in {search!r}")
    tokens = deque([*TOKEN_PATTERN.findall(search), END_TOKEN])

    def parse_or(closing_token: str) -> Column:
        condition = parse_and()
        while (token := tokens.popleft()) == "OR":
            condition |= parse_and()
        if token != closing_token:
            raise SearchError(f"parentheses do not pair up in {search!r}")
        return condition

    def parse_and() -> Column:
        condition = parse_operand()
        while tokens[0] not in ("OR", ")", END_TOKEN):
            if tokens[0] == "AND":
                tokens.popleft()
            condition &= parse_operand()
        return condition

    def parse_operand() -> Column:
        token = tokens.popleft()
        if token in ("AND", "OR", ")", END_TOKEN):
            raise SearchError(
                f"a term is missing before {token or 'the end'} in {search!r}"
            )
        if token in ("-", "NOT"):
            return ~parse_operand()
        return (
            parse_or(")")
            if token == "("
            else F.coalesce(build_term_condition(token), F.lit(False))
        )

    return parse_or(END_TOKEN)


def matches_text(text_col: str, search: str) -> Column:
    """Build a text filter that matches bare terms as whole words and quoted terms as substrings, ignoring ASCII case."""

    def build_term_condition(token: str) -> Column:
        pattern = _build_literal_regex(token)
        return F.col(text_col).rlike(
            pattern if '"' in token else rf"(?<!\w){pattern}(?!\w)"
        )

    return F.col(text_col).isNotNull() & parse_search_condition(
        search, build_term_condition
    )


def matches_properties(search: str, fields: SearchFields = LOG_FIELDS) -> Column:
    """Build a filter from `field:value` terms, each of which matches if the field contains the value."""

    def build_term_condition(token: str) -> Column:
        field, _, value = token.partition(":")
        if not field or not value or '"' in field:
            raise SearchError(f"expected field:value, not {token!r}")
        return fields.value(field).rlike(_build_literal_regex(value))

    return parse_search_condition(search, build_term_condition)


def _build_literal_regex(token: str) -> str:
    return "(?i)" + re.escape(token.replace('"', ""))


def search_text(
    logs: DataFrame, spans: DataFrame, search: str = DEFAULT_TEXT_SEARCH
) -> DataFrame:
    """Return the logs whose body matches `search` and the spans whose name matches it."""
    matched_logs = logs.filter(matches_text("body", search)).selectExpr(
        "'log' AS source_kind",
        "time_unix_nano",
        "service_name",
        "trace_id",
        "body AS matched_text",
    )
    matched_spans = (
        spans.filter(matches_text("span_name", search))
        .select(*TRACE_SPANS.identity, "start_time", "service_name", "span_name")
        .distinct()
        .selectExpr(
            "'span'",
            "unix_micros(start_time) * 1000",
            "service_name",
            "trace_id",
            "span_name",
        )
    )
    return matched_logs.union(matched_spans)


def search_properties(
    logs: DataFrame, search: str = DEFAULT_PROPERTY_SEARCH
) -> DataFrame:
    """Return the default log view columns and HTTP status of the logs that match a `field:value` search."""
    matched_logs = logs.filter(matches_properties(search)).withColumn(
        "http_status", LOG_FIELDS.value("http.status_code")
    )
    return matched_logs.select(
        "time_unix_nano", "service_name", "severity_text", "body", "http_status"
    )


def search_telemetry(
    spark: SparkSession,
    data_dir: str,
    search: str = DEFAULT_TEXT_SEARCH,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Run a full-text search over logs and spans."""
    return search_text(
        *(
            feed.read(spark, data_dir, since, until)
            for feed in (LOG_RECORDS, TRACE_SPANS)
        ),
        search,
    )


def search_logs_by_property(
    spark: SparkSession,
    data_dir: str,
    search: str = DEFAULT_PROPERTY_SEARCH,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Search logs by level, service or attribute."""
    return search_properties(LOG_RECORDS.read(spark, data_dir, since, until), search)
