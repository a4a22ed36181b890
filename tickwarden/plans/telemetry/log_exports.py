"""Parse OpenTelemetry log export requests into flat records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.json_values import parse_strict_json
from tickwarden.functions.values import first_failed_check
from tickwarden.operators.projection import with_columns_once
from tickwarden.plans.telemetry.attribute_text import (
    attribute_entries,
    limit_json_depth,
    lifted_entries,
    split_attributes,
    value_text,
)
from tickwarden.sinks.merge import insert_new
from tickwarden.sources.broker import LOG_TOPIC
from tickwarden.sources.feeds import RAW_MESSAGES
from tickwarden.sources.messages import deduplicate_messages
from tickwarden.streaming.ingest import build_quarantine_route
from tickwarden.workspace import new_scratch_path

# Bodies and attribute values are recursive, so the schema leaves them as variants.
ATTRIBUTES_SCHEMA = "array<struct<key: string, value: variant>>"
RECORD_SCHEMA = f"""struct<
    timeUnixNano: bigint, traceId: string, spanId: string,
    severity_number: int, severityNumber: int, severity_text: string, severityText: string,
    attributes: {ATTRIBUTES_SCHEMA}, body: variant>"""
REQUEST_SCHEMA = f"""struct<resourceLogs: array<struct<
    resource: struct<attributes: {ATTRIBUTES_SCHEMA}>,
    scopeLogs: array<struct<logRecords: array<{RECORD_SCHEMA}>>>>>>"""
# Flatten a request's records into one array, each with its resource attributes, which are rendered once per resource.
RECORDS_OF_REQUEST = f"""flatten(array_compact(zip_with(
    request.resourceLogs,
    transform(request.resourceLogs, logs -> {split_attributes("logs.resource.attributes")}),
    (logs, resource) -> transform(
        flatten(array_compact(logs.scopeLogs.logRecords)),
        record -> named_struct('resource', resource, 'record', record)))))"""

# Matches from the first opening brace to the last closing brace, on the first line that has both in that order.
EMBEDDED_JSON_PATTERN = r"(?md)^[^{\n]*+(\{.*\})"

QUARANTINE_ROUTE = build_quarantine_route(
    "produced_at", RAW_MESSAGES.identity, "payload"
)


def check_requests(messages: DataFrame) -> DataFrame:
    """Parse log topic messages, adding the parsed `request` or a rejection `reason`."""
    request = parse_strict_json("payload").try_cast(REQUEST_SCHEMA)
    parsed = with_columns_once(
        messages.filter(F.col("topic") == LOG_TOPIC), request=request
    )
    # Retry failed parses with limited depth, so one value nested too deeply for Spark does not fail the whole request.
    parsed = parsed.withColumn(
        "retried", limit_json_depth(F.expr("if(request IS NULL, payload, NULL)"))
    )
    request = F.coalesce(
        "request", parse_strict_json("retried").try_cast(REQUEST_SCHEMA)
    )
    parsed = (
        with_columns_once(parsed, read=request)
        .drop("request", "retried")
        .withColumnRenamed("read", "request")
    )
    return parsed.withColumn(
        "reason",
        first_failed_check(
            {"payload is not one JSON object": F.expr("request IS NOT NULL")}
        ),
    )


def log_records(messages: DataFrame) -> DataFrame:
    """Return one row per log record, plus one row with `payload` and `reason` per malformed request.

    Record attributes are not merged yet; use `with_original_attributes` or `with_body_attributes`
    to convert them to `log_attributes`.
    """
    exploded_records = (
        check_requests(messages)
        .selectExpr(
            "message_id",
            "produced_at",
            "nvl2(reason, payload, NULL) AS payload",
            "reason",
            "request",
        )
        .selectExpr(
            "* EXCEPT (request)",
            f"posexplode_outer({RECORDS_OF_REQUEST}) AS (record_no, entry)",
        )
        .filter("record_no IS NOT NULL OR reason IS NOT NULL")
        .select("*", "entry.*")
    )
    records = exploded_records.selectExpr(
        "message_id",
        "record_no",
        "produced_at",
        "payload",
        "reason",
        "coalesce(record.timeUnixNano, 0) AS time_unix_nano",
        "coalesce(record.severity_number, record.severityNumber, 0) AS severity_number",
        "coalesce(record.severity_text, record.severityText, '') AS severity_text",
        "coalesce(record.traceId, '') AS trace_id",
        "coalesce(record.spanId, '') AS span_id",
        "try_variant_get(record.body, '$.stringValue', 'string') AS text_body",
        "if(text_body IS NULL, to_json(record.body), NULL) AS tagged_body",
        """CASE WHEN text_body IS NOT NULL THEN 'string'
                WHEN try_variant_get(record.body, '$.kvlistValue') IS NOT NULL THEN 'map'
                ELSE 'other' END AS body_kind""",
        "record.attributes.key AS attribute_keys",
        f"{split_attributes('record.attributes')} AS attributes",
        "resource",
    )
    rendered_records = records.withColumns(
        {
            "body": F.coalesce(
                "text_body", value_text(F.col("tagged_body")), F.lit("")
            ),
            "resource_attributes": attribute_entries(F.col("resource")),
        }
    )
    service_name = F.expr(
        "coalesce(map_from_entries(resource_attributes)['service.name'], '')"
    )
    return rendered_records.withColumn("service_name", service_name).drop("resource")


def with_original_attributes(records: DataFrame) -> DataFrame:
    """Add `log_attributes` containing only the record's original attributes."""
    return records.withColumn("log_attributes", attribute_entries(F.col("attributes")))


def with_body_attributes(records: DataFrame) -> DataFrame:
    """Add `log_attributes` containing the record's attributes and body fields, so both are searchable.

    A JSON object embedded in a text body overrides attributes with the same key, and nested maps are then
    flattened to dotted keys. Entries from a map body take highest precedence and are not flattened.
    """
    embedded_json = F.regexp_extract("text_body", EMBEDDED_JSON_PATTERN, 1)
    return records.withColumn(
        "log_attributes",
        lifted_entries(F.col("attributes"), embedded_json, F.col("tagged_body")),
    )


def parse_distinct_log_records(messages: DataFrame) -> DataFrame:
    """Deduplicate a batch of messages and return the log records of all valid requests."""
    return log_records(deduplicate_messages(messages)).filter("record_no IS NOT NULL")


def parse_export_requests(messages: DataFrame, target: str) -> DataFrame:
    """Parse messages into log records with their original attributes. Malformed requests go to `target/quarantine`."""
    quarantine_table = QUARANTINE_ROUTE.table(messages.sparkSession, target)
    insert_new(
        quarantine_table,
        QUARANTINE_ROUTE.pick(check_requests(deduplicate_messages(messages))),
        QUARANTINE_ROUTE.identity,
    )
    return with_original_attributes(parse_distinct_log_records(messages)).select(
        "message_id",
        "record_no",
        "time_unix_nano",
        "service_name",
        "severity_number",
        "severity_text",
        "trace_id",
        "span_id",
        "body_kind",
        "body",
        "resource_attributes",
        "log_attributes",
    )


def unpack_log_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all exported log records with their original log and resource attributes."""
    return parse_export_requests(
        RAW_MESSAGES.read(spark, data_dir), new_scratch_path(spark, "log_exports")
    )


def extract_log_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exported log record's attributes, enriched with structured fields from its body."""
    records = with_body_attributes(
        parse_distinct_log_records(RAW_MESSAGES.read(spark, data_dir))
    )
    return records.select("message_id", "record_no", "log_attributes")
