"""Log severity levels, and severity inference for records that have none."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.values import mapped
from tickwarden.plans.telemetry.log_exports import parse_distinct_log_records
from tickwarden.sources.feeds import RAW_MESSAGES

# The lowest OpenTelemetry severity number of each level.
SEVERITY_NUMBERS = {
    "trace": 1,
    "debug": 5,
    "info": 9,
    "warn": 13,
    "error": 17,
    "fatal": 21,
}
IS_ERROR = f"severity_number >= {SEVERITY_NUMBERS['error']}"
IS_FATAL = f"severity_number >= {SEVERITY_NUMBERS['fatal']}"

# Maps keywords in a log body to the severity level they imply.
KEYWORD_LEVELS = {
    "alert": "fatal",
    "crit": "fatal",
    "emerg": "fatal",
    "fatal": "fatal",
    "error": "error",
    "err": "error",
    "warn": "warn",
    "notice": "warn",
    "debug": "debug",
    "dbug": "debug",
    "trace": "trace",
}
# The level appears near the start of a line; later keywords are just part of the message.
KEYWORD_SCAN_LENGTH = 256


def with_severity(records: DataFrame) -> DataFrame:
    """Lowercase `severity_text`, and infer both severity columns for records that have neither.

    These records are flagged as `inferred`. The level comes from the first keyword in the text body, or defaults to `info`.
    """
    keyword = F.regexp_extract(
        F.left("text_body", F.lit(KEYWORD_SCAN_LENGTH)),
        f"(?i){'|'.join(KEYWORD_LEVELS)}",
        0,
    )
    inferred_level = F.coalesce(mapped(F.lower(keyword), KEYWORD_LEVELS), F.lit("info"))
    inferred_number = mapped(F.col("severity_text"), SEVERITY_NUMBERS)
    return (
        records.withColumn(
            "inferred", F.expr("severity_number = 0 AND severity_text = ''")
        )
        .withColumn(
            "severity_text",
            F.when(F.col("inferred"), inferred_level).otherwise(
                F.lower("severity_text")
            ),
        )
        .withColumn(
            "severity_number",
            F.when(F.col("inferred"), inferred_number).otherwise(
                F.col("severity_number")
            ),
        )
    )


def infer_log_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the severity of each exported log record, inferring it from the body when missing."""
    records = with_severity(
        parse_distinct_log_records(RAW_MESSAGES.read(spark, data_dir))
    )
    return records.select(
        "message_id", "record_no", "severity_text", "severity_number", "inferred"
    )
