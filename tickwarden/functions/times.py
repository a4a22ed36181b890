"""Epoch-aligned windows and parsing of producer timestamp formats."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Valid timestamp range (years 1 to 9999), in epoch seconds.
EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def interval_sql(duration: timedelta) -> str:
    """Return the SQL interval literal for a duration."""
    return f"INTERVAL {to_micros(duration)} MICROSECONDS"


def nanos_to_timestamp_sql(nanos: str) -> str:
    """Return SQL that converts epoch nanoseconds to a timestamp, floored to the microsecond."""
    return f"timestamp_micros(({nanos} - pmod({nanos}, 1000)) div 1000)"


def window_start(time_col: str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window containing `time_col`, aliased as `window_start`."""
    micros = f"unix_micros({time_col})"
    return F.expr(
        f"timestamp_micros({micros} - pmod({micros}, {to_micros(duration)}L))"
    ).alias("window_start")


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def format_day(timestamp: datetime) -> str:
    """Format the UTC date as `yyyyMMdd`."""
    return as_utc(timestamp).date().isoformat().replace("-", "")


def in_range(time_col: str, since: datetime | None, until: datetime | None) -> Column:
    """Return the predicate `since <= time_col < until`. A bound of None is ignored."""
    since_filter = F.expr(time_col) >= as_utc(since) if since else F.lit(True)
    return since_filter & (F.expr(time_col) < as_utc(until)) if until else since_filter


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return F.expr(f"(unix_micros({end}) - unix_micros({start})) / 1e6")


def get_time_bounds(df: DataFrame, time_col: str) -> tuple[datetime, datetime]:
    """Return the min and max of `time_col` in UTC, defaulting to the epoch if it has no values."""
    min_micros, max_micros = df.selectExpr(
        f"unix_micros(min({time_col}))", f"unix_micros(max({time_col}))"
    ).first()
    return EPOCH + timedelta(microseconds=min_micros or 0), EPOCH + timedelta(
        microseconds=max_micros or 0
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert integer epoch seconds to a timestamp; null outside years 1 to 9999."""
    return F.when(seconds.between(*EPOCH_SECONDS_RANGE), F.timestamp_seconds(seconds))


def best_effort_time(text: Column) -> Column:
    """Parse a timestamp in any known producer format, truncated to seconds; null if none matches.

    Supported formats are ISO 8601 (UTC if there is no offset), epoch seconds, epoch milliseconds,
    `yyyyMMddHHmmss` and `dd MMM yyyy HH:mm:ss`. The format is detected by regex, so only one parser runs.
    """
    iso_pattern = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?\z"
    month_name_pattern = r"^\d\d [A-Za-z]{3} \d{4} \d\d:\d\d:\d\d\z"
    parsed = (
        F.when(text.rlike(iso_pattern), text.try_cast("timestamp"))
        .when(
            text.rlike(r"^\d{10}(\d{3})?\z"),
            F.timestamp_seconds(text.substr(1, 10).try_cast("bigint")),
        )
        .when(
            text.rlike(r"^\d{14}\z"), F.try_to_timestamp(text, F.lit("yyyyMMddHHmmss"))
        )
        .when(
            text.rlike(month_name_pattern),
            F.try_to_timestamp(text, F.lit("dd MMM yyyy HH:mm:ss")),
        )
    )
    return from_epoch_seconds(F.unix_seconds(parsed))
