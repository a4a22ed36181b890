"""Daily usage metrics for the web application: active users and page load times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.json_values import as_number, as_string, parse_strict_json
from tickwarden.functions.values import sql_columns
from tickwarden.operators.projection import with_columns_once
from tickwarden.sources.feeds import FRONTEND_ACTIONS

# Each HyperLogLog (HLL) sketch has 2**14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14


def page_load_times(actions: DataFrame) -> DataFrame:
    """Aggregate page views and load times by day, page and device, using fields from the events' JSON columns."""
    parsed = with_columns_once(
        actions.filter("event_type = 'page_view'"),
        facts=parse_strict_json("properties"),
        context=parse_strict_json("metadata"),
    )
    page_views = parsed.select(
        "event_id",
        F.to_date("event_time").alias("event_day"),
        as_string(F.try_variant_get("facts", "$.page", "variant")).alias("page"),
        as_string(F.try_variant_get("context", "$.device", "variant")).alias("device"),
        as_number(F.try_variant_get("facts", "$.perf.load_ms", "variant")).alias(
            "load_ms"
        ),
    )
    grouped = page_views.fillna("").distinct().groupBy("event_day", "page", "device")
    return grouped.agg(
        *sql_columns(
            "count(*) AS page_views",
            "count(load_ms) AS timed_views",
            "avg(load_ms) AS mean_load_ms",
            "max(load_ms) AS max_load_ms",
        )
    )


def active_users(actions: DataFrame) -> DataFrame:
    """Estimate distinct users, sessions and IP addresses per day, plus trailing seven-day active users.

    Only one HLL sketch per metric, day and task is shuffled. The weekly count is a union of the daily sketches.
    """
    metrics = {
        "active_users": "user_id",
        "sessions": "nullif(session_id, '')",
        "addresses": "nullif(client_ip, '')",
    }
    daily_sketches = actions.groupBy(F.to_date("event_time").alias("seen_on")).agg(
        *(
            F.expr(f"hll_sketch_agg({expr}, {SKETCH_BITS}) AS {name}")
            for name, expr in metrics.items()
        )
    )
    exploded = daily_sketches.withColumn(
        "event_day", F.expr("explode(sequence(seen_on, seen_on + 6))")
    )
    estimates = exploded.groupBy("event_day").agg(
        *(
            F.expr(
                f"max(hll_sketch_estimate({name})) FILTER (WHERE seen_on = event_day) AS {name}"
            )
            for name in metrics
        ),
        F.expr("hll_sketch_estimate(hll_union_agg(active_users)) AS active_users_7d"),
    )
    return estimates.filter("active_users IS NOT NULL")


def frontend_property_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily page load times per page and device."""
    return page_load_times(FRONTEND_ACTIONS.read(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily and weekly active user counts."""
    return active_users(FRONTEND_ACTIONS.read(spark, data_dir))
