"""Redacts personally identifiable information (PII) from posts before they are sent to any model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.text import (
    DEFAULT_SALT,
    count_tokens,
    salted_hash,
    normalize_whitespace,
)
from tickwarden.sources.feeds import SOCIAL_POSTS

# Placeholders and the patterns they replace, applied in order. An email match is anchored to the start of a run of
# address characters or the end of the previous match, which avoids rescanning a long run without `@`.
REDACTION_PATTERNS = {
    "<url>": r"https?://[^ ]+",
    "<email>": r"(?:\G|(?<![A-Za-z0-9._+-]))[A-Za-z0-9._+-]++@[A-Za-z0-9.-]+\.[A-Za-z]+",
    "<user>": r"@[A-Za-z0-9_]+",
    "<ip>": r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
    "<phone>": r"\+[0-9][0-9-]{6,}",
}


def redact_posts(posts: DataFrame, salt: str = DEFAULT_SALT) -> DataFrame:
    """Replace `text` and `author` with `clean_text`, `tokens_count`, `redactions` and `author_hash`."""
    redacted = posts.withColumns(
        {
            "clean_text": normalize_whitespace("text"),
            "redactions": F.lit(0).cast("bigint"),
        }
    )
    for placeholder, pattern in REDACTION_PATTERNS.items():
        redacted = redacted.withColumns(
            {
                "redactions": F.col("redactions")
                + F.regexp_count("clean_text", F.lit(pattern)),
                "clean_text": F.regexp_replace("clean_text", pattern, placeholder),
            }
        )
    derived_columns = {
        "tokens_count": count_tokens("clean_text"),
        "author_hash": salted_hash("author", salt),
    }
    return redacted.withColumns(derived_columns).drop("text", "author")


def redact_social_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact contact details and handles from every post, and replace its author with a salted hash."""
    posts = (
        SOCIAL_POSTS.read(spark, data_dir)
        .select("post_id", "author", "text")
        .distinct()
    )
    return redact_posts(posts).select(
        "post_id", "author_hash", "clean_text", "tokens_count", "redactions"
    )
