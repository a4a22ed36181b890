"""Sentiment label normalization for posts with inconsistent or missing labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.text import ascii_lower
from tickwarden.functions.values import mapped
from tickwarden.sources.feeds import SOCIAL_POSTS

# Canonical labels mapped to their stored codes and long names.
LABEL_CODES = {"NEG": -1, "NEU": 0, "POS": 1}
LONG_LABELS = {"NEG": "negative", "NEU": "neutral", "POS": "positive"}
# Scores within this distance of 0 are neutral.
NEUTRAL_BAND = 0.05


def normalize_label(label: str = "sentiment_label") -> Column:
    """Map a short or long label to NEG, NEU or POS, ignoring ASCII case; return null for anything else."""
    aliases = {
        alias: short
        for short, long in LONG_LABELS.items()
        for alias in (short.lower(), long)
    }
    return mapped(ascii_lower(F.trim(label)), aliases)


def label_from_score(score: str = "sentiment_score") -> Column:
    """Map a score in [-1, 1] to NEG, NEU or POS; return null for anything else."""
    return F.expr(f"""CASE WHEN ({score} BETWEEN -1 AND 1) IS NOT TRUE THEN NULL
                 WHEN double({score}) < -{NEUTRAL_BAND}D THEN 'NEG'
                 WHEN double({score}) > {NEUTRAL_BAND}D THEN 'POS' ELSE 'NEU' END""")


def harmonize_labels(posts: DataFrame) -> DataFrame:
    """Use each post's stated label, falling back to its score-derived label, and flag conflicts. Does not deduplicate."""
    return posts.withColumns(
        {"stated": normalize_label(), "derived": label_from_score()}
    ).select(
        "post_id",
        "token_symbol",
        "event_time",
        F.coalesce("stated", "derived").alias("label"),
        mapped(F.coalesce("stated", "derived"), LABEL_CODES).alias("label_code"),
        F.expr("nvl2(stated, 'label', nvl2(derived, 'score', 'none')) AS label_source"),
        F.expr("(stated != derived) IS TRUE AS conflict"),
    )


def harmonize_sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated posts with their canonical label (NEG, NEU or POS) and its source."""
    return harmonize_labels(SOCIAL_POSTS.read(spark, data_dir)).distinct()
