"""Text cleaning, redaction and hashing."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SALT = "salt-1:"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_whitespace(text: str) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim; null becomes ''."""
    return F.trim(
        F.regexp_replace(F.coalesce(text, F.lit("")), r"\p{IsWhite_Space}+", " ")
    )


def count_tokens(text: str) -> Column:
    """Count the tokens delimited by Unicode whitespace."""
    return F.regexp_count(
        F.coalesce(text, F.lit("")), F.lit(r"\P{IsWhite_Space}+")
    ).cast("bigint")


def salted_hash(value: str, salt: str = DEFAULT_SALT) -> Column:
    """Return the SHA-256 hex digest of the salt followed by the value cast to string; null stays null."""
    return F.sha2(F.concat(F.lit(salt), F.expr(f"string({value})")), 256)
