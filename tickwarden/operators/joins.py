"""Joins that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOOM_FILTER_WORDS = 1 << 20


def rename_join_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prefix the right side's join keys for use with `null_safe_join_condition`."""
    return df.withColumnsRenamed({key: f"_right_{key}" for key in keys})


def null_safe_join_condition(keys: Sequence[str]) -> Column:
    """Build a null-safe equality condition on `keys`, for a right side prepared by `rename_join_keys`."""
    return F.expr(" AND ".join(f"{key} <=> _right_{key}" for key in keys))


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join two DataFrames on `keys`, treating nulls as equal.

    Adaptive query execution (AQE) splits a skewed key only if both sides come directly from a shuffle. In a
    regular join, a side that was just aggregated by the join keys skips its shuffle, so the skewed key ends
    up in one task. Null-safe keys force a shuffle on both sides, so skew join optimization applies.
    """
    joined_df = left_df.join(
        rename_join_keys(right_df, keys), null_safe_join_condition(keys), how
    )
    return joined_df.drop(*(f"_right_{key}" for key in keys))


def bloom_prefilter(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    num_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Filter `df` with a Bloom filter of the keys in `lookup_df`, without shuffling `df`.

    Each lookup key sets one bit in a broadcast table of at most `num_words` 64-bit words. False positives
    are possible and increase with the number of keys, so an exact join must follow.
    """
    key_hash = F.xxhash64(*keys)
    word_idx = F.pmod(F.shiftright(key_hash, 6), num_words)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, 64).cast("int")
    )
    bloom_df = lookup_df.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return df.join(
        F.broadcast(bloom_df),
        (word_idx == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0),
        "left_semi",
    )


def salted_join(
    large_df: DataFrame, small_df: DataFrame, keys: Sequence[str], salts: int = 32
) -> DataFrame:
    """Inner join on salted keys, replicating `small_df` to spread each key's matches over up to `salts` tasks.

    Use this for many-to-many joins. AQE considers only the size of a join's input, so it would leave
    a small input with a very large output in a single task.
    """
    num_partitions = int(large_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = large_df.selectExpr(
        "*", f"pmod(hash(*), {salts}) AS _salt"
    ).repartition(num_partitions, *keys, "_salt")
    replicated_df = small_df.selectExpr(
        "*", f"explode(sequence(0, {salts - 1})) AS _salt"
    ).repartition(num_partitions, *keys, "_salt")
    return salted_df.join(replicated_df, [*keys, "_salt"]).drop("_salt")
