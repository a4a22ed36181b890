"""Helpers for reading, deduplicating and sampling the corpus tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SAMPLE_HASH_RANGE = 1 << 53


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings` or `pages` table from Parquet."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def assign_fold(num_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its id as a string, modulo `num_folds`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def deduplicate_documents(
    docs: DataFrame, columns: Sequence[Column | str]
) -> DataFrame:
    """Return `doc_id` and `columns`, with one row per non-null id.

    Among rows with the same id, the one with the highest hash of source and text is kept.
    """
    candidate = F.struct(F.xxhash64("source", "text").alias("_lot"), *columns)
    candidates = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", candidate.alias("_row")
    )
    return (
        candidates.groupBy("doc_id")
        .agg(F.max("_row").alias("_row"))
        .select("doc_id", "_row.*")
        .drop("_lot")
    )


def is_sampled(hash_col: Column | str, row_count: Column, sample_size: int) -> Column:
    """Return a predicate on `hash_col` that keeps slightly more than `sample_size` of `row_count` rows.

    Filtering on this before an exact limit prevents every task from emitting `sample_size` rows of its own.
    """
    return (
        F.pmod(hash_col, F.lit(SAMPLE_HASH_RANGE)) / SAMPLE_HASH_RANGE * row_count
        < 1.1 * sample_size + 100
    )


def sample_by_hash(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Sample at most `sample_size` rows, selected and ordered by a hash of `key`, independent of partitioning."""
    key_hash = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(SAMPLE_HASH_RANGE))
    return (
        df.filter(is_sampled(key_hash, F.lit(df.count()), sample_size))
        .orderBy(key_hash, *df.columns)
        .limit(sample_size)
    )
