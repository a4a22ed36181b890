"""Corpus preprocessing: language filtering, near-deduplication, PII redaction, source mixing and tokenization.

Every stage takes `(spark, docs, sf_dir)` and fits any model it needs on its input `docs`. All but the last
return only the columns of `documents`. An empty input produces an empty output in every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.llm.bpe import compile_codec
from tickwarden.llm.corpus import DOCUMENT_COLUMNS, deduplicate_documents, read_table
from tickwarden.llm.language import UNDETERMINED, fit_language_model
from tickwarden.llm.mixing import assign_cyclic_weights, plan_mix
from tickwarden.llm.pii import fit_pii_model
from tickwarden.llm.queries import (
    SOURCE_WEIGHTS,
    WORD_TOKENIZER,
    round_trip_digests,
    resolve_tokenizer_path,
)
from tickwarden.llm.simhash import group_near_duplicates
from tickwarden.workspace import materialize, new_scratch_path, scratch_space

MIN_LANGUAGE_SHARE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or are less than half in any one language.

    A null `lang` is filled with the prediction. Rows are classified independently, so duplicates are kept.
    If there are no labeled rows to train on, no language is identified.
    """
    predictions_df = fit_language_model(docs).identify(docs, keep=DOCUMENT_COLUMNS)
    identified_df = predictions_df.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SHARE)
    )
    return identified_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, choosing the smallest `doc_id`. Null and blank texts form one group."""
    representatives_df = group_near_duplicates(docs).filter("doc_id = component_id")
    return deduplicate_documents(docs, DOCUMENT_COLUMNS[1:]).join(
        representatives_df, "doc_id", "left_semi"
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and recompute `n_chars`. All rows are kept, and null texts stay null."""
    redacted_df = fit_pii_model(docs).redact(docs, keep=DOCUMENT_COLUMNS)
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight into shuffled shards, up to three copies each. Drop blank texts."""
    return (
        plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
        .rows(docs, DOCUMENT_COLUMNS)
        .select(*DOCUMENT_COLUMNS)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token `ids`, token count, and digests of the IDs and the decoded text."""
    codec = compile_codec(docs, resolve_tokenizer_path(WORD_TOKENIZER))
    return codec.round_trip(docs).select(
        "doc_id", "n_tokens", *round_trip_digests(), "ids"
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mix_sources", mix_sources),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared scratch directory."""
    output_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_space(spark):
            docs = materialize(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
