"""Queries that run each corpus operator with production settings on a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.llm.bpe import compile_codec
from tickwarden.llm.corpus import assign_fold, read_table
from tickwarden.llm.embedding_dedup import group_similar_embeddings
from tickwarden.llm.language import fit_language_model
from tickwarden.llm.mixing import assign_cyclic_weights, plan_mix
from tickwarden.llm.pii import fit_pii_model
from tickwarden.llm.pii_candidates import BASE_KINDS
from tickwarden.llm.posting_index import PostingIndex
from tickwarden.llm.quality import fit_quality_model
from tickwarden.llm.simhash import group_near_duplicates
from tickwarden.llm.token_counts import TokenCounter, TokenRollup, count_tokens
from tickwarden.llm.url_filter import apply_url_rules, create_rules_df
from tickwarden.workspace import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
COUNTED_TOKENIZERS = ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")
SOURCE_WEIGHTS = (1, 2, 3)
MIN_QUALITY = 0.7
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def round_trip_digests() -> list[Column]:
    return [
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    codec = compile_codec(docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    return codec.round_trip(docs).select("doc_id", "n_tokens", *round_trip_digests())


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with weights cycling through 1, 2, 3, and return the number of words used from each document."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).usage()


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, returning counts and a digest of base-kind spans, plus all spans as a string."""
    docs = read_table(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    counts = [
        F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
        for kind in BASE_KINDS
    ]
    digest = F.sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256).alias(
        "base_sha256"
    )
    return (
        fit_pii_model(docs)
        .find(docs)
        .select(
            "doc_id", *counts, digest, serialize_spans(F.col("spans")).alias("spans")
        )
    )


def token_totals(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Commit per-document token counts to a new rollup, one batch per tokenizer version, and return the totals."""
    docs = read_table(spark, data_dir, "documents")
    rollup = TokenRollup(spark, new_scratch_path(spark, "token-rollup"))
    for name in COUNTED_TOKENIZERS:
        counter = TokenCounter(resolve_tokenizer_path(name, tokenizer_dir))
        rollup.commit(
            f"all documents by {counter.version}", count_tokens(docs, [counter])
        )
    return rollup.totals()


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return PostingIndex.build(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, with one of four folds held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(4) == 2
    scores = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    ).score(docs)
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors with the same label and cosine similarity of at least 0.98, and flag one per group to keep."""
    return group_similar_embeddings(read_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, with one of five folds held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(5) == 0
    predictions = fit_language_model(docs.filter(~held_out)).identify(docs)
    num_segments = F.size("segments").alias("n_segments")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", num_segments
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the rules that match its URL, falling back to those that match its aliases."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )
