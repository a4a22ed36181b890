"""PII detection and redaction using weak supervision, without hand-labelled spans.

Regex, gazetteer and context labelers vote on every candidate span in the corpus. Expectation-maximisation
over the vote pattern counts estimates each labeler's reliability from its agreement with the others
(Ratner et al., "Data Programming", 2016). The resulting probabilities are the soft labels for a logistic
regression span classifier. The classifier uses shape and context features as well as the votes, so it can
also detect spans on which every labeler abstains.
"""

import math
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickwarden.llm.batches import (
    list_lengths,
    map_texts,
    parent_indices,
    sigmoid,
    iter_text_slices,
    sanitize_utf8,
)
from tickwarden.llm.corpus import is_sampled
from tickwarden.llm.pii_candidates import KINDS, Candidate, find_candidates
from tickwarden.llm.pii_labelers import AGAINST, FOR, LABELERS, Labeler
from tickwarden.operators.joins import null_safe_join
from tickwarden.operators.selection import top_n_per_key
from tickwarden.workspace import materialize, scratch_space

# The prior probability that a candidate is PII is 1 in 5.
PRIOR_LOG_ODDS = math.log(1 / 4)
# Prior labeler reliability and its pseudo-count. The prior determines the outcome when a labeler only votes alone.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.95, 20
HASH_BUCKETS = 1 << 16
TRAINING_STEPS = 200
SPANS_SCHEMA = "spans array<struct<kind:string,start:bigint,end:bigint,score:double>>"
VOTE_PATTERN_KEYS = ("kind", "votes")
VOTES_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "votes": pa.list_(pa.int8()),
        "features": pa.list_(pa.int32()),
    }
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class PiiModel:
    """A fitted PII detector: the labelers, their estimated reliabilities and the span classifier weights.

    Each input row produces one output row, including duplicates. Texts are scanned in full, and null is
    treated as an empty string. A model fitted on no candidates detects only base spans.
    """

    labelers: tuple[Labeler, ...]
    reliabilities: np.ndarray
    weights: np.ndarray

    def find(
        self, docs: DataFrame, keep: Sequence[str] = ("doc_id",), threshold: float = 0.5
    ) -> DataFrame:
        """Return the `keep` columns and the PII `spans` in `text`, sorted by start offset and then kind.

        Offsets are in code points, end-exclusive. Base spans are always included. Other spans are included
        if they score at least `threshold` and do not overlap a base span or a higher-scoring selected span.
        """

        def compute_columns(texts: pa.StringArray) -> list:
            spans_by_row = {
                row: self._choose(text, spans, threshold)
                for row, text, spans in find_candidates(texts)
            }
            return [[spans_by_row.get(row, []) for row in range(len(texts))]]

        return map_texts(docs, compute_columns, SPANS_SCHEMA, keep)

    def redact(
        self, docs: DataFrame, keep: Sequence[str] = ("doc_id",), threshold: float = 0.5
    ) -> DataFrame:
        """Return the `keep` columns and `text` with each span replaced by its kind, e.g. `<EMAIL>`. Nulls are preserved."""

        def compute_columns(texts: pa.StringArray) -> list:
            redacted = {
                row: _mask_spans(text, self._choose(text, spans, threshold))
                for row, text, spans in find_candidates(texts)
            }
            return [[redacted.get(row) for row in range(len(texts))]]

        redacted_df = map_texts(
            docs,
            compute_columns,
            "_redacted string",
            list(dict.fromkeys([*keep, "text"])),
        )
        return redacted_df.withColumn("text", F.coalesce("_redacted", "text")).drop(
            "_redacted"
        )

    def _choose(
        self, text: str, candidates: Sequence[Candidate], threshold: float
    ) -> list[Span]:
        features = map(
            _extract_features, candidates, _apply_labelers(candidates, self.labelers)
        )
        scores = sigmoid(
            PRIOR_LOG_ODDS
            + np.array([self.weights[feature_ids].sum() for feature_ids in features])
        )
        selected, is_covered = [], bytearray(len(text))
        for score, span in sorted(
            zip(scores.tolist(), candidates), key=lambda pair: -pair[0]
        ):
            if span.is_base or (
                score >= threshold and not any(is_covered[span.start : span.end])
            ):
                is_covered[span.start : span.end] = b"\1" * (span.end - span.start)
                selected.append(Span(span.kind, span.start, span.end, score))
        return sorted(selected, key=lambda span: (span.start, KINDS.index(span.kind)))


def fit_pii_model(
    docs: DataFrame,
    labelers: Sequence[Labeler] = LABELERS,
    spans_per_pattern: int = 100,
) -> PiiModel:
    """Fit a PII model on `docs.text` using votes from built-in or custom `labelers`.

    Reliabilities are estimated from all candidates. The classifier is trained on at most `spans_per_pattern`
    distinct candidates per kind and vote pattern. The number of possible patterns depends on the labelers,
    not on the corpus.
    """
    votes_df = sanitize_utf8(docs).mapInArrow(
        lambda batches: _label_batches(batches, labelers),
        from_arrow_schema(VOTES_SCHEMA),
    )
    with scratch_space(docs.sparkSession):
        votes_df = materialize(
            votes_df.groupBy(*VOTE_PATTERN_KEYS, "features")
            .count()
            .withColumn("lot", F.xxhash64("features"))
        )
        counts_df = materialize(
            votes_df.groupBy(*VOTE_PATTERN_KEYS).agg(
                F.sum("count").alias("spans"), F.count("*").alias("distinct")
            )
        )
        sampled_df = null_safe_join(
            votes_df, counts_df, VOTE_PATTERN_KEYS, "inner"
        ).where(is_sampled("lot", F.col("distinct"), spans_per_pattern))
        sample = (
            top_n_per_key(
                sampled_df, VOTE_PATTERN_KEYS, ["lot"], spans_per_pattern, "draw"
            )
            .toArrow()
            .sort_by("lot")
        )
        patterns = counts_df.orderBy(*VOTE_PATTERN_KEYS).toArrow()

    def to_vote_matrix(table: pa.Table) -> np.ndarray:
        return np.array(table["votes"].to_pylist(), float).reshape(-1, len(labelers))

    reliabilities = estimate_reliabilities(
        to_vote_matrix(patterns), patterns["spans"].to_numpy()
    )
    targets = sigmoid(
        PRIOR_LOG_ODDS + to_vote_matrix(sample) @ _log_odds(reliabilities)
    )
    weights = _fit_classifier(sample, targets, HASH_BUCKETS + 2 * len(labelers))
    return PiiModel(tuple(labelers), reliabilities, weights)


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, tolerance: float = 1e-7
) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, given distinct rows of `votes` and their `counts`.

    Labeler errors are assumed to be independent. Patterns with a single vote are ignored because no other
    labeler confirms or contradicts that vote.
    """
    weights = counts * (np.count_nonzero(votes, axis=1) > 1)
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    while True:
        pii_probs = sigmoid(PRIOR_LOG_ODDS + votes @ _log_odds(reliabilities))
        expected_correct = (weights * pii_probs) @ (votes == FOR) + (
            weights * (1 - pii_probs)
        ) @ (votes == AGAINST)
        updated = (expected_correct + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            weights @ (votes != 0) + PRIOR_VOTES
        )
        if np.abs(updated - reliabilities).max() < tolerance:
            return updated
        reliabilities = updated


def _apply_labelers(
    spans: Sequence[Candidate], labelers: Sequence[Labeler]
) -> list[list[int]]:
    return [[labeler(span) for labeler in labelers] for span in spans]


def _label_batches(
    batches: Iterator[pa.RecordBatch], labelers: Sequence[Labeler]
) -> Iterator[pa.RecordBatch]:
    for _, texts in iter_text_slices(batches):
        spans = [
            span for _, _, candidates in find_candidates(texts) for span in candidates
        ]
        votes = _apply_labelers(spans, labelers)
        yield pa.record_batch(
            [
                [span.kind for span in spans],
                votes,
                list(map(_extract_features, spans, votes)),
            ],
            schema=VOTES_SCHEMA,
        )


def _extract_features(span: Candidate, votes: Sequence[int]) -> list[int]:
    """Return the feature indices for a span.

    Kind, shape and context words are hashed. After the hash buckets, each labeler has one index for AGAINST
    and one for FOR.
    """
    shape = re.sub(r"\d+", "9", re.sub(r"[^\W\d]+", "a", span.value))
    features = [
        span.kind,
        f"{span.kind} {shape}",
        f"{span.kind} {len(span.value).bit_length()}",
    ]
    features += [f"before {word}" for word in span.before[-2:]] + [
        f"after {word}" for word in span.after[:1]
    ]
    hashed = [zlib.crc32(feature.encode()) % HASH_BUCKETS for feature in features]
    return hashed + [
        HASH_BUCKETS + 2 * labeler_idx + (vote == FOR)
        for labeler_idx, vote in enumerate(votes)
        if vote
    ]


def _fit_classifier(
    sample: pa.Table, targets: np.ndarray, num_features: int
) -> np.ndarray:
    """Fit logistic regression on soft labels with Adagrad.

    Hashed features are numerous and noisy, so they get a stronger L2 penalty. The votes alone would fully
    predict the targets, so each span is added a second time without its vote features. That copy is weighted
    by the frequency of its vote pattern among corpus spans of the same kind.
    """
    spans = (
        sample.select(["kind", "spans"])
        .to_pandas()
        .assign(votes=list(map(tuple, sample["votes"].to_pylist())))
    )
    spans_per_example = spans["spans"] / spans.groupby(list(VOTE_PATTERN_KEYS))[
        "spans"
    ].transform("size")
    sample_weights = np.concatenate(
        [
            np.ones(len(spans)),
            spans_per_example
            / spans_per_example.groupby(spans["kind"]).transform("mean"),
        ]
    )
    features = sample["features"].combine_chunks()
    example_ids = parent_indices(list_lengths(features))
    feature_ids = features.flatten().to_numpy()
    is_hashed = feature_ids < HASH_BUCKETS
    example_ids = np.append(example_ids, example_ids[is_hashed] + len(spans))
    feature_ids = np.append(feature_ids, feature_ids[is_hashed])

    l2_penalty = np.where(np.arange(num_features) < HASH_BUCKETS, 1.0, 0.01)
    weights = np.zeros(num_features)
    squared_gradient_sum = np.ones(num_features)
    for _ in range(TRAINING_STEPS):
        probabilities = sigmoid(
            PRIOR_LOG_ODDS
            + np.bincount(example_ids, weights[feature_ids], len(sample_weights))
        )
        errors = sample_weights * (probabilities - np.tile(targets, 2))
        gradient = (
            np.bincount(feature_ids, errors[example_ids], num_features)
            + l2_penalty * weights
        )
        squared_gradient_sum += gradient**2
        weights -= gradient / np.sqrt(squared_gradient_sum)
    return weights


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a `<KIND>` tag. Overlapping spans are merged and use the first span's kind."""
    parts, position = [], 0
    for span in spans:
        if span.start >= position:
            parts += [text[position : span.start], f"<{span.kind.upper()}>"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])


def _log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))
