"""Text quality classifier using gradient-boosted trees over document-level statistics."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.llm.batches import (
    to_code_points,
    list_lengths,
    to_list_array,
    map_texts,
    parent_indices,
    find_run_offsets,
    split_words,
)
from tickwarden.llm.boosted_trees import BoostedTrees
from tickwarden.llm.corpus import sample_by_hash
from tickwarden.workspace import materialize, scratch_space

CHARACTER_CLASSES = ("capital", "letter", "digit", "space", "stop", "comma", "symbol")
# Prose punctuation in Latin and East Asian scripts.
STOPS, COMMAS = ".?。？", ",;:，、"
SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class QualityModel:
    """Scores document quality using only text statistics.

    Each input row produces one output row, including duplicates. Null is treated as an empty string, which
    has all-zero statistics and is scored normally. A model fitted on no labels scores every text 0.5.
    """

    trees: BoostedTrees

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the `keep` columns and `score`, the predicted probability that `text` has label 1."""
        return map_texts(
            docs,
            lambda texts: [self.trees.predict(_build_feature_matrix(texts))],
            "score double",
            keep,
            SLICE_BYTES,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 100_000,
    num_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
) -> QualityModel:
    """Fit a quality model on a hash sample of at most `sample_rows` documents whose `labels.quality` is 0 or 1.

    Sampling uses only ids, so no text is shuffled and features are computed only for the sampled documents.
    """

    def compute_columns(texts: pa.StringArray) -> list:
        features = _build_feature_matrix(texts)
        return [
            to_list_array(features.ravel(), np.full(len(features), features.shape[1]))
        ]

    valid_labels = (
        labels.filter("quality IN (0, 1)").select("doc_id", "quality").distinct()
    )
    with scratch_space(docs.sparkSession):
        valid_labels = materialize(
            valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
        )
        sampled_labels = F.broadcast(
            sample_by_hash(valid_labels, "doc_id", sample_rows)
        )
        sampled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
        features_df = map_texts(
            sampled_docs,
            compute_columns,
            "values array<double>",
            valid_labels.columns,
            SLICE_BYTES,
        )
        sample = (
            features_df.groupBy(*valid_labels.columns)
            .agg(F.max("values").alias("values"))
            .toArrow()
        )
    sample = sample.sort_by([(name, "ascending") for name in valid_labels.columns])
    features = (
        pc.list_flatten(sample["values"])
        .to_numpy()
        .reshape(len(sample), -1 if len(sample) else 0)
    )
    return QualityModel(
        BoostedTrees.fit(
            features, sample["quality"].to_numpy(), num_trees, depth, learning_rate
        )
    )


def compute_text_statistics(texts: pa.StringArray) -> dict[str, np.ndarray]:
    """Compute length statistics, character class ratios, and word, bigram and line repetition ratios for each text."""
    code_points, char_counts = to_code_points(texts)
    class_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    class_lookup[unique_code_points] = [
        CHARACTER_CLASSES.index(_classify_character(chr(code_point)))
        for code_point in unique_code_points
    ]
    bin_ids = (
        np.repeat(np.arange(len(texts)) * len(CHARACTER_CLASSES), char_counts)
        + class_lookup[code_points]
    )
    class_counts = np.bincount(
        bin_ids, minlength=len(texts) * len(CHARACTER_CLASSES)
    ).reshape(len(texts), -1)

    words = split_words(texts)
    word_counts = list_lengths(words)
    encoded = words.values.dictionary_encode()
    word_rows = parent_indices(word_counts)
    word_ids = encoded.indices.to_numpy()
    word_lengths = pc.utf8_length(words.values).to_numpy().astype(float)
    is_same_text = word_rows[1:] == word_rows[:-1]
    bigram_ids = (
        pa.array((word_ids[:-1].astype(np.int64) << 32 | word_ids[1:])[is_same_text])
        .dictionary_encode()
        .indices.to_numpy()
    )

    lines = pc.split_pattern(texts, "\n")
    is_nonempty = pc.binary_length(lines.values).to_numpy() > 0
    line_rows = parent_indices(list_lengths(lines))[is_nonempty]
    nonempty_lines = lines.values.filter(is_nonempty)
    line_counts = np.bincount(line_rows, minlength=len(texts))
    ends_sentence = np.logical_or.reduce(
        [
            pc.ends_with(nonempty_lines, stop).to_numpy(zero_copy_only=False)
            for stop in STOPS
        ]
    )

    def mean_per_text(
        rows: np.ndarray, values: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        return np.bincount(rows, values, len(texts)) / np.maximum(counts, 1)

    return {
        "characters": char_counts,
        **{
            f"{name}_share": count / np.maximum(char_counts, 1)
            for name, count in zip(CHARACTER_CLASSES, class_counts.T)
        },
        "words": word_counts,
        "word_length": mean_per_text(word_rows, word_lengths, word_counts),
        "word_length_variance": mean_per_text(word_rows, word_lengths**2, word_counts)
        - mean_per_text(word_rows, word_lengths, word_counts) ** 2,
        "short_word_share": mean_per_text(word_rows, word_lengths <= 3, word_counts),
        "doubled_word_share": mean_per_text(
            word_rows[1:], is_same_text & (word_ids[1:] == word_ids[:-1]), word_counts
        ),
        **_compute_repetition_ratios("word", word_rows, word_ids, len(texts)),
        **_compute_repetition_ratios(
            "pair", word_rows[1:][is_same_text], bigram_ids, len(texts)
        ),
        "lines": line_counts,
        "line_length": char_counts / np.maximum(line_counts, 1),
        "stopped_line_share": mean_per_text(line_rows, ends_sentence, line_counts),
        **_compute_repetition_ratios(
            "line",
            line_rows,
            nonempty_lines.dictionary_encode().indices.to_numpy(),
            len(texts),
        ),
    }


def _compute_repetition_ratios(
    name: str, item_rows: np.ndarray, item_ids: np.ndarray, num_texts: int
) -> dict[str, np.ndarray]:
    """For each text, compute the fraction of duplicate items and the relative frequency of the most common item."""
    keys = np.sort(item_rows << 32 | item_ids)
    offsets = find_run_offsets(keys)
    run_rows = keys[offsets[:-1]] >> 32
    run_lengths = np.diff(offsets)
    totals = np.maximum(np.bincount(item_rows, minlength=num_texts), 1)
    max_counts = np.zeros(num_texts, run_lengths.dtype)
    np.maximum.at(max_counts, run_rows, run_lengths)
    return {
        f"repeated_{name}_share": np.bincount(run_rows, run_lengths - 1, num_texts)
        / totals,
        f"top_{name}_share": max_counts / totals,
    }


def _classify_character(character: str) -> str:
    if character.isspace():
        return "space"
    if character in STOPS + COMMAS:
        return "stop" if character in STOPS else "comma"
    category = unicodedata.category(character)
    return (
        "capital"
        if category == "Lu"
        else {"L": "letter", "M": "letter", "N": "digit"}.get(category[0], "symbol")
    )


def _build_feature_matrix(texts: pa.StringArray) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values()))
