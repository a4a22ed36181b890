import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, table
from tests.support import column_values, data_dir, sorted_rows
from tickwarden.llm.boosted_trees import BoostedTrees
from tickwarden.llm.quality import fit_quality_model, compute_text_statistics
from tickwarden.llm.queries import quality_scores

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_boosted_trees_learn_xor_and_match_reference_traversal():
    samples = np.random.default_rng(1).normal(size=(4000, 5))
    labels = ((samples[:, 0] > 0.3) ^ (samples[:, 3] > -0.4)).astype(int)
    model = BoostedTrees.fit(
        samples[:3000], labels[:3000], trees=30, depth=3, learning_rate=0.3
    )
    probabilities = model.predict(samples[3000:])
    assert ((probabilities > 0.5) == labels[3000:]).mean() > 0.98

    for row, probability in zip(samples[3000:3020], probabilities):
        log_odds = model.base
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            log_odds += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_text_statistics_match_known_values():
    stats = compute_text_statistics(
        pa.array(["skipped", "Éa b b 7.\n\n##\n##", ""])[1:]
    )
    expected = {
        "characters": 16,
        "capital_share": 1 / 16,
        "digit_share": 1 / 16,
        "symbol_share": 4 / 16,
        "words": 6,
        "word_length": 10 / 6,
        "doubled_word_share": 2 / 6,
        "repeated_word_share": 2 / 6,
        "repeated_pair_share": 0,
        "lines": 3,
        "stopped_line_share": 1 / 3,
        "top_line_share": 2 / 3,
    }
    assert {name: stats[name][0] for name in expected} == pytest.approx(expected)
    assert not any(values[1] for values in stats.values())


def test_held_out_accuracy_without_label_leakage(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    scores = quality_scores(spark, input_dir)
    labels = spark.read.parquet(f"{input_dir}/labels.parquet")
    held_out_rows = sorted_rows(
        scores.join(labels, "doc_id").filter("held_out"), "predicted", "quality"
    )
    assert (
        len(held_out_rows) > 50
        and np.mean([predicted == quality for predicted, quality in held_out_rows])
        >= 0.95
    )

    (tmp_path / "documents.parquet").symlink_to(f"{input_dir}/documents.parquet")
    flipped_labels = scores.join(labels, "doc_id").selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality"
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert sorted_rows(quality_scores(spark, str(tmp_path))) == sorted_rows(scores)


def test_scores_edge_cases_and_detects_trailing_spam_in_long_text(spark):
    train_texts = [
        generate_text(seed, 40 + seed) if seed % 2 else "BUY!! NOW!! " * (20 + seed)
        for seed in range(80)
    ]
    labels = table(
        spark,
        [
            *((seed, seed % 2) for seed in range(80)),
            (1, 1),
            (2, None),
            (None, 0),
            (99, 1),
        ],
        LABELS_SCHEMA,
    )
    model = fit_quality_model(documents(spark, train_texts), labels, sample_rows=60)
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            generate_text(100, 80),
            generate_text(101, 5000) + " BUY!! NOW!!" * 200_000,
        ],
    )
    scores = column_values(model.score(docs.union(docs)), "score", order="doc_id")
    assert scores[::2] == scores[1::2] and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[2] and scores[-3] > 0.9 and scores[-1] < 0.1


def test_handles_empty_tables(spark):
    docs = documents(spark, ["text"])
    model = fit_quality_model(docs, table(spark, [], LABELS_SCHEMA))
    assert sorted_rows(model.score(docs)) == [(0, 0.5)]
    assert model.score(documents(spark, [])).isEmpty()
