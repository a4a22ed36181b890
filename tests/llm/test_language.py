from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
    table,
)
from tests.support import assert_same_rows, data_dir, sorted_rows
from tickwarden.llm.crf import forward_backward
from tickwarden.llm.language import fit_language_model
from tickwarden.llm.queries import document_languages


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(doc_id, 150, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 10)
    ]
    edge_case_rows = [
        (40, None, "aa"),
        (41, "123", "digits"),
        (42, generate_text(42, 50, "bb"), None),
        (None, generate_text(43, 9), "aa"),
    ]
    return fit_language_model(
        table(spark, [*rows, *edge_case_rows, rows[0]], DOCUMENTS_SCHEMA),
        passages_per_language=20,
    )


def test_forward_backward_sums_over_all_paths():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 5, 1, 3])
    scores = rng.random((lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for start, end in pairwise([0, *np.cumsum(lengths)]):
        paths = np.array(list(product(range(3), repeat=end - start)), int)
        weights = scores[np.arange(start, end), paths].prod(1) * np.exp(
            transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[np.arange(start, end), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(scores, transitions, lengths, count_moves=True)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


def test_labels_words_in_code_switched_text(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    assert (model.crf.transitions.argmax(axis=1) == np.arange(3)).all()
    text = f"{generate_text(50, 12, 'aa')} 42 {generate_text(51, 20, 'cc')}\n{generate_text(52, 8, 'bb')}"
    row = collect_by_id(model.identify(documents(spark, [generate_text(53, 5), text])))[
        1
    ]
    assert [tuple(segment.values()) for segment in row["segments"]] == [
        ("aa", 0, 12),
        ("cc", 13, 33),
        ("bb", 33, 41),
    ]
    assert (row["lang_pred"], row["score"]) == ("cc", pytest.approx(0.5, abs=0.02))


def test_handles_edge_cases_duplicate_rows_and_long_texts_without_truncation(
    spark, model
):
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            f"{generate_text(60, 20_000, 'aa')} {generate_text(61, 30_000, 'bb')}",
            "ción" * 100_000,
        ],
    )
    rows = sorted_rows(model.identify(docs.union(docs)), "doc_id", "lang_pred", "score")
    assert rows[::2] == rows[1::2]
    assert [row[0] for row in rows[::2] if row[1:] == ("und", 0.0)] == [0, 1, 2, 4]
    assert all(0 < score <= 1 for _, lang, score in rows if lang != "und")
    assert rows[-3][1:] == ("bb", pytest.approx(0.6, abs=0.01)) and rows[-1][1] == "cc"


def test_handles_empty_input_and_empty_training_set(spark, model):
    empty_df = documents(spark, [])
    assert model.identify(empty_df).isEmpty()
    assert sorted_rows(model.identify(documents(spark, [None])), "lang_pred") == [
        ("und",)
    ]
    untrained_model = fit_language_model(empty_df)
    assert sorted_rows(
        untrained_model.identify(documents(spark, ["some text"])), "lang_pred", "score"
    ) == [("und", 0.0)]


def test_held_out_accuracy_without_label_leakage(spark, tmp_path):
    predictions_df = document_languages(spark, data_dir("sf0.01"))
    joined_df = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").join(
        predictions_df, "doc_id"
    )
    held_out_rows = sorted_rows(joined_df.filter("held_out"), "lang_pred", "lang")
    assert (
        len(held_out_rows) > 100
        and np.mean([predicted == lang for predicted, lang in held_out_rows]) >= 0.98
    )

    mislabeled_df = joined_df.selectExpr(
        "doc_id", "text", "if(held_out, 'xx', lang) AS lang"
    )
    mislabeled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        document_languages(spark, str(tmp_path)).drop("score"),
        predictions_df.drop("score"),
    )
