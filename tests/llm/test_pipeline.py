"""All email addresses in these tests are synthetic."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    documents,
    generate_text,
    table,
)
from tests.support import column_values, sorted_rows
from tickwarden.llm.corpus import DOCUMENT_COLUMNS
from tickwarden.llm.queries import WORD_TOKENIZER, resolve_tokenizer_path
from tickwarden.workspace import materialize


def test_each_stage_produces_expected_output(spark):
    rows = [
        (n, generate_text(n, 100, lang), lang, "rare" if n < 3 else "common")
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    long_text = generate_text(99, 20_000)
    rows += [
        (30, None, "aa", "rare"),
        (31, "", "aa", None),
        (32, "12 34", None, "rare"),
    ]
    rows += [
        (33, " ".join(generate_text(33, 20, lang) for lang in SYLLABLES), None, "rare")
    ]
    rows += [
        rows[0],
        (34, *rows[1][1:]),
        (35, long_text, "aa", "common"),
        (36, f"{long_text} kata", "aa", "common"),
    ]
    rows += [(37, f"{generate_text(37, 50, 'bb')} ann@mail.example", None, None)]

    docs = table(spark, rows, DOCUMENTS_SCHEMA)
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs.selectExpr(
            *DOCUMENT_COLUMNS,
            *(f"'extra' AS {name}" for name in CONFLICTING_COLUMN_NAMES),
        )
        docs = results[name] = materialize(stage(spark, input_df, "unused"))
    identified, deduplicated, redacted, mixed, tokenized = results.values()

    assert all(
        result.dtypes == documents(spark, []).dtypes[:5]
        for result in (identified, deduplicated, redacted, mixed)
    )
    assert column_values(identified, "doc_id") == [0, *range(30), 34, 35, 36, 37]
    assert column_values(deduplicated, "doc_id") == [*range(30), 35, 37]
    redacted_text = f"{generate_text(37, 50, 'bb')} <EMAIL>"
    assert sorted_rows(redacted)[-1] == (
        37,
        redacted_text,
        "bb",
        None,
        len(redacted_text),
    )
    assert (
        sorted_rows(redacted, "doc_id", "text")[:-1]
        == sorted_rows(deduplicated, "doc_id", "text")[:-1]
    )
    assert [
        column_values(mixed, "doc_id").count(doc_id) for doc_id in (0, 1, 2, 35, 37)
    ] == [3, 3, 3, 1, 3]

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    expected = [
        (doc_id, tokenizer.encode(text).ids)
        for doc_id, text in sorted_rows(mixed, "doc_id", "text")
    ]
    assert sorted_rows(tokenized, "doc_id", "ids") == [
        (doc_id, np.array(ids, "<u4").tobytes()) for doc_id, ids in expected
    ]


def test_pipeline_handles_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]
        and result.isEmpty()
    )
