import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, table
from tests.support import data_dir, sorted_rows
from tickwarden.llm.queries import token_totals, resolve_tokenizer_path
from tickwarden.llm.token_counts import TokenCounter, TokenRollup, count_tokens
from tickwarden.sinks.folder import Folder


def make_counts_df(spark, *rows):
    return table(
        spark,
        rows,
        "doc_id bigint, source string, lang string, tokenizer string, tokens bigint",
    )


def ids(spark, *doc_ids):
    return table(spark, zip(doc_ids), "doc_id bigint")


def reference_token_counts(texts: list[str | None]) -> list[int]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [
        len(encoded)
        for encoded in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def test_token_counts_match_full_text_tokenization(spark):
    rng = random.Random(1)
    whitespace_texts = [
        "".join(rng.choices([*"  \n\t\u00a0\u2003aé日.'1\x1c", "'s"], k=30))
        for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *whitespace_texts,
        "a  <|endoftext|>",
        "\n" * 1_200_000 + "a",
        generate_text(1, 100_000),
    ]
    counts_df = count_tokens(
        documents(spark, texts),
        [TokenCounter(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))],
    )
    assert sorted_rows(counts_df, "doc_id", "tokens") == list(
        enumerate(reference_token_counts(texts))
    )


def test_sample_document_totals_match_reference(spark):
    docs = sorted_rows(
        spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet"),
        "source",
        "lang",
        "text",
    )
    expected = Counter()
    for doc, tokens in zip(docs, reference_token_counts([doc[2] for doc in docs])):
        expected[doc[:2]] += tokens
    totals = sorted_rows(token_totals(spark, data_dir("sf0.001")))
    assert {
        row[:2]: row[4] for row in totals if row[2].startswith("byte_bpe_50k@")
    } == expected
    assert sum(row[3] for row in totals) == 2 * len(docs)


def test_totals_reflect_upserts_group_changes_and_deletes(spark, tmp_path):
    rng, rollup, state = random.Random(2), TokenRollup(spark, str(tmp_path)), {}
    for batch in range(4):
        deleted_ids = rng.sample(range(40), 8)
        keys = rng.sample(
            [(doc_id, version) for doc_id in range(30) for version in ("v1", "v2")], 20
        )
        upserts = {
            key: tuple(
                map(rng.choice, (["web", "books", None], ["en", None], range(3)))
            )
            for key in keys
        }
        rows = [
            (doc_id, source, lang, version, tokens)
            for (doc_id, version), (source, lang, tokens) in upserts.items()
        ]
        assert rollup.commit(
            f"batch/{batch}",
            make_counts_df(spark, *rows),
            ids(spark, *deleted_ids, *deleted_ids),
        )

        state = {
            key: value for key, value in state.items() if key[0] not in deleted_ids
        } | upserts
        expected = {}
        for (_, version), (source, lang, tokens) in state.items():
            subtotal = expected.get((source, lang, version), (0, 0))
            expected[source, lang, version] = (subtotal[0] + 1, subtotal[1] + tokens)
        assert {row[:3]: row[3:] for row in sorted_rows(rollup.totals())} == expected


def test_batch_commits_exactly_once_despite_failures_and_replays(
    spark, tmp_path, monkeypatch
):
    rollup = TokenRollup(spark, str(tmp_path))
    first_df = make_counts_df(spark, (1, "web", "en", "v1", 10))
    second_df = make_counts_df(spark, (1, "web", "en", "v1", 7))
    assert rollup.commit("first", first_df)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "move", lambda *_: 1 / 0)
        rollup.commit("second", second_df)
    assert sorted_rows(rollup.totals()) == [("web", "en", "v1", 1, 10)]

    reopened = TokenRollup(spark, str(tmp_path))
    assert reopened.commit("second", second_df)
    assert not reopened.commit("first", first_df)
    assert sorted_rows(reopened.totals()) == [("web", "en", "v1", 1, 7)]
    assert sorted_rows(reopened.ledger(), "documents", "tokens") == [(0, -3), (1, 10)]


def test_handles_empty_batches_nulls_and_duplicate_rows(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    assert rollup.commit("empty") and sorted_rows(rollup.totals()) == []
    duplicate_rows = [
        (1, "a", None, "v", 5),
        (1, "a", None, "v", 5),
        (1, "b", None, "v", 4),
    ]
    rows_with_nulls = [
        (2, "a", None, "v", None),
        (None, "a", None, "v", 9),
        (3, "a", "en", None, 9),
    ]
    rollup.commit("odd", make_counts_df(spark, *duplicate_rows, *rows_with_nulls))
    assert sorted_rows(rollup.totals()) == [("a", None, "v", 2, 5)]
    rollup.commit("purge", deletes=ids(spark, 1, 2, None))
    assert sorted_rows(rollup.totals()) == []
