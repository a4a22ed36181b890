import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    table,
)
from tests.support import data_dir, sorted_rows
from tickwarden.llm.mixing import (
    assign_cyclic_weights,
    hypergeometric,
    plan_mix,
    split_quotas,
)
from tickwarden.llm.queries import source_mix


def make_corpus(spark, sizes_by_source: dict[str | None, list[int]]):
    rows = [
        (source, "word " * size)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return table(
        spark,
        [(doc_id, text, "aa", source) for doc_id, (source, text) in enumerate(rows)],
        DOCUMENTS_SCHEMA,
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(either_spark):
    docs = make_corpus(
        either_spark,
        {"B": [10] * 70, "a": [10] * 20, "é": [5] * 2, None: [1, 4] * 8, "😀": [50]},
    )
    assert dict(sorted_rows(assign_cyclic_weights(docs, (1, 2, 3)))) == {
        "B": 1,
        "a": 2,
        "é": 3,
        "😀": 1,
        None: 2,
    }
    usage = collect_by_id(
        plan_mix(
            docs, assign_cyclic_weights(docs, (1, 2, 3)), block_words=16, min_shards=5
        ).usage()
    ).values()

    # With a 1000-word budget, "é" and null are capped immediately, and "😀" only after their excess is redistributed.
    targets = {"B": 700 / 3, "a": 1400 / 3, "é": 30, "😀": 150, None: 120}
    assert {row["source"]: row["target"] for row in usage} == pytest.approx(targets)
    for source, target in targets.items():
        source_usage = [row for row in usage if row["source"] == source]
        assert sum(row["taken"] for row in source_usage) == pytest.approx(target, abs=5)
        assert np.ptp([row["copies"] for row in source_usage]) <= 1


def test_sample_mix_meets_targets_and_is_deterministic(spark, spark_at_scale):
    result_df = source_mix(spark, data_dir("sf0.01"))
    usage = result_df.toArrow().to_pandas()
    assert (usage.taken <= 3 * usage["size"]).all()
    assert usage.groupby("source").target.first().sum() == pytest.approx(
        usage["size"].sum()
    )
    for _, source_usage in usage.groupby("source"):
        assert (
            abs(source_usage.taken.sum() - source_usage.target.iloc[0])
            <= source_usage["size"].max() / 2 + 1
        )
    assert sorted_rows(result_df) == sorted_rows(
        source_mix(spark_at_scale, data_dir("sf0.01"))
    )


def test_handles_edge_case_texts_duplicate_rows_and_null_weights(spark):
    docs = documents(spark, [*EDGE_CASE_TEXTS, "a\u00a0b " * 300_000])
    excluded_df = table(
        spark,
        [(None, "no id", "aa", "web"), (20, "not wanted", "aa", "spam")],
        DOCUMENTS_SCHEMA,
    )
    weight_rows = [("web", 1.0), ("web", 1.0), ("spam", None), ("absent", 9.0)]
    weights_df = table(spark, weight_rows, "source string, weight double")
    usage = sorted_rows(
        plan_mix(docs.union(docs).union(excluded_df), weights_df, share=5).usage(),
        "doc_id",
        "size",
        "taken",
    )
    sizes = [0, 0, 0, 1, 3, 3, 3, 4, 300_000]
    assert usage == [
        *((doc_id, size, 3 * size) for doc_id, size in enumerate(sizes)),
        (20, 2, 0),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_or_blank_corpus_produces_no_rows(spark, texts):
    docs = documents(spark, texts)
    mix = plan_mix(docs, assign_cyclic_weights(docs, (1, 2, 3)))
    assert sorted_rows(mix.usage(), "target", "taken") == [(0.0, 0)] * len(texts)
    assert mix.rows(docs, ["text"]).isEmpty()


def test_shards_contain_disjoint_shuffled_blocks_of_skewed_source(spark):
    docs = make_corpus(spark, {"hot": [4] * 400, "small": [4] * 80})
    mix = plan_mix(docs, assign_cyclic_weights(docs, (1,)), block_words=8, min_shards=6)
    assignments = sorted_rows(mix.draws.select("source", "block", "shard").distinct())
    assert (
        len(assignments) == len({assignment[:2] for assignment in assignments}) == 240
    )
    quotas = {
        (source, shard): blocks
        for source, shard, blocks in sorted_rows(
            mix.quotas, "source", "shard", "blocks"
        )
    }
    assert Counter((source, shard) for source, _, shard in assignments) == quotas

    rows = mix.rows(docs.union(docs), ["text", "source"])
    assert "Python" not in rows._jdf.queryExecution().executedPlan().toString()
    rows = rows.toArrow().to_pylist()
    assert Counter(row["shard"] for row in rows) == dict.fromkeys(range(6), 80)
    assert (
        sum(
            row["source"] != next_row["source"] for row, next_row in zip(rows, rows[1:])
        )
        > 180
    )


@pytest.mark.parametrize("trees", [1, 3])
def test_quotas_are_exact_and_match_full_shuffle_variance(spark, trees):
    totals = {"a": 60_000_000, "b": 30_000_000, "c": 10_000_003, "d": 5, None: 0}
    quotas = split_quotas(
        table(spark, totals.items(), "source string, blocks bigint"), 300, trees
    )
    quotas = quotas.toArrow().to_pandas()
    assert np.ptp(quotas.groupby("shard").blocks.sum().to_numpy()) <= trees
    for source, source_quotas in quotas.sort_values("shard").groupby("source"):
        assert [*source_quotas["first"], totals[source]] == [
            0,
            *source_quotas.blocks.cumsum(),
        ]
    if trees == 1:
        assert quotas[quotas.source == "b"].blocks.std() == pytest.approx(
            math.sqrt(1e8 / 300 * 0.3 * 0.7), rel=0.15
        )


def test_samples_follow_hypergeometric_distribution(spark):
    samples_df = spark.range(40_000).selectExpr(
        f"{hypergeometric('20L', '14L', '9L', 'id')} AS marked"
    )
    empirical_pmf = {
        k: count / 40_000
        for k, count in sorted_rows(samples_df.groupBy("marked").count())
    }
    expected_pmf = {
        k: math.comb(14, k) * math.comb(6, 9 - k) / math.comb(20, 9)
        for k in range(3, 10)
    }
    assert empirical_pmf == pytest.approx(expected_pmf, abs=0.008)
