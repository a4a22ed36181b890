import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    reference_components,
    documents,
    generate_text,
    table,
)
from tests.support import data_dir, sorted_rows
from tickwarden.llm.gray_index import find_close_pairs, find_hamming_edges
from tickwarden.llm.queries import simhash_groups
from tickwarden.llm.simhash import group_near_duplicates


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_close_pairs(
    fingerprints: list[int], distance: int
) -> list[tuple[int, int]]:
    codes = np.array(fingerprints, np.uint64)
    return list(
        map(
            tuple,
            np.argwhere(
                np.triu(np.bitwise_count(codes[:, None] ^ codes) <= distance, 1)
            ).tolist(),
        )
    )


def make_skewed_fingerprints(distance: int) -> list[int]:
    """Generate random fingerprints, chains with steps of `distance` or `distance + 1` bits, and one dense cluster."""
    rng = random.Random(distance)

    def flip_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(400):
        fingerprints.append(
            flip_bits(rng.choice(fingerprints), distance + rng.choice([0, 0, 1]))
        )
    return sorted(
        {
            *fingerprints,
            *(flip_bits(fingerprints[5], rng.randint(3, 7)) for _ in range(300)),
        }
    )


def test_sample_document_groups_match_brute_force(spark):
    docs = pq.read_table(f"{data_dir('sf0.01')}/documents.parquet").sort_by("doc_id")
    ids = docs["doc_id"].to_pylist()
    fingerprints = list(map(plain_fingerprint, docs["text"].to_pylist()))
    components = reference_components(
        ids, [(ids[i], ids[j]) for i, j in brute_force_close_pairs(fingerprints, 4)]
    )
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in zip(ids, fingerprints)
    ]
    assert sorted_rows(simhash_groups(spark, data_dir("sf0.01"))) == expected


def test_handles_edge_cases_long_texts_and_duplicate_rows(spark):
    long_text = generate_text(1, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "SAME\twords\vagain",
        "Été a b c d",
        "été a b c d",
        long_text,
        long_text + " end",
        long_text[:150_000],
    ]
    docs = documents(spark, texts)
    result = collect_by_id(
        group_near_duplicates(
            docs.union(docs).union(table(spark, [(None, "no id")], DOCUMENTS_SCHEMA))
        )
    )
    fingerprints = list(map(plain_fingerprint, texts))
    assert {
        doc_id: row["fingerprint"] % 2**64 for doc_id, row in result.items()
    } == dict(enumerate(fingerprints))
    groups = [result[doc_id]["component_id"] for doc_id in range(len(texts))]
    assert groups == [0, 0, 0, 3, 4, 5, 5, 7, 5, 9, 10, 11, 11, 13]


def test_handles_empty_table(spark):
    assert sorted_rows(group_near_duplicates(documents(spark, []))) == []


@pytest.mark.parametrize(("distance", "page_size"), [(4, 4096), (4, 8), (1, 16)])
def test_connected_components_are_preserved_across_pages(
    spark_at_scale, distance, page_size
):
    fingerprints = make_skewed_fingerprints(distance)
    df = table(
        spark_at_scale,
        enumerate(np.array(fingerprints, np.uint64).view(np.int64)),
        "id bigint, fingerprint bigint",
    )
    edges = sorted_rows(find_hamming_edges(df, distance, page_size).distinct())
    expected = brute_force_close_pairs(fingerprints, distance)
    assert reference_components(
        range(len(fingerprints)), edges
    ) == reference_components(range(len(fingerprints)), expected)


def test_tree_search_finds_each_close_pair_once():
    fingerprints = make_skewed_fingerprints(4)
    pairs = np.hstack(
        list(find_close_pairs(np.array(fingerprints, np.uint64), 4, np.uint64(0)))
    )
    assert sorted(map(tuple, pairs.T.tolist())) == brute_force_close_pairs(
        fingerprints, 4
    )
