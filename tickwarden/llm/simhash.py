"""Near-duplicate document detection with SimHash."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickwarden.llm.batches import (
    list_lengths,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    get_byte_buffers,
    split_words,
)
from tickwarden.llm.gray_index import BITS, find_hamming_edges
from tickwarden.operators.components import connected_components
from tickwarden.operators.joins import null_safe_join
from tickwarden.workspace import materialize

HASH_SEED = 42
# Small enough that a slice's hashes stay in the CPU cache while their bits are counted.
SLICE_BYTES = 256 << 10


def compute_fingerprints(docs: DataFrame, shingle_size: int = 4) -> DataFrame:
    """Return each row's `doc_id` and its 64-bit SimHash `fingerprint` as a bigint.

    Only ASCII letters are lowercased. A bit is set if it is set in more than half of the XXH64 hashes of
    all word shingles in the text, including duplicates. A text with fewer than `shingle_size` words forms
    a single shingle. Null or blank text has a fingerprint of zero.
    """
    return map_texts(
        docs,
        lambda texts: [_simhash_texts(texts, shingle_size)],
        "fingerprint bigint",
        slice_bytes=SLICE_BYTES,
    )


def group_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, max_distance: int = 4, page_size: int = 4096
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns `doc_id`, `fingerprint` and `component_id`, the group's minimum id. The pair search is exact.
    Null and blank texts are matched like any other. Rows with a null id are dropped, and rows that share
    an id are treated as one document with their minimum fingerprint. Fingerprints are deduplicated before
    indexing.
    """
    fingerprints = compute_fingerprints(docs.filter("doc_id IS NOT NULL"), shingle_size)
    fingerprints = materialize(
        fingerprints.groupBy("doc_id").agg(F.min("fingerprint").alias("fingerprint"))
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").cast("bigint").alias("id")
        )
    )

    components = connected_components(
        find_hamming_edges(distinct_fingerprints, max_distance, page_size)
    )
    groups = distinct_fingerprints.join(
        components.selectExpr("node AS id", "component"), "id", "left"
    )
    groups = groups.selectExpr("fingerprint", "coalesce(component, id) AS component_id")
    return null_safe_join(fingerprints, groups, ["fingerprint"])


def _simhash_texts(texts: pa.StringArray, shingle_size: int) -> np.ndarray:
    words = split_words(pc.ascii_lower(texts))
    # Append a space to every word so that each shingle is a contiguous slice of one buffer.
    buffer, word_starts = get_byte_buffers(
        pc.binary_join_element_wise(words.values, "", " ")
    )
    buffer, word_counts = buffer.tobytes(), list_lengths(words)
    widths = np.minimum(word_counts, shingle_size)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_words = concat_ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
    starts = word_starts[first_words]
    ends = word_starts[first_words + np.repeat(widths, shingle_counts)] - 1
    hashes = [
        xxh64_intdigest(buffer[start:end], HASH_SEED)
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    hashes = np.array(hashes, np.uint64)

    fingerprints = np.zeros(len(texts), np.uint64)
    nonempty_rows = np.flatnonzero(shingle_counts)
    hash_offsets = lengths_to_offsets(shingle_counts)[nonempty_rows]
    thresholds = shingle_counts[nonempty_rows] // 2
    for bit in range(BITS):
        fingerprints[
            nonempty_rows[np.add.reduceat(hashes >> bit & 1, hash_offsets) > thresholds]
        ] |= (1 << bit)
    return fingerprints.view(np.int64)
