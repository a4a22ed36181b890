"""Hamming-distance search over 64-bit fingerprints using a Gray-order hierarchical index.

When sorted by Gray rank, adjacent fingerprints share many bits. A node covering a run of them stores the
mask and pattern of their common bits. Masks only grow towards the leaves, so the differences between two
nodes accumulate, and once they exceed the threshold the pair of subtrees is pruned (Tang et
al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce", 2015).

A single index over billions of uniformly distributed fingerprints would prune too late. The bits are
therefore split into `max_distance + 2` bands, of which matching fingerprints share at least two. Each pair
of bands gets an index with those bits as its prefix, and any difference in the prefix also prunes a pair.

Spark sorts the indexes and splits them into pages of bounded size, regardless of skew, and tasks search
the pages. Runs of equal prefixes that cross page boundaries become upper nodes and are matched by a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickwarden.llm.batches import find_run_offsets, iter_runs
from tickwarden.operators.components import union_components
from tickwarden.operators.joins import salted_join
from tickwarden.workspace import materialize

BITS = 64
FAN_OUT = 4
NODE_PAIR_BATCH_SIZE = 1 << 14
NODE_SCHEMA = """is_page boolean, ordering int, lead_mask bigint, mask bigint, pattern bigint,
    codes array<bigint>, ids array<bigint>"""


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = 4096
) -> DataFrame:
    """Return edges with the same connected components as the graph of all pairs within `max_distance` bits.

    `fingerprints` must have distinct bigints in `fingerprint`, each with a unique bigint `id`. Each search
    emits at most one edge per fingerprint, rather than every pair in a cluster.
    """
    if not 0 <= max_distance <= BITS - 2:
        raise ValueError(f"the distance must be from 0 to {BITS - 2} bits")
    entries = _entries(fingerprints, max_distance).repartitionByRange(
        "ordering", "rank"
    )
    entries = entries.sortWithinPartitions("ordering", "rank").drop("rank")
    schema = to_arrow_schema(StructType.fromDDL(NODE_SCHEMA))
    nodes = materialize(
        entries.mapInArrow(
            lambda batches: _build_upper_nodes(batches, page_size, schema), NODE_SCHEMA
        )
    )

    pages = nodes.where("is_page").select("lead_mask", "codes", "ids")
    candidate_groups = pages.unionByName(
        _match_boundary_runs(nodes.where("NOT is_page"), max_distance)
    )
    return candidate_groups.mapInArrow(
        lambda batches: _search_batches(batches, max_distance),
        "id bigint, linked_id bigint",
    )


def _entries(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build one index entry per fingerprint and band ordering, with the permuted `code` and its Gray rank."""
    bands = list(
        pairwise(BITS * band // (max_distance + 2) for band in range(max_distance + 3))
    )
    orderings = []
    for ordering_id, prefix_bands in enumerate(combinations(bands, 2)):
        bit_offset, band_exprs = BITS, []
        for low, high in (
            *prefix_bands,
            *(band for band in bands if band not in prefix_bands),
        ):
            bit_offset -= high - low
            band_exprs.append(
                f"shiftleft(shiftrightunsigned(fingerprint, {low}) & {(1 << high - low) - 1}L, {bit_offset})"
            )
        suffix_bits = BITS - sum(high - low for low, high in prefix_bands)
        orderings.append(
            f"{ordering_id}, shiftleft(-1L, {suffix_bits}), {' | '.join(band_exprs)}"
        )
    stack_sql = f"stack({len(orderings)}, {', '.join(orderings)}) AS (ordering, lead_mask, code)"

    # Decode the Gray code: each rank bit is the XOR of the code bits at or above that position.
    entries = fingerprints.selectExpr("id", stack_sql).withColumn("rank", F.col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        entries = entries.withColumn(
            "rank", F.expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    return entries.withColumn("rank", F.expr(f"rank ^ shiftleft(1L, {BITS - 1})"))


def _build_upper_nodes(
    batches: Iterator[pa.RecordBatch], page_size: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Split sorted entries into pages, emitting nodes for each page and its first and last equal-prefix runs."""
    for batch in batches:
        ids, orderings, prefix_masks, codes = (
            column.to_numpy() for column in batch.columns
        )
        nodes = []
        for start, end in iter_runs(orderings, np.arange(len(batch)) // page_size):
            offsets = start + find_run_offsets(codes[start:end] & prefix_masks[start])
            for is_page, low, high in sorted(
                {(True, start, end), (False, *offsets[:2]), (False, *offsets[-2:])}
            ):
                pattern = np.bitwise_and.reduce(codes[low:high])
                mask = ~(pattern ^ np.bitwise_or.reduce(codes[low:high]))
                nodes.append(
                    (
                        is_page,
                        orderings[low],
                        prefix_masks[low],
                        mask,
                        pattern,
                        codes[low:high],
                        ids[low:high],
                    )
                )
        if nodes:
            yield pa.record_batch(list(map(list, zip(*nodes))), schema=schema)


def _match_boundary_runs(boundary_runs: DataFrame, max_distance: int) -> DataFrame:
    """Concatenate the members of each pair of same-prefix runs whose common bits are within `max_distance`."""
    boundary_runs = boundary_runs.withColumn("run", F.expr("codes[0]"))
    summaries = boundary_runs.selectExpr(
        "ordering", "pattern & lead_mask AS lead", "run", "mask", "pattern"
    )
    other_summaries = summaries.toDF(
        "ordering", "lead", "other_run", "other_mask", "other_pattern"
    )
    pairs = salted_join(
        summaries, other_summaries, ["ordering", "lead"], salts=4
    ).where(
        f"run < other_run AND bit_count((pattern ^ other_pattern) & mask & other_mask) <= {max_distance}"
    )
    members = boundary_runs.select("ordering", "run", "lead_mask", "codes", "ids")
    other_members = members.drop("lead_mask").toDF(
        "ordering", "other_run", "other_codes", "other_ids"
    )
    joined = pairs.join(members, ["ordering", "run"]).join(
        other_members, ["ordering", "other_run"]
    )
    return joined.selectExpr(
        "lead_mask",
        "concat(codes, other_codes) AS codes",
        "concat(ids, other_ids) AS ids",
    )


def _search_batches(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prefix_masks = batch["lead_mask"].to_numpy().view(np.uint64)
        for prefix_mask, codes, ids in zip(prefix_masks, batch["codes"], batch["ids"]):
            ids = ids.values.to_numpy()
            components = np.arange(len(ids))
            for edges in find_close_pairs(
                codes.values.to_numpy().view(np.uint64), max_distance, prefix_mask
            ):
                components = union_components(components, edges)
            is_linked = ids[components] != ids
            if is_linked.any():
                yield pa.record_batch(
                    {"id": ids[is_linked], "linked_id": ids[components[is_linked]]}
                )


@dataclass(frozen=True)
class _Level:
    masks: np.ndarray
    patterns: np.ndarray

    def parents(self) -> "_Level":
        starts = np.arange(0, len(self.masks), FAN_OUT)
        patterns = np.bitwise_and.reduceat(self.patterns, starts)
        common_bits = ~(patterns ^ np.bitwise_or.reduceat(self.patterns, starts))
        return _Level(
            np.bitwise_and.reduceat(self.masks, starts) & common_bits, patterns
        )


def find_close_pairs(
    codes: np.ndarray, max_distance: int, prefix_mask: np.uint64
) -> Iterator[np.ndarray]:
    """Yield (2, n) index arrays of all code pairs that match under `prefix_mask` and are within `max_distance`."""
    levels = [_Level(~np.zeros_like(codes), codes)]
    while len(levels[-1].masks) > 1:
        levels.append(levels[-1].parents())
    child_offsets = np.indices((FAN_OUT, FAN_OUT)).reshape(2, 1, -1)

    pending = [(len(levels) - 1, np.zeros((2, 1), np.int64))]
    while pending:
        height, pairs = pending.pop()
        if height == 0:
            yield pairs[:, pairs[0] < pairs[1]]
            continue
        level = levels[height - 1]
        left, right = (pairs[:, :, None] * FAN_OUT + child_offsets).reshape(2, -1)
        is_valid = (left <= right) & (right < len(level.masks))
        left, right = left[is_valid], right[is_valid]
        diff_bits = (
            (level.patterns[left] ^ level.patterns[right])
            & level.masks[left]
            & level.masks[right]
        )
        is_close = (np.bitwise_count(diff_bits) <= max_distance) & (
            diff_bits & prefix_mask == 0
        )
        pairs = np.stack([left[is_close], right[is_close]])
        for start in range(0, pairs.shape[1], NODE_PAIR_BATCH_SIZE):
            pending.append((height - 1, pairs[:, start : start + NODE_PAIR_BATCH_SIZE]))
