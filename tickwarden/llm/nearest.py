"""Exact top-k inner product search within blocks of vectors, and merging of the per-block results."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickwarden.llm.batches import (
    list_lengths,
    to_list_array,
    concat_ranges,
    find_run_offsets,
)

HIT_LISTS_SCHEMA = "query_id bigint, vec_ids array<bigint>, scores array<double>"


class Hits(NamedTuple):
    query_ids: np.ndarray = np.empty(0, np.int64)
    vec_ids: np.ndarray = np.empty(0, np.int64)
    scores: np.ndarray = np.empty(0)

    @classmethod
    def between(
        cls,
        query_ids: np.ndarray,
        queries: np.ndarray,
        vec_ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
    ) -> Self:
        """Return the top `k` vectors for each query, excluding self-matches."""
        is_not_self = query_ids[:, None] != vec_ids
        approx_scores = np.where(is_not_self, queries @ vectors.T, -np.inf)
        kth = max(len(vectors) - k, 0)
        tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
        threshold = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
        query_idx, vector_idx = np.nonzero(
            is_not_self & (approx_scores >= threshold[:, None])
        )
        # Matrix product rounding varies between blocks. Rescore in a fixed order so equal vectors tie exactly.
        scores = np.zeros(len(query_idx))
        for query_values, vector_values in zip(queries.T, vectors.T):
            scores += query_values[query_idx] * vector_values[vector_idx]
        return cls.best_of([cls(query_ids[query_idx], vec_ids[vector_idx], scores)], k)

    @classmethod
    def best_of(cls, partial_hits: Iterable[Self], k: int) -> Self:
        """Return the top `k` distinct hits per query by descending score, breaking ties by the smaller id."""
        hits = cls(*map(np.concatenate, zip(*partial_hits)))
        hits = hits.take(np.lexsort((hits.vec_ids, -hits.scores, hits.query_ids)))
        hits = hits.take(find_run_offsets(hits.query_ids, hits.vec_ids)[:-1])
        return hits.take(hits.ranks() <= k)

    def take(self, indexer: np.ndarray) -> Self:
        return type(self)(*(column[indexer] for column in self))

    def ranks(self) -> np.ndarray:
        return concat_ranges(1, np.diff(find_run_offsets(self.query_ids))).astype(
            np.int32
        )

    def as_lists(self) -> pa.RecordBatch:
        """Return a record batch with one row per query, matching `HIT_LISTS_SCHEMA`."""
        offsets = find_run_offsets(self.query_ids)
        lists = (
            to_list_array(column, np.diff(offsets))
            for column in (self.vec_ids, self.scores)
        )
        return pa.record_batch(
            [pa.array(self.query_ids[offsets[:-1]]), *lists],
            ["query_id", "vec_ids", "scores"],
        )


def merge_top_k(hit_lists: DataFrame, k: int) -> DataFrame:
    """Stream-merge `HIT_LISTS_SCHEMA` rows into each query's top `k`, as `query_id`, `rank`, `vec_id` and `score`."""

    def to_record_batch(hits: Hits) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "query_id": hits.query_ids,
                "rank": hits.ranks(),
                "vec_id": hits.vec_ids,
                "score": hits.scores,
            }
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_hits = Hits()
        for batch in filter(len, batches):
            query_ids = batch["query_id"].to_numpy()
            vec_ids, scores = (
                batch[name].flatten().to_numpy() for name in ("vec_ids", "scores")
            )
            batch_hits = Hits(
                query_ids.repeat(list_lengths(batch["scores"])), vec_ids, scores
            )
            top_hits = Hits.best_of([pending_hits, batch_hits], k)
            pending_hits = top_hits.take(top_hits.query_ids == query_ids[-1])
            yield to_record_batch(top_hits.take(top_hits.query_ids != query_ids[-1]))
        yield to_record_batch(pending_hits)

    by_query = hit_lists.repartition("query_id").sortWithinPartitions("query_id")
    return by_query.mapInArrow(
        merge_partition, "query_id bigint, rank int, vec_id bigint, score double"
    )
