"""Approximate nearest neighbour search by inner product over balanced posting lists.

Based on Chen et al., "SPANN: Highly-efficient Billion-scale Approximate Nearest Neighbor Search" (2021).
Balanced clustering of normalised vectors produces lists of similar size, and vectors near a cluster boundary
are replicated to several lists. Only the centroid graph is held in memory. A query searches that graph and
probes the lists whose centroid distance is within a given ratio of the nearest centroid's distance.

The required ratio depends on the data, so it is tuned by measuring recall against brute-force search.

Neighbouring lists are grouped into shards (the `shelf` column) and searched together. A vector or query is
assigned to a shard only once, regardless of how many of its lists are in that shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.llm.batches import (
    list_lengths,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    iter_runs,
)
from tickwarden.llm.centroid_graph import (
    BATCH_ROWS,
    CentroidGraph,
    fit_balanced_centroids,
)
from tickwarden.llm.corpus import sample_by_hash
from tickwarden.llm.nearest import HIT_LISTS_SCHEMA, Hits, merge_top_k
from tickwarden.llm.vectors import (
    IS_VALID_EMBEDDING,
    get_count_and_dimension,
    l2_normalize,
    to_padded_matrix,
)
from tickwarden.operators.selection import top_n_per_key
from tickwarden.workspace import materialize

SAMPLE_ROWS_PER_LIST = 8
POSTING_BEAM_WIDTH = 24
SCORE_BATCH_SIZE = 1 << 21
SHARDS_PER_CORE = 3
# Distances below this are rounding error and would inflate every distance ratio.
MIN_DISTANCE = 1e-3


class PruningConfig(NamedTuple):
    """Query-time pruning: retrieve `beam` centroids and probe those within `ratio`. `recall` is measured during tuning."""

    beam: int
    ratio: float
    recall: float | None = None


@dataclass(frozen=True)
class PostingIndex:
    """An inverted index of embeddings.

    `vectors` holds each `vec_id` and `embedding` with its posting `lists`; `list_sizes` counts the postings
    per list. A list larger than `crowded_size` is skewed: clustering could not split it, for example because
    it contains many duplicates.

    Rows with a null id and vectors that are null, zero or contain a null or non-finite value are excluded from
    both the index and the queries. Rows are deduplicated by id, keeping the maximum embedding. Shorter vectors
    are zero-padded. The result is empty if either the index or the query table is empty.
    """

    vectors: DataFrame
    centroids: np.ndarray
    list_sizes: np.ndarray
    replicas: int
    crowded_size: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        list_size: int = 128,
        replicas: int = 4,
        boundary_ratio: float = 1.15,
        sample_rows: int = 1 << 17,
    ) -> Self:
        """Build an index over `embeddings` (`vec_id`, `embedding`).

        Centroids are fitted on a hash sample of at most `sample_rows` rows. There is one centroid per `list_size`
        input rows, capped at one per `SAMPLE_ROWS_PER_LIST` sampled rows. Each vector is assigned to at most
        `replicas` lists whose centroid distance is within `boundary_ratio` of the nearest centroid's distance.
        """
        vectors = _filter_valid_vectors(embeddings)
        num_vectors, dim = get_count_and_dimension(vectors)
        sample = sample_by_hash(vectors, "vec_id", sample_rows).toArrow()["embedding"]
        points = l2_normalize(to_padded_matrix(sample.combine_chunks(), dim)).astype(
            np.float32
        )
        num_lists = max(
            1,
            min(
                math.ceil(num_vectors / list_size), len(points) // SAMPLE_ROWS_PER_LIST
            ),
        )
        centroids = np.stack(list(fit_balanced_centroids(points, num_lists)))
        centroids = centroids[
            np.sort(np.unique(centroids.round(5), axis=0, return_index=True)[1])
        ]
        graph = CentroidGraph.over(centroids)

        def select_posting_lists(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            nearest, distances = graph.nearest(points, POSTING_BEAM_WIDTH)
            return nearest, _select_boundary_lists(
                graph.centroids[nearest], distances, replicas, boundary_ratio
            )

        vectors = materialize(
            _assign_posting_lists(
                _deduplicate_vectors(vectors), dim, select_posting_lists
            )
        )
        skew_threshold = 2 * replicas * math.ceil(num_vectors / num_lists)
        return cls(
            vectors,
            centroids,
            _count_occurrences(vectors, "lists", len(centroids)),
            replicas,
            skew_threshold,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        pruning: PruningConfig | None = None,
        tile_rows: int = 32768,
    ) -> DataFrame:
        """Return the approximate top `k` neighbours by inner product for each row of `queries` (`vec_id`, `embedding`).

        The result has `query_id`, `rank`, `vec_id` and the exact `score`, with ties broken by the smaller id.
        Self-matches are excluded, and each query gets `k` results whenever that many are available. Each shard
        and its queries are split into tiles of up to about `tile_rows` rows per side, which spreads skewed
        lists across tasks.
        """
        queries = materialize(self._fitted(queries))
        pruning = pruning or self.tune(queries, k)
        list_ids, graph = self._graph_of_filled_lists()
        sizes = self.list_sizes[list_ids]
        min_postings = (k + 1) * self.replicas
        dim = self.width

        def select_probe_lists(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            nearest, distances = graph.nearest(points, max(pruning.beam, min_postings))
            needs_more_postings = (
                np.cumsum(sizes[nearest], axis=1) - sizes[nearest] < min_postings
            )
            return list_ids[nearest], needs_more_postings | (
                _distance_ratios(distances) <= pruning.ratio
            )

        queries = materialize(_assign_posting_lists(queries, dim, select_probe_lists))
        min_shards = (
            SHARDS_PER_CORE * queries.sparkSession.sparkContext.defaultParallelism
        )
        lists_per_shard = max(
            1, min(tile_rows // math.ceil(sizes.mean() or 1), len(sizes) // min_shards)
        )
        tiles = _assign_tiles(
            self._contenders(k),
            queries,
            len(self.centroids),
            lists_per_shard,
            tile_rows,
        )
        hits = tiles.groupBy("shelf", "page", "block").applyInArrow(
            lambda tile: _scan(tile, dim, k), HIT_LISTS_SCHEMA
        )
        return merge_top_k(hits, k)

    def tune(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.96,
        sample_queries: int = 256,
    ) -> PruningConfig:
        """Return the tightest pruning config that reaches the target `recall` on at most `sample_queries` queries."""
        sample = (
            sample_by_hash(self._fitted(queries), "vec_id", sample_queries)
            .toArrow()
            .sort_by("vec_id")
        )
        query_ids = sample["vec_id"].to_numpy()
        points = to_padded_matrix(sample["embedding"].combine_chunks(), self.width)
        ground_truth = _brute_force_search(self.vectors, query_ids, points, k).join(
            self.vectors.select("vec_id", "lists"), "vec_id"
        )
        ground_truth = ground_truth.select("query_id", "lists").toArrow()
        list_ids, graph = self._graph_of_filled_lists()
        if not len(ground_truth):
            return PruningConfig(len(list_ids), math.inf)

        true_lists = ground_truth["lists"].combine_chunks()
        query_idx = np.searchsorted(
            query_ids, ground_truth["query_id"].to_numpy()
        ).repeat(list_lengths(true_lists))
        beam_width = POSTING_BEAM_WIDTH
        while True:
            nearest, distances = graph.nearest(l2_normalize(points), beam_width)
            ratios = np.full((len(query_ids), len(self.centroids)), np.inf)
            np.put_along_axis(
                ratios, list_ids[nearest], _distance_ratios(distances), axis=1
            )
            # For each true neighbour, find the smallest ratio at which one of its lists is probed.
            min_ratios = np.minimum.reduceat(
                ratios[query_idx, true_lists.flatten().to_numpy()],
                lengths_to_offsets(list_lengths(true_lists))[:-1],
            )
            if np.isfinite(min_ratios).mean() >= (1 + recall) / 2:
                ratio = float(np.quantile(min_ratios, recall, method="inverted_cdf"))
                return PruningConfig(
                    beam_width, ratio, float((min_ratios <= ratio).mean())
                )
            beam_width *= 2

    @property
    def width(self) -> int:
        return self.centroids.shape[1]

    def _fitted(self, queries: DataFrame) -> DataFrame:
        """Filter, deduplicate and truncate queries to the index dimension. Extra components would only be multiplied by zero."""
        return _deduplicate_vectors(_filter_valid_vectors(queries)).withColumn(
            "embedding", F.slice("embedding", 1, self.width)
        )

    def _contenders(self, k: int) -> DataFrame:
        """Return the vectors to search, keeping only the `k` + 1 smallest ids per embedding in skewed lists.

        The remaining duplicates always lose the tie-break, so they cannot appear in the top `k`.
        """
        is_skewed = F.col("lists")[0].isin(
            np.flatnonzero(self.list_sizes > self.crowded_size).tolist()
        )
        capped_df = top_n_per_key(
            self.vectors.filter(is_skewed), ["embedding"], ["vec_id"], k + 1, "copy"
        ).drop("copy")
        return self.vectors.filter(~is_skewed).unionByName(materialize(capped_df))

    def _graph_of_filled_lists(self) -> tuple[np.ndarray, CentroidGraph]:
        list_ids = np.flatnonzero(self.list_sizes >= min(1, self.list_sizes.max()))
        return list_ids, CentroidGraph.over(self.centroids[list_ids])


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    return embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        f"vec_id IS NOT NULL AND {IS_VALID_EMBEDDING}"
    )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _distance_ratios(distances: np.ndarray) -> np.ndarray:
    distances = np.maximum(distances.astype(float), MIN_DISTANCE)
    return distances / distances[:, :1]


def _select_boundary_lists(
    centroids: np.ndarray, distances: np.ndarray, replicas: int, ratio: float
) -> np.ndarray:
    """Return a mask of the nearest centroids that each vector is assigned to.

    A centroid is skipped if it is closer to an already selected centroid than to the vector, since queries
    probe both lists anyway.
    """
    pairwise_distances = np.sqrt(
        np.maximum(2 - 2 * centroids @ centroids.transpose(0, 2, 1), 0)
    )
    is_selected = _distance_ratios(distances) <= ratio
    for rank in range(1, is_selected.shape[1]):
        is_covered = (
            is_selected[:, :rank]
            & (pairwise_distances[:, rank, :rank] < distances[:, rank, None])
        ).any(axis=1)
        is_selected[:, rank] &= ~is_covered & (
            is_selected[:, :rank].sum(axis=1) < replicas
        )
    return is_selected


def _assign_posting_lists(vectors: DataFrame, dim: int, select_lists) -> DataFrame:
    """Add the `lists` column. `select_lists` maps unit vectors to a matrix of list ids and a selection mask."""

    def compute_list_ids(embeddings: pa.Array) -> pa.Array:
        chunks = []
        for start in range(0, len(embeddings), BATCH_ROWS):
            list_ids, is_selected = select_lists(
                l2_normalize(
                    to_padded_matrix(embeddings[start : start + BATCH_ROWS], dim)
                )
            )
            chunks.append(
                to_list_array(
                    list_ids[is_selected].astype(np.int32), is_selected.sum(axis=1)
                )
            )
        return pa.concat_arrays(chunks)

    return vectors.withColumn(
        "lists", F.arrow_udf(compute_list_ids, "array<int>")("embedding")
    )


def _count_occurrences(
    vectors: DataFrame, ids_col: Column | str, num_ids: int
) -> np.ndarray:
    """Count the occurrences of each id below `num_ids` in the array column `ids_col`."""
    counts = (
        vectors.select(F.explode(ids_col).alias("number"))
        .groupBy("number")
        .count()
        .toArrow()
    )
    return np.bincount(
        counts["number"].to_numpy(), counts["count"].to_numpy(), num_ids
    ).astype(np.int64)


def _assign_tiles(
    vectors: DataFrame,
    queries: DataFrame,
    num_lists: int,
    lists_per_shard: int,
    tile_rows: int,
) -> DataFrame:
    """Hash-partition each shard's vectors into pages and its queries into blocks.

    Both sides are replicated so that every (`page`, `block`) pair forms a tile.
    """
    shard_ids = F.expr(
        f"array_distinct(transform(lists, list -> list DIV {lists_per_shard}))"
    )
    num_shards = math.ceil(num_lists / lists_per_shard)
    page_counts, block_counts = (
        -(-_count_occurrences(df, shard_ids, num_shards) // tile_rows)
        for df in (vectors, queries)
    )
    tile_grids = pa.table(
        {"shelf": np.arange(num_shards), "pages": page_counts, "blocks": block_counts}
    )
    # Safe to broadcast: there is at most one row per centroid, and the sample size bounds the centroid count.
    tile_grids = F.broadcast(
        vectors.sparkSession.createDataFrame(tile_grids).filter(
            "pages > 0 AND blocks > 0"
        )
    )

    def replicate_to_tiles(df: DataFrame, hash_col: str, explode_col: str) -> DataFrame:
        sharded_df = df.withColumn("shelf", F.explode(shard_ids)).join(
            tile_grids, "shelf"
        )
        return sharded_df.selectExpr(
            "vec_id",
            "embedding",
            "shelf",
            f"filter(lists, list -> list DIV {lists_per_shard} = shelf) AS lists",
            f"pmod(xxhash64(vec_id), {hash_col}s) AS {hash_col}",
            f"explode(sequence(0, {explode_col}s - 1)) AS {explode_col}",
        )

    postings = replicate_to_tiles(vectors, "page", "block").withColumn(
        "is_query", F.lit(False)
    )
    return postings.unionByName(
        replicate_to_tiles(queries, "block", "page").withColumn("is_query", F.lit(True))
    )


def _scan(tile: pa.Table, dim: int, k: int) -> pa.Table:
    """Return each query's top `k` vectors within a tile, scoring only the vectors in the lists it probes."""
    ids = tile["vec_id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    embeddings, lists = (tile[name].combine_chunks() for name in ("embedding", "lists"))
    postings = _group_by_posting_list(lists, np.flatnonzero(~is_query))

    def take_vectors(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return ids[rows], to_padded_matrix(embeddings.take(rows), dim)

    def search_batch(query_rows: np.ndarray) -> pa.RecordBatch:
        probes = _group_by_posting_list(lists, query_rows)
        hits = (
            Hits.between(
                *take_vectors(probes[list_id]), *take_vectors(postings[list_id]), k
            )
            for list_id in probes.keys() & postings
        )
        return Hits.best_of([Hits(), *hits], k).as_lists()

    scores_per_query = max([k * len(postings), *map(len, postings.values())])
    query_batches = np.array_split(
        np.flatnonzero(is_query),
        is_query.sum() * scores_per_query // SCORE_BATCH_SIZE + 1,
    )
    return pa.Table.from_batches(map(search_batch, query_batches))


def _group_by_posting_list(
    lists: pa.ListArray, rows: np.ndarray
) -> dict[int, np.ndarray]:
    """Map each posting list id to the indices in `rows` that are assigned to it."""
    row_lists = lists.take(rows)
    list_ids = row_lists.flatten().to_numpy()
    order = np.argsort(list_ids, kind="stable")
    list_ids, rows = (
        list_ids[order],
        rows[parent_indices(list_lengths(row_lists))[order]],
    )
    return {list_ids[start]: rows[start:end] for start, end in iter_runs(list_ids)}


def _brute_force_search(
    vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> DataFrame:
    """Return the exact top `k` neighbours for a small set of queries in a single pass over all vectors."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_hits = Hits()
        for batch in filter(len, batches):
            embeddings = to_padded_matrix(batch["embedding"], queries.shape[1])
            top_hits = Hits.best_of(
                [
                    top_hits,
                    Hits.between(
                        query_ids, queries, batch["vec_id"].to_numpy(), embeddings, k
                    ),
                ],
                k,
            )
        yield top_hits.as_lists()

    return merge_top_k(
        vectors.select("vec_id", "embedding").mapInArrow(
            scan_partition, HIT_LISTS_SCHEMA
        ),
        k,
    )
