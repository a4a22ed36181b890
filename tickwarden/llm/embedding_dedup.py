"""Near-duplicate embeddings: decode each vector to its spherical-cap filters, join on filters, verify.

Exact duplicates are collapsed into one weighted vector. The vectors in a filter are compared in tiles of
bounded size, and each tile emits link counts and one link per vector rather than all pairs. A pair that
shares several filters is counted only in the largest one, so a cluster of near-duplicates is compared
once instead of once per filter.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.functions.values import sql_columns
from tickwarden.llm.batches import (
    list_lengths,
    lengths_to_offsets,
    parent_indices,
    iter_runs,
    rebatch_by_group,
)
from tickwarden.llm.product_code import ProductCode
from tickwarden.llm.vectors import (
    IS_VALID_EMBEDDING,
    get_count_and_dimension,
    l2_normalize,
    to_padded_matrix,
)
from tickwarden.operators.components import connected_components, union_components
from tickwarden.operators.joins import null_safe_join
from tickwarden.workspace import materialize

BUCKET_KEYS = ("label", "filter")
TILE_KEYS = (*BUCKET_KEYS, "low", "high")
SAMPLE_EVERY = 32
MAX_SKEWED_FILTERS = 1 << 16


def group_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    safety_factor: float = 1.6,
    tile_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Link `embeddings` (`vec_id`, `embedding`, integer `label`) with equal labels and similarity >= `min_cosine`.

    For each id, returns `n_links` (the number of directly linked vectors), `component_id` (the smallest id
    in its connected component) and `kept` (whether that id is its own). Every link is verified in double
    precision. A higher `safety_factor` lowers the small false-negative rate but uses more filters per vector.

    Rows with a null label, or a vector that is null, zero or contains a null or non-finite value, are never
    linked. Shorter vectors are zero-padded. Rows with a null id are dropped, and duplicate ids resolve to
    the valid vector with the highest hash.
    """
    row_sql = f"if(label IS NOT NULL AND {IS_VALID_EMBEDDING}, struct(bigint(label) AS label, embedding), NULL)"
    rows = embeddings.filter("vec_id IS NOT NULL").selectExpr(
        "bigint(vec_id) AS vec_id", f"{row_sql} AS row"
    )
    # Deduplicate ids and vectors on 128-bit hashes, which are far cheaper to shuffle than the vectors.
    rows = rows.withColumn(
        "content", F.expr("nvl2(row, struct(xxhash64(0, row), xxhash64(1, row)), NULL)")
    )
    content_hashes = materialize(
        rows.groupBy("vec_id").agg(F.max("content").alias("content"))
    )
    copy_counts = content_hashes.groupBy("content").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")
    )
    unique_vectors = (
        rows.groupBy("content")
        .agg(F.first("row").alias("row"))
        .join(copy_counts, "content")
    )
    count, dim = get_count_and_dimension(rows.select("row.embedding"))
    code = ProductCode.draw(count, dim, min_cosine, safety_factor, seed)

    def decode(vectors: pa.Array) -> pa.Array:
        return code.decode(l2_normalize(to_padded_matrix(vectors, dim)))

    filters = F.arrow_udf(decode, "array<bigint>")("row.embedding").alias("filters")
    unique_vectors = materialize(
        unique_vectors.select("content", "id", "copies", "row.*", filters)
    )

    edges = _assign_tiles(unique_vectors, tile_rows).mapInArrow(
        lambda batches: _verify_candidate_pairs(batches, dim, min_cosine),
        "id bigint, links bigint, linked_id bigint",
    )
    edges = materialize(
        edges.groupBy("id", "linked_id").agg(F.sum("links").alias("links"))
    )
    link_counts = edges.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(edges.select("id", "linked_id")).selectExpr(
        "node AS id", "component"
    )

    groups = (
        unique_vectors.join(link_counts, "id", "left")
        .join(components, "id", "left")
        .fillna(0, ["links"])
    )
    groups = groups.selectExpr(
        "content", "copies - 1 + links AS links", "coalesce(component, id) AS least"
    )
    result = null_safe_join(content_hashes, groups, ["content"])
    result = result.selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(least, vec_id) AS component_id",
    )
    return result.withColumn("kept", F.expr("vec_id = component_id"))


def _find_shared_filters(unique_vectors: DataFrame) -> DataFrame:
    """Return one row per vector and filter it shares with another vector, with the filter's vector `count`.

    Sampling detects up to `MAX_SKEWED_FILTERS` filters too large for one task; their counts are aggregated
    and broadcast. The remaining filters are counted in a single shuffle. Both paths give exact counts.
    """
    members = unique_vectors.select("id", "label", F.explode("filters").alias("filter"))
    sample = members.filter(f"pmod(xxhash64('crowds', id), {SAMPLE_EVERY}) = 0")
    skewed = (
        sample.groupBy(*BUCKET_KEYS)
        .count()
        .filter(F.col("count") > max(1, sample.count() // MAX_SKEWED_FILTERS))
    )
    skewed = (
        members.join(F.broadcast(skewed), list(BUCKET_KEYS), "left_semi")
        .groupBy(*BUCKET_KEYS)
        .count()
    )
    skewed = F.broadcast(materialize(skewed))
    non_skewed = members.join(skewed, list(BUCKET_KEYS), "left_anti")
    counted = non_skewed.withColumn(
        "count", F.count("*").over(Window.partitionBy(*BUCKET_KEYS))
    ).filter("count > 1")
    return counted.unionByName(members.join(skewed, list(BUCKET_KEYS)))


def _build_filter_assignments(unique_vectors: DataFrame) -> DataFrame:
    """Return one row per vector and shared filter, listing the vector's larger shared filters in `earlier`."""
    filters_by_size = F.expr(
        "sort_array(collect_list(struct(-count, filter))).filter AS filters"
    )
    ranked = materialize(
        _find_shared_filters(unique_vectors).groupBy("id", "label").agg(filters_by_size)
    )
    exploded = ranked.selectExpr("*", "posexplode(filters) AS (place, filter)")
    return exploded.selectExpr(
        "id",
        *BUCKET_KEYS,
        "slice(filters, 1, place) AS earlier",
        "get(earlier, 0) AS fullest",
    )


def _assign_tiles(unique_vectors: DataFrame, tile_rows: int) -> DataFrame:
    """Hash each filter's vectors into parts, and form a tile from any two parts that may contain a new pair.

    The biggest group of vectors with the same largest earlier filter has already been compared there
    (`settled`), so its parts are not paired with each other.
    """
    assignments = _build_filter_assignments(unique_vectors)
    groups = assignments.groupBy(*BUCKET_KEYS, "fullest").count().groupBy(*BUCKET_KEYS)
    sizes = groups.agg(
        *sql_columns(
            "sum(count) AS total",
            "max(nvl2(fullest, struct(count, fullest), NULL)) AS settled",
        )
    )
    sizes = sizes.selectExpr(
        *BUCKET_KEYS,
        "settled.fullest AS settled_in",
        f"ceil((total - nvl(settled.count, 0)) / {tile_rows}) AS open_parts",
        f"ceil(nvl(settled.count, 0) / {tile_rows}) AS settled_parts",
    )
    part = "if(fullest = settled_in, open_parts + pmod(xxhash64(id), settled_parts), pmod(xxhash64(id), open_parts))"
    other_parts = (
        "sequence(0, open_parts + if(part < open_parts, settled_parts, 0) - 1)"
    )
    parts = null_safe_join(
        assignments, sizes.filter("open_parts > 0"), BUCKET_KEYS, "inner"
    ).withColumn("part", F.expr(part))
    joined = parts.join(unique_vectors.select("id", "copies", "embedding"), "id")
    paired = joined.selectExpr(
        "id",
        "copies",
        "embedding",
        *BUCKET_KEYS,
        "earlier",
        "part",
        f"explode({other_parts}) AS other",
    )
    tiled = paired.selectExpr(
        "* EXCEPT (other)", "least(part, other) AS low", "greatest(part, other) AS high"
    )
    return tiled.repartition(*TILE_KEYS).sortWithinPartitions(*TILE_KEYS, "part", "id")


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], dim: int, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, TILE_KEYS):
        keys = [batch[name].to_numpy() for name in TILE_KEYS]
        ids, copies, part, low, high = (
            batch[name].to_numpy() for name in ("id", "copies", "part", "low", "high")
        )
        vectors = l2_normalize(to_padded_matrix(batch["embedding"], dim))
        earlier = batch["earlier"].flatten().to_numpy()
        earlier_counts = list_lengths(batch["earlier"])
        earlier_offsets = lengths_to_offsets(earlier_counts)

        link_counts = np.zeros(len(batch), np.int64)
        linked_ids = ids.copy()
        for start, end in iter_runs(*keys):
            tile = slice(start, end)
            left, right = (
                np.flatnonzero(part[tile] == side[start]) for side in (low, high)
            )
            is_link = (vectors[tile][left] @ vectors[tile][right].T >= min_cosine) & (
                left[:, None] < right
            )
            if not is_link.any():
                continue
            membership = _build_membership_matrix(
                earlier[earlier_offsets[start] : earlier_offsets[end]],
                earlier_counts[tile],
            )
            is_link &= membership[left] @ membership[right].T == 0
            link_counts[start + left] += is_link @ copies[start + right]
            link_counts[start + right] += is_link.T @ copies[start + left]
            rows, cols = np.nonzero(is_link)
            linked_ids[tile] = ids[tile][
                union_components(
                    np.arange(end - start), np.stack([left[rows], right[cols]])
                )
            ]
        yield pa.record_batch(
            {"id": ids, "links": link_counts, "linked_id": linked_ids}
        ).filter(link_counts > 0)


def _build_membership_matrix(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build an indicator matrix with one row per list and one column per value shared by multiple lists."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    matrix = np.zeros((len(lengths), is_shared.sum()), np.float32)
    matrix[
        parent_indices(lengths)[is_shared[inverse]],
        (np.cumsum(is_shared) - 1)[inverse[is_shared[inverse]]],
    ] = 1
    return matrix
