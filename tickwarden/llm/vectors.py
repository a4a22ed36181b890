"""Shared helpers for embedding operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.llm.batches import list_lengths

IS_VALID_EMBEDDING = """coalesce(
    exists(embedding, x -> x != 0) AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf')), false)"""


def get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum `embedding` dimension."""
    count, dimension = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    return count, dimension or 1


def to_padded_matrix(embeddings: pa.ListArray, dimension: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix with `dimension` columns, zero-padding shorter vectors."""
    matrix = np.zeros((len(embeddings), dimension))
    matrix[np.arange(dimension) < list_lengths(embeddings)[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm without overflow. Zero rows are unchanged."""
    vectors = vectors / np.maximum(
        np.abs(vectors).max(axis=-1, keepdims=True),
        np.finfo(vectors.dtype).smallest_subnormal,
    )
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1)
