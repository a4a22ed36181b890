"""Locality-sensitive spherical-cap filters whose directions form a random product code.

Based on Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching with applications
to lattice sieving" (2016). Vectors are rotated and split into blocks, each with its own random codebook. A
filter direction concatenates one codeword per block, so its inner product with a vector is a sum of block
scores. The few filters a vector passes can then be enumerated without scoring the millions of others.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist
from typing import Self

import numpy as np
import pyarrow as pa

from tickwarden.llm.batches import to_list_array, lengths_to_offsets, concat_ranges
from tickwarden.llm.vectors import l2_normalize

BLOCKS = 3
# Lower-dimensional vectors are projected up to at least this dimension, where spherical caps are small.
MIN_DIMENSION = 64
DIRECTIONS_PER_VECTOR = 1000
SCORE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class ProductCode:
    """A set of filters. A vector passes a filter if its inner product with the direction exceeds the threshold `height`.

    With a fixed threshold, some vectors would pass almost no filters and their matches would be missed. For
    those vectors, the threshold is lowered to `margin` below their best score. Two vectors then share a filter
    unless each one's best direction scores `margin` lower for the other, which is very unlikely for similar vectors.
    """

    rotation: np.ndarray
    words: np.ndarray
    height: float
    margin: float

    @classmethod
    def draw(
        cls, vectors: int, width: int, min_cosine: float, safety: float, seed: int
    ) -> Self:
        """Generate a random code sized for the number of `vectors`, so that unrelated vectors rarely share a filter.

        The margin is `safety` standard deviations of the score difference between two vectors with cosine
        similarity `min_cosine`.
        """
        rng = np.random.default_rng(seed)
        block_dim = math.ceil(max(width, MIN_DIMENSION) / BLOCKS)
        num_codewords = math.ceil(
            (DIRECTIONS_PER_VECTOR * max(vectors, 1)) ** (1 / BLOCKS)
        )
        rotation = np.linalg.qr(rng.standard_normal((BLOCKS * block_dim, width))).Q.T
        codebooks = l2_normalize(
            rng.standard_normal((BLOCKS, num_codewords, block_dim))
        ) / math.sqrt(BLOCKS)

        # Choose the threshold so that the caps cover the sphere about once.
        z_score = -NormalDist().inv_cdf(num_codewords**-BLOCKS)
        threshold = math.sqrt(1 - math.exp(-(z_score**2) / (BLOCKS * block_dim - 1.5)))
        margin = safety * math.sqrt((2 - 2 * min_cosine) / (BLOCKS * block_dim))
        return cls(
            rotation.astype(np.float32),
            codebooks.astype(np.float32),
            threshold,
            margin + 1e-6,
        )

    def decode(self, points: np.ndarray) -> pa.ListArray:
        """Return the sorted ids of all filters that each unit vector passes."""
        chunks = np.array_split(
            points.astype(np.float32),
            len(points) * self.words.shape[1] // SCORE_BATCH_SIZE + 1,
        )
        return pa.concat_arrays([self._decode(chunk) for chunk in chunks])

    def _decode(self, points: np.ndarray) -> pa.ListArray:
        """Extend code prefixes block by block, pruning those whose best completion cannot reach the threshold."""
        scores = [
            block @ codebook.T
            for block, codebook in zip(
                np.hsplit(points @ self.rotation, BLOCKS), self.words
            )
        ]
        max_scores = [block_scores.max(axis=1) for block_scores in scores]
        max_slack = np.maximum(sum(max_scores) - self.height, self.margin)

        rows = np.arange(len(points))
        filter_ids = np.zeros(len(points), np.int64)
        slack = max_slack
        for block_scores, block_max in zip(scores, max_scores):
            candidate_rows, codeword_ids = np.nonzero(
                block_scores >= (block_max - max_slack)[:, None]
            )
            counts = np.bincount(candidate_rows, minlength=len(points))
            prefix_idx = np.repeat(np.arange(len(rows)), counts[rows])
            codeword_ids = codeword_ids[
                concat_ranges(lengths_to_offsets(counts)[rows], counts[rows])
            ]
            rows = rows[prefix_idx]
            filter_ids = filter_ids[prefix_idx] * block_scores.shape[1] + codeword_ids
            slack = slack[prefix_idx] - (
                block_max[rows] - block_scores[rows, codeword_ids]
            )
            rows = rows[slack >= 0]
            filter_ids = filter_ids[slack >= 0]
            slack = slack[slack >= 0]
        return to_list_array(filter_ids, np.bincount(rows, minlength=len(points)))
