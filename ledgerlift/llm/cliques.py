"""Detect cliques of mutually similar vectors so that their pairwise comparisons can be skipped."""

import math
from dataclasses import dataclass

import numpy as np

from ledgerlift.llm.quantisation import rescale_vectors, l2_normalise

NO_CLIQUE = -1

_MAX_CLIQUES = 256
_MIN_SAMPLED_MEMBERS = 5
_ROWS_PER_BATCH = 256
# Prevents floating-point error from accepting a pair just below the similarity threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class Cliques:
    """Clusters in which every pair of vectors meets the cosine similarity threshold.

    Any two vectors within half the threshold angle of the same centre are guaranteed to match.
    """

    centres: np.ndarray
    threshold: float

    @classmethod
    def in_sample(cls, sample: np.ndarray, threshold: float) -> "Cliques":
        """Fit centres to a sample's largest clusters. The choice affects speed, not correctness."""
        sample = l2_normalise(rescale_vectors(sample))
        batches = np.array_split(sample, len(sample) // _ROWS_PER_BATCH + 1)
        neighbour_counts = np.concatenate(
            [(batch @ sample.T >= threshold).sum(axis=1) for batch in batches]
        )
        centres = []
        while (
            neighbour_counts.max() >= _MIN_SAMPLED_MEMBERS
            and len(centres) < _MAX_CLIQUES
        ):
            cluster_mask = (
                sample @ sample[neighbour_counts.argmax()] >= threshold - _EPSILON
            )
            centres.append(sample[cluster_mask].mean(axis=0))
            neighbour_counts[cluster_mask] = 0
        return cls(l2_normalise(np.reshape(centres, (-1, sample.shape[1]))), threshold)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's clique index, or `NO_CLIQUE` if it belongs to none."""
        half_angle_cosine = np.full(
            (len(vectors), 1), math.sqrt((1 + self.threshold) / 2) + _EPSILON
        )
        cosines = l2_normalise(rescale_vectors(vectors)) @ self.centres.T
        return np.hstack([half_angle_cosine, cosines]).argmax(axis=1) + NO_CLIQUE
