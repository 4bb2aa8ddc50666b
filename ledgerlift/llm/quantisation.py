"""Binary codes for vectors by iterative quantisation (Gong and Lazebnik, 2011)."""

import math
from dataclasses import dataclass

import numpy as np

_BITS_PER_ROTATION = 64
_ITERATIONS = 25
_MAX_TABLES = 64
_CALIBRATION_PAIRS = 4000
# Centring on a point close to the vectors would amplify the small angles between near-duplicates.
_MAX_CENTRE_NORM = 0.5


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast vectors to float64 and scale each by a power of two so that squaring cannot overflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length, leaving zero vectors unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes the signs of rotated principal components as one key per Hamming hash table."""

    centre: np.ndarray
    planes: np.ndarray
    tables: int

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the hash keys, with one row per vector and one column per table."""
        bits = self.planes.shape[1] // self.tables
        signs = (l2_normalise(rescale_vectors(vectors)) - self.centre) @ self.planes > 0
        return signs.reshape(len(vectors), self.tables, bits) @ (1 << np.arange(bits))


def fit_coder(
    sample: np.ndarray, key_bits: int, threshold: float, recall: float
) -> BinaryCoder:
    """Fit a coder with enough hash tables to reach `recall` at cosine similarity `threshold`.

    Recall is measured on sample vectors paired with copies rotated to exactly that similarity.
    If no table count reaches it, the keys are shortened, falling back to a single bucket.
    """
    rng = np.random.default_rng(0)
    sample = l2_normalise(rescale_vectors(sample))
    mean = sample.mean(axis=0)
    centre = mean * _MAX_CENTRE_NORM / max(np.linalg.norm(mean), _MAX_CENTRE_NORM)
    centred = sample - centre
    components = np.linalg.eigh(centred.T @ centred)[1][:, -_BITS_PER_ROTATION:]
    projected = centred @ components
    originals, rotated = _generate_calibration_pairs(sample, threshold, rng)

    planes = np.empty((len(centre), 0))
    bit_matches = np.empty((_CALIBRATION_PAIRS, 0), bool)
    for bits in range(key_bits, 0, -2):
        recalled = np.zeros(_CALIBRATION_PAIRS, bool)
        for tables in range(1, _MAX_TABLES + 1):
            while planes.shape[1] < tables * bits:
                new_planes = components @ learn_rotation(projected, rng)
                same_side = ((originals - centre) @ new_planes > 0) == (
                    (rotated - centre) @ new_planes > 0
                )
                planes = np.hstack([planes, new_planes])
                bit_matches = np.hstack([bit_matches, same_side])
            recalled |= bit_matches[:, (tables - 1) * bits : tables * bits].all(axis=1)
            if recalled.mean() >= recall:
                return BinaryCoder(centre, planes[:, : tables * bits], tables)
    return BinaryCoder(centre, planes[:, :0], 1)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn the ITQ rotation for centred points by alternating binarisation and Procrustes fits."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))[0]
    for _ in range(_ITERATIONS):
        u, _, vt = np.linalg.svd(points.T @ np.copysign(1.0, points @ rotation))
        rotation = u @ vt
    return rotation


def _generate_calibration_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return sampled vectors and rotated copies with the given cosine similarity.

    Each copy is rotated towards another sample, so it moves in a direction the data varies in.
    """
    originals, targets = rng.choice(sample, (2, _CALIBRATION_PAIRS))
    targets = targets + 1e-3 * l2_normalise(rng.normal(size=targets.shape))
    orthogonal = l2_normalise(
        targets - (targets * originals).sum(axis=1, keepdims=True) * originals
    )
    return originals, cosine * originals + math.sqrt(1 - cosine**2) * orthogonal
