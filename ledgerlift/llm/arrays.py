"""NumPy helpers shared by the operators' batch functions."""

from collections.abc import Iterator

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ngrams(values: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a 64-bit hash of every n-gram in about log2(`ngram_size`) passes."""
    hashes = values.astype(np.uint64) * GOLDEN_GAMMA
    current_size = 1
    while current_size < ngram_size:
        step = min(current_size, ngram_size - current_size)
        prefix_hashes = hashes[:-step]
        hashes = (
            (prefix_hashes ^ (prefix_hashes >> 29)) + hashes[step:]
        ) * GOLDEN_GAMMA
        current_size += step
    return hashes


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of runs in which all columns are constant."""
    length = len(columns[0])
    is_boundary = np.ones(length + 1, bool)
    is_boundary[1:length] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:]


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand and concatenate integer ranges, returning each element's range index and value."""
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - np.cumsum(counts) + counts)[range_idx],
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices, each with total weight below `limit` excluding its last element."""
    return map(slice, *find_runs((np.cumsum(weights) - weights) // limit))
