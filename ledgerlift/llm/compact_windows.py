"""Compute MinHash signatures for all passages of a text at once (Peng, Wang and Deng, 2023).

In the Cartesian tree of a text's shingle hashes, each node is the minimum of the range its subtree
covers. All passages in that range that contain the node have it as their MinHash, and together form
a compact window. Only nodes whose range fits a passage are needed, about two per passage length.
"""

from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from ledgerlift.llm.arrays import (
    GOLDEN_GAMMA,
    hash_ngrams,
    splitmix64_mix,
    expand_ranges,
    find_runs,
)
from ledgerlift.llm.folding import SPACE, Alphabet, NormalisedTexts

_ALPHABET = Alphabet(
    lambda character: " " if character.isspace() else character.lower()
)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_TOP_BIT = np.uint64(2**63)
_HASH_MULTIPLIER = np.uint64(0x9E3779B1)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 2**32))
# Highly repetitive text has one signature throughout, so its run is split into chunks of this size.
_MAX_RUN_LENGTH = 256


class Shingles:
    """Lowercased tokens of a batch of texts, with a hash of the shingle starting at each token.

    Text `i` covers the tokens from `bounds[i]` to `bounds[i + 1]`. Its shingles end at `ends[i]`.
    """

    def __init__(self, texts: list[str], words: int):
        self._words = words
        self._folded = NormalisedTexts(texts, _ALPHABET)
        self._spaces = np.flatnonzero(self._folded.codes == SPACE)
        tokens = self._folded.string().encode().split()
        self.hashes = hash_ngrams(
            np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64), words
        )
        self.bounds = np.searchsorted(self._spaces, self._folded.bounds) - 1
        self.ends = np.maximum(self.bounds[1:] - words + 1, self.bounds[:-1])

    def text_of(self, shingle_idx: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, shingle_idx, "right") - 1

    def span(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map shingles `first` to `last` to start and end code point offsets in the original text."""
        start = self._spaces[first] + 1
        end = self._spaces[last + self._words]
        return self._folded.original(start), self._folded.original(end)


class Windows(NamedTuple):
    """Cartesian tree nodes in text order. `centre` indexes the minimum in [`low`, `high`)."""

    low: np.ndarray
    centre: np.ndarray
    high: np.ndarray


def build_compact_windows(
    values: np.ndarray, low: np.ndarray, high: np.ndarray, width: int
) -> Windows:
    """Build Cartesian trees over disjoint ranges level by level, down to nodes `width` values wide.

    Values are ordered by their upper 32 bits. Ties are broken by a hash of the position, which
    keeps the tree shallow for repetitive text.
    """
    tie_breakers = (
        np.arange(len(values), dtype=np.uint64) * _HASH_MULTIPLIER & _LOW_32_BITS_MASK
    )
    keys = np.append(values & ~_LOW_32_BITS_MASK | tie_breakers, _LOW_32_BITS_MASK)
    levels = [np.empty((3, 0), np.int64)]
    while (fits_passage := high - low >= width).any():
        low, high = low[fits_passage], high[fits_passage]
        minima = np.minimum.reduceat(keys, np.column_stack([low, high]).ravel())[::2]
        centre = (minima * _HASH_MULTIPLIER_INVERSE & _LOW_32_BITS_MASK).astype(
            np.int64
        )
        levels.append(np.stack([low, centre, high]))
        low, high = np.column_stack([low, centre, centre + 1, high]).reshape(-1, 2).T
    nodes = np.hstack(levels)
    return Windows(*nodes[:, np.argsort(nodes[1])])


def compute_band_signatures(
    shingles: Shingles, width: int, seeds: range
) -> tuple[np.ndarray, ...]:
    """Group consecutive passages of `width` shingles whose MinHashes match for all `seeds`.

    Each seed's windows partition the passage start positions into intervals. Intersecting these
    across seeds gives the groups. Returns each group's signature and first and last shingle index.
    """
    trees = [
        build_compact_windows(
            splitmix64_mix(shingles.hashes + seed),
            shingles.bounds[:-1],
            shingles.ends,
            width,
        )
        for seed in seeds
    ]
    starts_by_seed = [np.maximum(tree.low, tree.centre - width + 1) for tree in trees]
    first = np.sort(np.concatenate(starts_by_seed))
    first = first[find_runs(first)[0]]
    signature = np.zeros(len(first), np.uint64)
    last = len(shingles.hashes)
    for seed, tree, window_starts in zip(seeds, trees, starts_by_seed):
        node = np.searchsorted(window_starts, first, "right") - 1
        signature = signature * GOLDEN_GAMMA + splitmix64_mix(
            shingles.hashes[tree.centre[node]] + seed
        )
        last = np.minimum(last, np.minimum(tree.centre + width, tree.high)[node] - 1)

    text_idx = shingles.text_of(first)
    starts, ends = find_runs(
        signature, text_idx, (first - shingles.bounds[text_idx]) // _MAX_RUN_LENGTH
    )
    return signature[starts].view(np.int64), first[starts], last[ends - 1]


def compute_novel_minhashes(
    shingles: Shingles,
    passage_starts: np.ndarray,
    is_novel: np.ndarray,
    width: int,
    seeds: range,
) -> tuple[np.ndarray, ...]:
    """Compute MinHashes of the given passages using only the shingles flagged by `is_novel`.

    `passage_starts` must be ascending. Returns the index of each shingle that is a minimum for any
    of the `seeds`, and the first and last shingle index of the passages containing it.
    """
    starts, ends = find_runs(
        passage_starts - np.arange(len(passage_starts)),
        shingles.text_of(passage_starts),
    )
    low = passage_starts[starts]
    high = passage_starts[ends - 1] + width
    range_idx, shingle_idx = expand_ranges(low, high - low)
    hashes = shingles.hashes[shingle_idx]
    non_novel_penalty = ~is_novel[shingle_idx] * _TOP_BIT
    bounds = find_runs(range_idx)
    is_minimum = np.zeros(len(shingle_idx), bool)
    for seed in seeds:
        tree = build_compact_windows(
            splitmix64_mix(hashes + seed) >> 1 | non_novel_penalty, *bounds, width
        )
        is_minimum[tree.centre] = True
    is_selected = is_minimum & is_novel[shingle_idx]
    centre = shingle_idx[is_selected]
    low = low[range_idx[is_selected]]
    high = high[range_idx[is_selected]]
    return (
        centre,
        np.maximum(low, centre - width + 1),
        np.minimum(high, centre + width) - 1,
    )
