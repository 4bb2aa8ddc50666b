"""Prefix filtering: select shingles to probe without missing a passage's source (Xiao et al., 2008).

If two similar passages differ in at most k shingles, any k + 1 shingles include a shared one.
Probing those that occur in the fewest earlier documents avoids an all-pairs comparison of
documents that share a template.
"""

from collections.abc import Iterator

import numpy as np

from ledgerlift.llm.arrays import find_runs
from ledgerlift.llm.compact_windows import Shingles

_PASSAGES_PER_BATCH = 4096
_ROUNDING_TOLERANCE = 1e-9


def in_repetitive_passage(
    shingles: Shingles, positions: np.ndarray, width: int
) -> np.ndarray:
    """Return whether each position lies in a passage that contains a duplicate shingle.

    `positions` must be sorted by shingle hash and then by position.
    """
    duplicates = np.flatnonzero(
        (np.diff(shingles.hashes[positions]) == 0) & (np.diff(positions) < width)
    )
    first = positions[duplicates]
    second = positions[duplicates + 1]
    text_idx = shingles.text_of(first)
    size = len(shingles.hashes) + 1
    same_text = second < shingles.ends[text_idx]
    low = np.maximum(second - width + 1, shingles.bounds[text_idx])[same_text]
    high = np.minimum(first + width, shingles.ends[text_idx])[same_text]
    return (
        np.cumsum(np.bincount(low, minlength=size) - np.bincount(high, minlength=size))[
            positions
        ]
        > 0
    )


def probes(
    hashes: np.ndarray,
    doc_freq: np.ndarray,
    match_ends: np.ndarray,
    width: int,
    similarity: float,
    repetitive: np.ndarray | None = None,
    passages: np.ndarray | None = None,
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield the shingles to probe for each run of passages that may still match a source.

    `passages` holds the start positions to consider and defaults to all. For each shingle,
    `doc_freq` counts the earlier documents that contain it, `repetitive` counts those that may
    contain it in a repetitive passage (see `in_repetitive_passage`), and `match_ends` is the
    exclusive end of a known match extending from it.

    Yields each run's first and last shingle, the shingles to probe against all documents, and
    those to probe against repetitive ones only, whose smaller shingle sets need less overlap.
    """
    repetitive = doc_freq if repetitive is None else repetitive
    passages = np.arange(len(hashes) - width + 1) if passages is None else passages
    seen = np.flatnonzero(doc_freq)
    seen_cumsum = np.append(0, np.cumsum(doc_freq > 0))
    passages = passages[
        seen_cumsum[passages + width] - seen_cumsum[passages] >= similarity * width
    ]
    first_passage = _first_occurrence_passages(hashes, width)

    def count_distinct(positions: np.ndarray) -> np.ndarray:
        deltas = [
            np.bincount(bound, minlength=len(hashes) + 1)
            for bound in (first_passage[positions], positions + 1)
        ]
        return np.cumsum(np.subtract(*deltas))[passages]

    set_size = count_distinct(np.arange(len(hashes)))
    # Minimum overlap a passage needs with a non-repetitive and a repetitive source, respectively.
    min_overlaps = np.ceil(
        [
            (set_size + width) * similarity / (1 + similarity) - _ROUNDING_TOLERANCE,
            set_size * similarity - _ROUNDING_TOLERANCE,
        ]
    )
    can_match = (
        np.stack([count_distinct(seen), count_distinct(np.flatnonzero(repetitive))])
        >= min_overlaps
    )
    is_candidate = can_match.any(axis=0)
    passages, prefix_lengths = (
        passages[is_candidate],
        ((set_size - min_overlaps + 1) * can_match)[:, is_candidate],
    )
    first = seen[seen_cumsum[passages]]
    last = seen[seen_cumsum[passages + width] - 1]
    is_unresolved = match_ends[first] <= last
    frequencies = (doc_freq, repetitive)
    prefix_masks = [
        _mark_prefix_shingles(
            first_passage, freq, passages, length * is_unresolved, width
        )
        for freq, length in zip(frequencies, prefix_lengths)
    ]

    def deduplicate_probes(positions: np.ndarray, freq: np.ndarray) -> np.ndarray:
        positions = positions[freq[positions] > 0]
        return positions[np.unique(hashes[positions], return_index=True)[1]]

    for start, end in zip(*find_runs(passages - np.arange(len(passages)))):
        span = np.arange(first[start], last[end - 1] + 1)
        if len(span) < width or not is_unresolved[start:end].any():
            continue
        low, high = passages[start], passages[end - 1] + width
        main_probes, repetitive_probes = (
            deduplicate_probes(low + np.flatnonzero(mask[low:high]), freq)
            for mask, freq in zip(prefix_masks, frequencies)
        )
        # A match is at least one passage long, so it shares a shingle outside any shorter window.
        freq = np.append(0, np.cumsum(doc_freq[span]))
        skip_start = np.argmax(freq[width - 1 :] - freq[: len(freq) - width + 1])
        outside_probes = deduplicate_probes(
            np.delete(span, slice(skip_start, skip_start + width - 1)), doc_freq
        )
        if (
            doc_freq[outside_probes].sum()
            < doc_freq[main_probes].sum() + repetitive[repetitive_probes].sum()
        ):
            main_probes = outside_probes
            repetitive_probes = outside_probes[:0]
        if len(main_probes) or len(repetitive_probes):
            yield low, high - 1, main_probes, repetitive_probes


def _first_occurrence_passages(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each shingle, return the earliest passage in which it is its hash's first occurrence."""
    order = np.argsort(hashes, kind="stable")
    duplicates = np.flatnonzero(np.diff(hashes[order]) == 0)
    after_previous = np.zeros(len(hashes), np.int64)
    after_previous[order[duplicates + 1]] = order[duplicates] + 1
    return np.maximum(after_previous, np.arange(len(hashes)) - width + 1)


def _mark_prefix_shingles(
    first_passage: np.ndarray,
    freq: np.ndarray,
    passages: np.ndarray,
    prefix_lengths: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return a mask of each passage's `prefix_lengths` distinct shingles with the lowest `freq`."""
    mask = np.zeros(len(freq), bool)
    offsets = np.arange(width)
    active_idx = np.flatnonzero(prefix_lengths)
    duplicate_cost = freq.max(initial=0) + 1
    for batch in np.array_split(active_idx, len(active_idx) // _PASSAGES_PER_BATCH + 1):
        start = passages[batch, None]
        cost = np.where(
            first_passage[start + offsets] <= start,
            freq[start + offsets],
            duplicate_cost,
        )
        row, rank = np.nonzero(offsets < prefix_lengths[batch, None])
        mask[start[row, 0] + np.sort(cost * width + offsets)[row, rank] % width] = True
    return mask
