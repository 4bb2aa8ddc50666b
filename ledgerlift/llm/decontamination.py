"""Benchmark decontamination using the q-gram lemma (Rasmussen, Stoye and Myers, 2006).

If a passage of n characters occurs in a text with at most k edits, the two share at least
n + 1 - q(k + 1) q-grams, all on k + 1 adjacent diagonals. Shared q-grams are therefore counted
in overlapping diagonal bands with a sliding window, and only passages that reach this threshold
are aligned. The filter has no false negatives. The benchmark is broadcast in blocks of bounded
size, so the search never shuffles documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    monotonically_increasing_id,
    struct,
)

from ledgerlift.errors import InvalidArgument
from ledgerlift.llm.arrays import hash_ngrams, expand_ranges, find_runs, slice_by_weight
from ledgerlift.llm.folding import Alphabet, NormalisedTexts
from ledgerlift.llm.frames import skew_aware_join, require_positive
from ledgerlift.llm.workers import (
    rebatch_by_bytes,
    decode_utf8,
    map_batches,
    encode_utf8,
)
from ledgerlift.sources.scratch import ScratchCopy, materialize

_ALPHABET = Alphabet(
    lambda character: character.lower() if character.isalnum() else " "
)
_HITS_PER_BATCH = 1_000_000
_BANDS_PER_BATCH = 4096
# Long items are indexed in overlapping sections of this many passage lengths.
_PASSAGES_PER_SECTION = 4
_OUT_OF_BOUNDS_CODE = np.uint32(2**32 - 1)
_MATCH_SCHEMA = (
    "doc_id long, item_id long, passage long, start long, end long, edits int"
)


@dataclass(frozen=True)
class LeakRule:
    """Leak matching criteria. Case is ignored and non-alphanumeric runs collapse to one space.

    A passage is any `passage_chars` consecutive characters of an item, about 13 words by default.
    Shorter items form a single passage, and items under `min_chars` are too short to be evidence.
    A passage leaks if it occurs with at most `error_rate` edits per character. The edit count must
    also be below the passage's number of disjoint q-grams, as the lemma requires.
    """

    passage_chars: int = 80
    error_rate: float = 0.1
    q: int = 8
    min_chars: int = 20

    def __post_init__(self):
        if not (
            0 < self.q <= self.min_chars <= self.passage_chars
            and 0 <= self.error_rate < 0.5
        ):
            raise InvalidArgument(
                "need 0 < q <= min_chars <= passage_chars, 0 <= error_rate < 0.5"
            )

    def edit_budget(self, num_chars: np.ndarray | int) -> np.ndarray:
        return np.minimum(
            np.int64(num_chars * self.error_rate + 1e-9), num_chars // self.q - 1
        )

    def passages(self, item: str) -> list[str]:
        """Return all distinct passages of an item."""
        return self.sections(item, self.passage_chars)

    def sections(self, item: str, max_chars: int) -> list[str]:
        """Return distinct sections of up to `max_chars`, overlapping so each passage fits in one."""
        if len(item) < self.min_chars:
            return []
        last_start = max(len(item) - self.passage_chars, 0)
        starts = range(0, last_start + 1, max_chars - self.passage_chars + 1)
        return list(dict.fromkeys(item[start : start + max_chars] for start in starts))


class _PassageIndex:
    """Inverted q-gram index over a block of sections.

    Passages are identified by their offset in the sections' concatenated code points.
    """

    def __init__(self, sections: list[str], rule: LeakRule):
        self._q, self._chars = rule.q, rule.passage_chars
        self._span = _PASSAGES_PER_SECTION * self._chars
        self._half_band = int(rule.edit_budget(self._chars)) + 1
        self._codes = np.array(sections, f"<U{self._span}").view("<u4")
        sizes = np.array([len(section) for section in sections], np.int64)
        self._lengths = np.minimum(sizes, self._chars)
        self._last_starts = sizes - self._lengths
        self._budgets = rule.edit_budget(self._lengths)
        self._needed = self._lengths + 1 - rule.q * (self._budgets + 1)

        _, positions = expand_ranges(
            np.arange(len(sections)) * self._span, sizes - rule.q + 1
        )
        hashes = hash_ngrams(self._codes, rule.q)[positions]
        order = np.argsort(hashes)
        self._section, self._offset = np.divmod(
            positions[order].astype(np.int32), self._span
        )
        self._starts, self._ends = find_runs(hashes[order])
        self._hashes = hashes[order][self._starts]
        # A sparse lookup table of hash prefixes quickly rejects most of a text's q-grams.
        self._shift = 60 - len(self._hashes).bit_length()
        self._occupied = np.zeros(2 ** (64 - self._shift), bool)
        self._occupied[self._hashes >> self._shift] = True

    def occurrences(self, texts: NormalisedTexts) -> Iterator[tuple]:
        """Yield arrays of text index, section index, passage hash, first and last position, edits."""
        for candidates in self._candidates(texts):
            for start in range(0, len(candidates[0]), _BANDS_PER_BATCH):
                chunk = slice(start, start + _BANDS_PER_BATCH)
                yield from self._verified(
                    texts, *(column[chunk] for column in candidates)
                )

    def _verified(
        self, texts: NormalisedTexts, *candidates: np.ndarray
    ) -> Iterator[tuple]:
        """Verify candidates by alignment, skipping groups whose overlap exceeds the edit budget."""
        text_idx, low, high, diagonal = candidates
        lengths = self._lengths[low // self._span]
        budgets = self._budgets[low // self._span]
        *_, edits = self._align(
            texts, text_idx, high, lengths - (high - low), diagonal + high - low
        )
        groups, positions = expand_ranges(low, (high - low + 1) * (edits <= budgets))
        for start in range(0, len(groups), _BANDS_PER_BATCH):
            chunk = slice(start, start + _BANDS_PER_BATCH)
            group, position = groups[chunk], positions[chunk]
            min_diagonal = diagonal[group] + position - low[group]
            first, last, edits = self._align(
                texts, text_idx[group], position, lengths[group], min_diagonal
            )
            passage_hashes = hash_ngrams(
                self._codes[position + np.arange(self._chars)[:, None]], self._chars
            )
            columns = (
                text_idx[group],
                position // self._span,
                passage_hashes[0].view("i8"),
                first,
                last,
                edits,
            )
            yield tuple(column[edits <= budgets[group]] for column in columns)

    def _candidates(self, texts: NormalisedTexts) -> Iterator[tuple]:
        """Find groups of neighbouring passages that each meet the q-gram threshold in one band.

        Yields arrays of text index, first and last passage offset, and the band's lowest diagonal
        for the first passage.
        """
        hashes = hash_ngrams(texts.codes, self._q)
        positions = (
            np.flatnonzero(
                self._occupied.take((hashes[1:] >> self._shift).view(np.int64))
            )
            + 1
        )
        qgram_idx = np.searchsorted(self._hashes, hashes[positions], "right") - 1
        is_match = self._hashes[qgram_idx] == hashes[positions]
        positions = positions[is_match]
        qgram_idx = qgram_idx[is_match]
        hit_counts = self._ends[qgram_idx] - self._starts[qgram_idx]

        # Add padding between texts so that no band includes hits from more than one.
        gap = 2 * (self._span + 2 * self._half_band)
        padded_bounds = texts.bounds + gap * np.arange(1, len(texts.bounds) + 1)
        positions = positions + gap * (texts.text_of(positions) + 1)
        bins_per_section = padded_bounds[-1] // self._half_band + 2
        for chunk in slice_by_weight(hit_counts, _HITS_PER_BATCH):
            chunk = slice(
                chunk.start,
                np.searchsorted(positions, positions[chunk.stop - 1] + gap // 2),
            )
            hit_idx, posting_idx = expand_ranges(
                self._starts[qgram_idx[chunk]], hit_counts[chunk]
            )
            offsets = self._offset[posting_idx]
            bins = (positions[chunk][hit_idx] - offsets) // self._half_band
            bins += self._section[posting_idx] * bins_per_section
            bins, offsets = np.divmod(np.sort(bins * self._span + offsets), self._span)

            # A band spans two adjacent bins, so one of them must hold at least half of its hits.
            starts, ends = find_runs(bins)
            dense_bins = bins[starts]
            dense_bins = dense_bins[
                2 * (ends - starts) >= self._needed[dense_bins // bins_per_section]
            ]
            bands = np.union1d(dense_bins - 1, dense_bins)
            starts = np.searchsorted(bins, bands)
            counts = np.searchsorted(bins, bands + 2) - starts
            section_idx, bin_idx = np.divmod(bands, bins_per_section)
            band_idx, hit_idx = expand_ranges(
                starts, counts * (counts >= self._needed[section_idx])
            )
            band_idx, low, high = self._slide(section_idx, band_idx, offsets[hit_idx])

            diagonal = bin_idx[band_idx] * self._half_band
            section_start = section_idx[band_idx] * self._span
            text_idx = np.searchsorted(padded_bounds - gap // 2, diagonal, "right") - 1
            yield text_idx, section_start + low, section_start + high, diagonal - gap * (
                text_idx + 1
            ) + low

    def _slide(
        self, section_by_band: np.ndarray, band_idx: np.ndarray, offsets: np.ndarray
    ) -> tuple:
        """Count each band's hits in a sliding window and group the passages that meet the threshold.

        Returns each group's band index and first and last passage start.
        """
        hits = np.sort(band_idx * self._span + offsets)
        bands = band_idx[find_runs(band_idx)[0]]
        range_idx, start = expand_ranges(
            np.zeros_like(bands), self._last_starts[section_by_band[bands]] + 1
        )
        band_idx = bands[range_idx]
        section_idx = section_by_band[band_idx]
        window_start = band_idx * self._span + start
        window_end = window_start + self._lengths[section_idx] - self._q
        counts = np.searchsorted(hits, window_end, "right") - np.searchsorted(
            hits, window_start
        )
        meets_threshold = counts >= self._needed[section_idx]
        band_idx = band_idx[meets_threshold]
        start = start[meets_threshold]
        run_starts, run_ends = find_runs(band_idx, start // max(self._chars // 2, 1))
        return band_idx[run_starts], start[run_starts], start[run_ends - 1]

    def _align(
        self,
        texts: NormalisedTexts,
        text_idx: np.ndarray,
        position: np.ndarray,
        lengths: np.ndarray,
        diagonal: np.ndarray,
    ) -> tuple:
        """Run a banded edit distance alignment of the pattern at each `position`.

        Returns the best match's first and last text position and its edit distance.
        """
        width = 2 * self._half_band
        text_positions = diagonal + np.arange(self._chars + width)[:, None]
        in_bounds = (text_positions >= texts.bounds[text_idx]) & (
            text_positions < texts.bounds[text_idx + 1] - 1
        )
        window = np.where(
            in_bounds,
            texts.codes.take(text_positions, mode="clip"),
            _OUT_OF_BOUNDS_CODE,
        )
        pattern = self._codes.take(
            position + np.arange(self._chars)[:, None], mode="clip"
        )

        # Each DP cell stores edits * `width` plus the band offset at which its alignment started.
        band_offsets = np.arange(width, dtype=np.int32)[:, None]
        dp_row = np.repeat(band_offsets, len(text_idx), axis=1)
        final_row = dp_row.copy()
        for row in range(self._chars):
            next_row = dp_row + np.int32(width) * (
                window[row : row + width] != pattern[row]
            )
            np.minimum(next_row[:-1], dp_row[1:] + width, out=next_row[:-1])
            dp_row = (
                np.minimum.accumulate(next_row - band_offsets * width)
                + band_offsets * width
            )
            np.copyto(final_row, dp_row, where=lengths == row + 1)

        edits, start_offset = np.divmod(final_row.min(axis=0), width)
        first = np.maximum(diagonal + start_offset, texts.bounds[text_idx])
        last = (
            np.minimum(
                diagonal + lengths + final_row.argmin(axis=0),
                texts.bounds[text_idx + 1] - 1,
            )
            - 1
        )
        return first, last, edits


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_passages: int = 20_000,
) -> DataFrame:
    """Return one row per (`doc_id`, `item_id`) where the document contains a passage of the item.

    `start` and `end` span all matches, as code point offsets in the original text. `passages` is
    the number of distinct passages matched, and `edits` is their minimum edit distance.

    Each broadcast block holds at most `block_passages` passage lengths of text, and the documents
    are scanned once per block. Null and empty texts never match. Rows with the same id, including
    null, count as one document or item. Columns other than the ids and `text` are ignored.
    """
    require_positive(block_passages=block_passages)
    texts_df = docs.select(col("doc_id").cast("long"), encode_utf8().alias("text"))
    match_dfs = [
        _find_block_matches(texts_df, block, rule)
        for block in _iter_benchmark_blocks(benchmark, rule, block_passages)
    ]
    per_passage = reduce(DataFrame.union, match_dfs).groupBy(
        "doc_id", "item_id", "passage"
    )
    span_aggs = [F.min("start").alias("start"), F.max("end").alias("end")]
    min_edits = F.min("edits").alias("edits")
    per_item = per_passage.agg(*span_aggs, min_edits).groupBy("doc_id", "item_id")
    return per_item.agg(*span_aggs, count("*").alias("passages"), min_edits)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_passages: int = 20_000,
) -> DataFrame:
    """Drop rows whose `doc_id` is reported by `find_leaks`, preserving all columns."""
    # Wrap the id in a struct to make the join null-safe.
    join_key = struct(col("doc_id").cast("long").alias("id")).alias("document")
    contaminated_df = (
        find_leaks(docs, benchmark, rule, block_passages).select(join_key).distinct()
    )
    return skew_aware_join(
        docs, join_key, materialize(contaminated_df), "left_anti"
    ).select("row.*")


def _iter_benchmark_blocks(
    benchmark: DataFrame, rule: LeakRule, block_passages: int
) -> Iterator[pa.Table]:
    """Yield one or more blocks of sections, each at most `block_passages` passage lengths in size."""
    passages_per_section = min(block_passages, _PASSAGES_PER_SECTION)
    block_size = block_passages // passages_per_section
    section_chars = passages_per_section * rule.passage_chars

    def split_into_sections(batch: pa.RecordBatch) -> Iterator[list]:
        items = NormalisedTexts(decode_utf8(batch["text"]), _ALPHABET).strings()
        yield [batch["item_id"], [rule.sections(item, section_chars) for item in items]]

    items_df = benchmark.select(
        col("item_id").cast("long"), encode_utf8().alias("text")
    ).distinct()
    sections_df = map_batches(
        items_df,
        split_into_sections,
        "item_id long, sections array<string>",
        rebatch_by_bytes(),
    )
    sections_df = sections_df.select("item_id", explode("sections").alias("text"))
    numbered_df = sections_df.withColumn("number", monotonically_increasing_id())
    with ScratchCopy(numbered_df, count=count("*")) as checkpoint:
        remaining_df = checkpoint.rows
        for _ in range(0, max(checkpoint.metrics["count"], 1), block_size):
            block = remaining_df.orderBy("number").limit(block_size).toArrow()
            yield block
            remaining_df = checkpoint.rows.filter(
                col("number") > max(block["number"].to_pylist(), default=0)
            )


def _find_block_matches(
    texts_df: DataFrame, block: pa.Table, rule: LeakRule
) -> DataFrame:
    """Find a block's passage matches, materializing them so the broadcast index can be released."""
    block_item_ids = block["item_id"].combine_chunks()
    sc = texts_df.sparkSession.sparkContext
    broadcast_index = sc.broadcast(
        (_PassageIndex(block["text"].to_pylist(), rule), block_item_ids)
    )

    def search_batch(batch: pa.RecordBatch) -> Iterator[list]:
        index, item_ids = broadcast_index.value
        normalised = NormalisedTexts(decode_utf8(batch["text"]), _ALPHABET)
        for (
            text_idx,
            section_idx,
            passage_hash,
            first,
            last,
            edits,
        ) in index.occurrences(normalised):
            ids = [
                batch["doc_id"].take(text_idx),
                item_ids.take(section_idx),
                passage_hash,
            ]
            yield [
                *ids,
                normalised.original(first),
                normalised.original(last) + 1,
                edits,
            ]

    try:
        return materialize(
            map_batches(texts_df, search_batch, _MATCH_SCHEMA, rebatch_by_bytes())
        )
    finally:
        broadcast_index.destroy()
