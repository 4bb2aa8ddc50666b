"""An inverted index that counts and lists the earlier documents containing each excerpt shingle.

Excerpts are split into blocks of consecutive documents. Each block counts its shingles, the counts
are accumulated across blocks, and each block then ranks its own postings. A shingle therefore needs
one count per block, however common it is. Entries are shuffled as one array per block and hash
bucket.
"""

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod

from ledgerlift.llm.arrays import expand_ranges, find_runs
from ledgerlift.llm.compact_windows import Shingles
from ledgerlift.llm.prefix_filter import in_repetitive_passage, probes
from ledgerlift.llm.workers import decode_utf8, columns_to_numpy
from ledgerlift.operators.sizing import target_task_count
from ledgerlift.sources.shipping import ship_library

# The first rank of each batch of postings. Batches grow geometrically.
BATCH_STARTS = (0, *(16 * 64**step for step in range(10)))

_EXCERPTS_PER_BLOCK = 1024
_EXCERPTS_PER_BUCKET = 4 * _EXCERPTS_PER_BLOCK
# Counts are pairs: all documents with the shingle, and those where it is `in_repetitive_passage`.
_COUNTS_DTYPE = np.dtype(("<i8", 2))
_HOLDER_COUNTS_DTYPE = np.dtype([("signature", "<i8"), ("holders", "<u2", 2)])
_CUMULATIVE_COUNTS_DTYPE = np.dtype([("before", _COUNTS_DTYPE), ("recurs", "?")])
_POSTING_DTYPE = np.dtype(
    [("signature", "<i8"), ("source_doc_id", "<i8"), ("source_tile", "<i8")]
)


class Excerpts:
    """A batch of `doc_id`, `tile`, `text` from offset `origin`, and already matched `spans`."""

    def __init__(
        self, rows: pa.RecordBatch, shingle_words: int, width: int, similarity: float
    ):
        self.rows = rows
        self.width = width
        self.similarity = similarity
        self.doc_id, self.tile, self.origin = columns_to_numpy(
            rows, "doc_id", "tile", "origin"
        )
        self.shingles = Shingles(decode_utf8(rows["text"]), shingle_words)
        self.signatures = self.shingles.hashes.view(np.int64)
        self.sizes = self.shingles.ends - self.shingles.bounds[:-1]
        self.row, self.at = expand_ranges(self.shingles.bounds[:-1], self.sizes)

    @cached_property
    def counts(self) -> np.ndarray:
        """Both counts of earlier documents per shingle, as written by `build_ranked_postings`."""
        counts = np.zeros((2, len(self.signatures)), np.int64)
        counts[:, self.at] = _deserialise_chunks(self.rows["counts"], _COUNTS_DTYPE).T
        return counts

    def passages(self) -> np.ndarray:
        """Return the index of the first shingle of each passage."""
        return expand_ranges(
            self.shingles.bounds[:-1], np.maximum(self.sizes - self.width + 1, 0)
        )[1]

    def stretches(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        """Map shingle ranges `first` to `last` to excerpt rows and document start/end offsets."""
        (start, end), row = self.shingles.span(first, last), self.shingles.text_of(
            first
        )
        return row, start + self.origin[row], end + self.origin[row]

    def reach(self) -> np.ndarray:
        """Return, per shingle, the largest exclusive end of any span starting at or before it."""
        row, start, end = self.stretches(self.at, self.at)
        span_row = (
            pc.list_parent_indices(self.rows["spans"]).to_numpy().astype(np.int64)
        )
        low, high = (
            bound.to_numpy() for bound in self.rows["spans"].flatten().flatten()
        )
        low = np.searchsorted((row << 32) + start, (span_row << 32) + low)
        high = np.searchsorted((row << 32) + end, (span_row << 32) + high, "right")
        span_ends = np.zeros(len(self.signatures), np.int64)
        np.maximum.at(
            span_ends, self.at[low[low < high]], self.at[high[low < high] - 1] + 1
        )
        return np.maximum.accumulate(span_ends)

    def probes(self) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Return runs of passages that may still match a source, with the shingles to look up."""
        (prior_counts, repetitive_counts), match_params = self.counts, (
            self.width,
            self.similarity,
        )
        return probes(
            self.signatures,
            prior_counts,
            self.reach(),
            *match_params,
            repetitive_counts,
            self.passages(),
        )


ExcerptReader = Callable[[pa.RecordBatch], Excerpts]


def assign_blocks(excerpts_df: DataFrame) -> DataFrame:
    """Add a `block` id that increases with `doc_id`. The result must be materialised before use."""
    sorted_df = excerpts_df.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    numbered_df = sorted_df.withColumn("block", monotonically_increasing_id())
    first_id = F.min("block").over(Window.partitionBy("doc_id"))
    return numbered_df.withColumn("block", first_id - first_id % _EXCERPTS_PER_BLOCK)


def compute_bucket_count(blocks_df: DataFrame) -> int:
    """Return a bucket count that limits each hash bucket to a few blocks' worth of shingles."""
    return max(
        target_task_count(blocks_df.sparkSession),
        blocks_df.count() // _EXCERPTS_PER_BUCKET,
    )


def compute_cumulative_counts(
    blocks_df: DataFrame, reader: ExcerptReader, num_buckets: int
) -> DataFrame:
    """Count each shingle's documents in earlier blocks and flag whether it recurs in later ones.

    Returns one row per block and bucket.
    """

    def count_shingles(rows: pa.Table) -> pa.Table:
        block = _ShingleBlock(rows, reader, num_buckets)
        entries = np.empty(len(block.signatures), _HOLDER_COUNTS_DTYPE)
        entries["signature"] = block.signatures
        entries["holders"] = np.add.reduceat(block.holds, block.first_holding)
        packed = _pack_by_key(entries, bucket=block.bucket)
        return packed.append_column("block", pa.repeat(rows["block"][0], len(packed)))

    def accumulate_counts(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block")
        entries = _deserialise_chunks(rows["entries"], _HOLDER_COUNTS_DTYPE)
        order = np.argsort(entries["signature"], kind="stable")
        ordered = entries.take(order)
        cumulative = np.ones(len(entries), _CUMULATIVE_COUNTS_DTYPE)
        cumulative["before"][order] = _exclusive_cumsum_by_key(
            ordered["holders"], ordered["signature"]
        )
        cumulative["recurs"][order[find_runs(ordered["signature"])[1] - 1]] = False
        sizes = (
            pc.binary_length(rows["entries"]).to_numpy()
            // _HOLDER_COUNTS_DTYPE.itemsize
        )
        return rows.set_column(1, "entries", _serialise_chunks(cumulative, sizes))

    ship_library(blocks_df.sparkSession)
    schema = "bucket long, entries binary, block long"
    counts_df = blocks_df.groupBy("block").applyInArrow(count_shingles, schema)
    return counts_df.groupBy("bucket").applyInArrow(accumulate_counts, schema)


def build_ranked_postings(
    blocks_df: DataFrame,
    cumulative_df: DataFrame,
    reader: ExcerptReader,
    num_buckets: int,
) -> DataFrame:
    """Build pending excerpts and ranked postings in a single pass over the excerpts.

    Rows with `counts` are excerpts that may still match a source. Rows with a `batch` hold the
    postings of shared shingles for `look_up_postings`. Postings in repetitive passages are also
    indexed under the bitwise complement of their hash.
    """

    def rank_block(rows: pa.Table, cumulative: pa.Table) -> pa.Table:
        block = _ShingleBlock(rows, reader, num_buckets)
        excerpts = block.excerpts
        cumulative = _deserialise_chunks(
            cumulative.sort_by("bucket")["entries"], _CUMULATIVE_COUNTS_DTYPE
        )
        cumulative = cumulative.take(
            _invert_permutation(np.argsort(block.bucket, kind="stable"))[block.shingle]
        )
        ranks = cumulative["before"] + _exclusive_cumsum_by_key(
            block.holds, block.shingle
        )
        counts = ranks.take(block.holding[_invert_permutation(block.order)], axis=0)
        excerpts.rows = excerpts.rows.append_column(
            "counts", _serialise_chunks(counts, excerpts.sizes)
        )
        probe_rows = excerpts.shingles.text_of(
            [first for first, *_ in excerpts.probes()]
        )
        pending = pa.table(excerpts.rows.take(np.unique(probe_rows))).drop_columns(
            "block"
        )

        # Skip the last document containing each shingle, since no later document looks it up.
        has_later_doc = cumulative["recurs"] | (np.diff(block.shingle, append=-1) == 0)
        unique_idx = find_runs(block.holding, block.row)[0]
        unique_idx = unique_idx[has_later_doc[block.holding[unique_idx]]]
        idx, is_repetitive = np.nonzero(block.holds[block.holding[unique_idx]])
        pair_idx = block.holding[unique_idx[idx]]
        row = block.row[unique_idx[idx]]
        signature = block.signatures[block.shingle[pair_idx]]
        entries = np.empty(len(idx), _POSTING_DTYPE)
        entries["signature"] = np.where(is_repetitive, ~signature, signature)
        entries["source_doc_id"], entries["source_tile"] = (
            excerpts.doc_id[row],
            excerpts.tile[row],
        )
        batch = (
            np.searchsorted(BATCH_STARTS, ranks[pair_idx, is_repetitive], "right") - 1
        )
        postings = _pack_by_key(
            entries, batch=batch, bucket=entries["signature"] % num_buckets
        )
        return pa.concat_tables([pending, postings], promote_options="default")

    columns = [f"{name} {dtype}" for name, dtype in blocks_df.drop("block").dtypes]
    schema = ", ".join(
        [*columns, "counts binary, batch long, bucket long, entries binary"]
    )
    return (
        blocks_df.groupBy("block")
        .cogroup(cumulative_df.groupBy("block"))
        .applyInArrow(rank_block, schema)
    )


def look_up_postings(
    probes_df: DataFrame, ranked_df: DataFrame, batch: int, num_buckets: int
) -> DataFrame:
    """Look up `source_doc_id` and `source_tile` for each probed `signature` within one batch."""

    def filter_postings(postings: pa.Table, lookup_keys: pa.Table) -> pa.Table:
        entries = _deserialise_chunks(postings["entries"], _POSTING_DTYPE)
        table = pa.table({name: entries[name] for name in _POSTING_DTYPE.names})
        return table.filter(
            pc.is_in(table["signature"], lookup_keys["signature"].combine_chunks())
        )

    bucket = pmod("signature", lit(num_buckets)).alias("bucket")
    grouped_keys = (
        probes_df.select("signature")
        .distinct()
        .select("signature", bucket)
        .groupBy("bucket")
    )
    grouped_postings = (
        ranked_df.filter(col("batch") == batch)
        .select("bucket", "entries")
        .groupBy("bucket")
    )
    schema = ", ".join(f"{name} long" for name in _POSTING_DTYPE.names)
    return grouped_postings.cogroup(grouped_keys).applyInArrow(filter_postings, schema)


class _ShingleBlock:
    """A block's shingle occurrences, sorted by hash and position using the permutation `order`.

    For each occurrence, `row` indexes its excerpt and `holding` its (shingle, document) pair.
    For each pair, `shingle` indexes `signatures` and `holds` is its contribution to the two counts.
    """

    def __init__(self, rows: pa.Table, reader: ExcerptReader, num_buckets: int):
        self.excerpts = excerpts = reader(
            pa.concat_batches(rows.sort_by("doc_id").to_batches())
        )
        self.order = np.argsort(excerpts.signatures[excerpts.at], kind="stable")
        self.row, positions = excerpts.row[self.order], excerpts.at[self.order]
        signature = excerpts.signatures[positions]
        starts, ends = find_runs(signature, excerpts.doc_id[self.row])
        self.holding = np.repeat(np.arange(len(starts)), ends - starts)
        self.holds = np.tile(np.array([1, 0], np.uint16), (len(starts), 1))
        is_repetitive = in_repetitive_passage(
            excerpts.shingles, positions, excerpts.width
        )
        self.holds[self.holding[is_repetitive], 1] = 1
        self.first_holding, ends = find_runs(signature[starts])
        self.shingle = np.repeat(np.arange(len(ends)), ends - self.first_holding)
        self.signatures = signature[starts[self.first_holding]]
        self.bucket = self.signatures % num_buckets


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(order))
    return inverse


def _exclusive_cumsum_by_key(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the exclusive cumulative sum of `values` within each run of equal keys."""
    (starts, ends), sums = (
        find_runs(keys),
        np.cumsum(values, axis=0, dtype=np.int64) - values,
    )
    return sums - np.repeat(sums[starts], ends - starts, axis=0)


def _pack_by_key(entries: np.ndarray, **keys: np.ndarray) -> pa.Table:
    """Serialise `entries` into one row per distinct key combination, preserving their order."""
    order = np.lexsort(list(keys.values()))
    starts, ends = find_runs(*(key[order] for key in keys.values()))
    columns = {name: key[order[starts]] for name, key in keys.items()}
    return pa.table(
        {**columns, "entries": _serialise_chunks(entries.take(order), ends - starts)}
    )


def _serialise_chunks(entries: np.ndarray, sizes: np.ndarray) -> pa.Array:
    ends = np.cumsum(sizes)
    return pa.array(
        [entries[a:b].tobytes() for a, b in zip(ends - sizes, ends)], pa.binary()
    )


def _deserialise_chunks(chunks: pa.Array, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(chunks.to_pylist()), dtype)
