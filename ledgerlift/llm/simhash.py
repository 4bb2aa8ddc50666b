"""SimHash near-duplicate detection using the pigeonring principle (Qin and Xiao, 2018).

Split a fingerprint into m segments on a ring. If two fingerprints differ in at most d bits, some
segment starts a chain whose first l segments differ in at most l*d/m bits, for every l. Most
segments of such a chain are equal, and these form the shuffle key. Candidate pairs in each bucket
are pruned by the chain's prefix thresholds before the full Hamming distance check. There are no
false negatives.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from ledgerlift.errors import InvalidArgument
from ledgerlift.llm.arrays import expand_ranges, find_runs, slice_by_weight
from ledgerlift.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    contract_to_stars,
)
from ledgerlift.llm.frames import skew_aware_join, require_positive
from ledgerlift.llm.workers import (
    rebatch_by_bytes,
    map_batches,
    columns_to_numpy,
    encode_utf8,
    rebatch_by_group,
)
from ledgerlift.operators.skew import join_dimension
from ledgerlift.sources.scratch import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 65_535
_PAIRS_PER_BATCH = 500_000
_LARGE_BUCKET_THRESHOLD = 256


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the bitwise majority of the shingles' XXH64 hashes as a signed 64-bit integer.

    ASCII letters are lower-cased and words are split on ASCII whitespace. Text shorter than
    `shingle_words` forms a single shingle, and text with no words returns 0.
    """
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


class Pigeonring:
    """Pigeonring chains over the selected bits of a fingerprint, and the probes that index them.

    A probe combines a chain's starting segment with one choice of the segments that its thresholds
    allow to differ. Its bucket key is the fingerprint masked to the remaining segments.
    """

    def __init__(self, max_distance: int, segments: int, bit_mask: int = -1):
        if not 0 <= max_distance < segments <= 16:
            raise InvalidArgument("need 0 <= max_distance < segments <= 16")
        self.distance = max_distance
        self.segments = segments
        single_bits = np.left_shift(
            1, [bit for bit in range(64) if bit_mask >> bit & 1]
        )
        masks = np.array(
            [segment.sum() for segment in np.array_split(single_bits, segments)]
        )
        self._budgets = np.arange(1, segments + 1) * max_distance // segments

        choices = [
            np.isin(range(segments), idx)
            for idx in combinations(range(segments), max_distance)
        ]
        viable = [
            differs for differs in choices if (differs.cumsum() <= self._budgets).all()
        ]
        chains = [np.roll(masks, -start) for start in range(segments)]
        self.key_masks = np.array(
            [chain[~differs].sum() for chain in chains for differs in viable]
        )
        self._prefix_masks = np.repeat(np.cumsum(chains, axis=1), len(viable), axis=0)

    def links(self, probes: np.ndarray, fingerprints: np.ndarray) -> Iterator[tuple]:
        """Yield star graph edges connecting near-duplicates. Input must be sorted by bucket.

        Oversized buckets are re-indexed on a ring of only the bits that vary within the bucket.
        """
        starts, ends = find_runs(probes, fingerprints & self.key_masks[probes])
        is_oversized = ends - starts > max(_LARGE_BUCKET_THRESHOLD, 2**self.segments)
        for start, end in zip(starts[is_oversized], ends[is_oversized]):
            yield self._refine(fingerprints[start:end])

        rows = np.arange(len(fingerprints))
        pair_counts = np.maximum(
            np.repeat(np.where(is_oversized, 0, ends), ends - starts) - rows - 1, 0
        )
        for chunk in slice_by_weight(pair_counts, _PAIRS_PER_BATCH):
            left, right = expand_ranges(rows[chunk] + 1, pair_counts[chunk])
            yield self._verify(
                probes[chunk][left], fingerprints[chunk][left], fingerprints[right]
            )

    def _refine(self, fingerprints: np.ndarray) -> tuple:
        varying_bits = int(np.bitwise_or.reduce(fingerprints ^ fingerprints[0]))
        inner_ring = Pigeonring(self.distance, self.segments, varying_bits)
        edges = (fingerprints[:0], fingerprints[:0])
        for probe, mask in enumerate(inner_ring.key_masks):
            new_edges = inner_ring.links(
                np.full(len(fingerprints), probe),
                fingerprints[np.argsort(fingerprints & mask)],
            )
            edges = contract_to_stars(*map(np.concatenate, zip(edges, *new_edges)))
        return edges

    def _verify(self, probes: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple:
        for prefix_idx, threshold in enumerate(self._budgets[:-1]):
            viable = (
                _bit_count((left ^ right) & self._prefix_masks[probes, prefix_idx])
                <= threshold
            )
            probes = probes[viable]
            left = left[viable]
            right = right[viable]
        is_match = _bit_count(left ^ right) <= self.distance
        return contract_to_stars(left[is_match], right[is_match])


def fingerprint_components(
    fingerprints: DataFrame, max_distance: int = 2, segments: int = 6
) -> DataFrame:
    """Return the component `root` of each distinct `fingerprint` connected to a smaller one.

    Fingerprints in a bucket are distinct and equal in all but `max_distance` segments, so with
    the defaults a bucket holds at most 2^22 of them, regardless of the corpus.
    """
    ring = Pigeonring(max_distance, segments)
    masks = ring.key_masks.tolist()
    key = col("fingerprint").bitwiseAND(lit(masks).cast("array<long>")[col("probe")])
    buckets_df = (
        fingerprints.select(
            explode(lit([*range(len(masks))])).alias("probe"), "fingerprint"
        )
        .repartition(key)
        .sortWithinPartitions(key, "probe")
        .withColumn("key", key)
    )
    edges_df = map_batches(
        buckets_df,
        lambda batch: ring.links(*columns_to_numpy(batch, "probe", "fingerprint")),
        EDGE_SCHEMA,
        rebatch_by_group("key", "probe"),
    )
    return connected_components(edges_df).withColumnRenamed("node", "fingerprint")


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, segments: int = 6
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's smallest id).

    Fingerprints within Hamming distance `max_distance` are connected; `segments` only affects
    performance. Null and empty texts have fingerprint 0 and are matched like any other. Duplicate
    rows each get a result. Rows with a null id are matched too, but `component_id` is null only if
    the component has no other id. Columns other than `doc_id` and `text` are ignored.
    """
    components_df = _assign_components(docs, shingle_words, max_distance, segments)
    return components_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, segments: int = 6
) -> DataFrame:
    """Keep one row with the smallest id from each of the `simhash_groups`, with all its columns."""
    components_df = _assign_components(docs, shingle_words, max_distance, segments)
    candidates_by_root = components_df.filter(
        col("doc_id").eqNullSafe(col("component_id"))
    ).groupBy("root")
    canonical_df = candidates_by_root.agg(
        F.min("doc_id").alias("doc_id"), F.min("content").alias("content")
    )
    canonical_df = materialize(canonical_df.select(_document_key(col("content"))))
    matched_df = skew_aware_join(
        docs, _document_key(xxhash64("text")), canonical_df, "left_semi"
    )
    # Break ties on id and text using the remaining columns.
    tiebreaker = to_json(col("row").dropFields("text"))
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy(tiebreaker))
    return matched_df.withColumn("copy", row_number).filter("copy = 1").select("row.*")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, segments: int
) -> DataFrame:
    require_positive(shingle_words=shingle_words)

    def hash_batch(batch: pa.RecordBatch) -> Iterator[list]:
        fingerprints = [
            compute_simhash(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        yield [batch["doc_id"], batch["content"], fingerprints]

    texts_df = docs.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("content"),
        encode_utf8().alias("text"),
    )
    schema = "doc_id long, content long, fingerprint long"
    hashed_df = materialize(
        map_batches(texts_df, hash_batch, schema, rebatch_by_bytes(limit=4 * 2**20))
    )
    distinct_df = hashed_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("rows")
    )
    roots_df = fingerprint_components(distinct_df, max_distance, segments)
    root = coalesce("root", "fingerprint")
    members_df = materialize(
        distinct_df.join(roots_df, "fingerprint", "left").withColumn("root", root)
    )
    components_df = members_df.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.sum("rows").alias("rows")
    )
    components_df = components_df.filter("rows > 1").drop("rows")
    lookup_df = materialize(
        join_dimension(members_df.select("fingerprint", "root"), components_df, "root")
    )
    return join_dimension(hashed_df, lookup_df, "fingerprint", "left").withColumns(
        {"root": root, "component_id": coalesce("component_id", "doc_id")}
    )


def _document_key(content_hash: Column) -> Column:
    return concat_ws(":", col("doc_id").cast("long"), content_hash).alias("identity")


def _bit_count(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))
