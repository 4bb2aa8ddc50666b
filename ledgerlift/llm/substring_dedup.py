"""Exact and near-duplicate passage detection across documents.

1. Compute MinHash LSH band signatures, using compact windows to group each document's passages.
2. Pair each group whose signature appears in other documents with that signature's first
   occurrence, so a passage shared by a million documents yields only a million candidate pairs.
3. Fetch the text of the paired spans and verify every passage in them by Jaccard similarity.
4. Two later occurrences that are closer to each other than to the first share shingles it lacks.
   Compute new signatures from the MinHashes of only those novel shingles, then pair and verify
   again.
5. Group by content hash the passages that are still unmatched but share enough shingles with
   earlier documents. Compare the first of each group with earlier occurrences of its rarest
   shingles, in growing batches, until a source is found or the postings are exhausted. This way no
   exact duplicate is missed, and no number of dissimilar candidates can mask a source.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    floor,
    length,
    lit,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from ledgerlift.errors import InvalidArgument
from ledgerlift.llm.arrays import hash_ngrams, splitmix64_mix, expand_ranges, find_runs
from ledgerlift.llm.compact_windows import (
    Shingles,
    compute_band_signatures,
    compute_novel_minhashes,
)
from ledgerlift.llm.frames import skew_aware_join, replace_spans, require_positive
from ledgerlift.llm.shingle_holders import (
    BATCH_STARTS,
    Excerpts,
    compute_bucket_count,
    compute_cumulative_counts,
    look_up_postings,
    assign_blocks,
    build_ranked_postings,
)
from ledgerlift.llm.workers import (
    Batches,
    rebatch_by_bytes,
    decode_utf8,
    map_batches,
    columns_to_numpy,
    encode_utf8,
)
from ledgerlift.operators.hot_keys import find_hot_keys
from ledgerlift.operators.sizing import target_task_count
from ledgerlift.operators.skew import join_dimension
from ledgerlift.sources.scratch import ScratchCopy, materialize

# Spans are fetched and paired by the tile in which they start, which bounds their length.
_TILE_CHARS = 2048
_PASSAGES_PER_BATCH = 10_000
_PROBE_SCHEMA = (
    "signature long, earlier long, doc_id long, tile long, start int, end int"
)
_SIGNATURE_SCHEMA = "signature long, doc_id long, start int, chars int"
_OUTCOME_SCHEMA = (
    f"kind int, {_SIGNATURE_SCHEMA}, source_doc_id long, similarity double"
)
# Verification outcomes: a similar span, a span with no exact match, a MinHash of novel shingles.
_SIMILAR, _REST, _NOVELTY = range(3)
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class RepeatRule:
    """Criteria for duplicate passages. Words are split on whitespace, and case is ignored.

    A passage of `min_words` words is a duplicate if its shingle set has a Jaccard similarity of at
    least `similarity` with that of a passage in a document with a smaller id. Exact duplicates are
    always found. Near duplicates are found if all MinHashes in one band match. With the defaults,
    that has a probability of 0.95 for a single passage at the threshold, and higher for a longer
    span, regardless of how many other documents share the band.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 3
    hashes_per_band: int = 2

    def __post_init__(self):
        require_positive(**vars(self))
        if self.shingle_words > self.min_words or self.similarity > 1:
            raise InvalidArgument("need shingle_words <= min_words and similarity <= 1")

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.min_words - self.shingle_words + 1


def find_repeats(docs: DataFrame, rule: RepeatRule = RepeatRule()) -> DataFrame:
    """Return the spans of `doc_id` that duplicate text in `source_doc_id`.

    `start` and `end` are code point offsets, and the source always has the smaller id. Overlapping
    passages with the same source are merged into one span with their minimum `similarity`. A
    duplicate passage is reported with a source but not with every possible one, so the output
    stays proportional to the input text. Null, empty and short texts are skipped, as are rows with
    a null id. Rows that share an id count as one document, which is never matched with itself.
    Columns other than `doc_id` and `text` are ignored.
    """
    texts = docs.select(
        col("doc_id").cast("long"), encode_utf8().alias("text")
    ).dropna()
    with _enable_shuffle_cleanup(docs.sparkSession):
        signatures = map_batches(
            texts,
            partial(_compute_signatures, rule),
            _SIGNATURE_SCHEMA,
            rebatch_by_bytes(),
        )
        with (
            _materialize_candidate_pairs(signatures) as pairs,
            ScratchCopy(_extract_excerpts(texts, pairs.rows)) as excerpts,
        ):
            first_pass = _verify_pairs(pairs.rows, excerpts.rows, rule, sign_rest=True)
        with (
            _materialize_candidate_pairs(
                _select_signatures(first_pass, _NOVELTY)
            ) as pairs,
            ScratchCopy(
                _extract_excerpts(texts, _select_required_spans(first_pass, pairs.rows))
            ) as excerpts,
        ):
            second_pass = _verify_pairs(
                pairs.rows, excerpts.rows, rule, sign_rest=False
            )
            remaining = excerpts.rows.select("place.*", "origin", "excerpt")
            duplicates = materialize(
                _find_exact_duplicates(_hash_whole_excerpts(remaining))
            )
            matches = _materialize_merged_spans(
                _select_similar(first_pass.union(second_pass))
            )
            excerpts_with_spans = _with_spans(
                _deduplicate_excerpts(remaining, duplicates), matches.union(duplicates)
            )
            unique_excerpts = ScratchCopy(assign_blocks(excerpts_with_spans))
        with unique_excerpts:
            return _merge_overlapping_spans(
                _add_missing_sources(unique_excerpts.rows, matches, duplicates, rule)
            )


def remove_repeats(docs: DataFrame, rule: RepeatRule = RepeatRule()) -> DataFrame:
    """Remove the spans reported by `find_repeats` from `text`, keeping all rows and columns."""
    spans = find_repeats(docs, rule).groupBy("doc_id")
    spans = spans.agg(collect_set(struct("start", "end")).alias("spans"))
    joined = skew_aware_join(docs, col("doc_id"), materialize(spans))
    text = replace_spans(col("row.text"), col("spans"), "")
    return joined.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup, unless the session already configures it.

    Spark then deletes each step's shuffle files once its output is written. Otherwise they would
    accumulate until the next garbage collection.
    """
    is_unset = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
    if is_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def _materialize_candidate_pairs(signatures: DataFrame) -> ScratchCopy:
    """Pair shared signatures with their first occurrence and materialize the pairs.

    The signatures stay in scratch storage only until the pairs are written.
    """
    with ScratchCopy(signatures) as stored:
        return ScratchCopy(_build_tile_pairs(_with_first_occurrence(stored.rows)))


def _verify_pairs(
    pairs: DataFrame, excerpts: DataFrame, rule: RepeatRule, sign_rest: bool
) -> DataFrame:
    """Run `_verify` on all candidate pairs and materialize the outcomes."""
    verify = partial(_verify, rule, sign_rest)
    return materialize(
        map_batches(
            _join_pair_texts(pairs, excerpts),
            verify,
            _OUTCOME_SCHEMA,
            rebatch_by_bytes(),
        )
    )


def _select_required_spans(outcomes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return every span that later steps read, so one scan of the texts can fetch them all."""
    start = col("start")
    span_columns = {"tile": floor(start / _TILE_CHARS), "end": start + col("chars")}
    remaining = _select_signatures(outcomes, _REST).withColumns(span_columns)
    return remaining.unionByName(pairs, allowMissingColumns=True)


def _hash_whole_excerpts(excerpts: DataFrame) -> DataFrame:
    content_hashes = excerpts.select(
        xxhash64("excerpt"), "doc_id", "origin", length("excerpt")
    )
    return content_hashes.toDF("signature", "doc_id", "start", "chars").filter(
        "chars > 0"
    )


def _find_exact_duplicates(content_hashes: DataFrame) -> DataFrame:
    """Return spans whose content occurs in an earlier document, with the earliest as the source."""
    duplicates = _with_first_occurrence(content_hashes).filter("source.doc_id < doc_id")
    return duplicates.selectExpr(
        "doc_id", "start", "chars", "source.doc_id AS source_doc_id", "1D AS similarity"
    )


def _deduplicate_excerpts(excerpts: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Deduplicate identical excerpts, keeping those from the earliest document."""
    duplicate_keys = duplicates.selectExpr("doc_id", "start AS origin", "chars")
    unique_excerpts = excerpts.withColumn("chars", length("excerpt")).join(
        duplicate_keys, duplicate_keys.columns, "left_anti"
    )
    return unique_excerpts.select(
        "doc_id", "tile", "origin", encode_utf8("excerpt").alias("text")
    )


def _with_spans(excerpts: DataFrame, matches: DataFrame) -> DataFrame:
    """Set `spans` to the already matched spans in and around each excerpt."""
    start = col("start")
    end = col("start") + col("chars")
    # Start one tile earlier because an excerpt can extend into the next tile.
    tiles = sequence(floor(start / _TILE_CHARS) - 1, floor(end / _TILE_CHARS))
    spans = matches.withColumn("tile", explode(tiles)).groupBy("doc_id", "tile")
    spans = spans.agg(collect_list(struct(start, end.alias("end"))).alias("spans"))
    joined = excerpts.drop("spans").join(spans, ["doc_id", "tile"], "left")
    return joined.withColumn("spans", coalesce("spans", array()))


def _add_missing_sources(
    unique_excerpts: DataFrame,
    matches: DataFrame,
    duplicates: DataFrame,
    rule: RepeatRule,
) -> DataFrame:
    """Add sources to `matches` for unmatched passages in `unique_excerpts` and their `duplicates`."""
    read_excerpts = partial(_read_excerpts, rule)
    num_buckets = compute_bucket_count(unique_excerpts)
    with ScratchCopy(
        compute_cumulative_counts(unique_excerpts, read_excerpts, num_buckets)
    ) as cumulative_counts:
        postings = ScratchCopy(
            build_ranked_postings(
                unique_excerpts, cumulative_counts.rows, read_excerpts, num_buckets
            )
        )
    with postings:
        pending = postings.rows.filter("counts IS NOT NULL").drop(
            "batch", "bucket", "entries"
        )
        content_hashes = map_batches(
            pending,
            partial(_hash_unmatched_passages, rule),
            _SIGNATURE_SCHEMA,
            rebatch_by_bytes(),
        )
        with ScratchCopy(content_hashes) as stored:
            matches = _materialize_merged_spans(
                matches.union(_find_exact_duplicates(stored.rows))
            )
        extra_matches = duplicates
        for batch_index, (batch_start, batch_end) in enumerate(pairwise(BATCH_STARTS)):
            excerpts = _with_spans(pending, matches.union(extra_matches))
            all_probes = map_batches(
                excerpts,
                partial(_generate_probes, rule),
                _PROBE_SCHEMA,
                rebatch_by_bytes(),
            )
            with ScratchCopy(
                all_probes.filter(col("earlier") > batch_start), most=F.max("earlier")
            ) as probes:
                if probes.metrics["most"] is None:
                    break
                candidates = look_up_postings(
                    probes.rows, postings.rows, batch_index, num_buckets
                )
                batch_matches = _verify_candidate_sources(
                    probes.rows, candidates, pending, unique_excerpts, rule
                )
                extra_matches = extra_matches.union(batch_matches)
                if probes.metrics["most"] <= batch_end:
                    break
                pending_keys = probes.rows.filter(col("earlier") > batch_end).select(
                    "doc_id", "tile"
                )
                pending = materialize(
                    pending.join(
                        pending_keys.distinct(), pending_keys.columns, "left_semi"
                    )
                )
    return _append_uncontained_spans(matches, extra_matches)


def _read_excerpts(rule: RepeatRule, batch: pa.RecordBatch) -> Excerpts:
    return Excerpts(batch, rule.shingle_words, rule.width, rule.similarity)


def _hash_unmatched_passages(rule: RepeatRule, batch: pa.RecordBatch) -> Iterator[list]:
    """Hash the unmatched passages whose shingles all occur in earlier documents."""
    excerpts = _read_excerpts(rule, batch)
    first = excerpts.passages()
    cumulative_unseen = np.append(0, np.cumsum(excerpts.counts[0] == 0))
    first = first[cumulative_unseen[first] == cumulative_unseen[first + rule.width]]
    first = first[excerpts.reach()[first] < first + rule.width]
    row, start, end = excerpts.stretches(first, first + rule.width - 1)
    content_hashes = splitmix64_mix(
        hash_ngrams(excerpts.shingles.hashes, rule.width)[first]
    )
    yield [content_hashes.view(np.int64), excerpts.doc_id[row], start, end - start]


def _generate_probes(rule: RepeatRule, batch: pa.RecordBatch) -> Iterator[list]:
    """Yield the shingle keys used to look up candidate sources for each span.

    Bitwise-inverted keys look up sources with repetitive text.
    """
    excerpts, probes = _read_excerpts(rule, batch), []
    keys = excerpts.signatures, ~excerpts.signatures
    for first, last, *probe_positions in excerpts.probes():
        for positions, key, prior_counts in zip(probe_positions, keys, excerpts.counts):
            probes.append(
                np.stack(
                    np.broadcast_arrays(
                        key[positions], prior_counts[positions], first, last
                    )
                )
            )
    if probes:
        key, prior_counts, first, last = np.hstack(probes)
        row, start, end = excerpts.stretches(first, last)
        yield [key, prior_counts, excerpts.doc_id[row], excerpts.tile[row], start, end]


def _verify_candidate_sources(
    probes: DataFrame,
    candidates: DataFrame,
    pending: DataFrame,
    unique_excerpts: DataFrame,
    rule: RepeatRule,
) -> DataFrame:
    """Return verified matches between probe spans and earlier excerpts that share their shingles."""

    def key_by_tile(excerpts: DataFrame) -> DataFrame:
        text = col("text").cast("string").alias("excerpt")
        return excerpts.select(_tile_key("doc_id", "tile"), "origin", text)

    with ScratchCopy(candidates) as sources:
        joined = join_dimension(probes, sources.rows, "signature").filter(
            "source_doc_id < doc_id"
        )
        joined = joined.groupBy("doc_id", "tile", "source_doc_id", "source_tile")
        pairs = ScratchCopy(
            joined.agg(F.min("start").alias("start"), F.max("end").alias("end"))
        )
    with pairs:
        # Pairs are small but expensive to verify, so data size must not determine parallelism.
        repartitioned = pairs.rows.repartition(target_task_count(probes.sparkSession))
        text_pairs = _join_pair_texts(
            repartitioned,
            key_by_tile(pending),
            whole_sources=key_by_tile(unique_excerpts),
        )
        verify = partial(_verify, rule, False)
        return materialize(
            _select_similar(
                map_batches(text_pairs, verify, _OUTCOME_SCHEMA, _rebatch_text_pairs)
            )
        )


def _append_uncontained_spans(
    matches: DataFrame, extra_matches: DataFrame
) -> DataFrame:
    """Append to `matches` the spans in `extra_matches` that no other span contains.

    One batch of postings can yield many sources for the same span.
    """
    combined = matches.withColumn("extra", lit(False)).union(
        extra_matches.withColumn("extra", lit(True))
    )
    sort_keys = "start", desc("chars"), "extra", "source_doc_id", "similarity"
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    end = col("start") + col("chars")
    is_contained = coalesce(end <= F.max(end).over(preceding_rows), lit(False))
    return (
        combined.withColumn("extra", col("extra") & is_contained)
        .filter("NOT extra")
        .drop("extra")
    )


def _materialize_merged_spans(passages: DataFrame) -> DataFrame:
    columns = "doc_id", "start", "end - start AS chars", "source_doc_id", "similarity"
    return materialize(_merge_overlapping_spans(passages).selectExpr(*columns))


def _rebatch_text_pairs(batches: Batches) -> Batches:
    return rebatch_by_bytes("source_text")(rebatch_by_bytes()(batches))


def _select_similar(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(col("kind") == _SIMILAR).drop("kind", "signature")


def _select_signatures(outcomes: DataFrame, kind: int) -> DataFrame:
    return outcomes.filter(col("kind") == kind).select(
        "signature", "doc_id", "start", "chars"
    )


def _compute_signatures(rule: RepeatRule, batch: pa.RecordBatch) -> Iterator[list]:
    shingles = Shingles(decode_utf8(batch["text"]), rule.shingle_words)
    for seed in range(0, rule.bands * rule.hashes_per_band, rule.hashes_per_band):
        seeds = range(seed, seed + rule.hashes_per_band)
        signature, first, last = compute_band_signatures(shingles, rule.width, seeds)
        start, end = shingles.span(first, last)
        yield [
            signature,
            batch["doc_id"].take(shingles.text_of(first)),
            start,
            end - start,
        ]


def _with_first_occurrence(signatures: DataFrame) -> DataFrame:
    """Keep signatures shared by multiple documents and add their first occurrence as `source`.

    Most signatures are rare and take one shuffle. The bounded set of hot keys is aggregated
    separately and broadcast back, so their rows are not shuffled.
    """
    [hot_keys] = find_hot_keys([signatures], "signature")
    is_hot = col("signature").isin(list(hot_keys.weights))
    source = F.min(struct("doc_id", "start", "chars"))
    max_doc_id = F.max("doc_id")
    signature_window = Window.partitionBy("signature")
    rare_rows = signatures.filter(~is_hot).withColumns(
        {
            "source": source.over(signature_window),
            "last": max_doc_id.over(signature_window),
        }
    )
    hot_sources = signatures.filter(is_hot).groupBy("signature")
    hot_sources = hot_sources.agg(source.alias("source"), max_doc_id.alias("last"))
    hot_rows = signatures.filter(is_hot).join(broadcast(hot_sources), "signature")
    return rare_rows.unionByName(hot_rows).filter("source.doc_id < last").drop("last")


def _build_tile_pairs(shared_signatures: DataFrame) -> DataFrame:
    """Return one row per pair of tiles that share signatures, with the span they cover in each."""

    def tile_columns(prefix: str) -> list[Column]:
        return [col(f"{prefix}doc_id"), floor(col(f"{prefix}start") / _TILE_CHARS)]

    def span_bounds(prefix: str) -> list[Column]:
        start = col(f"{prefix}start")
        return [F.min(start), F.max(start + col(f"{prefix}chars"))]

    pairs = shared_signatures.groupBy(*tile_columns(""), *tile_columns("source.")).agg(
        *span_bounds(""), *span_bounds("source.")
    )
    key_columns = ["doc_id", "tile", "source_doc_id", "source_tile"]
    return pairs.toDF(*key_columns, "start", "end", "source_start", "source_end")


def _extract_excerpts(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Extract the text that `pairs` need per `place` (document and tile), starting at `origin`.

    A first occurrence is paired with itself, so the source spans are included too.
    """
    extents = pairs.groupBy("doc_id", "tile")
    extents = extents.agg(F.min("start").alias("start"), F.max("end").alias("end"))
    extents_by_doc = extents.groupBy("doc_id")
    extents_by_doc = extents_by_doc.agg(
        collect_list(struct("tile", "start", "end")).alias("extents")
    )

    def slice_texts(batch: pa.RecordBatch) -> Iterator[list]:
        full_texts = decode_utf8(batch["text"])
        row = pc.list_parent_indices(batch["extents"])
        tile, start, end = batch["extents"].flatten().flatten()
        spans = zip(row.to_pylist(), start.to_pylist(), end.to_pylist())
        yield [
            batch["doc_id"].take(row),
            tile,
            start,
            [full_texts[i][a:b] for i, a, b in spans],
        ]

    joined = join_dimension(texts, extents_by_doc, "doc_id")
    excerpts = map_batches(
        joined,
        slice_texts,
        "doc_id long, tile long, origin int, text string",
        rebatch_by_bytes(),
    )
    grouped = excerpts.groupBy(_tile_key("doc_id", "tile"), "origin")
    return grouped.agg(F.max("text").alias("excerpt"))


def _join_pair_texts(
    pairs: DataFrame, excerpts: DataFrame, whole_sources: DataFrame | None = None
) -> DataFrame:
    sources = whole_sources
    source_text = col("excerpt")
    if whole_sources is None:
        sources = excerpts
        source_text = _span_text("source_start", "source_end")
    source_key = _tile_key("source_doc_id", "source_tile")
    with_source_text = join_dimension(
        pairs.select("*", source_key), sources, "place"
    ).select(
        _tile_key("doc_id", "tile"),
        *("doc_id", "source_doc_id", "start", "end"),
        encode_utf8(when(col("source_doc_id") < col("doc_id"), source_text)).alias(
            "source_text"
        ),
    )
    return with_source_text.join(excerpts, "place").select(
        "doc_id",
        "source_doc_id",
        "start",
        "source_text",
        encode_utf8(_span_text("start", "end")).alias("text"),
    )


def _span_text(start: str, end: str) -> Column:
    return substring("excerpt", col(start) - col("origin") + 1, col(end) - col(start))


def _tile_key(doc_id: str, tile: str) -> Column:
    return struct(col(doc_id).alias("doc_id"), col(tile).alias("tile")).alias("place")


def _verify(rule: RepeatRule, sign_rest: bool, batch: pa.RecordBatch) -> Iterator[list]:
    """Yield the spans that are similar to their candidate source.

    With `sign_rest`, also yield the spans that have no exact match in the source, and the
    MinHashes of their novel shingles.
    """
    is_equal = pc.equal(batch["text"], batch["source_text"])
    duplicates = batch.filter(pc.and_(is_equal, pc.not_equal(batch["text"], b"")))
    count = len(duplicates)
    chars = list(map(len, decode_utf8(duplicates["text"])))
    span_columns = (
        duplicates["doc_id"],
        duplicates["start"],
        chars,
        duplicates["source_doc_id"],
    )
    yield [np.full(count, _SIMILAR), pa.nulls(count), *span_columns, np.ones(count)]
    if is_equal.false_count:
        yield from _verify_unequal(rule, sign_rest, batch.filter(pc.invert(is_equal)))


def _verify_unequal(
    rule: RepeatRule, sign_rest: bool, batch: pa.RecordBatch
) -> Iterator[list]:
    doc_id, source_doc_id, origin = columns_to_numpy(
        batch, "doc_id", "source_doc_id", "start"
    )
    target, source = (
        Shingles(decode_utf8(batch[name]), rule.shingle_words)
        for name in ("text", "source_text")
    )

    def build_outcomes(
        kind: int, first: np.ndarray, last: np.ndarray, values: np.ndarray | None
    ) -> list:
        (start, end), pair, nulls = (
            target.span(first, last),
            target.text_of(first),
            pa.nulls(len(first)),
        )
        kinds = np.full(len(first), kind)
        span_columns = [doc_id[pair], origin[pair] + start, end - start]
        if kind == _SIMILAR:
            return [kinds, nulls, *span_columns, source_doc_id[pair], values]
        signature = nulls if values is None else splitmix64_mix(values).view(np.int64)
        return [kinds, signature, *span_columns, nulls, nulls]

    passage, source_passage = _find_in_source(target, source, rule.width)
    is_unmatched = source_passage < 0
    positions, source_positions = _find_in_source(target, source, 1)
    shared_positions = positions[source_positions >= 0]
    source_positions = source_positions[source_positions >= 0]

    if sign_rest:
        unmatched = passage[is_unmatched]
        pair = target.text_of(unmatched)
        starts, ends = find_runs(
            pair, (origin[pair] + target.span(unmatched, unmatched)[0]) // _TILE_CHARS
        )
        yield build_outcomes(
            _REST, unmatched[starts], unmatched[ends - 1] + rule.width - 1, None
        )

        is_novel = np.ones(len(target.hashes), bool)
        is_novel[shared_positions] = False
        seeds = range(rule.bands * rule.hashes_per_band)
        minhash_positions, first, last = compute_novel_minhashes(
            target, unmatched, is_novel, rule.width, seeds
        )
        # Salt by source id: only passages that had the same source need to be compared.
        source_salt = splitmix64_mix(
            source_doc_id[target.text_of(minhash_positions)].view(np.uint64)
        )
        yield build_outcomes(
            _NOVELTY, first, last, target.hashes[minhash_positions] + source_salt
        )

    similarity = np.ones(len(passage))
    similarity[is_unmatched] = _jaccard_similarity(
        target, source, passage[is_unmatched], shared_positions, source_positions, rule
    )

    # A run of similar passages extends past the match, so trim it to its outermost shared shingles.
    is_similar = similarity >= rule.similarity
    passage = passage[is_similar]
    similarity = similarity[is_similar]
    starts, ends = find_runs(passage - np.arange(len(passage)), target.text_of(passage))
    first = shared_positions[np.searchsorted(shared_positions, passage[starts])]
    last = shared_positions[
        np.searchsorted(shared_positions, passage[ends - 1] + rule.width) - 1
    ]
    is_long_enough = last - first + 1 >= rule.width
    yield build_outcomes(
        _SIMILAR,
        first[is_long_enough],
        last[is_long_enough],
        np.minimum.reduceat(similarity, starts)[is_long_enough],
    )


def _find_in_source(
    target: Shingles, source: Shingles, width: int
) -> tuple[np.ndarray, ...]:
    """Return where each run of `width` shingles starts in `target` and `source` (-1 if absent)."""

    def build_ngram_keys(shingles: Shingles) -> tuple[np.ndarray, ...]:
        starts = shingles.bounds[:-1]
        pair, positions = expand_ranges(
            starts, np.maximum(shingles.ends - starts - width + 1, 0)
        )
        return positions, hash_ngrams(shingles.hashes, width)[
            positions
        ] + splitmix64_mix(pair.astype(np.uint64))

    (positions, keys), (source_positions, source_keys) = build_ngram_keys(
        target
    ), build_ngram_keys(source)
    match_indices = (
        pc.index_in(keys, value_set=pa.array(source_keys)).fill_null(-1).to_numpy()
    )
    return positions, np.append(source_positions, -1)[match_indices]


def _jaccard_similarity(
    target: Shingles,
    source: Shingles,
    passage: np.ndarray,
    shared_positions: np.ndarray,
    source_positions: np.ndarray,
    rule: RepeatRule,
) -> np.ndarray:
    """Compute each passage's Jaccard similarity to the source, aligned on its middle shared shingle.

    Passages with too few shared shingles to reach the threshold score 0.
    """
    low = np.searchsorted(shared_positions, passage)
    high = np.searchsorted(shared_positions, passage + rule.width)
    candidates = np.flatnonzero(high - low >= rule.similarity * rule.width)
    result = np.zeros(len(passage))

    def count_distinct(rows: np.ndarray) -> np.ndarray:
        return 1 + np.count_nonzero(np.diff(np.sort(rows)), axis=1)

    for chunk in np.array_split(candidates, len(candidates) // _PASSAGES_PER_BATCH + 1):
        start = passage[chunk]
        anchor = (low[chunk] + high[chunk]) // 2
        pair = target.text_of(start)
        source_start = source_positions[anchor] - shared_positions[anchor] + start
        source_start = np.clip(
            source_start, source.bounds[pair], source.ends[pair] - rule.width
        )
        target_hashes = target.hashes[start[:, None] + np.arange(rule.width)]
        source_hashes = source.hashes.take(
            source_start[:, None] + np.arange(rule.width), mode="clip"
        )
        union_size = count_distinct(np.hstack([target_hashes, source_hashes]))
        result[chunk] = (
            count_distinct(target_hashes) + count_distinct(source_hashes) - union_size
        ) / union_size
    return result


def _merge_overlapping_spans(passages: DataFrame) -> DataFrame:
    window = Window.partitionBy("doc_id", "source_doc_id").orderBy("start", "chars")
    end = col("start") + col("chars")
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        passages.withColumn(
            "opens", coalesce(col("start") > previous_max_end, lit(True))
        )
        .withColumn("stretch", count_if("opens").over(window))
        .groupBy("doc_id", "source_doc_id", "stretch")
        .agg(
            F.min("start").cast("long").alias("start"),
            F.max(end).cast("long").alias("end"),
            F.min("similarity").alias("similarity"),
        )
        .drop("stretch")
    )
