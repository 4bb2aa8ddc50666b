"""Near-duplicate detection for embeddings using multi-index hashing over learned binary codes.

Identical vectors are deduplicated into one point. Only the points' hash keys are shuffled to build
the tables, and only points that share a bucket are joined to their vectors for reranking by exact
cosine similarity. Large buckets are split into tiles, which emit link counts and a spanning forest
instead of pairs. Links within a clique of very similar vectors are counted without comparisons.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    desc,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from ledgerlift.errors import InvalidArgument
from ledgerlift.llm.arrays import find_runs
from ledgerlift.llm.cliques import NO_CLIQUE, Cliques
from ledgerlift.llm.components import connected_components, contract_to_stars
from ledgerlift.llm.frames import bounded_sample, require_positive
from ledgerlift.llm.quantisation import BinaryCoder, fit_coder, rescale_vectors
from ledgerlift.llm.workers import map_batches, columns_to_numpy, rebatch_by_group
from ledgerlift.operators.skew import join_dimension
from ledgerlift.sources.scratch import ScratchCopy, materialize
from ledgerlift.sources.shipping import ship_library

# Key bits beyond those needed to index the points, which keep random bucket collisions rare.
_SPARE_KEY_BITS = 4
_TILE_COLUMNS = ("bucket", "space", "table", "low", "high")


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    recall: float = 0.99,
    sample_size: int = 5_000,
    tile_rows: int = 512,
    max_lengths: int = 16,
) -> DataFrame:
    """Link near-duplicate embeddings and group them into connected components.

    Returns `vec_id`, `n_links`, `component_id` (the component's smallest id) and `kept` per row.

    Vectors with the same `label` and dimension are linked if their double-precision cosine
    similarity is at least `threshold`. There are no false positives. `recall` is the fraction of
    pairs found at the threshold, and recall is higher for more similar pairs. Each of the
    `max_lengths` most common dimensions gets its own binary coder, trained on at most `sample_size`
    vectors. All vectors are indexed; those of any other dimension, or of one too rare to fill a
    tile, are compared exhaustively.

    A row has no links if its id, label or `embedding` is null, or if the vector is zero or has
    null or non-finite elements. Duplicate rows link to each other. Components are identified by
    id, so reusing an id for different vectors can merge their components. Other columns are ignored.
    """
    require_positive(
        sample_size=sample_size, tile_rows=tile_rows, max_lengths=max_lengths
    )
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise InvalidArgument("threshold and recall must be above 0 and at most 1")
    hashed = embeddings.select(
        col("vec_id").cast("long"),
        _content_hash().alias("content"),
        xxhash64("label", F.size("embedding")).alias("space"),
        "embedding",
    )
    deduplicated = (
        hashed.filter(col("content").isNotNull())
        .groupBy("content", "space")
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
        .withColumn("point", monotonically_increasing_id())
    )
    with ScratchCopy(deduplicated) as scratch:
        models = {}
        for dimension, count in _get_common_dimensions(
            scratch.rows, max_lengths, tile_rows
        ):
            sample = _sample_embeddings(scratch.rows, dimension, sample_size)
            coder = fit_coder(
                sample, count.bit_length() + _SPARE_KEY_BITS, threshold, recall
            )
            models[dimension] = coder, Cliques.in_sample(sample, threshold)
        points = materialize(_with_hash_keys(scratch.rows, models))

    rerank = partial(_rerank, threshold=threshold)
    schema = "point long, links long, node long, root long"
    tiles = _build_tiles(points, tile_rows)
    matches = materialize(
        map_batches(tiles, rerank, schema, rebatch_by_group(*_TILE_COLUMNS))
    )
    guaranteed = _with_guaranteed_links(points)
    forest = matches.select("node", "root").union(guaranteed.select("node", "hub"))
    roots = connected_components(forest.filter("root < node").distinct())
    link_counts = matches.groupBy("point").agg(F.sum("links").alias("links"))
    linked = (
        guaranteed.join(link_counts, "point", "left")
        .join(roots, "node", "left")
        .select(
            "content",
            (col("sure_links") + coalesce("links", lit(0))).alias("n_links"),
            coalesce("root", "node").alias("root"),
            "node",
        )
        .filter("n_links > 0 OR root < node")
    )
    component_id = coalesce("root", "vec_id")
    row_hashes = materialize(hashed.select("vec_id", "content"))
    return join_dimension(row_hashes, materialize(linked), "content", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _content_hash() -> Column:
    """Return a 128-bit hash of a row's label and vector, or null if the row cannot be linked."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = col("vec_id").isNotNull() & col("label").isNotNull() & is_finite
    hashes = [
        xxhash64(lit(salt), "label", "embedding").alias(salt) for salt in ("a", "b")
    ]
    return when(
        is_valid & exists("embedding", lambda value: value != 0), struct(*hashes)
    )


def _get_common_dimensions(
    points: DataFrame, limit: int, tile_rows: int
) -> list[tuple[int, int]]:
    """Return (dimension, point count) for up to `limit` dimensions, most common first.

    After the first, only dimensions with more than `tile_rows` points are included.
    """
    dimension_counts = points.groupBy(F.size("embedding").alias("length")).count()
    ranked = dimension_counts.orderBy(desc("count"), "length").limit(limit).collect()
    return [
        *ranked[:1],
        *((dim, count) for dim, count in ranked[1:] if count > tile_rows),
    ]


def _sample_embeddings(points: DataFrame, dimension: int, size: int) -> np.ndarray:
    sample = bounded_sample(
        points.filter(F.size("embedding") == dimension), size, "content"
    )
    return _to_matrix(
        sample.select("embedding").toArrow()[0].combine_chunks(), dimension
    )


def _with_hash_keys(
    points: DataFrame, models: dict[int, tuple[BinaryCoder, Cliques]]
) -> DataFrame:
    """Add `keys` and `clique`. Vectors whose dimension has no model all get the single key 0."""
    ship_library(points.sparkSession)

    @arrow_udf("struct<keys: array<long>, clique: long>")
    def encode(vectors: pa.Array) -> pa.Array:
        dimensions = vectors.value_lengths().to_numpy()
        clique_ids = np.full(len(dimensions), NO_CLIQUE)
        keys_by_dim = {}
        for dim, (coder, cliques) in models.items():
            mask = dimensions == dim
            matrix = _to_matrix(vectors.filter(mask), dim)
            clique_ids[mask], keys_by_dim[dim] = cliques.of(matrix), iter(
                coder.keys(matrix)
            )
        keys = [
            next(keys_by_dim[dim]) if dim in keys_by_dim else [0]
            for dim in dimensions.tolist()
        ]
        keys = pa.array(keys, pa.list_(pa.int64()))
        return pa.StructArray.from_arrays(
            [keys, pa.array(clique_ids)], ["keys", "clique"]
        )

    return points.withColumn("code", encode("embedding")).select(
        *points.columns, "code.*"
    )


def _with_guaranteed_links(points: DataFrame) -> DataFrame:
    """Add the links that need no comparison: those to a point's exact duplicates or its clique.

    `sure_links` is the number of such links, and `hub` is the smallest id in the group.
    """
    clique_key = when(col("clique") != NO_CLIQUE, struct("space", "clique")).alias(
        "crowd"
    )
    projected = points.select("point", "content", "node", "copies", clique_key)
    clique_stats = projected.filter("crowd IS NOT NULL").groupBy("crowd")
    clique_stats = clique_stats.agg(
        F.sum("copies").alias("members"), F.min("node").alias("hub")
    )
    return join_dimension(
        projected, materialize(clique_stats), "crowd", "left"
    ).withColumns(
        {
            "sure_links": coalesce("members", "copies") - 1,
            "hub": coalesce("hub", "node"),
        }
    )


def _build_tiles(points: DataFrame, tile_rows: int) -> DataFrame:
    """Split multi-point buckets into blocks and emit one tile per block pair, sorted by tile.

    A bucket's largest clique (`core`) occupies the last blocks, which need no comparison with each
    other.
    """
    entries = points.select(
        "point", "space", "clique", posexplode("keys").alias("table", "key")
    )
    bucket = xxhash64("space", "table", "key").alias("bucket")
    entries = entries.select("point", "clique", "table", bucket)
    clique_sizes = (
        entries.filter(col("clique") != NO_CLIQUE).groupBy("bucket", "clique").count()
    )
    cores = clique_sizes.groupBy("bucket").agg(
        F.max(struct("count", "clique")).alias("core")
    )
    buckets = (
        entries.groupBy("bucket")
        .count()
        .filter("count > 1")
        .join(cores, "bucket", "left")
    )
    core_rows = coalesce("core.count", lit(0))
    buckets = buckets.select(
        "bucket",
        col("core.clique").alias("core"),
        ceil(core_rows / tile_rows).alias("core_blocks"),
        ceil((col("count") - core_rows) / tile_rows).alias("blocks"),
    )

    in_core = col("clique") == col("core")
    salt = xxhash64("point")
    blocks = col("blocks")
    core_blocks = col("core_blocks")
    block = when(in_core, blocks + pmod(salt, core_blocks)).otherwise(
        pmod(salt, blocks)
    )
    num_paired = when(in_core, blocks).otherwise(blocks + core_blocks)
    return (
        join_dimension(entries, materialize(buckets.filter(blocks > 0)), "bucket")
        .select(
            "point",
            "bucket",
            "table",
            block.alias("block"),
            num_paired.alias("partners"),
        )
        .join(points.drop("content"), "point")
        .withColumn("other", explode(sequence(lit(0), col("partners") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("partners", "other")
        .repartition(*_TILE_COLUMNS)
        .sortWithinPartitions(*_TILE_COLUMNS)
    )


def _rerank(batch: pa.RecordBatch, threshold: float) -> Iterator[list]:
    """Verify each tile's candidate pairs by exact cosine similarity.

    Yields each linked row's link count and smallest reachable id within the tile.
    """
    tile_keys = columns_to_numpy(batch, *_TILE_COLUMNS)
    point, node, copies = columns_to_numpy(batch, "point", "node", "copies")
    block, clique = columns_to_numpy(batch, "block", "clique")
    link_counts = np.zeros_like(copies)
    root = node.copy()
    for start, end in zip(*find_runs(*tile_keys)):
        *_, table, low, high = (column[start] for column in tile_keys)
        vectors, keys = (batch[name][start:end] for name in ("embedding", "keys"))
        vectors = rescale_vectors(_to_matrix(vectors, len(vectors[0])))
        keys = _to_matrix(keys, len(keys[0]))
        left, right = (
            np.flatnonzero(block[start:end] == block_id) for block_id in (low, high)
        )

        norms = np.linalg.norm(vectors, axis=1)
        is_match = (
            vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            >= threshold
        )
        left_clique = clique[left + start, None]
        right_clique = clique[right + start]
        is_match &= (left_clique != right_clique) | (left_clique == NO_CLIQUE)
        rows, columns = np.nonzero(np.triu(is_match, 1) if low == high else is_match)
        left, right = left[rows], right[columns]
        # Count a pair that collides in several hash tables only in the first of them.
        for table_idx in range(table + 1):
            mask = (keys[left, table_idx] == keys[right, table_idx]) == (
                table_idx == table
            )
            left, right = left[mask], right[mask]
        if len(left):
            left, right = left + start, right + start
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            members, hubs = contract_to_stars(left, right)
            np.minimum.at(root, hubs, node[members])
            root[members] = root[hubs]
    yield [column[link_counts > 0] for column in (point, link_counts, node, root)]


def _to_matrix(list_array: pa.Array, num_columns: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(-1, num_columns)
