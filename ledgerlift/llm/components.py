"""Distributed connected components for graphs whose edges do not fit on one machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from ledgerlift.llm.workers import map_batches, columns_to_numpy, whole_partition
from ledgerlift.operators.skew import join_dimension
from ledgerlift.sources.scratch import ScratchCopy

EDGE_SCHEMA = "node long, root long"


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract in-memory edges to one per non-root node, pointing to its component's minimum."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(node_indices, 2)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def connected_components(
    links: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `links` holds the output of `contract_to_stars` for any number of batches. Each iteration
    redirects every edge to its target's smallest parent (pointer jumping), then contracts the
    edges within each partition. Edges are partitioned by their larger endpoint and the join is
    salted, so the edges to a large component's hub are never concentrated in one task. Each
    iteration is checkpointed to shared storage, so executor loss only recomputes that iteration.
    """
    checkpoint = ScratchCopy(links, links=count("*"))
    while checkpoint.metrics["links"] and not _is_star_forest(checkpoint.rows):
        parents = (
            checkpoint.rows.groupBy("node").agg(F.min("root")).toDF("root", "next")
        )
        redirected = join_dimension(checkpoint.rows, parents, "root", "left").select(
            "node", coalesce("next", "root").alias("root")
        )
        edges = redirected.repartition(
            math.ceil(checkpoint.metrics["links"] / links_per_task), "node"
        )
        with checkpoint:
            contracted = map_batches(
                edges, _contract_edge_batch, EDGE_SCHEMA, whole_partition
            )
            checkpoint = ScratchCopy(contracted, links=count("*"))
    return checkpoint.discard_on_exit().rows


def _contract_edge_batch(links: pa.RecordBatch) -> Iterator[tuple]:
    yield contract_to_stars(*columns_to_numpy(links, "node", "root"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has at most one outgoing edge and no target node has any."""
    endpoints = links.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, leaves, arrives)"
    )
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("leaves") + F.max("arrives")).alias("roles")
    )
    return role_counts.filter("roles > 1").count() == 0
