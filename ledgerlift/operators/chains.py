"""Resolution of pointer chains to their terminal nodes."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, struct

from ledgerlift.operators.skew import join_dimension
from ledgerlift.sources.scratch import ScratchCopy, materialize


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Find each origin's terminal node, given (`origin`, `target`) edges unique by origin.

    Returns `origin`, `target` and `hops`; the last two are null if the path reaches a cycle.

    Uses pointer jumping: each iteration extends every unresolved path by the full path of its
    current target, so a chain of n edges takes about log2(n) iterations. Only unresolved paths are
    rewritten. A finite path of length n implies finite paths of all shorter lengths, so once an
    iteration resolves nothing, all remaining paths are part of a cycle or lead into one.
    """
    initial_paths = edges.select("origin", "target", lit(1).cast("long").alias("hops"))
    unresolved_paths = materialize(initial_paths.withColumn("closed", lit(False)))
    resolved_batches = []
    while True:
        all_paths = reduce(DataFrame.unionByName, resolved_batches, unresolved_paths)
        scratch = ScratchCopy(
            _extend_paths(unresolved_paths, all_paths),
            closed=count_if("closed"),
            paths=count("*"),
        ).discard_on_exit()
        resolved_batches.append(scratch.rows.filter("closed"))
        unresolved_paths = scratch.rows.filter("NOT closed")
        if scratch.metrics["closed"] in (0, scratch.metrics["paths"]):
            break
    resolved_paths = reduce(DataFrame.unionByName, resolved_batches).drop("closed")
    return resolved_paths.unionByName(
        unresolved_paths.select("origin"), allowMissingColumns=True
    )


def _extend_paths(unresolved_paths: DataFrame, all_paths: DataFrame) -> DataFrame:
    successor_paths = all_paths.select(
        col("origin").alias("target"),
        struct("target", "hops", "closed").alias("onward"),
    )
    return join_dimension(
        unresolved_paths, successor_paths, "target", "left"
    ).selectExpr(
        "origin",
        "coalesce(onward.target, target) AS target",
        "hops + coalesce(onward.hops, 0) AS hops",
        "coalesce(onward.closed, true) AS closed",
    )
