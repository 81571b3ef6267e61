"""Iterative algorithms on graphs of ids. Each runs until convergence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, xxhash64

from playweave.operators.joins import lookup_join, with_membership_flag
from playweave.workspace import materialize, release, rematerialize


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Follow each `node`'s single `target` pointer to the `end` of its chain, counting `hops`.

    A path ends at an id that has no pointer or points to itself. A path that enters a cycle is
    flagged `is_looped`, has null `hops`, and ends at the smallest id in the cycle. Pointer jumping
    doubles the distance covered per iteration, so a chain of n ids takes log n iterations.
    """
    edges = pointers.filter("node != target")
    first_hops = edges.selectExpr("node", "target", "1L AS hops", "target AS lowest")
    paths = materialize(
        with_membership_flag(first_hops, edges.select("node"), "target", "is_open")
    )
    n_open = paths.filter("is_open").count()
    distance = 1
    while n_open:
        paths = rematerialize(
            paths, paths.filter("NOT is_open").unionByName(_jump_pointers(paths))
        )
        prev_n_open = n_open
        n_open = paths.filter("is_open").count()
        distance = 2 * distance
        # If an iteration resolves no path, all open paths lead into cycles. Stop once they have
        # visited every reachable node.
        if n_open == prev_n_open and distance >= n_open:
            break

    cycle_minima = paths.filter("is_open").selectExpr("node AS target", "lowest AS end")
    cyclic = lookup_join(paths.filter("is_open"), cycle_minima, "target").selectExpr(
        "node", "end", "CAST(NULL AS BIGINT) AS hops", "TRUE AS is_looped"
    )
    resolved = paths.filter("NOT is_open").selectExpr("node", "target", "hops", "FALSE")
    self_loops = pointers.filter("node = target").selectExpr(
        "node", "target", "0L", "FALSE"
    )
    return cyclic.union(resolved).union(self_loops)


def _jump_pointers(paths: DataFrame) -> DataFrame:
    successors = paths.select(col("node").alias("target"), struct("*").alias("next"))
    return lookup_join(paths.filter("is_open"), successors, "target").selectExpr(
        "node",
        "next.target",
        "hops + next.hops AS hops",
        "least(lowest, next.lowest) AS lowest",
        "next.is_open",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the (`one`, `other`) edges with the smallest id in its `component`.

    Uses randomized contraction. Each iteration orders the nodes by a new hash, points each node to
    the first among itself and its neighbours, and merges it into the node three pointers away.
    This removes a constant fraction of the connected nodes regardless of topology, so even a long
    path takes only a logarithmic number of iterations, over a shrinking edge set.
    """
    active_edges = materialize(_deduplicate_edges(edges))
    mappings = []
    while not active_edges.isEmpty():
        neighbors = active_edges.selectExpr(
            "stack(4, one, one, one, other, other, other, other, one) AS (node, neighbor)"
        )
        priority = xxhash64(lit(len(mappings)), "neighbor")
        parents = neighbors.groupBy("node").agg(
            min_by("neighbor", priority).alias("label")
        )
        mapping = materialize(
            _relabel(_relabel(parents, parents, "label"), parents, "label")
        )
        contracted = _relabel(_relabel(active_edges, mapping, "one"), mapping, "other")
        active_edges = rematerialize(active_edges, _deduplicate_edges(contracted))
        mappings.append(mapping)

    labels = edges.selectExpr("explode(array(one, other)) AS node").distinct()
    labels = labels.withColumn("label", col("node"))
    for mapping in mappings:
        labels = _relabel(labels, mapping, "label")
    labels = materialize(labels)
    release(active_edges, *mappings)
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return lookup_join(labels, component_ids, "label").drop("label")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.selectExpr(
        "least(one, other) AS one", "greatest(one, other) AS other"
    )
    return ordered.filter("one != other").distinct()


def _relabel(df: DataFrame, mapping: DataFrame, column: str) -> DataFrame:
    joined = lookup_join(df, mapping.toDF(column, "_merged"), column, "left")
    return joined.withColumn(column, coalesce("_merged", column)).drop("_merged")
