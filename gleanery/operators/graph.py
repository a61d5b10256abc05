"""Graph algorithms as iterative joins, with no depth limit. Each iteration is materialized to shared storage."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gleanery.operators.skew import skew_join
from gleanery.scratch import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
    new_scratch_path,
)

TraversalStep = Callable[[DataFrame], DataFrame]
"""Maps distinct ``node`` rows to their neighbours' ``node`` rows, each with the ``via`` label of the edge followed."""

BATCHES_PER_MERGE = 100


def make_edge_step(edges: DataFrame) -> TraversalStep:
    """Create a traversal step that follows ``(source, target, via)`` edges."""
    outgoing = edges.where("target IS NOT NULL").selectExpr(
        "source AS node", "target", "via"
    )
    return lambda frontier: outgoing.join(frontier, "node", "left_semi").selectExpr(
        "target AS node", "via"
    )


def breadth_first_search(seeds: DataFrame, step: TraversalStep) -> DataFrame:
    """Return each ``node`` reachable from the distinct ``seeds`` with its minimum ``hops`` and, on ties, ``via``."""
    spark = seeds.sparkSession
    levels_path = new_scratch_path(spark, "levels")
    frontier = visited = materialize(
        seeds.selectExpr("node", "0 AS hops"), f"{levels_path}/0"
    )
    hops, frontier_size = 0, None
    while frontier_size != 0:
        hops += 1
        neighbours = materialize(
            step(frontier.select("node")).groupBy("node").agg(expr("min(via) AS via"))
        )
        # Spark may broadcast the right side of a join. Semi-join first to avoid broadcasting all visited nodes per hop.
        already_visited = visited.join(neighbours, "node", "left_semi")
        unvisited = neighbours.join(already_visited, "node", "left_anti").selectExpr(
            "node", f"{hops} AS hops", "via"
        )
        frontier, frontier_size = materialize_counted(
            unvisited, f"{levels_path}/{hops}"
        )
        # Read all levels as one table, so the query plan does not grow with the search depth.
        visited = spark.read.schema(frontier.schema).parquet(
            levels_path, recursiveFileLookup=True
        )
    return visited


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Follow ``(node, target)`` pointers, one per node, to the terminal node ``end``, counting the ``hops``.

    Both are null for a chain that leads into a cycle. Uses pointer jumping, which doubles the distance per iteration.
    """
    chains = pointers.selectExpr("node", "target", "1L AS hops", "false AS ended")
    n_unresolved = None
    while n_unresolved != 0:
        successors = chains.selectExpr(
            "node AS target", "struct(target, hops, ended) AS ahead"
        )
        advanced = skew_join(chains, successors, ["target"], "left").selectExpr(
            "node",
            "coalesce(ahead.target, target) AS target",
            "hops + coalesce(ahead.hops, 0) AS hops",
            "coalesce(ahead.ended, true) AS ended",
        )
        chains, metrics = materialize_with_metrics(
            advanced, n_open=expr("count_if(NOT ended)")
        )
        # Each iteration resolves at least one remaining acyclic chain, so no progress means only cycles remain.
        if metrics["n_open"] == n_unresolved:
            break
        n_unresolved = metrics["n_open"]
    return chains.selectExpr(
        "node", "if(ended, target, NULL) AS end", "if(ended, hops, NULL) AS hops"
    )


def build_ancestor_closure(forest: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Build a ``(node, ancestor, distance, is_root)`` closure table from acyclic ``(node, parent)`` rows.

    A node is its own ancestor at distance 0. Node ids are unique within the ``scope`` columns. Each iteration doubles
    the distance covered.
    """
    paths = materialize(
        forest.selectExpr(
            *scope, "node", "node AS ancestor", "0 AS distance", "parent AS above"
        )
    )
    new_paths, stride, n_unresolved = paths, 1, None
    while n_unresolved != 0:
        frontier = new_paths.where(f"distance = {stride - 1}").selectExpr(
            *scope, "node AS origin", "above AS node"
        )
        extended_paths = skew_join(frontier, paths, [*scope, "node"]).selectExpr(
            *scope,
            "origin AS node",
            "ancestor",
            f"distance + {stride} AS distance",
            "above",
        )
        stride *= 2
        new_paths, metrics = materialize_with_metrics(
            extended_paths,
            n_open=expr(f"count_if(distance = {stride - 1} AND above IS NOT NULL)"),
            n_loops=expr("count_if(node = ancestor)"),
        )
        if metrics["n_loops"]:
            raise ValueError("The parents form a cycle.")
        paths = paths.unionByName(new_paths)
        n_unresolved = metrics["n_open"]
    return paths.selectExpr(
        *scope, "node", "ancestor", "distance", "above IS NULL AS is_root"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` of the undirected ``(a, b)`` edges between bigint ids.

    The label is an arbitrary node of the component. In each iteration, every task first contracts the components in
    its own partition. Each node then merges into the neighbour with the lowest hash, using a new salt per iteration,
    which shrinks any graph by a constant factor
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mappings, n_edges = [], None
    while n_edges != 0:
        salt = len(mappings)
        ranked = edges.selectExpr(
            "a", "b", f"xxhash64(a, {salt}) AS rank_a", f"xxhash64(b, {salt}) AS rank_b"
        )
        star_edges = materialize(
            ranked.mapInArrow(_contract_local_components, "a bigint, b bigint")
        )
        min_neighbour = expr(f"min_by(b, xxhash64(b, {salt})) AS component")
        mappings.append(star_edges.groupBy(expr("a AS node")).agg(min_neighbour))

        edges = star_edges
        for endpoint in "ab":
            relabelled = skew_join(
                edges, mappings[-1].toDF(endpoint, "moved"), [endpoint]
            )
            edges = relabelled.drop(endpoint).withColumnRenamed("moved", endpoint)
        edges, n_edges = materialize_counted(edges.where("a != b").distinct())

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = skew_join(
            mapping, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = joined.selectExpr("node", "coalesce(final, component) AS component")
    return labels


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on each bounded chunk of edges, yielding an edge from each node to its lowest-ranked root."""
    while chunk := list(islice(batches, BATCHES_PER_MERGE)):
        a, b, rank_a, rank_b = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        nodes, first_index, endpoints = np.unique(
            np.concatenate([a, b]), return_index=True, return_inverse=True
        )
        rank_order = np.argsort(
            np.concatenate([rank_a, rank_b])[first_index], kind="stable"
        )
        nodes = nodes[rank_order]
        endpoints = np.argsort(rank_order)[endpoints].reshape(2, -1)

        root = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        yield pa.record_batch({"a": nodes, "b": nodes[root]})
