"""Near-duplicate detection for embeddings using NN-descent (Dong, Charikar and Li, 2011).

Each vector keeps a short list of its nearest known neighbours, initialized from the leaves of random projection
trees. Each iteration compares a vector's neighbours and reverse neighbours with each other. A link is a pair whose
cosine similarity meets the threshold, and a list that fills up with links is enlarged. When an iteration finds no new
links, a brute-force audit of a sample estimates recall; if it is too low, the search continues with a new forest.

Vectors are shuffled to leaves and neighbourhoods as int8-quantized sketches with a known error bound. Pairs within
that bound of the threshold are rechecked at full precision, so quantization never misclassifies a link.

A vector whose list is saturated with links at maximum capacity is in a dense cluster (``crowded``), and its list cannot
reach vectors outside it. Its links are counted exactly, in tiles: against its own component, and against any vector of
another dense cluster not pruned by centre and radius. Linked clusters are merged. The final, uncapped counts are
audited again.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
)

from gleanery.llm.sampling import bounded_sample
from gleanery.llm.tiles import (
    Columns,
    Kernel,
    columns_to_numpy,
    map_parts,
    map_tiles,
    runs,
    assign_tiles,
)
from gleanery.operators.graph import connected_components
from gleanery.operators.skew import get_shuffle_partitions, skew_join
from gleanery.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_counted,
    materialize_with_metrics,
)

VECTORS_PER_BLOCK = 512
MAX_FORESTS = 20
_CANDIDATE_SCHEMA = "node bigint, neighbour bigint, similarity double, capacity int"
# Sentinel capacity for spanning edges. They bypass the neighbour lists and record connectivity a full list might evict.
_SPANNING_EDGE_MARKER = 0
# Sentinel capacity for rows that bypass the lists and request an exact recheck. ``neighbour`` holds the target tile id.
_UNCERTAIN_MARKER = -1
_DIGEST_EXPR = "struct(xxhash64(vector), xxhash64('again', vector)) AS digest"
# Margin in radians added to angles to allow for floating-point error.
_ANGLE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class NNDescentConfig:
    """Minimum cosine similarity of a link, and search parameters. The audit brute-forces ``audit_size`` vectors."""

    threshold: float = 0.95
    neighbours: int = 8
    max_neighbours: int = 32
    n_trees: int = 8
    leaf_size: int = 256
    audit_size: int = 1000
    min_recall: float = 0.98


def find_embedding_duplicates(
    embeddings: DataFrame, config: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least the threshold.

    Returns, per row, ``vec_id``, ``n_links`` (the number of other rows linked to it), ``component_id`` (the minimum id
    in its connected component) and ``kept`` (whether that id is its own). ``audit_recall`` is the mean fraction of true
    links found for the audited vectors, or null if they have none.

    An ``embedding`` that is null, empty or all zeros, or has a null or non-finite element, has no links. Vectors of
    different dimensions are never linked. Identical vectors are searched once and linked to each other. Duplicate rows
    count as separate vectors, and ``component_id`` is null only if every id in the component is null. Other columns
    are ignored, and empty input returns no rows.
    """
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    rows = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", f"if({is_valid}, embedding, NULL) AS vector"
    )
    return materialize_with_cleanup(
        embeddings.sparkSession, lambda: _cluster_embeddings(rows, config)
    )[0]


def _cluster_embeddings(rows: DataFrame, config: NNDescentConfig) -> DataFrame:
    valid_rows = rows.where("vector IS NOT NULL")
    nodes = valid_rows.groupBy("vector").agg(
        count("*").alias("n_rows"), F.min("vec_id").alias("least_id")
    )
    nodes = materialize(
        nodes.withColumns(
            {"node": monotonically_increasing_id(), "length": F.size("vector")}
        )
    )
    ground_truth = materialize(_count_audit_links(nodes, config))
    knn_graph, spanning_edges = _run_nn_descent(nodes, ground_truth, config)
    labelled = nodes.join(connected_components(spanning_edges), "node", "left")
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "node"))
    )

    link_counts, component_edges = _count_links(labelled, knn_graph, config)
    if component_edges is not None:
        joined = skew_join(
            labelled,
            connected_components(component_edges).toDF("component", "joined"),
            ["component"],
            "left",
        )
        labelled = materialize(
            joined.withColumn("component", coalesce("joined", "component"))
        )
    mean_recall = expr("avg(least(coalesce(n_linked, 0) / n_true_rows, 1))")
    recall = lit(
        ground_truth.join(link_counts, "node", "left").agg(mean_recall).first()[0]
    ).cast("double")

    component_ids = labelled.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    node_digests = labelled.selectExpr("node", "component", "n_rows", _DIGEST_EXPR)
    node_stats = skew_join(node_digests, component_ids, ["component"]).join(
        link_counts, "node", "left"
    )
    valid_results = skew_join(
        valid_rows.selectExpr("vec_id", _DIGEST_EXPR), node_stats, ["digest"]
    ).selectExpr(
        "vec_id", "n_rows - 1 + coalesce(n_linked, 0) AS n_links", "component_id"
    )
    all_results = valid_results.union(
        rows.where("vector IS NULL").selectExpr("vec_id", "0L", "vec_id")
    )
    return all_results.select(
        "*", expr("vec_id <=> component_id AS kept"), recall.alias("audit_recall")
    )


def _run_nn_descent(
    nodes: DataFrame, ground_truth: DataFrame, config: NNDescentConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the final neighbour lists, and spanning edges ``(a, b)`` that connect the endpoints of every link found.

    Stops when recall on the audited vectors reaches ``min_recall``, with true link counts capped at ``max_neighbours``.
    """
    knn_graph = None
    spanning_edges = []
    sketched = materialize(_with_sketches(nodes.select("node", "vector", "length")))
    vectors = sketched.selectExpr("*", f"{config.neighbours} AS capacity", "-2D AS bar")
    new_link_count = expr(
        f"count_if(fresh AND similarity >= {config.threshold}D AND n_links < {config.max_neighbours})"
    )
    for seed in range(MAX_FORESTS):
        apply_kernel = partial(
            map_parts,
            _sort_by_tree_path(vectors, seed, config),
            partial(_split_into_leaves, size=config.leaf_size),
        )
        n_iterations, n_new_links = 0, None
        while n_iterations < 2 or n_new_links:
            candidates = _generate_candidates(apply_kernel, vectors, config.threshold)
            spanning_edges.append(
                candidates.where(f"capacity = {_SPANNING_EDGE_MARKER}").selectExpr(
                    "node AS a", "neighbour AS b"
                )
            )
            knn_graph, metrics = materialize_with_metrics(
                _merge_neighbour_lists(knn_graph, candidates, config),
                n_news=new_link_count,
            )
            list_limits = knn_graph.where("rank = 1").select("node", "capacity", "bar")
            vectors = sketched.join(list_limits, "node", "left").fillna(
                {"capacity": config.neighbours, "bar": -2.0}
            )
            apply_kernel = partial(
                map_tiles,
                skew_join(
                    _build_neighbourhood_tiles(knn_graph, config),
                    vectors.drop("vector"),
                    ["node"],
                ),
            )
            n_iterations = n_iterations + 1
            n_new_links = metrics["n_news"]

        audit_counts = ground_truth.join(knn_graph.where("rank = 1"), "node", "left")
        node_recall = (
            f"least(coalesce(n_links, 0) / least(n_true, {config.max_neighbours}), 1)"
        )
        recall = audit_counts.agg(expr(f"coalesce(avg({node_recall}), 1D)")).first()[0]
        if recall >= config.min_recall:
            return knn_graph, reduce(DataFrame.union, spanning_edges).distinct()
    raise RuntimeError(
        f"Recall is {recall:.3f} after {MAX_FORESTS} forests. Use more neighbours or larger leaves."
    )


def _generate_candidates(
    apply_kernel: Callable[[Kernel, str], DataFrame],
    vectors: DataFrame,
    threshold: float,
) -> DataFrame:
    """Generate candidates per tile from the sketches, rechecking uncertain pairs with full-precision ``vectors``."""
    approximate = apply_kernel(
        partial(_approximate_candidates, threshold=threshold), _CANDIDATE_SCHEMA
    )
    approximate, metrics = materialize_with_metrics(
        approximate, any_doubt=expr(f"any(capacity = {_UNCERTAIN_MARKER})")
    )
    if not metrics["any_doubt"]:
        return approximate
    tile_assignments = (
        approximate.where(f"capacity = {_UNCERTAIN_MARKER}")
        .selectExpr("node", "neighbour AS tile")
        .distinct()
    )
    full_vectors = skew_join(tile_assignments, vectors.drop("sketch"), ["node"])
    exact = materialize(
        map_tiles(
            full_vectors,
            partial(_exact_candidates, threshold=threshold),
            _CANDIDATE_SCHEMA,
        )
    )
    return approximate.where(f"capacity != {_UNCERTAIN_MARKER}").union(exact)


def _with_sketches(vectors: DataFrame) -> DataFrame:
    """Add ``sketch``: the vector quantized to int8, scaled so that its largest absolute value is 127."""

    def quantize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batch_by_dimension(batches):
            unit_vectors = _normalize_vectors(batch["vector"])
            quantized = np.rint(
                127 * unit_vectors / np.abs(unit_vectors).max(axis=1, keepdims=True)
            ).astype(np.int8)
            yield batch.append_column(
                "sketch", pa.array([row.tobytes() for row in quantized], pa.binary())
            )

    return vectors.mapInArrow(quantize, f"{vectors.schema.toDDL()}, sketch binary")


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize vectors of the same dimension, rescaling first to avoid overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def _batch_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in runs([batch.sort_by("length")], "length"):
            for chunk in run:
                yield from (
                    chunk.slice(start, VECTORS_PER_BLOCK)
                    for start in range(0, len(chunk), VECTORS_PER_BLOCK)
                )


def _sort_by_tree_path(
    vectors: DataFrame, seed: int, config: NNDescentConfig
) -> DataFrame:
    """Emit each sketch once per tree, sorted by path: the sign bits of the vector's 64 random projections."""

    def add_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batch_by_dimension(batches):
            unit_vectors = _normalize_vectors(batch["vector"])
            hyperplanes = np.random.default_rng(seed).standard_normal(
                (unit_vectors.shape[1], 64 * config.n_trees)
            )
            paths = (
                np.packbits(unit_vectors @ hyperplanes > 0).view(">i8").astype(np.int64)
            )
            offsets = pa.array(np.arange(len(batch) + 1) * config.n_trees, pa.int32())
            yield batch.append_column("paths", pa.ListArray.from_arrays(offsets, paths))

    with_paths = vectors.mapInArrow(
        add_paths, f"{vectors.schema.toDDL()}, paths array<bigint>"
    )
    exploded = with_paths.select(
        *vectors.drop("vector").columns, posexplode("paths").alias("tree", "path")
    )
    exploded = exploded.withColumn("tree", expr(f"length * {config.n_trees}L + tree"))
    sort_columns = ("tree", "path", "node")
    return exploded.repartitionByRange(
        get_shuffle_partitions(vectors), *sort_columns
    ).sortWithinPartitions(*sort_columns)


def _split_into_leaves(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split each tree into leaves of about ``size`` vectors, each overlapping the end of the previous leaf."""
    for tree in runs(batches, "tree"):
        overlap = []
        for batch in tree:
            for start in range(0, len(batch), size):
                leaf = pa.concat_batches([*overlap, batch.slice(start, size)])
                yield leaf
                overlap = [leaf[-(size // 8 + 1) :]]


def _build_neighbourhood_tiles(
    knn_graph: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Build a tile of each vector, its neighbours and its nearest reverse neighbours, if any of them is new."""
    nearest_first = Window.partitionBy("neighbour").orderBy(desc("similarity"), "node")
    reverse_edges = knn_graph.withColumn(
        "rank", row_number().over(nearest_first)
    ).where(f"rank <= {config.max_neighbours}")
    edges = knn_graph.selectExpr("node AS tile", "neighbour", "fresh").union(
        reverse_edges.select("neighbour", "node", "fresh")
    )
    neighbourhoods = edges.groupBy("tile").agg(
        expr("collect_set(neighbour) AS others"), expr("bool_or(fresh) AS fresh")
    )
    return neighbourhoods.where("fresh").selectExpr(
        "tile", "explode(array_append(others, tile)) AS node"
    )


def _approximate_candidates(
    tile: pa.RecordBatch, threshold: float
) -> Iterator[Columns]:
    """Yield candidates for pairs clearly above or below the threshold, and a recheck tile for the uncertain pairs.

    Rounding changes each element by at most 0.5, which bounds the angle between a vector and its sketch.
    """
    quantized = (
        np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.int8)
        .reshape(len(tile), -1)
        .astype(np.float64)
    )
    dot_products = quantized @ quantized.T
    norms = np.sqrt(dot_products.diagonal())
    similarity = dot_products / np.outer(norms, norms)

    angle_error = (
        2 * math.asin(min(math.sqrt(quantized.shape[1]) / 2 / norms.min(), 1))
        + _ANGLE_TOLERANCE
    )
    max_angle = math.acos(threshold) + angle_error
    min_angle = math.acos(threshold) - angle_error
    low = math.cos(max_angle) if max_angle < math.pi else -2
    high = math.cos(min_angle) if min_angle > 0 else 2
    is_uncertain = (low <= similarity) & (similarity <= high)
    np.fill_diagonal(is_uncertain, False)
    if is_uncertain.any():
        endpoints = np.sort(tile["node"].to_numpy()[is_uncertain.any(axis=1)])
        tile_id = hash(tuple(endpoints.tolist()))
        yield endpoints, np.full(len(endpoints), tile_id), np.zeros(
            len(endpoints)
        ), np.full(len(endpoints), _UNCERTAIN_MARKER, np.int32)
        similarity[is_uncertain] = -np.inf
    yield from _select_candidates(tile, similarity, threshold)


def _exact_candidates(tile: pa.RecordBatch, threshold: float) -> Iterator[Columns]:
    unit_vectors = _normalize_vectors(tile["vector"])
    return _select_candidates(tile, unit_vectors @ unit_vectors.T, threshold)


def _select_candidates(
    tile: pa.RecordBatch, similarity: np.ndarray, threshold: float
) -> Iterator[Columns]:
    """Yield the candidates that qualify for each vector's neighbour list, then spanning edges for the tile's links."""
    node, capacity, cutoff = columns_to_numpy(tile, "node", "capacity", "bar")
    np.fill_diagonal(similarity, -np.inf)

    nearest = np.argsort(-similarity, axis=1)[:, : capacity.max()]
    top_scores = similarity[np.arange(len(node))[:, None], nearest]
    row, rank = np.nonzero(
        (top_scores > cutoff[:, None])
        & (np.arange(nearest.shape[1]) < capacity[:, None])
    )
    yield node[row], node[nearest[row, rank]], top_scores[row, rank], capacity[row]

    if len(endpoints := np.flatnonzero(top_scores[:, 0] >= threshold)):
        adjacency = similarity[np.ix_(endpoints, endpoints)] >= threshold
        roots = node[endpoints]
        while (
            (new_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1))
            < roots
        ).any():
            roots = new_roots
        is_child = roots != node[endpoints]
        yield node[endpoints][is_child], roots[is_child], np.ones(
            is_child.sum()
        ), np.full(is_child.sum(), _SPANNING_EDGE_MARKER, np.int32)


def _merge_neighbour_lists(
    knn_graph: DataFrame | None, candidates: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Keep each node's top neighbours, with ``capacity``, ``n_links`` and ``bar`` (the cutoff for new candidates)."""
    entries = candidates.where(f"capacity != {_SPANNING_EDGE_MARKER}").withColumn(
        "fresh", lit(True)
    )
    if knn_graph is not None:
        entries = entries.union(knn_graph.select(*candidates.columns, lit(False)))
    deduplicated = entries.groupBy("node", "neighbour").agg(
        F.max("similarity").alias("similarity"),
        F.max("capacity").alias("held"),
        expr("bool_and(fresh) AS fresh"),
    )
    nearest_first = Window.partitionBy("node").orderBy(desc("similarity"), "neighbour")
    node_window = nearest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = deduplicated.withColumn("rank", row_number().over(nearest_first)).where(
        f"rank <= {config.max_neighbours}"
    )
    counted = ranked.withColumn(
        "n_links", count_if(col("similarity") >= config.threshold).over(node_window)
    )
    new_capacity = expr(
        f"int(if(n_links >= held, least(2 * n_links, {config.max_neighbours}), held))"
    )
    top_k = counted.withColumn("capacity", new_capacity).where("rank <= capacity")
    cutoff = expr("max(if(rank = capacity, similarity, -2D))").over(node_window)
    return top_k.withColumns(
        {"bar": cutoff, "fresh": expr("fresh OR capacity > held")}
    ).drop("held")


def _count_audit_links(nodes: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Count the linked vectors and rows of a random sample by brute force, omitting sampled nodes with no links."""
    vectors = nodes.select("node", "vector", "length", "n_rows")
    sample = bounded_sample(vectors, config.audit_size, "vector").toArrow()
    blocks = [
        (batch["node"].to_numpy(), _normalize_vectors(batch["vector"]))
        for batch in _batch_by_dimension(sample.to_batches())
    ]
    broadcast_blocks = nodes.sparkSession.sparkContext.broadcast(blocks)

    def count_batch_links(batch: pa.RecordBatch) -> Iterator[Columns]:
        (target_nodes, n_rows), unit_vectors = columns_to_numpy(
            batch, "node", "n_rows"
        ), _normalize_vectors(batch["vector"])
        for query_nodes, query_vectors in broadcast_blocks.value:
            if query_vectors.shape[1] == unit_vectors.shape[1]:
                linked = (query_vectors @ unit_vectors.T >= config.threshold) & (
                    query_nodes[:, None] != target_nodes
                )
                has_links = linked.any(axis=1)
                yield query_nodes[has_links], linked[has_links].sum(axis=1), linked[
                    has_links
                ] @ n_rows

    counts = map_parts(
        vectors,
        _batch_by_dimension,
        count_batch_links,
        "node bigint, n_true bigint, n_true_rows bigint",
    )
    return counts.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in ("n_true", "n_true_rows"))
    )


def _count_links(
    nodes: DataFrame, knn_graph: DataFrame, config: NNDescentConfig
) -> tuple[DataFrame, DataFrame | None]:
    """Return ``n_linked`` per node (linked rows with a different vector), and any ``(a, b)`` edges between components.

    Links with a saturated node at either end are counted exactly in tiles; all others come from the neighbour lists.
    """
    is_saturated = f"rank = 1 AND n_links = {config.max_neighbours}"
    saturated, n_saturated = materialize_counted(
        knn_graph.where(is_saturated).selectExpr("node", "true AS crowded")
    )
    links = knn_graph.where(col("similarity") >= config.threshold).where(
        f"n_links < {config.max_neighbours}"
    )
    links = skew_join(
        links, saturated.selectExpr("node AS neighbour"), ["neighbour"], "left_anti"
    )
    symmetric_links = (
        links.select("node", "neighbour")
        .union(links.select("neighbour", "node"))
        .distinct()
    )
    partial_counts = symmetric_links.join(
        nodes.selectExpr("node AS neighbour", "n_rows"), "neighbour"
    ).select("node", "n_rows")

    component_edges = None
    if n_saturated:
        dense_counts = _count_dense_links(
            nodes.join(saturated, "node", "left").fillna({"crowded": False}),
            config.threshold,
        )
        dense_counts, metrics = materialize_with_metrics(
            dense_counts, n_bridges=expr("count_if(a != b)")
        )
        partial_counts = partial_counts.union(dense_counts.select("node", "n_rows"))
        component_edges = (
            dense_counts.where("a != b").select("a", "b").distinct()
            if metrics["n_bridges"]
            else None
        )
    return (
        materialize(
            partial_counts.groupBy("node").agg(F.sum("n_rows").alias("n_linked"))
        ),
        component_edges,
    )


def _count_dense_links(nodes: DataFrame, threshold: float) -> DataFrame:
    """Return partial link counts per ``node`` as ``n_rows``, each with a pair of linked components ``a`` and ``b``."""

    def count_tile_links(tile: pa.RecordBatch) -> Iterator[Columns]:
        node, n_rows, component, is_saturated = columns_to_numpy(
            tile, "node", "n_rows", "component", "crowded"
        )
        probes, targets = map(
            np.flatnonzero, columns_to_numpy(tile, "probes", "target")
        )
        unit_vectors = _normalize_vectors(tile["vector"])
        linked = (unit_vectors[probes] @ unit_vectors[targets].T >= threshold) & (
            node[probes, None] != node[targets]
        )
        yield node[probes], linked @ n_rows[targets], component[probes], component[
            probes
        ]
        # Avoid double counting: a saturated target counts its own links when it is a probe.
        target_counts = np.where(is_saturated[targets], 0, n_rows[probes] @ linked)
        has_links = linked.any(axis=0)
        probe_component = np.repeat(component[probes[:1]], has_links.sum())
        yield node[targets[has_links]], target_counts[
            has_links
        ], probe_component, component[targets[has_links]]

    dense_components = nodes.where("crowded").select("component").distinct()
    members = materialize(
        skew_join(nodes, dense_components, ["component"]).drop("least_id")
    )
    same_component = members.selectExpr("*", "component AS group", "crowded AS probes")
    cross_component = members.join(
        _find_cross_component_candidates(members, threshold), "node"
    ).withColumn("probes", lit(False))
    tile_inputs = materialize(
        same_component.unionByName(cross_component)
        .withColumn("target", lit(True))
        .drop("length")
    )
    return map_tiles(
        assign_tiles(tile_inputs, VECTORS_PER_BLOCK),
        count_tile_links,
        "node bigint, n_rows bigint, a bigint, b bigint",
    )


def _find_cross_component_candidates(members: DataFrame, threshold: float) -> DataFrame:
    """Return each ``node`` that may link to a saturated node in another component, with that component as ``group``.

    By the triangle inequality, its angle to that cluster's centre is at most the radius plus the threshold angle. The
    centre is the node whose id labels the component. The cost is O(dense clusters * total members).
    """

    def compute_angles(batch: pa.RecordBatch) -> Iterator[Columns]:
        cosines = np.einsum(
            "ij,ij->i",
            _normalize_vectors(batch["vector"]),
            _normalize_vectors(batch["centre"]),
        )
        yield batch["component"].to_numpy(), np.arccos(cosines.clip(-1, 1))

    def find_nodes_in_range(tile: pa.RecordBatch) -> Iterator[Columns]:
        node, component, radius = columns_to_numpy(tile, "node", "component", "radius")
        centres, targets = map(
            np.flatnonzero, columns_to_numpy(tile, "probes", "target")
        )
        unit_vectors = _normalize_vectors(tile["vector"])
        max_angle = radius[centres, None] + math.acos(threshold) + _ANGLE_TOLERANCE
        in_range = (
            np.arccos((unit_vectors[centres] @ unit_vectors[targets].T).clip(-1, 1))
            <= max_angle
        )
        centre_idx, target_idx = np.nonzero(
            in_range & (component[centres, None] != component[targets])
        )
        yield node[targets[target_idx]], component[centres[centre_idx]]

    centres = members.where("node = component").selectExpr(
        "component", "vector AS centre"
    )
    with_centres = skew_join(
        members.where("crowded").select("component", "vector", "length"),
        centres,
        ["component"],
    )
    angles_by_centre = map_parts(
        with_centres, _batch_by_dimension, compute_angles, "node bigint, angle double"
    ).groupBy("node")
    with_radius = members.join(
        angles_by_centre.agg(F.max("angle").alias("radius")), "node", "left"
    )
    tile_exprs = (
        "bigint(length) AS group",
        "radius IS NOT NULL AS probes",
        "true AS target",
        "nvl(radius, 0D) AS radius",
    )
    tile_inputs = materialize(
        with_radius.selectExpr("node", "component", "vector", *tile_exprs)
    )
    return map_tiles(
        assign_tiles(tile_inputs, VECTORS_PER_BLOCK),
        find_nodes_in_range,
        "node bigint, group bigint",
    )
