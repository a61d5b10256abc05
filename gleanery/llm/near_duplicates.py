"""Detect near-duplicate documents by the probability Jaccard similarity of their count-weighted word shingles.

ProbMinHash (Ertl, 2020) gives each text a signature whose registers match another's with probability equal to that
similarity. Texts that match on a full band of registers share an LSH bucket, and an edge is added between two of them
once their similarity is verified. Clusters are the connected components of the resulting graph.

Buckets are never expanded into all pairs. Each text is first verified against the pivot (first text) of each of its
buckets, which merges groups of near duplicates in linear time. Bucket members that remain in different components
are then compared in tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    first,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
)

from gleanery.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    unique_per_list,
    from_binary,
    parent_indices,
    mix64,
    to_binary,
)
from gleanery.llm.documents import IDENTITY_EXPRS, select_texts, nest_rows
from gleanery.llm.tiles import Columns, columns_to_numpy, map_tiles, assign_tiles
from gleanery.llm.words import TokenizedTexts, text_slices
from gleanery.operators.bloom import might_contain
from gleanery.operators.graph import connected_components
from gleanery.operators.skew import skew_join
from gleanery.scratch import materialize, materialize_with_cleanup, materialize_counted

SIGNATURES_PER_BLOCK = 512
STAR_BLOCK_BYTES, CROWD_BLOCK_BYTES = 2**17, 2**19
SHINGLES_PER_BLOCK = 1024
# Prune a pair if its signature agreement is this many standard deviations below that expected at the threshold.
MARGIN_STDDEVS = 4.5
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. The defaults miss about one in 10,000 pairs at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 6

    @property
    def n_registers(self) -> int:
        return self.n_bands * self.band_size


def find_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the minimum id in its cluster), ``class_size`` and ``kept`` flag.

    These are followed by the join keys for :func:`drop_near_duplicates`. Texts are lowercased and compared in full. A
    text shorter than a shingle is treated as a single shingle, so null, empty and blank texts form one cluster.
    Exactly one row per cluster is kept, even if rows are identical: the one with the lowest id, with nulls last.
    ``class_id`` is null if all ids in the cluster are null. Other columns are ignored, and empty input returns no rows.
    """
    return materialize_with_cleanup(
        documents.sparkSession,
        lambda: _cluster_documents(select_texts(documents, *IDENTITY_EXPRS), likeness),
    )[0]


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the kept row of each cluster, with all its columns. Documents without duplicates are not shuffled."""
    join_keys = ["doc", "text_hash"]
    duplicates = find_near_duplicates(documents, likeness).where("class_size > 1")
    keep_flags, n_keep_flags = materialize_counted(
        duplicates.groupBy(*join_keys).agg(expr("bool_or(kept) AS kept"))
    )
    rows = nest_rows(documents)
    maybe_duplicate = might_contain(keep_flags, n_keep_flags, join_keys)
    retained = (
        rows.where(maybe_duplicate)
        .join(keep_flags, join_keys, "left")
        .where("kept IS NOT FALSE")
    )
    deduped = retained.groupBy(struct(*join_keys)).agg(first("row").alias("row"))
    return (
        rows.where(~maybe_duplicate)
        .select("row")
        .union(deduped.select("row"))
        .select("row.*")
    )


def weighted_shingles(
    texts: pa.Array, n_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, their frequencies, and their number per text."""
    words = TokenizedTexts(pc.utf8_lower(texts))
    shingles = words.window_hashes(n_words)[0]
    n_shingles = np.maximum(words.per_text - n_words + 1, 0)
    short_idx = np.flatnonzero(n_shingles == 0)
    short_hashes = np.zeros(len(short_idx), np.uint64)
    word_offsets = counts_to_offsets(words.per_text)[short_idx]
    for position in range(words.per_text[short_idx].max(initial=0)):
        has_word = words.per_text[short_idx] > position
        short_hashes[has_word] = mix64(
            short_hashes[has_word] + words.hashes[word_offsets[has_word] + position]
        )
    return unique_per_list(
        np.insert(shingles, counts_to_offsets(n_shingles)[short_idx], short_hashes),
        np.maximum(n_shingles, 1),
    )


def prob_min_hash(
    elements: np.ndarray, weights: np.ndarray, counts: np.ndarray, n_registers: int
) -> np.ndarray:
    """Compute a ProbMinHash signature for each weighted set, with one byte per register.

    Each element generates arrivals from a Poisson process whose rate is its weight, and each arrival goes to a random
    register. A register keeps its earliest arrival. An element stops once its arrival time exceeds those of all
    registers in its set.
    """
    min_arrivals = np.full((len(counts), n_registers), np.inf)
    register_hashes = np.zeros(min_arrivals.size, np.uint64)
    set_idx = parent_indices(counts)
    last_arrival = np.zeros(len(elements))
    n_drawn = 0
    while len(elements):
        # Small sets need hundreds of arrivals per element, so the number of draws grows with each iteration.
        draws = np.arange(n_drawn + 1, n_drawn + n_drawn // 2 + 2, dtype=np.uint64)
        random_bits = mix64(elements + draws[:, None] * GOLDEN_GAMMA)
        wait_times = (
            -np.log(((random_bits >> 24).view(np.int64) + 0.5) / 2**40) / weights
        )
        arrivals = last_arrival + (
            np.cumsum(wait_times, axis=0) if len(draws) > 1 else wait_times
        )
        registers = (
            set_idx * n_registers
            + ((random_bits & 2**24 - 1).view(np.int64) * n_registers >> 24)
        ).ravel()
        np.minimum.at(min_arrivals.ravel(), registers, arrivals.ravel())
        min_idx = np.flatnonzero(min_arrivals.ravel()[registers] == arrivals.ravel())
        register_hashes[registers[min_idx]] = random_bits.ravel()[min_idx]

        active = np.flatnonzero(arrivals[-1] < min_arrivals.max(axis=1)[set_idx])
        elements = elements[active]
        weights = weights[active]
        set_idx = set_idx[active]
        last_arrival = arrivals[-1][active]
        n_drawn += len(draws)
    return mix64(register_hashes).astype(np.uint8).reshape(min_arrivals.shape)


def probability_jaccard(x: np.ndarray, y: np.ndarray) -> float:
    """Compute the probability Jaccard similarity of two distributions from their masses on shared elements.

    This is the sum over shared ``i`` of ``1 / sum(max(x[j] / x[i], y[j] / y[i]))``, with ``j`` over all elements. After
    sorting by ``x / y``, the maximum is the ``y`` term up to ``i`` and the ``x`` term after it.
    """
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(
        np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
    )


def _cluster_documents(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    rows = materialize(_compute_signatures(texts, likeness))
    # Collapse identical texts into one node, identified by their minimum row key.
    nodes = materialize(
        rows.groupBy("text_hash", "n_bytes", "signature").agg(
            F.min("key").alias("node"), count("*").alias("n_rows")
        )
    )
    components = _find_components(nodes, texts, likeness)
    duplicate_nodes = nodes.join(components, "node", "left").where(
        "n_rows > 1 OR component IS NOT NULL"
    )
    labels = duplicate_nodes.selectExpr(
        "text_hash",
        "xxhash64(signature) AS signed",
        "coalesce(component, node) AS component",
    )
    labelled = rows.withColumn("signed", xxhash64("signature")).join(
        labels, ["text_hash", "signed"], "left"
    )
    labelled = materialize(
        labelled.select("doc_id", "doc", "text_hash", "key", "component")
    )

    duplicates = labelled.where("component IS NOT NULL")
    clusters = duplicates.groupBy("component").agg(
        F.min("doc_id").alias("class_id"),
        count("*").alias("class_size"),
        expr("min(struct(doc, text_hash, key)).key AS kept_key"),
    )
    clustered = skew_join(duplicates, clusters, ["component"]).selectExpr(
        "doc_id", "class_id", "class_size", "key = kept_key AS kept", "doc", "text_hash"
    )
    singletons = labelled.where("component IS NULL").selectExpr(
        "doc_id", "doc_id", "1L", "true", "doc", "text_hash"
    )
    return clustered.union(singletons)


def _compute_signatures(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_slices(batches):
            signatures = prob_min_hash(
                *weighted_shingles(chunk["text"], likeness.shingle_words),
                likeness.n_registers,
            )
            packed = to_binary(signatures, np.full(len(chunk), likeness.n_registers))
            yield chunk.drop_columns("text").append_column("signature", packed)

    with_sizes = texts.selectExpr(
        "doc_id", "doc", "text_hash", "octet_length(text) AS n_bytes", "text"
    )
    with_signatures = with_sizes.mapInArrow(
        add_signatures,
        "doc_id bigint, doc bigint, text_hash bigint, n_bytes int, signature binary",
    )
    return with_signatures.withColumn("key", monotonically_increasing_id())


def _find_components(
    nodes: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has a verified edge."""
    band_size = likeness.band_size
    bands = nodes.selectExpr(
        "node", "signature", f"explode(sequence(0, {likeness.n_bands - 1})) AS band"
    ).selectExpr(
        "node",
        f"xxhash64(band, substring(signature, band * {band_size} + 1, {band_size})) AS bucket",
    )
    pivots = bands.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("n_nodes")
    )
    pivots, n_pivots = materialize_counted(pivots.where("n_nodes > 1"))
    members = materialize(
        bands.where(might_contain(pivots, n_pivots, ["bucket"])).join(pivots, "bucket")
    )

    candidates, n_candidates = materialize_counted(
        nodes.join(members.select("node").distinct(), "node")
    )
    candidate_texts = (
        texts.where(might_contain(candidates, n_candidates, ["text_hash"]))
        .select("text_hash", "text")
        .distinct()
    )
    candidate_texts = candidate_texts.withColumn("n_bytes", octet_length("text"))
    candidates = materialize(candidates.join(candidate_texts, ["text_hash", "n_bytes"]))

    pivot_groups = members.selectExpr(
        "pivot AS group",
        "node",
        "node AS component",
        "node != pivot AS probes",
        "node = pivot AS target",
    )
    edges = materialize(
        _verify_candidates(
            pivot_groups.distinct(), candidates, STAR_BLOCK_BYTES, likeness
        )
    )
    components = materialize(connected_components(edges))

    candidate_groups, n_group_members = materialize_counted(
        _build_candidate_groups(members, components, candidates, likeness)
    )
    if not n_group_members:
        return components
    extra_edges, n_extra_edges = materialize_counted(
        _verify_candidates(candidate_groups, candidates, CROWD_BLOCK_BYTES, likeness)
    )
    return (
        connected_components(extra_edges.union(components))
        if n_extra_edges
        else components
    )


def _build_candidate_groups(
    members: DataFrame,
    components: DataFrame,
    candidates: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Group nodes that share a bucket and have similar signatures but belong to different components.

    The ``group`` key is the bucket's largest component, so texts that collide in many bands are compared only once.
    """
    non_pivots = members.where("node != pivot AND n_nodes > 2").join(
        components, "node", "left"
    )
    non_pivots = non_pivots.selectExpr(
        "bucket AS group", "node", "coalesce(component, node) AS component"
    )
    component_sizes = non_pivots.groupBy("group", "component").count().groupBy("group")
    bucket_stats = component_sizes.agg(
        expr("max(struct(count, component)).component AS largest"),
        count("*").alias("n_parties"),
    )
    unresolved = skew_join(
        non_pivots, bucket_stats.where("n_parties > 1").drop("n_parties"), ["group"]
    )
    group_members = materialize(
        unresolved.selectExpr("*", "component != largest AS probes", "true AS target")
    )

    threshold = likeness.threshold
    n_registers = likeness.n_registers
    min_matches = n_registers * threshold - MARGIN_STDDEVS * math.sqrt(
        n_registers * threshold * (1 - threshold)
    )

    def compare_signatures(tile: pa.RecordBatch) -> Iterator[Columns]:
        component, is_probe, is_target = columns_to_numpy(
            tile, "component", "probes", "target"
        )
        signatures = from_binary(tile["signature"], np.uint8)[0].reshape(len(tile), -1)
        target_signatures = signatures[is_target]
        has_match = np.zeros(len(tile), bool)
        for probe in np.flatnonzero(is_probe):
            is_similar = (target_signatures == signatures[probe]).sum(
                axis=1, dtype=np.uint16
            ) >= min_matches
            is_similar &= component[is_target] != component[probe]
            has_match[is_target] |= is_similar
            has_match[probe] |= is_similar.any()
        yield [
            column[has_match]
            for column in columns_to_numpy(tile, "largest", "node", "component")
        ]

    tiles = assign_tiles(group_members, SIGNATURES_PER_BLOCK).join(
        candidates.select("node", "signature"), "node"
    )
    matched_nodes = map_tiles(
        tiles, compare_signatures, "group bigint, node bigint, component bigint"
    ).distinct()
    return matched_nodes.selectExpr(
        "*", "component != group AS probes", "true AS target"
    )


def _verify_candidates(
    group_members: DataFrame,
    candidates: DataFrame,
    block_bytes: int,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Return just enough edges ``(a, b)`` to connect each probe node in a group to all its similar targets."""
    with_sizes = materialize(
        group_members.join(candidates.select("node", "n_bytes"), "node")
    )
    # Add a fixed per-row overhead so that short texts cannot put too many rows in one tile.
    tiles = assign_tiles(with_sizes, block_bytes, weight="n_bytes + 512").join(
        candidates.select("node", "text"), "node"
    )
    return map_tiles(
        tiles, partial(_find_tile_links, likeness=likeness), "a bigint, b bigint"
    )


def _find_tile_links(
    tile: pa.RecordBatch, likeness: SimilarityConfig
) -> Iterator[Columns]:
    node, component, is_probe, is_target = columns_to_numpy(
        tile, "node", "component", "probes", "target"
    )
    shingles, weights, counts = weighted_shingles(tile["text"], likeness.shingle_words)
    text_idx = parent_indices(counts)
    offsets = counts_to_offsets(counts)
    mass = weights / np.add.reduceat(weights, offsets[:-1])[text_idx]
    min_similarity = likeness.threshold - _ROUNDING_TOLERANCE
    targets = np.flatnonzero(is_target)
    edges = []

    def compute_similarity(a: int, b: int) -> float:
        left = slice(offsets[a], offsets[a + 1])
        right = slice(offsets[b], offsets[b + 1])
        positions = np.minimum(
            np.searchsorted(shingles[right], shingles[left]), counts[b] - 1
        )
        is_shared = shingles[right][positions] == shingles[left]
        return probability_jaccard(
            mass[left][is_shared], mass[right][positions[is_shared]]
        )

    for probe, upper_bounds in zip(
        np.flatnonzero(is_probe),
        _similarity_upper_bounds(shingles, mass, text_idx, is_probe, is_target),
    ):
        candidates = targets[upper_bounds >= min_similarity]
        while len(candidates := candidates[component[candidates] != component[probe]]):
            candidate = candidates[0]
            candidates = candidates[1:]
            if compute_similarity(probe, candidate) >= min_similarity:
                edges.append((probe, candidate))
                component = np.where(
                    component == component[candidate], component[probe], component
                )
    yield node[np.array(edges, np.int64).reshape(-1, 2).T]


def _similarity_upper_bounds(
    shingles: np.ndarray,
    mass: np.ndarray,
    text_idx: np.ndarray,
    is_probe: np.ndarray,
    is_target: np.ndarray,
) -> np.ndarray:
    """Compute an upper bound on the similarity of each probe-target pair. It is exact if no shingle repeats.

    If the shared shingles make up fractions ``a`` and ``b`` of the two texts, the bound is ``1 / (1 / a + 1 / b - 1)``.
    """
    codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
    is_shared = (np.bincount(codes) > 1) & (np.bincount(codes, is_target[text_idx]) > 0)
    shared_idx = np.flatnonzero(is_shared[codes])
    blocks, columns = np.divmod(
        (np.cumsum(is_shared) - 1)[codes[shared_idx]], SHINGLES_PER_BLOCK
    )
    a, b = np.full((2, is_probe.sum(), is_target.sum()), _ROUNDING_TOLERANCE)
    for block in range(blocks.max(initial=-1) + 1):
        in_block = blocks == block
        mass_matrix = np.zeros((len(is_probe), columns[in_block].max() + 1))
        mass_matrix[text_idx[shared_idx[in_block]], columns[in_block]] = mass[
            shared_idx[in_block]
        ]
        a += mass_matrix[is_probe] @ np.sign(mass_matrix[is_target]).T
        b += np.sign(mass_matrix[is_probe]) @ mass_matrix[is_target].T
    return 1 / (1 / a + 1 / b - 1)
