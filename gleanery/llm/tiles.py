"""Tiled pairwise comparison of rows within groups of any size.

Pairs are never materialized as rows. A kernel receives one bounded-size tile as arrays and returns only its matches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gleanery.llm.arrays import find_run_starts
from gleanery.operators.skew import broadcast_if_small, repartition_by_keys
from gleanery.scratch import materialize_counted

Columns = Sequence[np.ndarray]
Kernel = Callable[[pa.RecordBatch], Iterable[Columns]]

_ROWS_PER_BATCH = 10_000


def assign_tiles(rows: DataFrame, block_size: int, weight: str = "1") -> DataFrame:
    """Assign ``(group, node, probes, target)`` rows to tiles so each probe shares one with every target in its group.

    A group forms a single ``tile`` if the total ``weight`` of each side is at most ``block_size``. Otherwise both sides
    are hash-partitioned into blocks of about that weight, and each pair of probe and target blocks forms a tile.
    ``rows`` is scanned twice.
    """
    block_counts = rows.groupBy("group").agg(
        expr(
            f"greatest(ceil(sum(if(probes, {weight}, 0)) / {block_size}), 1) AS n_across"
        ),
        expr(
            f"greatest(ceil(sum(if(target, {weight}, 0)) / {block_size}), 1) AS n_down"
        ),
    )
    large_groups, n_large = materialize_counted(
        block_counts.where("n_across * n_down > 1")
    )
    tile_expr = """inline(CASE WHEN n_across IS NULL THEN array(struct(group AS tile, probes, target)) ELSE concat(
        if(probes, transform(sequence(0L, n_down - 1), down -> struct(
            xxhash64(group, pmod(xxhash64(node), n_across), down) AS tile, true AS probes, false AS target)), array()),
        if(target, transform(sequence(0L, n_across - 1), across -> struct(
            xxhash64(group, across, pmod(xxhash64(node), n_down)) AS tile, false AS probes, true AS target)), array())
    ) END)"""
    other_cols = [
        name for name in rows.columns if name not in ("group", "probes", "target")
    ]
    return rows.join(
        broadcast_if_small(large_groups, n_large), "group", "left"
    ).selectExpr(*other_cols, tile_expr)


def map_tiles(rows: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Run ``kernel`` on the rows of each ``tile``. With many small tiles this is far cheaper than ``applyInArrow``."""
    return map_parts(
        repartition_by_keys(rows, "tile").sortWithinPartitions("tile"),
        _iter_tiles,
        kernel,
        schema,
    )


def map_parts(
    rows: DataFrame,
    cut: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Split each partition with ``cut``, run ``kernel`` on each part, and combine its output into large batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def concat_results(results: list[Columns]) -> pa.RecordBatch:
        return pa.record_batch(
            [np.concatenate(column) for column in zip(*results)], schema=arrow_schema
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, n_rows = [], 0
        for columns in (
            columns
            for part in cut(batches)
            for columns in kernel(part)
            if len(columns[0])
        ):
            results.append(columns)
            n_rows += len(columns[0])
            if n_rows >= _ROWS_PER_BATCH:
                yield concat_results(results)
                results, n_rows = [], 0
        if results:
            yield concat_results(results)

    return rows.mapInArrow(process_partition, schema)


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert flat, non-null columns to NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def runs(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group consecutive rows by ``key``, yielding an iterator of batch slices for each run."""

    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise([*find_run_starts(keys).tolist(), len(batch)]):
                yield keys[start], batch.slice(start, end - start)

    return (
        map(itemgetter(1), run)
        for _, run in groupby(iter_keyed_slices(), itemgetter(0))
    )


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for first, *rest in runs(batches, "tile"):
        yield pa.concat_batches([first, *rest]) if rest else first
