"""PCA whitening of embeddings, using an exact integer covariance computed by bit slicing.

Entries are quantized to integer codes. For each block of rows, a task shifts every dimension to a minimum of 0 and
packs each of its bit planes across the rows into 64-bit words. The cross-product of two dimensions is then the sum,
over all pairs of planes, of the popcount of their AND times the two planes' weights. Sums remain integers until they
are centred, so offsetting the codes loses no precision and the result is independent of partitioning and row order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, max_by, posexplode, struct

from gleanery.session import broadcast_with_code

CELLS_PER_BLOCK = 2**19
# Code magnitudes stay below twice this limit, so the difference of two codes fits in 64 bits.
MAX_SCALED = 2**61
# A sum of products can overflow Spark's 38-digit decimals, so it is split into high and low limbs in this base.
_LIMB_BASE = 2**80
_WIDE_DECIMAL_TYPE = pa.decimal128(38, 0)


@dataclass(frozen=True)
class WhiteningModel:
    """PCA whitening parameters fitted on ``n`` quantized vectors.

    ``sums`` holds the exact per-dimension sums. Each column of ``axes`` is a unit eigenvector of the covariance, signed
    so that its largest-magnitude entry is positive. Columns are ordered by descending ``variances``.
    ``total_variance`` is the trace. Covariances are normalized by ``n``.
    """

    n: int
    sums: tuple[int, ...]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [variance / self.total_variance for variance in self.variances.tolist()]


def quantize(
    embeddings: DataFrame, scale: float = 64, zero_point: int = 0
) -> DataFrame:
    """Return ``vec_id`` and ``codes``, quantizing each ``embedding`` entry as ``floor(scale * entry) + zero_point``.

    A row is dropped if its vector is null or empty, or has an entry that is null, non-finite, or at least 2**61 in
    magnitude after scaling. Duplicates and null ids are preserved, and other columns are ignored.
    """
    if abs(zero_point) >= MAX_SCALED:
        raise ValueError("The zero point must lie within 2**61 of 0.")
    scaled_expr = f"{float(scale)}D * double(entry)"
    valid_embeddings = embeddings.where(
        f"size(embedding) > 0 AND forall(embedding, entry -> abs({scaled_expr}) < {MAX_SCALED}D)"
    )
    codes_expr = f"transform(embedding, entry -> floor({scaled_expr}) + {zero_point:d}L) AS codes"
    return valid_embeddings.selectExpr("bigint(vec_id) AS vec_id", codes_expr)


def fit_whitening(codes: DataFrame, n_components: int = 32) -> WhiteningModel:
    """Fit the leading principal components on the output of :func:`quantize`. Rows are not deduplicated.

    If vector lengths differ, only the most common length is used, with ties going to the longest. Zero-variance
    directions cannot be whitened, so low-rank input yields fewer components, and empty or constant input yields none.
    Components with equal variance form an arbitrary but deterministic basis of their eigenspace. The data collected to
    the driver is quadratic in the number of dimensions and independent of the row count.
    """
    length_counts = codes.groupBy(F.size("codes").alias("length")).count()
    n_dimensions = length_counts.agg(
        max_by("length", struct("count", "length"))
    ).first()[0]
    if n_dimensions is None:
        return WhiteningModel(0, (), np.zeros((0, 0)), np.zeros(0), 0.0)

    moments = compute_exact_moments(codes, n_dimensions)
    n, sums = moments[0, 0], moments[0, 1:]
    scaled_covariance = n * moments[1:, 1:] - np.outer(sums, sums)
    variances, axes = np.linalg.eigh((scaled_covariance / n**2).astype(np.float64))
    tolerance = variances[-1] * n_dimensions * np.finfo(np.float64).eps
    top_idx = np.flatnonzero(variances > tolerance)[::-1][:n_components]
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(n_dimensions)])
    return WhiteningModel(
        n,
        tuple(sums),
        (axes * signs)[:, top_idx],
        variances[top_idx],
        scaled_covariance.trace() / n**2,
    )


def whiten(codes: DataFrame, whitening: WhiteningModel) -> DataFrame:
    """Return ``vec_id``, the ``whitened`` array and the exact ``deviation`` for each vector of the fitted length.

    ``whitened`` is the mean-centred vector projected onto each component and divided by that component's standard
    deviation. ``deviation`` is the sum of ``(n * code - sum) ** 2`` over the dimensions, which equals ``n ** 2`` times
    the squared distance from the mean; it is null only if it overflows 38 digits. The input need not be the training
    data.
    """
    broadcast_model = broadcast_with_code(codes.sparkSession, whitening)
    n_dimensions = len(whitening.sums)

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = broadcast_model.value
        # Subtract the integer part of the mean first, so that only small values are converted to doubles.
        mean_floor, remainders = (
            np.array([divmod(total, model.n) for total in model.sums], np.int64)
            .reshape(-1, 2)
            .T
        )
        projection = model.axes / np.sqrt(model.variances)
        for block in _split_into_blocks(batches, n_dimensions):
            shifted = _to_matrix(block["codes"]) - mean_floor
            whitened = (shifted - remainders / model.n) @ projection
            whitened_lists = pa.ListArray.from_arrays(
                np.arange(len(block) + 1) * whitened.shape[1], whitened.ravel()
            )
            deviation = _compute_squared_deviations(shifted, remainders, model.n)
            yield pa.record_batch(
                {
                    "vec_id": block["vec_id"],
                    "whitened": whitened_lists,
                    "deviation": deviation,
                }
            )

    valid_codes = codes.where(F.size("codes") == n_dimensions).select("vec_id", "codes")
    return valid_codes.mapInArrow(
        project_batches,
        "vec_id bigint, whitened array<double>, deviation decimal(38, 0)",
    )


def identity_error(whitened: DataFrame) -> float | None:
    """Return the maximum absolute difference between the covariance of ``whitened`` and the identity matrix.

    The covariance is measured on the actual output rows, in two passes so that they are centred before multiplying.
    Returns ``None`` if there are no values.
    """
    entries = whitened.select(posexplode("whitened").alias("cell", "value"))
    means = _collect_cell_values(
        entries.groupBy("cell").agg(avg("value").alias("value"))
    )
    if not len(means):
        return None

    def sum_cross_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((len(means), len(means)))
        n = 0
        for block in _split_into_blocks(batches, len(means)):
            centred = _to_matrix(block["whitened"]) - means
            products = products + centred.T @ centred
            n = n + len(block)
        yield pa.record_batch(
            {
                "cell": np.arange(products.size),
                "sum": products.ravel(),
                "n": [n] * products.size,
            }
        )

    partial_sums = whitened.select("whitened").mapInArrow(
        sum_cross_products, "cell bigint, sum double, n bigint"
    )
    covariance = _collect_cell_values(
        partial_sums.groupBy("cell").agg(expr("sum(sum) / sum(n) AS value"))
    )
    return float(np.abs(covariance - np.eye(len(means)).ravel()).max())


def compute_exact_moments(codes: DataFrame, n_dimensions: int) -> np.ndarray:
    """Return the sum of ``outer(v, v)`` as Python integers, where ``v`` is a 1 followed by ``n_dimensions`` codes.

    The first row therefore holds the vector count and the per-dimension sums. Each task emits only the upper triangle
    of its partial matrix.
    """
    size = n_dimensions + 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_moments = (
            _compute_block_moments(_to_matrix(block["codes"]))
            for block in _split_into_blocks(batches, n_dimensions)
        )
        total = sum(block_moments, np.zeros((size, size), object))[
            np.triu_indices(size)
        ]
        if total[0]:
            high, low = (
                pa.array(limbs.tolist(), _WIDE_DECIMAL_TYPE)
                for limbs in (total // _LIMB_BASE, total % _LIMB_BASE)
            )
            yield pa.record_batch(
                {"cell": np.arange(len(total)), "high": high, "low": low}
            )

    valid_codes = codes.where(F.size("codes") == n_dimensions).select("codes")
    partial_sums = valid_codes.mapInArrow(
        aggregate_partition, "cell bigint, high decimal(38, 0), low decimal(38, 0)"
    )
    totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("high").alias("high"), F.sum("low").alias("low"))
        .toArrow()
    )
    cells = totals["cell"].to_numpy()
    row, column = (index[cells] for index in np.triu_indices(size))
    values = [
        int(high) * _LIMB_BASE + int(low)
        for high, low in zip(totals["high"].to_pylist(), totals["low"].to_pylist())
    ]
    moments = np.zeros((size, size), object)
    moments[row, column] = moments[column, row] = np.array(values, object)
    return moments


def bit_sliced_products(values: np.ndarray) -> np.ndarray:
    """Compute ``values.T @ values`` exactly, as Python integers. ``values`` must be non-negative 64-bit integers."""
    n_rows, n_columns = values.shape
    n_bits = max(int(values.max()).bit_length(), 1)
    columns = np.zeros(
        (n_columns, -(-n_rows // 64) * 64), np.min_scalar_type(2**n_bits - 1)
    )
    columns[:, :n_rows] = values.T
    planes = np.stack(
        [
            np.packbits(columns & 1 << bit != 0, axis=1).view(np.uint64)
            for bit in range(n_bits)
        ],
        axis=1,
    )

    dtype = np.int64 if 2 * n_bits + n_rows.bit_length() < 63 else object
    weights = np.array([1 << bit for bit in range(n_bits)], dtype)
    products = np.zeros((n_columns, n_columns), dtype)
    for column, bit in np.argwhere(planes.any(axis=2)).tolist():
        popcounts = np.bitwise_count(planes[column:] & planes[column, bit]).sum(
            axis=2, dtype=np.int64
        )
        products[column, column:] += popcounts.astype(dtype) @ weights << bit
    return (products + np.triu(products, 1).T).astype(object)


def _compute_block_moments(codes: np.ndarray) -> np.ndarray:
    min_codes = codes.min(axis=0)
    shifted_moments = bit_sliced_products(
        np.column_stack([np.ones(len(codes), np.int64), codes - min_codes])
    )
    shift = np.append(0, min_codes).astype(object)
    cross_terms = np.outer(shift, shifted_moments[0])
    return (
        shifted_moments
        + cross_terms
        + cross_terms.T
        + len(codes) * np.outer(shift, shift)
    )


def _compute_squared_deviations(
    shifted: np.ndarray, remainders: np.ndarray, n: int
) -> pa.Array:
    """Sum ``(n * shifted - remainders) ** 2`` per row, expanded so that only the final steps need big integers."""
    max_abs = int(np.abs(shifted).max())
    if shifted.shape[1] * max_abs * max(max_abs, n) >= 2**63:
        shifted = shifted.astype(object)
    squares = (shifted * shifted).sum(axis=1).astype(object)
    cross_terms = (shifted @ remainders.astype(shifted.dtype)).astype(object)
    totals = (
        n * n * squares
        - 2 * n * cross_terms
        + sum(remainder * remainder for remainder in remainders.tolist())
    )
    return pa.array(
        [total if total < 10**38 else None for total in totals], _WIDE_DECIMAL_TYPE
    )


def _split_into_blocks(
    batches: Iterable[pa.RecordBatch], n_dimensions: int
) -> Iterator[pa.RecordBatch]:
    n_rows = 64 * max(CELLS_PER_BLOCK // (64 * max(n_dimensions, 1)), 1)
    return (
        batch.slice(start, n_rows)
        for batch in batches
        for start in range(0, len(batch), n_rows)
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _collect_cell_values(cells: DataFrame) -> np.ndarray:
    return cells.toArrow().sort_by("cell")["value"].to_numpy()
