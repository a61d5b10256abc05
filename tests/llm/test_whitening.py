"""Test whitening against exact integer arithmetic and a reference SVD. The vectors are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.llm.queries import whitened_components
from gleanery.llm.whitening import (
    bit_sliced_products,
    compute_exact_moments,
    fit_whitening,
    identity_error,
    quantize,
    whiten,
)
from tests.llm.corpus import get_sample_dir, read_sample_rows, add_conflicting_columns
from tests.support import create_df, collect_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def quantize_vectors(spark, vectors, **options):
    return quantize(
        create_df(
            spark,
            EMBEDDINGS_SCHEMA,
            list(enumerate(np.asarray(vectors, float).tolist())),
        ),
        **options,
    )


def reference_deviations(codes):
    exact_codes = np.asarray(codes).astype(object)
    return (
        ((len(exact_codes) * exact_codes - exact_codes.sum(axis=0)) ** 2)
        .sum(axis=1)
        .tolist()
    )


def assert_whitens(report_df, ids, vectors, n_components):
    """Assert that the report matches a reference SVD. ``ids`` must be ascending, and duplicate IDs must have identical vectors."""
    codes = np.floor(64 * np.array(vectors, float)).astype(np.int64)
    left_vectors, singular_values, _ = np.linalg.svd(
        codes - codes.mean(axis=0), full_matrices=False
    )
    table = report_df.toArrow().sort_by(
        [("component", "ascending"), ("vec_id", "ascending")]
    )
    actual = {
        name: np.array(table[name].to_pylist()).reshape(n_components, len(ids)).T
        for name in table.column_names
    }

    assert (actual["vec_id"].T == ids).all() and (
        actual["component"] == np.arange(1, n_components + 1)
    ).all()
    assert (actual["n"] == len(ids)).all() and (
        actual["deviation"].T == reference_deviations(codes)
    ).all()
    expected = left_vectors[:, :n_components] * len(ids) ** 0.5
    assert np.allclose(
        actual["whitened"] * np.sign((actual["whitened"] * expected).sum(axis=0)),
        expected,
        rtol=0,
        atol=1e-9,
    )
    assert np.allclose(
        actual["explained"],
        (singular_values**2 / (singular_values**2).sum())[:n_components],
        rtol=1e-10,
    )
    assert (
        len(np.unique(actual["identity_error"])) == 1
        and 0 <= actual["identity_error"][0, 0] < 1e-10
    )


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 200), st.integers(1, 6), st.integers(0, 63), st.integers(0, 99))
def test_bit_sliced_products_are_exact(n_rows, n_columns, n_bits, seed):
    values = np.random.default_rng(seed).integers(0, 2**n_bits, (n_rows, n_columns))
    assert (
        bit_sliced_products(values) == values.astype(object).T @ values.astype(object)
    ).all()


def test_moments_beyond_38_digits_are_exact(spark):
    vectors = np.random.default_rng(1).integers(-(2**52), 2**52, (700, 3)) * 2**8
    augmented = np.column_stack([np.ones(700, np.int64), vectors + 2**60]).astype(
        object
    )
    moments = compute_exact_moments(
        quantize_vectors(spark, vectors, scale=1, zero_point=2**60).repartition(3), 3
    )
    assert (moments == augmented.T @ augmented).all() and moments[1, 1] > 10**38


def test_fit_is_invariant_to_zero_point_and_partitioning(spark):
    vectors = np.random.default_rng(2).normal(size=(300, 5))
    baseline = fit_whitening(quantize_vectors(spark, vectors).coalesce(1))
    shifted = fit_whitening(
        quantize_vectors(spark, vectors[::-1], zero_point=-(10**18)).repartition(7)
    )
    assert np.array_equal(baseline.axes, shifted.axes) and np.array_equal(
        baseline.variances, shifted.variances
    )


def test_deviations_beyond_64_bits_are_exact(spark):
    vectors = np.random.default_rng(3).integers(-(2**40), 2**40, (50, 4))
    codes_df = quantize_vectors(spark, vectors, scale=1)
    assert [
        row.deviation
        for row in sorted(collect_rows(whiten(codes_df, fit_whitening(codes_df))))
    ] == reference_deviations(vectors)


def test_identity_error_is_computed_from_whitened_rows(spark):
    vectors = np.random.default_rng(4).integers(-50, 50, (200, 4))
    whitening = fit_whitening(quantize_vectors(spark, vectors))
    assert identity_error(
        whiten(quantize_vectors(spark, 2 * vectors + 9), whitening)
    ) == pytest.approx(3)


def test_report_covers_all_sample_vectors(spark):
    ids, vectors, _ = zip(*sorted(read_sample_rows("embeddings")))
    assert_whitens(whitened_components(spark, get_sample_dir()), ids, vectors, 32)


def build_whitening_report(spark, data_dir, rows):
    embeddings_df = add_conflicting_columns(
        create_df(spark, EMBEDDINGS_SCHEMA, rows)
    ).selectExpr("*", "1 AS codes", "1 AS entry", "1 AS whitened")
    embeddings_df.write.parquet(f"{data_dir}/embeddings.parquet")
    return whitened_components(spark, str(data_dir))


def test_drops_invalid_vectors_and_zero_variance_components(
    spark, tmp_path, generated_code
):
    valid_rows = [
        (1, [1, 2, 7]),
        (2, [0, 0, 7]),
        (2, [0, 0, 7]),
        (3, [-3.01, 0.5, 7]),
        (None, [2, -1, 7]),
    ]
    invalid_values = None, float("nan"), float("inf"), -float("inf"), 1e30
    invalid_vectors = [None, [], [1, 2], *([1, 2, value] for value in invalid_values)]
    assert_whitens(
        build_whitening_report(
            spark, tmp_path, [*valid_rows, *enumerate(invalid_vectors, 10)]
        ),
        *zip(*valid_rows),
        2,
    )


def test_whitens_components_with_equal_variance(spark, tmp_path):
    report = collect_rows(
        build_whitening_report(
            spark, tmp_path, list(enumerate([[1, 0], [-1, 0], [0, 1], [0, -1]]))
        )
    )
    assert len(report) == 8 and all(
        row.explained == 0.5 and row.identity_error < 1e-12 for row in report
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None)], [(1, [1, 2]), (2, [1, 2])]],
    ids=["empty", "null", "all alike"],
)
def test_zero_variance_input_returns_no_rows(spark, tmp_path, rows):
    report_df = build_whitening_report(spark, tmp_path, rows)
    assert report_df.isEmpty()
    assert [
        dtype for _, dtype in report_df.dtypes
    ] == "bigint int bigint bigint".split() + ["double"] * 3
