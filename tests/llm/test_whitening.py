"""Tests that the eigensolver and distributed whitening match NumPy."""

import math

import numpy as np
import pytest

from oddsloom.llm.eigen import (
    count_eigenvalues_below,
    leading_eigenpairs,
    tridiagonalize,
)
from oddsloom.llm.whitening import (
    MAX_DIMENSIONS,
    fit_whitening,
    compute_moments,
    whiten,
    build_whitening_report,
)
from oddsloom.sources.tables import literal_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import get_physical_plan


def make_symmetric_matrix(eigenvalues):
    basis, _ = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(eigenvalues),) * 2)
    )
    matrix = (basis * eigenvalues) @ basis.T
    return (matrix + matrix.T) / 2


def make_correlated_vectors(n, dimensions):
    rng = np.random.default_rng(2)
    return rng.normal(size=(n, dimensions)) @ rng.normal(size=(dimensions, dimensions))


def embeddings(spark, vectors, element_type="double"):
    df = literal_table(
        spark,
        list(enumerate(vectors)),
        f"vec_id bigint, embedding array<{element_type}>",
    )
    return with_conflicting_columns(df.repartition(7)).selectExpr(
        "*", "0 AS n", "0 AS component", "0 AS pos"
    )


WILKINSON_MATRIX = (
    np.diag(np.abs(np.arange(-10.0, 11))) + np.eye(21, k=1) + np.eye(21, k=-1)
)
MATRICES = {
    "covariance": np.cov(make_correlated_vectors(300, 48).T),
    "identity": np.eye(40),
    "two repeated values": make_symmetric_matrix(np.repeat([3.0, 1.0], 20)),
    "all but equal": make_symmetric_matrix(1 + 1e-13 * np.arange(50)),
    "graded": make_symmetric_matrix(10.0 ** -np.arange(20)),
    "close pairs, repeated": np.kron(np.eye(3), WILKINSON_MATRIX)
    + 1e-14 * (np.eye(63, k=1) + np.eye(63, k=-1)),
    "rank one": np.ones((40, 40)),
    "zero": np.zeros((4, 4)),
    "single entry": np.array([[3.0]]),
    "tiny": 1e-200 * WILKINSON_MATRIX,
    "huge": 1e200 * WILKINSON_MATRIX,
}


@pytest.mark.parametrize("name", MATRICES)
def test_eigenpairs_are_accurate_to_double_precision_even_when_clustered(name):
    matrix = MATRICES[name]
    values, vectors = leading_eigenpairs(matrix, 32)
    expected = np.linalg.eigvalsh(matrix)[::-1][:32]
    tolerance = 1e-13 * (expected[0] or 1)
    assert np.abs(values - expected).max() <= tolerance
    assert np.abs(matrix @ vectors - vectors * values).max() <= tolerance
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() <= 1e-12


def test_sturm_sequence_counts_eigenvalues_below_threshold():
    tridiagonal, _ = tridiagonalize(make_symmetric_matrix(np.arange(10.0)))
    assert count_eigenvalues_below(tridiagonal, np.arange(-0.5, 10)).tolist() == list(
        range(11)
    )


def test_covariance_is_numerically_stable_with_large_mean(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    near_zero = np.rint(8 * make_correlated_vectors(1000, 6))
    moments = compute_moments(
        embeddings(spark, (near_zero + 1e12).tolist()), "embedding"
    )
    assert moments.n == 1000
    np.testing.assert_allclose(
        moments.covariance, np.cov(near_zero.T, bias=True), rtol=1e-12
    )


def assert_report_matches_numpy(report_df, ids, vectors, n_components):
    """Assert that the report for integer vectors matches NumPy, up to the sign of each component."""
    n = len(vectors)
    centred = vectors - vectors.mean(axis=0)
    variances, components = (
        part[..., ::-1][..., :n_components]
        for part in np.linalg.eigh(centred.T @ centred / n)
    )
    table = report_df.orderBy("vec_id", "component").toArrow()
    actual = {
        name: table[name].to_numpy().reshape(n, n_components)
        for name in table.column_names
    }
    expected = centred @ components / np.sqrt(variances)
    np.testing.assert_allclose(
        actual["whitened"] * np.sign(actual["whitened"][0] * expected[0]),
        expected,
        atol=1e-8,
    )
    np.testing.assert_allclose(
        actual["explained"],
        np.tile(variances / centred.var(axis=0).sum(), (n, 1)),
        rtol=1e-10,
    )
    assert (
        actual["deviation"].T == ((n * vectors - vectors.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert (actual["vec_id"].T == ids).all() and (
        actual["component"] == np.arange(1, n_components + 1)
    ).all()
    assert (actual["n"] == n).all() and len(np.unique(actual["identity_error"])) == 1
    assert 0 < actual["identity_error"].max() < 1e-10


def test_report_counts_duplicate_vectors_and_skips_invalid_ones(spark):
    vectors = np.rint(20 * make_correlated_vectors(200, 12)).astype(int) + 10**6
    vectors[100:170] = vectors[0]
    invalid_vectors = [None, [], [1, 2, 3], [None] + [10**6] * 11]
    report_df = build_whitening_report(
        embeddings(spark, vectors.tolist() + invalid_vectors, "bigint"), 5
    )
    assert_report_matches_numpy(report_df, np.arange(200), vectors, 5)


def test_fitted_model_whitens_held_out_vectors_without_shuffle(spark):
    vectors = make_correlated_vectors(6000, 5).tolist()
    model = fit_whitening(embeddings(spark, vectors[:3000], "float"), 3)
    invalid_vectors = [
        [entry, 0.0, 0.0, 0.0, 0.0] for entry in (math.nan, math.inf, -math.inf, None)
    ]
    held_out = [(None, vector) for vector in vectors[3000:] + invalid_vectors]
    whitened_df = whiten(
        literal_table(spark, held_out, "tag int, embedding array<float>"), model
    )
    values = np.array([row.whitened for row in whitened_df.collect()])
    assert (
        values.shape == (3000, 3) and np.abs(np.cov(values.T) - np.eye(3)).max() < 0.12
    )
    assert whitened_df.columns == [
        "tag",
        "embedding",
        "whitened",
    ] and "Exchange" not in get_physical_plan(whitened_df)


def test_drops_zero_variance_components(spark):
    low_rank_vectors = make_correlated_vectors(50, 2) @ np.array(
        [[1.0, 0, 1, 0], [0, 1, 1, 0]]
    )
    rows = build_whitening_report(
        embeddings(spark, low_rank_vectors.tolist()), 32
    ).collect()
    assert {row.component for row in rows} == {1, 2} and rows[0].identity_error < 1e-12


@pytest.mark.parametrize(
    "vectors",
    [[], [None], [[1.0, 2.0]], [[0.1, 0.7]] * 9],
    ids=["none", "null", "one", "equal"],
)
def test_degenerate_input_returns_empty_report(spark, vectors):
    assert build_whitening_report(embeddings(spark, vectors), 32).collect() == []


def test_deviation_is_null_on_int64_overflow(spark):
    rows = (
        build_whitening_report(embeddings(spark, [[0], [2**40]], "bigint"), 1)
        .orderBy("vec_id")
        .collect()
    )
    assert [(row.deviation, row.whitened) for row in rows] == [
        (None, -1.0),
        (None, 1.0),
    ]


def test_rejects_dimensions_too_large_to_broadcast_projection(spark):
    with pytest.raises(ValueError, match="too long"):
        fit_whitening(embeddings(spark, [[0.0] * (MAX_DIMENSIONS + 1)]), 2)
