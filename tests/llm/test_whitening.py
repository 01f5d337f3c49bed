"""Tests for embedding whitening, using NumPy's eigensolver as the reference."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reeltone.llm import fixed_point, queries
from reeltone.llm.eigen import eigenpairs, pivoted_cholesky
from reeltone.llm.whitening import Whitening
from tests.llm.support import assert_columns_preserved, table, with_clashing_columns
from tests.support import capture_physical_plans, rows


def generate_correlated_vectors(n, dims, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(n, dims)) @ rng.normal(size=(dims, dims))


def make_embeddings_df(spark, vectors):
    return table(
        spark, "vec_id bigint, embedding array<double>", list(enumerate(vectors))
    )


@pytest.mark.parametrize(("n", "dims"), [(200, 33), (200, 1), (10, 64), (3, 2), (2, 5)])
def test_eigenpairs_match_numpy(n, dims):
    vectors = generate_correlated_vectors(n, dims)
    covariance = np.atleast_2d(np.cov(vectors.T))
    factor, pivots = pivoted_cholesky(covariance)
    assert factor.shape == (dims, min(n - 1, dims)) and not np.triu(factor, 1).any()
    np.testing.assert_allclose(
        factor @ factor.T, covariance[pivots][:, pivots], atol=1e-10
    )

    eigvals, eigvecs = eigenpairs(covariance)
    np.testing.assert_allclose(
        eigvals, np.linalg.eigvalsh(covariance)[::-1][: len(eigvals)]
    )
    np.testing.assert_allclose(covariance @ eigvecs, eigvecs * eigvals, atol=1e-10)
    np.testing.assert_allclose(eigvecs.T @ eigvecs, np.eye(len(eigvals)), atol=1e-13)


def test_repeated_and_widely_spread_eigenvalues():
    basis = np.linalg.qr(generate_correlated_vectors(6, 6))[0]
    expected = np.array([1e6, 4, 4, 4, 1e-3, 0])
    eigvals, eigvecs = eigenpairs(basis * expected @ basis.T)
    np.testing.assert_allclose(eigvals, expected[:5], rtol=1e-6)
    np.testing.assert_allclose(eigvecs.T @ eigvecs, np.eye(5), atol=1e-13)


def test_large_offset_preserves_precision_across_batches(spark, tight_limits):
    vectors = generate_correlated_vectors(400, 7) + 1e9
    vectors[:, 3] = 0.1
    vectors[100:240] = vectors[0]
    df = make_embeddings_df(spark, vectors)
    model = Whitening.fit(df)
    expected = np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[::-1]
    np.testing.assert_allclose(model.variances, expected[:6], rtol=1e-5)
    assert model.identity_error(df) < 1e-5 and model.explained().sum() == pytest.approx(
        1
    )
    assert model.identity_error(
        make_embeddings_df(spark, 2 * vectors)
    ) == pytest.approx(3, rel=1e-4)


def test_invalid_vectors_are_excluded_from_fit_and_transform_to_null(spark, tmp_path):
    valid = generate_correlated_vectors(30, 3).tolist()
    invalid = [
        None,
        [],
        [1.0],
        [1.0] * 5000,
        *([1.0, 2.0, c] for c in (None, math.nan, -math.inf)),
    ]
    df = make_embeddings_df(spark, invalid + valid)
    Whitening.fit(df, 2).save(spark, str(tmp_path / "model"))
    model = Whitening.load(spark, str(tmp_path / "model"))
    assert model.n == 30

    result_df = model.transform(with_clashing_columns(df, "whitened"))
    whitened = [
        row.whitened for row in sorted(assert_columns_preserved(result_df, "whitened"))
    ]
    assert whitened[: len(invalid)] == [None] * len(invalid)
    covariance = np.cov(np.transpose(whitened[len(invalid) :]), bias=True)
    np.testing.assert_allclose(covariance, np.eye(2), atol=1e-12)
    assert model.identity_error(make_embeddings_df(spark, invalid)) is None


def run_whitening_query(spark, data_dir, vectors):
    embeddings = pa.array(vectors, pa.list_(pa.float32()))
    ids = pa.array(range(len(vectors)), pa.int64())
    pq.write_table(
        pa.table({"vec_id": ids, "embedding": embeddings}),
        data_dir / "embeddings.parquet",
    )
    return queries.whitened_embeddings(spark, str(data_dir))


@pytest.mark.parametrize("vectors", [[], [None, []], [[0.5, 0.25]], [[0.1, 0.7]] * 9])
def test_empty_or_zero_variance_input_has_no_components(spark, tmp_path, vectors):
    assert rows(run_whitening_query(spark, tmp_path, vectors)) == []


def test_two_valid_vectors_match_hand_computed_result(spark, tmp_path):
    vectors = [
        [0.0, -0.001],
        [3 / 64, 3 / 64],
        [1e30, 0.0],
        [None, 0.0],
        [math.nan, 0.0],
    ]
    assert rows(run_whitening_query(spark, tmp_path, vectors)) == [
        pytest.approx((vec_id, 1, 2, 25, sign, 1, 0))
        for vec_id, sign in enumerate([-1, 1])
    ]


def test_sums_and_deviations_are_exact_or_null_on_overflow(spark):
    offset = 2**62
    vectors = [
        [offset, -offset],
        [offset + 1, 5 - offset],
        [offset + 2**30 + 1, -offset],
        [offset - 2**28, -offset],
    ]
    df = table(spark, "place int, x array<bigint>", list(enumerate(vectors)))
    sums = fixed_point.column_sums(df, "x")
    assert sums == list(map(sum, zip(*vectors, strict=True)))
    expected = [
        sum((4 * x - s) ** 2 for x, s in zip(v, sums, strict=True)) for v in vectors
    ]
    actual = rows(df, F.col("place"), fixed_point.scaled_deviation("x", 4, sums))
    assert actual == list(
        enumerate(value if value < 2**63 else None for value in expected)
    )
    assert [value is None for _, value in actual] == [False, False, True, False]


def test_query_matches_numpy_without_shuffling_vectors(spark, sample_dir):
    embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    x = (
        np.floor(64 * np.array(embeddings["embedding"].to_pylist())).astype(np.int64)
        + 10**6
    )
    eigvals, eigvecs = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = ((x - x.mean(axis=0)) @ eigvecs / np.sqrt(eigvals))[:, :-33:-1]

    with capture_physical_plans(spark) as plans:
        result = queries.whitened_embeddings(spark, sample_dir).toPandas()
    assert (
        "hashpartitioning(vec_id" not in "".join(plans) and "Exchange" not in plans[-1]
    )
    pivoted = result.pivot(index="vec_id", columns="component")
    assert pivoted.whitened.columns.tolist() == list(range(1, 33)) and set(
        result.n
    ) == {len(x)}
    signs = np.sign((pivoted.whitened.to_numpy() * expected).sum(axis=0))
    np.testing.assert_allclose(pivoted.whitened, expected * signs, atol=1e-8)
    np.testing.assert_allclose(
        pivoted.explained.iloc[0], eigvals[:-33:-1] / eigvals.sum()
    )
    assert (
        pivoted.deviation[1] == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert result.identity_error.max() < 1e-9
