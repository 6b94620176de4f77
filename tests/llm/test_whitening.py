"""Check whitening against NumPy's dense eigensolver and exact integer math on synthetic vectors."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.queries import whitened_embeddings
from ledgerloom.llm.spectrum import Factorisation, leading_eigenpairs
from ledgerloom.llm.whitening import (
    fit_whitening,
    identity_error,
    compute_moments,
    whiten,
)
from tests.llm.support import table

INVALID_VECTORS = [
    None,
    [],
    [1, None, 2],
    [math.nan, 0, 0],
    [0, math.inf, 0],
    [0, 0, -math.inf],
    [1],
]
EIGENVALUES = st.sampled_from([0, 1e-9, 0.5, 1, 1 + 1e-14, 1 + 1e-9, 2, 3, 1000])


def embeddings(spark, vectors):
    column_types = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
    df = table(spark, list(enumerate(vectors)), **column_types)
    return df.repartition(3).selectExpr(
        "*", "1 as whitened", "2 as vector", "3 as x", "4 as n"
    )


def make_matrix_with_eigenvalues(eigenvalues, seed):
    basis = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((len(eigenvalues),) * 2)
    )[0]
    matrix = basis * eigenvalues @ basis.T if seed else np.diag(eigenvalues)
    return (matrix + matrix.T) / 2


@given(st.integers(0, 10**6), st.integers(2, 12), st.booleans())
def test_factorisation_counts_positive_eigenvalues_and_solves_indefinite_systems(
    seed, size, has_zero_diagonal
):
    random_matrix = np.random.default_rng(seed).standard_normal((size, size))
    matrix = (random_matrix + random_matrix.T) * (1 - has_zero_diagonal * np.eye(size))
    factors = Factorisation(matrix)
    rhs = np.arange(1.0, size + 1)
    assert factors.n_positive == (np.linalg.eigvalsh(matrix) > 0).sum()
    assert matrix @ factors.solve(rhs) == pytest.approx(rhs, rel=1e-6)


@settings(max_examples=300, deadline=None)
@given(st.lists(EIGENVALUES, min_size=1, max_size=14), st.integers(0, 5))
def test_leading_eigenpairs_with_repeated_clustered_and_zero_eigenvalues(
    eigenvalues, seed
):
    matrix = make_matrix_with_eigenvalues(np.array(eigenvalues, float), seed)
    actual = leading_eigenpairs(matrix, 8)
    tolerance = 1e-12 * max(eigenvalues)
    assert actual.values == pytest.approx(
        sorted(filter(None, eigenvalues))[::-1][:8], abs=tolerance
    )
    assert actual.vectors @ actual.vectors.T == pytest.approx(
        np.eye(len(actual.values)), abs=1e-12
    )
    assert matrix @ actual.vectors.T == pytest.approx(
        actual.vectors.T * actual.values, abs=tolerance
    )


def test_query_matches_dense_solution(spark, sample_dir):
    input_table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    x = (
        np.floor(1024 * np.array(input_table["embedding"].to_pylist())).astype(np.int64)
        + 100_000
    )
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = ((x - x.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues))[:, :-9:-1]

    result_df = whitened_embeddings(spark, sample_dir)
    assert result_df.schema.simpleString() == (
        "struct<vec_id:bigint,component:int,n:bigint,deviation:bigint,whitened:double,"
        "explained:double,identity_error:double>"
    )
    rows = result_df.orderBy("vec_id", "component").toArrow()
    actual = {
        name: rows[name].to_numpy().reshape(len(x), 8) for name in rows.column_names
    }
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    assert actual["whitened"] * signs == pytest.approx(expected, abs=1e-10)
    assert (actual["component"] == np.arange(1, 9)).all() and (
        actual["n"] == len(x)
    ).all()
    assert (
        actual["deviation"].T == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert actual["explained"][0] == pytest.approx(
        eigenvalues[:-9:-1] / eigenvalues.sum(), rel=1e-12
    )
    assert (
        len(np.unique(actual["identity_error"])) == 1
        and actual["identity_error"].max() < 1e-12
    )


def test_ignores_invalid_vectors_and_preserves_precision_with_large_mean(spark):
    valid_vectors = (
        1e9 + np.random.default_rng(1).standard_normal((60, 3)) * [1, 5, 0.2]
    ).tolist()
    valid_vectors += valid_vectors[:1] * 30
    df = embeddings(spark, valid_vectors + INVALID_VECTORS)
    model = fit_whitening(df)
    assert model.n == 90
    covariance = np.cov(np.transpose(valid_vectors), bias=True)
    assert compute_moments(df, "embedding").covariance == pytest.approx(covariance)

    whitened_df = whiten(df, model, keep=["vec_id", "whitened", "n"])
    assert whitened_df.columns == ["vec_id", "n", "whitened"]
    actual = whitened_df.orderBy("vec_id").toArrow()["whitened"].to_pylist()
    assert actual[90:] == [None] * len(INVALID_VECTORS) and actual[0] == pytest.approx(
        actual[89]
    )
    assert np.cov(np.transpose(actual[:90]), bias=True) == pytest.approx(
        np.eye(3), abs=1e-9
    )
    assert identity_error(whitened_df) < 1e-9 < 1 < identity_error(df, "embedding")


def test_handles_equal_variances_and_drops_zero_variance_components(spark):
    df = embeddings(
        spark, [[a, b, 7.0, a + b] for a in (-1.0, 1.0) for b in (-1.0, 1.0)]
    )
    assert fit_whitening(df).axes.values == pytest.approx([3, 1])
    equal_variance_df = df.selectExpr("vec_id", "slice(embedding, 1, 3) as embedding")
    model = fit_whitening(equal_variance_df)
    assert model.explained == pytest.approx([0.5, 0.5])
    assert identity_error(whiten(equal_variance_df, model)) < 1e-12


@pytest.mark.parametrize(
    "vectors, deviations",
    [
        ([], []),
        (INVALID_VECTORS[:-1], []),
        ([[0.5, 0.25]] * 3, []),
        ([[0.0], [1.0], [1e300], [math.nan]], [1024**2] * 2),
        ([[0.0], [1e9]], [None] * 2),
    ],
)
def test_query_handles_degenerate_inputs(spark, tmp_path, vectors, deviations):
    embeddings(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = whitened_embeddings(spark, str(tmp_path)).toArrow()
    assert actual["deviation"].to_pylist() == deviations
