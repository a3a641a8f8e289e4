"""Tests that whitening matches a dense in-memory reference and eigenpair refinement reaches double precision."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetgauge.llm.eigen_refinement import (
    compute_refined_eigenpairs,
    approximate_eigenvectors,
)
from fleetgauge.llm.queries import whitened_embeddings
from fleetgauge.llm.whitening import (
    fit_whitening,
    identity_error,
    compute_moments,
    update_whitening,
    whiten,
)
from tests.llm.documents import assert_clashing_columns_preserved, with_clashing_columns
from tests.support import assert_rows_equal, read_rows

SPECTRA = {
    "even": np.linspace(1, 2, 60),
    "steep": np.geomspace(1e-13, 1, 40),
    "close pairs": np.r_[np.arange(1, 21), np.arange(1, 21) + 1e-9],
    "nested clusters": np.r_[
        1 + np.arange(5) * 1e-13, 1 + 1e-7 + np.arange(5) * 1e-12, 1.001, 2, 3
    ],
    "every gap": 1 + np.r_[0, np.cumsum(np.geomspace(1e-15, 1, 80))],
    "multiple": np.r_[np.zeros(10), np.ones(10), np.full(10, 5.0)],
    "identity": np.ones(30),
    "beyond float32": np.linspace(1, 2, 10) * 1e60,
    "single": np.array([3.0]),
}


def matrix_with_spectrum(eigenvalues, seed=0):
    basis = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues), len(eigenvalues)))
    )[0]
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2, basis


def embedding_table(rows, element_type=pa.float32()):
    return pa.Table.from_pylist(
        rows, pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)})
    )


def embedding_rows(vectors):
    return [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in enumerate(vectors)
    ]


def write_embeddings(directory, rows):
    pq.write_table(embedding_table(rows), directory / "embeddings.parquet")
    return str(directory)


def reference_report(rows):
    rows = [row for row in rows if row["embedding"] and None not in row["embedding"]]
    rows = [row for row in rows if np.isfinite(row["embedding"]).all()]
    points = [
        tuple(math.floor(64 * entry) + 1_000_000 for entry in row["embedding"])
        for row in rows
    ]
    n = len(set(points))
    sums = np.sum(list(set(points)), axis=0)
    centred = (n * np.array(list(set(points))) - sums) / n
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / n)
    for row, deviations in zip(rows, n * np.array(points) - sums):
        for component in range(1, min(16, np.linalg.matrix_rank(centred)) + 1):
            eigenvalue = eigenvalues[-component]
            eigenvector = eigenvectors[:, -component]
            whitened = (
                deviations
                / n
                @ eigenvector
                * np.sign(max(eigenvector, key=abs))
                / math.sqrt(eigenvalue)
            )
            yield row["vec_id"], component, n, int(
                deviations @ deviations
            ), whitened, eigenvalue / eigenvalues.sum(), 0.0


@pytest.mark.parametrize("name", SPECTRA)
def test_refinement_reaches_double_precision(name):
    for seed in range(10):
        matrix = matrix_with_spectrum(SPECTRA[name], seed)[0]
        scale = SPECTRA[name].max()
        eigenvalues, eigenvectors = compute_refined_eigenpairs(matrix)
        assert np.abs(eigenvalues - np.sort(SPECTRA[name])[::-1]).max() < 1e-14 * scale
        assert (
            np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
            < 1e-14 * scale
        )
        assert (
            np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max()
            < 1e-14
        )


def test_refinement_resolves_eigenvalue_cluster_that_float32_cannot():
    matrix, basis = matrix_with_spectrum(np.r_[1 + np.arange(6) * 1e-10, 2, 3])
    approx_vectors = approximate_eigenvectors(matrix)
    assert (
        approx_vectors.dtype == np.float32
        and np.abs(np.diag(basis.T @ approx_vectors))[:6].min() < 0.9
    )
    assert (
        np.abs(np.diag(basis.T @ compute_refined_eigenpairs(matrix)[1][:, ::-1])).min()
        > 1 - 1e-9
    )


def test_report_matches_dense_reference(spark, shared_dir):
    report = whitened_embeddings(spark, shared_dir)
    assert report.schema.simpleString() == (
        "struct<vec_id:bigint,component:int,n:bigint,deviation:bigint,whitened:double,explained:double,"
        "identity_error:double>"
    )
    assert_rows_equal(report, reference_report(read_rows(shared_dir, "embeddings")))


@pytest.mark.parametrize("n_vectors", [1, 3, 60])
def test_handles_invalid_vectors_duplicates_and_low_rank(
    spark, tmp_path, many_partitions, n_vectors
):
    vectors = (
        np.random.default_rng(n_vectors)
        .normal(size=(n_vectors, 5))
        .astype(np.float32)
        .tolist()
    )
    invalid = [
        None,
        [],
        *([0, 1, entry, 1, 0] for entry in (None, math.nan, math.inf, -math.inf)),
    ]
    rows = [
        *embedding_rows([*vectors, *invalid, *[vectors[0]] * 30]),
        *[{"vec_id": None, "embedding": vectors[-1]}] * 2,
    ]
    assert_rows_equal(
        whitened_embeddings(spark, write_embeddings(tmp_path, rows)),
        reference_report(rows),
    )


def test_handles_empty_table_and_values_outside_quantization_range(spark, tmp_path):
    assert whitened_embeddings(spark, write_embeddings(tmp_path, [])).isEmpty()
    rows = whitened_embeddings(
        spark, write_embeddings(tmp_path, embedding_rows([[3e38, 0], [-3e38, 0]]))
    ).collect()
    assert sorted((row.deviation, round(row.whitened, 9)) for row in rows) == [
        (None, -1),
        (None, 1),
    ]


def test_moments_are_numerically_stable_with_large_offset(spark):
    unshifted = np.random.default_rng(0).integers(-9, 9, size=(5000, 6))
    df = spark.createDataFrame(
        embedding_table(embedding_rows((unshifted + 10**14).tolist()), pa.int64())
    ).repartition(7)
    moments = compute_moments(df)
    assert (
        moments.n == 5000
        and moments.origin - 10**14 + moments.offset
        == pytest.approx(unshifted.mean(0), abs=1e-12)
    )
    assert moments.covariance == pytest.approx(
        np.cov(unshifted.T, bias=True), abs=1e-11
    )


def test_whiten_keeps_all_rows_and_returns_null_on_dimension_mismatch(spark):
    vectors = (
        np.random.default_rng(0).normal(size=(200, 4)) * [1e-2, 1, 1, 1e2]
    ).tolist()
    df = spark.createDataFrame(
        embedding_table(embedding_rows([None, [1, 2], *vectors, [1] * 5000]))
    ).repartition(3)
    df = with_clashing_columns(df, "whitened", "vector", "width", "pos")
    result = whiten(df, fit_whitening(df))
    assert sorted(row.vec_id for row in result.collect() if row.whitened is None) == [
        0,
        1,
        202,
    ]
    assert identity_error(result) < 1e-6
    assert_clashing_columns_preserved(result)


def test_incremental_updates_match_full_fit(spark):
    def make_df(vectors):
        return spark.createDataFrame(
            embedding_table(embedding_rows(vectors), pa.int64())
        )

    unshifted = (
        np.random.default_rng(1).integers(-9, 9, size=(900, 5)) * [1, 2, 3, 4, 5]
        + np.arange(900)[:, None] // 100
    )
    shifted = (unshifted + 10**14).tolist()
    model = fit_whitening(make_df([]))
    for batch in (
        shifted[:1],
        [None],
        [*shifted[1:300], *[[1, 2]] * 400],
        shifted[300:],
    ):
        model = update_whitening(model, make_df(batch), n_components=3)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(unshifted.T, bias=True))
    assert model.moments.n == 900 and model.variances == pytest.approx(
        eigenvalues[:-4:-1], rel=1e-12
    )
    assert model.moments.origin - 10**14 + model.moments.offset == pytest.approx(
        unshifted.mean(0), abs=1e-12
    )
    assert np.abs(eigenvectors[:, :-4:-1].T @ model.components) == pytest.approx(
        np.eye(3), abs=1e-12
    )
