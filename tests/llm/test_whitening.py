"""Test the eigensolver and whitening transform against dense linear algebra results."""

import numpy as np
import pytest

from hashmark.llm import jacobi_davidson, jobs, whitening
from hashmark.llm.jacobi_davidson import leading_eigenpairs, minres
from hashmark.llm.whitening import exact_deviation, fit_whitening, whiten
from tests.llm.samples import INVALID_VECTORS, make_embeddings, with_clashing_columns
from tests.support import make_df, records, collect_rows


def matrix_with_eigenvalues(eigenvalues):
    rotation, _ = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(eigenvalues), len(eigenvalues)))
    )
    return rotation * np.asarray(eigenvalues, float) @ rotation.T


@pytest.mark.parametrize(
    "spectrum",
    [
        np.linspace(2, 1, 300),
        [5] * 6 + [1] * 70,
        [1, 1 - 1e-9, 1 - 2e-9, 0.9, 0.9 - 1e-7, *np.linspace(0.8, 0, 95)],
        [1e8, 3, 2, 1, *np.linspace(0.5, 0.1, 96)],
        [3, 1] + [0] * 60,
        [0] * 20,
        [2, 1],
    ],
)
def test_eigenpairs_reach_double_precision(spectrum):
    matrix = matrix_with_eigenvalues(spectrum)
    eigenvalues, eigenvectors = leading_eigenpairs(
        lambda block: matrix @ block, len(matrix), 4
    )
    assert eigenvalues == pytest.approx(spectrum[:4], abs=1e-13 * spectrum[0])
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        <= 1e-13 * spectrum[0]
    )
    assert eigenvectors.T @ eigenvectors == pytest.approx(
        np.eye(len(eigenvalues)), abs=1e-13
    )


def test_convergence_depends_on_minres_corrections(monkeypatch):
    matrix = matrix_with_eigenvalues(np.linspace(2, 1, 64))
    rng = np.random.default_rng(2)
    monkeypatch.setattr(jacobi_davidson, "MAX_SWEEPS", 15)
    leading_eigenpairs(lambda block: matrix @ block, 64, 4)
    monkeypatch.setattr(
        jacobi_davidson,
        "minres",
        lambda matvec, rhs, steps: rng.standard_normal(rhs.shape),
    )
    with pytest.raises(ArithmeticError):
        leading_eigenpairs(lambda block: matrix @ block, 64, 4)


def test_minres_minimizes_residual_over_krylov_subspace():
    matrix = matrix_with_eigenvalues(np.linspace(-1, 2, 12))
    rhs = np.arange(12.0)
    solution = minres(
        lambda block: matrix @ block, np.column_stack([rhs, np.zeros(12)]), 4
    )
    krylov = np.column_stack(
        [np.linalg.matrix_power(matrix, power) @ rhs for power in range(4)]
    )
    assert solution[:, 0] == pytest.approx(
        krylov @ np.linalg.lstsq(matrix @ krylov, rhs)[0]
    )
    assert not solution[:, 1].any()


def test_whitened_rows_have_identity_covariance_with_large_mean_and_many_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(whitening, "TASK_ENTRIES", 1)
    monkeypatch.setattr(whitening, "SUMS_PER_TASK", 2)
    vectors = 1e9 + np.random.default_rng(3).standard_normal((200, 6)) * np.arange(1, 7)
    embeddings = make_embeddings(spark, vectors.tolist())
    model = fit_whitening(embeddings, 3)
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[:-4:-1], rel=1e-9
    )
    whitened = np.array([row.whitened for row in whiten(embeddings, model).collect()])
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(3), abs=1e-9)
    assert model.identity_error < 1e-12


def test_skips_invalid_vectors_pads_short_vectors_and_drops_zero_variance_components(
    spark,
):
    vectors = [[1.0, 0.0, 0.0], [1.0], [-1.0, 0.0], [-1.0, 0.0], *INVALID_VECTORS]
    embeddings = with_clashing_columns(
        make_embeddings(spark, vectors, [1, None, 3, 3, *range(4, 8)])
    )
    model = fit_whitening(embeddings, 4)
    assert (model.n, model.explained.tolist()) == (4, [pytest.approx(1)])
    result = whiten(embeddings, model)
    assert result.columns == embeddings.columns
    actual = {
        row.vec_id: row.whitened and round(row.whitened[0], 12)
        for row in result.collect()
    }
    assert actual == {1: 1, None: 1, 3: -1, **dict.fromkeys(range(4, 8))}


@pytest.mark.parametrize("vectors", [[], [[]], [[0.1, 0.7]] * 3])
def test_zero_variance_input_yields_no_components(spark, tmp_path, vectors):
    embeddings = make_embeddings(spark, vectors)
    assert [
        row.whitened
        for row in whiten(embeddings, fit_whitening(embeddings, 4)).collect()
    ] == [[]] * len(vectors)
    embeddings.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert jobs.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_deviations_are_exact_or_null(spark):
    training_df = make_df(
        spark, [([2**62, -1],), ([2**62 + 1, 0],), ([2**62 + 1, 5],)], x="array<bigint>"
    )
    input_df = training_df.union(make_df(spark, [([0, 0],)], x="array<bigint>"))
    assert collect_rows(input_df.select(exact_deviation(training_df, "x"))) == [
        (4 + 49,),
        (1 + 16,),
        (1 + 121,),
        (None,),
    ]


def test_job_matches_dense_eigendecomposition(spark, medium_dir, tmp_path):
    vectors = [row.embedding for row in records(medium_dir, "embeddings")]
    vectors += vectors[:1] * 200
    make_embeddings(spark, vectors + INVALID_VECTORS).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    result = (
        jobs.whitened_embeddings(spark, str(tmp_path))
        .toPandas()
        .sort_values(["vec_id", "component"])
    )

    quantized = np.floor(256 * np.array(vectors)).astype(np.int64)
    distinct = np.unique(quantized, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (
        (quantized - distinct.mean(axis=0))
        @ eigenvectors[:, :-5:-1]
        / np.sqrt(eigenvalues[:-5:-1])
    )
    actual = {
        name: column.to_numpy().reshape(len(quantized), 4)
        for name, column in result.items()
    }
    assert actual["whitened"] * np.sign(
        actual["whitened"][0] * expected[0]
    ) == pytest.approx(expected, abs=1e-9)
    assert actual["explained"][0] == pytest.approx(
        eigenvalues[:-5:-1] / eigenvalues.sum(), rel=1e-12
    )
    assert (
        actual["deviation"].T
        == np.square(len(distinct) * quantized - distinct.sum(axis=0)).sum(axis=1)
    ).all()
    assert (actual["n"] == len(distinct)).all() and (
        actual["component"] == [1, 2, 3, 4]
    ).all()
    assert actual["identity_error"].max() < 1e-12
