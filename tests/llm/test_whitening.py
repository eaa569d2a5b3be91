import math

import numpy as np
import pytest

from termloom.llm import feast, whitening
from termloom.workspace.tables import create_local_df

SPECTRA = {
    "spread": np.linspace(1, 3, 40),
    "graded": np.logspace(0, -9, 20),
    "tied": np.repeat([5.0, 2.0, 2.0 - 1e-9, 1.0], [3, 20, 4, 9]),
    "deficient": np.append([4.0, 2.0, 1.0, 1e-7], np.zeros(30)),
    "single": np.ones(1),
}


def make_matrix_with_spectrum(eigenvalues):
    rotation = np.linalg.qr(
        np.random.default_rng(0).normal(size=(len(eigenvalues),) * 2)
    ).Q
    return rotation * (eigenvalues / eigenvalues.sum()) @ rotation.T


def table(spark, rows, element_type="double"):
    vectors_df = create_local_df(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>"
    )
    return vectors_df.selectExpr(
        "*", "'old' AS whitened", "1 AS line", "2 AS row", "3 AS pos"
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_interval_eigenpairs_match_dense_solver(name):
    for matrix in make_matrix_with_spectrum(SPECTRA[name]), np.diag(
        SPECTRA[name] / SPECTRA[name].sum()
    ):
        counter, expected = (
            feast.EigenvalueCounter(matrix),
            np.linalg.eigvalsh(matrix)[::-1],
        )
        for shift in np.logspace(-10, 0.1, 47):
            assert counter.above(shift) == (expected > shift).sum()
        eigenpairs = [
            feast.solve_interval(matrix, interval, counter)
            for interval in counter.intervals()
        ]
        eigenvalues, eigenvectors = map(np.hstack, zip(*eigenpairs))
        assert eigenvalues == pytest.approx(
            expected[expected > feast.RESOLUTION], rel=1e-12, abs=1e-15
        )
        assert matrix @ eigenvectors == pytest.approx(
            eigenvectors * eigenvalues, abs=1e-13
        )
        assert eigenvectors.T @ eigenvectors == pytest.approx(
            np.eye(len(eigenvalues)), abs=1e-6
        )


def test_contour_projector_filters_eigenvalues_outside_interval():
    projector = feast.contour_projector(np.diag([0.05, 0.2, 0.25, 0.5]), 0.15, 0.3)
    assert projector == pytest.approx(np.diag([0, 1, 1, 0]), abs=1e-4)


def test_solve_interval_raises_on_missing_eigenvalue():
    matrix = np.diag([0.1, 0.2, 0.7])
    with pytest.raises(ArithmeticError, match="found 1 of the 2"):
        feast.solve_interval(
            matrix, feast.Interval(0.5, 1.0, 2, 0), feast.EigenvalueCounter(matrix)
        )


def test_whitening_handles_large_offset_and_counts_duplicates_once(spark):
    rng = np.random.default_rng(0)
    samples = np.rint(
        rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) * 50
    ).astype(int)
    rows = list(enumerate((samples + 10**12).tolist()))
    result = whitening.audit_whitening(table(spark, rows + rows[:1] * 200, "bigint"), 5)
    assert result.count() == 500 * 5
    result = sorted(result.dropDuplicates(["vec_id", "component"]).collect())

    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(samples.T, bias=True))
    expected = ((samples - samples.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues))[
        :, :-6:-1
    ]
    whitened = np.reshape([row.whitened for row in result], (300, 5))
    assert whitened == pytest.approx(
        expected * np.sign(expected[0] * whitened[0]), abs=1e-9
    )
    assert [row.explained for row in result[:5]] == pytest.approx(
        eigenvalues[:-6:-1] / eigenvalues.sum()
    )
    deviations = ((300 * samples - samples.sum(axis=0)) ** 2).sum(axis=1)
    assert [(row.n, row.deviation) for row in result[::5]] == [
        (300, deviation) for deviation in deviations
    ]
    assert result[0].identity_error < 1e-12


def test_whitening_drops_invalid_rows_and_zero_variance_components(spark):
    valid_rows = [
        (1, [3.0, 0.0, 0.0]),
        (1, [3.0]),
        (None, [-3.0]),
        (2, []),
        (3, [-0.0, 0.0]),
    ]
    invalid_rows = [(4, None), (5, [1.0, None]), (6, [math.nan]), (7, [math.inf] * 9)]
    vectors_df = table(spark, valid_rows + invalid_rows)
    model = whitening.fit_whitening(vectors_df, 16)
    assert model.moments.count == 3 and model.variances == pytest.approx([6])
    result = model.apply(vectors_df).collect()
    assert [row.whitened[0] * 6**0.5 for row in result] == pytest.approx(
        [3, 3, -3, 0, 0]
    )
    assert {row[2:5] for row in result} == {(1, 2, 3)}


def test_deviation_is_null_on_bigint_overflow(spark):
    result_df = whitening.audit_whitening(
        table(spark, [(n, [n * 2**40]) for n in (-1, 0, 1)], "bigint"), 1
    )
    assert sorted(result_df.select("vec_id", "deviation").collect()) == [
        (-1, None),
        (0, 0),
        (1, None),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [])], [(1, [1, 2]), (2, [1, 2])]])
def test_fewer_than_two_distinct_vectors_yield_no_components(spark, rows):
    assert whitening.audit_whitening(table(spark, rows, "bigint"), 16).collect() == []
