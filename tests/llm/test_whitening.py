"""Check whitening against exact integer arithmetic and a floating-point eigensolver. Uses synthetic vectors."""

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import lit

from terrasift.llm import jobs
from terrasift.llm.exact_spectrum import (
    characteristic_polynomial,
    isolate_root,
    leading_eigenpairs,
)
from terrasift.llm.saved_models import load_or_fit
from terrasift.llm.tables import EMBEDDINGS
from terrasift.llm.whitening import (
    QuantisationGrid,
    WhiteningModel,
    fit_whitening,
    identity_error,
    whiten,
)
from tests.helpers import frame, write_rows
from tests.llm.corpora import (
    assert_input_columns_preserved,
    stored,
    with_clashing_columns,
)


def embeddings(spark, vectors):
    return frame(spark, "vec_id long, embedding array<double>", enumerate(vectors))


def quantize_vectors(vectors):
    return np.array(
        [
            [math.floor(1024 * entry) + 100_000 for entry in vector]
            for vector in vectors
        ],
        object,
    )


def reference_characteristic_polynomial(matrix):
    """Compute the characteristic polynomial using the Faddeev-LeVerrier recurrence."""
    coefficients, adjugate = [1], 0 * matrix
    for step in range(1, len(matrix) + 1):
        adjugate = matrix @ adjugate + coefficients[-1] * np.eye(
            len(matrix), dtype=object
        )
        coefficients.append(-(matrix @ adjugate).trace() // step)
    return coefficients


def test_characteristic_polynomial_is_exact(spark):
    rng = np.random.default_rng(0)
    dense = rng.integers(-(10**15), 10**15, (30, 24)).astype(object)
    # Zeros and multiples of the first prime modulus force the reduction to choose a different pivot.
    sparse = (rng.integers(0, 5, (6, 12)) == 0) * rng.choice(
        [1, 2**31 - 1], (6, 12)
    ).astype(object)
    for matrix in (dense, sparse):
        assert characteristic_polynomial(
            spark, matrix.T @ matrix
        ) == reference_characteristic_polynomial(matrix.T @ matrix)


def test_isolates_close_repeated_and_distant_roots():
    roots = [10**30 + 1, 10**30, 64, 7, 7, 7, 1]
    polynomial = reference_characteristic_polynomial(np.diag(np.array(roots, object)))
    for index, root in enumerate(roots):
        low, high = isolate_root(polynomial, index)
        assert low < root <= high and high - low <= high / 2**128


def test_resolves_eigenpairs_beyond_double_precision(spark):
    directions = np.array([[1, 2, 2], [2, 1, -2], [2, -2, 1]], object)
    matrix = (
        directions.T @ np.diag(np.array([10**24 + 1, 10**24, 1], object)) @ directions
    )
    eigenvalues, eigenvectors = leading_eigenpairs(spark, matrix, 8)
    assert eigenvalues.tolist() == pytest.approx([9e24, 9e24, 9], rel=1e-15)
    assert np.abs(eigenvectors @ directions.T.astype(float)) / 3 == pytest.approx(
        np.eye(3), abs=1e-15
    )


def test_whitened_sample_embeddings_match_numpy_eigensolver(spark, sample_dir):
    vectors = stored(sample_dir, "embeddings", "vec_id", "embedding")
    points = quantize_vectors(vectors.values())
    n = len(points)
    scaled = n * points - points.sum(axis=0)
    centred = (scaled / n).astype(float)
    eigenvalues, eigenvectors = (
        array[..., :-9:-1] for array in np.linalg.eigh(centred.T @ centred / n)
    )

    actual = (
        jobs.whiten_embeddings(spark, sample_dir)
        .toPandas()
        .pivot(index="vec_id", columns="component")
    )
    whitened = actual.whitened.to_numpy()
    expected = centred @ eigenvectors / np.sqrt(eigenvalues)
    assert actual.index.tolist() == list(
        vectors
    ) and actual.whitened.columns.tolist() == list(range(1, 9))
    assert np.allclose(
        whitened,
        expected * np.sign((whitened * expected).sum(axis=0)),
        rtol=0,
        atol=1e-10,
    )
    assert np.allclose(
        actual.explained, eigenvalues / centred.var(axis=0).sum(), rtol=1e-12
    )
    assert actual.deviation[1].tolist() == (scaled**2).sum(axis=1).tolist()
    assert set(actual.n[8]) == {n} and actual.identity_error.max(axis=None) < 1e-12


def test_ignores_invalid_vectors_and_preserves_precision_with_large_mean(
    spark, tmp_path
):
    valid = (
        np.random.default_rng(1).normal(size=(40, 5)) * [1e6, 30, 1, 0.01, 0] - 1e12
    ).tolist()
    valid += valid[:10]
    invalid = [None, [1.0, None], [math.nan] * 5, [0.0, math.inf] * 9, [1e300] * 5]
    df = with_clashing_columns(embeddings(spark, valid + invalid)).withColumn(
        "deviation", lit("replaced")
    )
    model = fit_whitening(df)
    assert (model.n, len(model.components)) == (50, 4)
    assert model == fit_whitening(embeddings(spark, valid[::-1]).repartition(3))
    for fit in (lambda: model, pytest.fail):
        assert (
            load_or_fit(spark, f"{tmp_path}/whitening.json", WhiteningModel, fit)
            == model
        )

    whitened_df = whiten(df, model)
    actual = whitened_df.orderBy("vec_id").collect()
    points = quantize_vectors(valid)
    deviations = ((50 * points - points.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert [row.deviation for row in actual] == deviations + [None] * len(
        invalid
    ) and max(deviations) > 2**63
    assert [row.whitened is None for row in actual] == [False] * len(valid) + [
        True
    ] * len(invalid)
    assert model.total_variance == float(Fraction(sum(deviations), 50**3))
    assert identity_error(whitened_df) < 1e-7
    assert_input_columns_preserved(actual)


def test_tied_eigenvalues_and_short_vectors(spark):
    df = embeddings(
        spark,
        [[1.0], [-1.0], [0.0, 1.0], [0.0, -1.0], [0.0, 0.0, 1.0], [0.0, 0.0, -1.0], []],
    )
    model = fit_whitening(df, grid=QuantisationGrid(scale=7, offset=0))
    assert model.variances == [14, 14, 14] and sum(model.explained) == pytest.approx(1)
    assert identity_error(whiten(df, model)) < 1e-14
    assert whiten(embeddings(spark, [[0.0] * 4]), model).first().whitened is None


@pytest.mark.parametrize("vectors", [[], [[0.5, 2.0]] * 3], ids=["empty", "equal"])
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    write_rows(
        tmp_path, EMBEDDINGS, [{"vec_id": 1, "embedding": vector} for vector in vectors]
    )
    assert jobs.whiten_embeddings(spark, str(tmp_path)).collect() == []
