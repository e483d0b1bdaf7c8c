"""PCA whitening: project embeddings onto their leading principal components and scale each to unit variance.

Vectors are quantised to an integer grid so the scatter matrix can be summed exactly. This makes the fit independent of
row order and partitioning, and avoids catastrophic cancellation when the mean is large. Fitting takes one pass for the
vector dimension and one for the sums. Only those sums, one per pair of dimensions, are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    covar_pop,
    forall,
    lit,
    posexplode,
    size,
    when,
)

from terrasift.llm.documents import with_derived_columns
from terrasift.llm.exact_spectrum import leading_eigenpairs
from terrasift.llm.workers import kernel_column, to_list_array, ship_library

N_COMPONENTS = 8

# Integers are multiplied in fixed-width limbs, with the rows per chunk capped so that the sums stay exact in float64.
_LIMB_BITS = 20
_MAX_EXACT_ROWS = 2 ** (53 - 2 * _LIMB_BITS)
_MAX_ENTRY = 2.0**61
_DECIMAL_PRECISION = 38
_WHITENED_TYPE = pa.struct(
    {"whitened": pa.list_(pa.float64()), "deviation": pa.decimal128(_DECIMAL_PRECISION)}
)


@dataclass(frozen=True)
class QuantisationGrid:
    """Quantises each element c to floor(scale * c) + offset. The offset does not affect results, whatever its size."""

    scale: float = 1024
    offset: int = 100_000

    def holds(self, vector: Column) -> Column:
        """Check that the vector is non-null and every element is non-null, finite and within 61 bits once quantised."""
        in_range = forall(
            vector,
            lambda x: F.abs(x.cast("double") * self.scale + self.offset) < _MAX_ENTRY,
        )
        return coalesce(in_range, lit(False))

    def points(self, vectors: pa.ListArray, width: int) -> np.ndarray:
        """Quantise each vector to a row of integers. Short or null vectors are zero-padded to ``width`` first."""
        padded = np.zeros((len(vectors), width))
        lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
        padded[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
        return np.floor(padded * self.scale).astype(np.int64) + self.offset


@dataclass(frozen=True)
class WhiteningModel:
    """Parameters fitted on ``n`` quantised vectors with per-dimension ``sums``. Uses population variance.

    ``components`` are unit eigenvectors of the covariance, and ``variances`` their eigenvalues in descending order.
    """

    grid: QuantisationGrid
    n: int
    sums: list[int]
    components: list[list[float]]
    variances: list[float]
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [variance / self.total_variance for variance in self.variances]


def fit_whitening(
    vectors: DataFrame,
    n_components: int = N_COMPONENTS,
    grid: QuantisationGrid = QuantisationGrid(),
    column: str = "embedding",
) -> WhiteningModel:
    """Fit on all vectors that ``grid`` can quantise. Duplicate rows each count, and short vectors are zero-padded.

    Zero-variance directions cannot be whitened, so a low-rank covariance yields fewer components: none for an empty
    table or identical vectors. Components with equal eigenvalues form an orthonormal basis of their eigenspace.
    """
    valid_df = vectors.select(col(column).cast("array<double>").alias("vector")).where(
        grid.holds(col("vector"))
    )
    moments = _compute_moments(
        valid_df, grid, valid_df.agg(F.max(size("vector"))).first()[0] or 0
    )
    n, sums = moments[0, 0], moments[0, 1:]
    scatter = n * moments[1:, 1:] - np.outer(sums, sums)
    eigenvalues, components = leading_eigenpairs(
        vectors.sparkSession, scatter, n_components
    )
    variances = [eigenvalue / n**2 for eigenvalue in eigenvalues.tolist()]
    return WhiteningModel(
        grid,
        n,
        sums.tolist(),
        components.tolist(),
        variances,
        scatter.trace() / max(n, 1) ** 2,
    )


def whiten(
    vectors: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add ``whitened``, the array of scaled principal component scores, and ``deviation``, without a shuffle.

    ``deviation`` is the exact squared distance from the quantised vector to the mean, multiplied by ``n`` squared, or
    null if it exceeds 38 digits. Both columns are null if the vector cannot be quantised or exceeds the fitted
    dimension. Existing columns with either name are overwritten; all others pass through.
    """
    vector = col(column).cast("array<double>")
    valid_vector = when(
        model.grid.holds(vector) & (size(vector) <= len(model.sums)), vector
    )
    projected = kernel_column(
        vectors.sparkSession, partial(_project, model), valid_vector, _WHITENED_TYPE
    )
    return with_derived_columns(
        vectors,
        projected,
        lambda result: {name: result[name] for name in _WHITENED_TYPE.names},
    )


def identity_error(df: DataFrame) -> float:
    """Return the maximum absolute difference between the ``whitened`` covariance and identity (0 if no components)."""
    pairs = df.select("whitened", posexplode("whitened").alias("i", "a")).select(
        "i", "a", posexplode(F.slice("whitened", 1, col("i") + 1)).alias("j", "b")
    )
    error = covar_pop("a", "b") - (col("i") == col("j")).cast("int")
    return (
        pairs.groupBy("i", "j")
        .agg(error.alias("error"))
        .agg(F.max(F.abs("error")))
        .first()[0]
        or 0.0
    )


def _compute_moments(
    vectors: DataFrame, grid: QuantisationGrid, width: int
) -> np.ndarray:
    """Sum the outer products of (1, x) as Python integers. The result includes the count and per-dimension sums."""
    ship_library(vectors.sparkSession)
    partial_moments = vectors.mapInArrow(
        partial(_compute_partial_moments, grid, width),
        "i int, j int, limbs int, total long",
    )
    totals = (
        partial_moments.groupBy("i", "j", "limbs")
        .agg(F.sum(col("total").cast(f"decimal({_DECIMAL_PRECISION})")))
        .toArrow()
    )
    upper_triangle = np.zeros((width + 1, width + 1), object)
    for i, j, limb_shift, total in zip(*totals.to_pydict().values()):
        upper_triangle[i, j] += int(total) << limb_shift * _LIMB_BITS
    return upper_triangle + np.triu(upper_triangle, 1).T


def _compute_partial_moments(
    grid: QuantisationGrid, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle of each batch's moments. Each total must still be left-shifted by ``limbs`` limbs."""
    i, j = np.array(np.triu_indices(width + 1), np.int32)
    for batch in batches:
        for start in range(0, len(batch), _MAX_EXACT_ROWS):
            points = np.insert(
                grid.points(batch["vector"][start : start + _MAX_EXACT_ROWS], width),
                0,
                1,
                axis=1,
            )
            magnitudes = np.abs(points)
            shifts = range(0, int(magnitudes.max()).bit_length(), _LIMB_BITS)
            limbs = [
                np.copysign((magnitudes >> shift) % (1 << _LIMB_BITS), points)
                for shift in shifts
            ]
            for (left_index, left), (right_index, right) in product(
                enumerate(limbs), repeat=2
            ):
                total = (left.T @ right)[i, j].astype(np.int64)
                yield pa.record_batch(
                    {
                        "i": i,
                        "j": j,
                        "limbs": np.full_like(i, left_index + right_index),
                        "total": total,
                    }
                )


def _project(model: WhiteningModel, vectors: pa.ListArray) -> pa.StructArray:
    width, n = len(model.sums), max(model.n, 1)
    # Subtract the integer part of the mean exactly, so only the fractional part is subject to rounding error.
    mean_floor, remainder = (
        np.array([divmod(total, n) for total in model.sums], np.int64)
        .reshape(width, 2)
        .T
    )
    centred = model.grid.points(vectors, width) - mean_floor
    whitening_matrix = np.reshape(
        model.components, (len(model.variances), width)
    ).T / np.sqrt(model.variances)
    whitened = (centred - remainder / n) @ whitening_matrix

    fits_int64 = width * (n * (int(np.abs(centred).max(initial=0)) + 1)) ** 2 < 2**63
    squared_distances = (
        (n * centred.astype(np.int64 if fits_int64 else object) - remainder) ** 2
    ).sum(axis=1)
    deviations = [
        Decimal(total) if total < 10**_DECIMAL_PRECISION else None
        for total in squared_distances.tolist()
    ]
    columns = [
        to_list_array(whitened.ravel(), np.full(len(vectors), len(model.variances))),
        pa.array(deviations, _WHITENED_TYPE["deviation"].type),
    ]
    return pa.StructArray.from_arrays(
        columns, _WHITENED_TYPE.names, mask=vectors.is_null()
    )
