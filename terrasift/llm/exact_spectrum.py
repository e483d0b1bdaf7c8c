"""Compute the leading eigenpairs of an integer scatter matrix from its exact characteristic polynomial.

The polynomial is computed modulo many primes by Hessenberg reduction and reconstructed with the Chinese remainder
theorem. Its roots are isolated in rational arithmetic, so the rank is exact and small eigenvalues are as accurate as
large ones. Eigenvectors come from inverse iteration in high-precision decimals. The work for each prime and each root
is independent, so both stages are distributed across the Spark executors.
"""

from __future__ import annotations

import decimal
import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from terrasift.llm.workers import parallel_map_range

# Relative precision of each isolated root, in bits.
ROOT_BITS = 128
INVERSE_ITERATIONS = 3

# Residues stay below this limit so that the product of two fits in a signed 64-bit integer.
_PRIME_LIMIT = 2**31
# Primes are batched so that each task processes about this many matrix cells.
_CELLS_PER_TASK = 2**17
_GUARD_DIGITS = 25


def leading_eigenpairs(
    spark: SparkSession, matrix: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest positive eigenvalues in descending order, and orthonormal eigenvectors as rows.

    ``matrix`` must be symmetric, positive semidefinite and hold Python integers. Fewer pairs are returned if its rank
    is below ``count``. Each vector is signed so that its largest-magnitude entry is positive.
    """
    polynomial = characteristic_polynomial(spark, matrix)
    while not polynomial[-1]:
        polynomial.pop()
    count = min(count, len(polynomial) - 1)
    eigenpairs = parallel_map_range(
        spark, count, partial(_compute_eigenpair, matrix, polynomial), pa.float64()
    )
    values, vectors = np.split(
        np.reshape(eigenpairs, (count, len(matrix) + 1)), [1], axis=1
    )
    # The vectors of a repeated eigenvalue span its eigenspace, but are not yet orthogonal.
    vectors = np.linalg.qr(vectors.T).Q.T
    for vector in vectors:
        vector *= np.sign(vector[np.abs(vector).argmax()])
    return values.ravel(), vectors


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Return the coefficients of det(t I - matrix), highest degree first, for a positive semidefinite matrix."""
    # A coefficient is a sum of principal minors, each at most the product of its diagonal (Hadamard's inequality).
    primes = list(
        _primes_for_bound(2 * math.prod(1 + entry for entry in matrix.diagonal()))
    )
    primes_per_task = max(1, _CELLS_PER_TASK // max(matrix.size, 1))
    prime_batches = [
        primes[start : start + primes_per_task]
        for start in range(0, len(primes), primes_per_task)
    ]
    residues = parallel_map_range(
        spark,
        len(prime_batches),
        partial(_polynomials_modulo, matrix, prime_batches),
        pa.int64(),
    )
    return _crt_reconstruct(np.concatenate(residues).reshape(len(primes), -1), primes)


def isolate_root(polynomial: Sequence[int], place: int) -> tuple[Fraction, Fraction]:
    """Return bounds (low, high] on the root at index ``place`` (0 = largest) of a monic polynomial with positive roots.

    Bisection counts the roots above the midpoint until only one remains in the interval, after which the sign of the
    polynomial is enough. Repeated roots are counted with multiplicity.
    """
    low = Fraction(0)
    high = Fraction(1 << abs(polynomial[1]).bit_length())
    n_above_low, n_above_high = len(polynomial) - 1, 0
    while (high - low) * 2**ROOT_BITS > high:
        midpoint = (low + high) / 2
        coefficients = _taylor_coefficients(polynomial, midpoint)
        if n_above_low - n_above_high == 1:
            n_above = n_above_high + (next(coefficients) * (-1) ** n_above_high < 0)
        else:
            # Descartes' rule of signs, which is exact when all roots are real.
            n_above = sum(
                left != right
                for left, right in pairwise(
                    value > 0 for value in coefficients if value
                )
            )
        if n_above > place:
            low, n_above_low = midpoint, n_above
        else:
            high, n_above_high = midpoint, n_above
    return low, high


def _primes_for_bound(bound: int) -> Iterator[int]:
    """Yield primes below ``_PRIME_LIMIT`` in descending order until their product exceeds ``bound``."""
    divisors = np.arange(3, math.isqrt(_PRIME_LIMIT) + 1, 2, dtype=np.uint32)
    candidate, product = _PRIME_LIMIT - 1, 1
    while product <= bound:
        if (np.uint32(candidate) % divisors).all():
            product *= candidate
            yield candidate
        candidate -= 2


def _polynomials_modulo(
    matrix: np.ndarray, shares: Sequence[Sequence[int]], task: int
) -> np.ndarray:
    """Compute the characteristic polynomial modulo each prime in ``shares[task]`` using the Hessenberg recurrence."""
    primes = shares[task]
    size = len(matrix)
    modulus = np.array(primes)[:, None]
    hessenberg = _hessenberg_modulo(matrix, primes)
    block_polynomials = np.zeros((len(primes), size + 1, size + 1), np.int64)
    block_polynomials[:, 0, -1] = 1
    # For each earlier row, the product of the subdiagonal entries from the next row down to the current one.
    subdiag_products = np.ones((len(primes), size), np.int64)
    for row in range(size):
        subdiag_products[:, :row] = (
            subdiag_products[:, :row] * hessenberg[:, row, row - 1, None] % modulus
        )
        weights = (
            subdiag_products[:, : row + 1] * hessenberg[:, : row + 1, row] % modulus
        )
        weighted_sum = (
            weights[:, :, None] * block_polynomials[:, : row + 1] % modulus[:, None]
        ).sum(axis=1)
        block_polynomials[:, row + 1] = (
            np.roll(block_polynomials[:, row], -1, axis=1) - weighted_sum
        ) % modulus
    return block_polynomials[:, size]


def _hessenberg_modulo(matrix: np.ndarray, primes: Sequence[int]) -> np.ndarray:
    """Reduce ``matrix`` to upper Hessenberg form modulo each prime, using similarity transforms."""
    reduced = np.array([matrix % prime for prime in primes], np.int64)
    prime_idx = np.arange(len(primes))
    modulus = np.array(primes)[:, None]
    for row in range(1, len(matrix) - 1):
        pivot = row + (reduced[:, row:, row - 1] != 0).argmax(axis=1)
        for view in (reduced, reduced.transpose(0, 2, 1)):
            view[prime_idx, row], view[prime_idx, pivot] = (
                view[prime_idx, pivot],
                view[prime_idx, row],
            )
        # Modular inverse by Fermat's little theorem, which also maps the zero pivot of an all-zero column to 0.
        inverses = [
            [pow(entry, prime - 2, prime)]
            for entry, prime in zip(reduced[:, row, row - 1].tolist(), primes)
        ]
        factors = reduced[:, row + 1 :, row - 1] * inverses % modulus
        submatrix = reduced[:, row + 1 :, row - 1 :]
        submatrix[:] = (
            submatrix - factors[:, :, None] * reduced[:, None, row, row - 1 :]
        ) % modulus[:, None]
        column_update = (
            reduced[:, :, row + 1 :] * factors[:, None] % modulus[:, None]
        ).sum(axis=2)
        reduced[:, :, row] = (reduced[:, :, row] + column_update) % modulus
    return reduced


def _crt_reconstruct(residues: np.ndarray, primes: Sequence[int]) -> list[int]:
    """For each column, return the integer of smallest magnitude that has the given residues."""
    values, product = np.zeros(residues.shape[1], object), 1
    for row, prime in zip(residues.astype(object), primes):
        values += product * ((row - values) % prime * pow(product, -1, prime) % prime)
        product *= prime
    return [value - product * (2 * value > product) for value in values]


def _taylor_coefficients(polynomial: Sequence[int], point: Fraction) -> Iterator[int]:
    """Yield positive multiples of the polynomial's value and derivatives at ``point``, using Horner's method."""
    bits = point.denominator.bit_length() - 1
    numerator = point.numerator
    coefficients = [
        coefficient << bits * index for index, coefficient in enumerate(polynomial)
    ]
    while coefficients:
        coefficients = list(
            accumulate(
                coefficients, lambda acc, coefficient: acc * numerator + coefficient
            )
        )
        yield coefficients.pop()


def _compute_eigenpair(
    matrix: np.ndarray, polynomial: Sequence[int], place: int
) -> np.ndarray:
    """Return the eigenvalue at index ``place`` followed by a corresponding eigenvector, as one array."""
    low, high = isolate_root(polynomial, place)
    # Offset the shift slightly from the root, so that the shifted matrix is nearly singular but still invertible.
    shift = high + (high - low) / 3
    with decimal.localcontext() as context:
        context.prec = (
            math.ceil(math.log10(int(matrix.trace() / (high - low)))) + _GUARD_DIGITS
        )
        shifted = matrix - np.eye(len(matrix), dtype=object) * (
            decimal.Decimal(shift.numerator) / shift.denominator
        )
        permutation = _lu_factorise(shifted)
        vector = np.array(
            [
                *map(
                    decimal.Decimal,
                    np.random.default_rng(place).normal(size=len(matrix)),
                )
            ]
        )
        for _ in range(INVERSE_ITERATIONS):
            vector = _lu_solve(shifted, vector[permutation])
            vector /= np.abs(vector).max()
    return np.append(float(high), vector.astype(np.float64))


def _lu_factorise(matrix: np.ndarray) -> np.ndarray:
    """Overwrite ``matrix`` with its LU factors and return the row permutation from partial pivoting."""
    permutation = np.arange(len(matrix))
    for row in range(len(matrix) - 1):
        pivot = row + np.abs(matrix[row:, row]).argmax()
        for array in (matrix, permutation):
            array[[row, pivot]] = array[[pivot, row]]
        matrix[row + 1 :, row] /= matrix[row, row]
        matrix[row + 1 :, row + 1 :] -= np.outer(
            matrix[row + 1 :, row], matrix[row, row + 1 :]
        )
    return permutation


def _lu_solve(factors: np.ndarray, vector: np.ndarray) -> np.ndarray:
    for row in range(len(vector)):
        vector[row + 1 :] -= factors[row + 1 :, row] * vector[row]
    for row in reversed(range(len(vector))):
        vector[row] /= factors[row, row]
        vector[:row] -= factors[:row, row] * vector[row]
    return vector
