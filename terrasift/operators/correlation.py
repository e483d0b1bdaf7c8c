"""Pearson correlations with pairwise deletion: each column pair uses the rows where both values are present.

MLlib's correlation does not support pairwise deletion, and one SQL aggregate per pair is too wide for Spark to
compile. Instead, each task reduces its record batches to centred moments, which Spark then merges.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    inline,
    signum,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from terrasift.functions.reshape import record
from terrasift.operators.cleaning import numeric_columns, quoted
from terrasift.workspace import materialize

_PAIR_COLUMNS = ["col_a", "col_b"]
_MOMENT_COLUMNS = (
    "mean_a",
    "mean_b",
    "sum_aa",
    "sum_bb",
    "sum_ab",
    "min_a",
    "max_a",
    "min_b",
    "max_b",
)


def pairwise_correlations(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute ``n_pairs`` and ``correlation`` for every ordered pair of ``columns`` (default: all numeric columns).

    Non-finite values are treated as missing. The correlation is null if either column is constant on the pair's rows.
    """
    columns = list(columns or numeric_columns(df))
    moments = materialize(_batch_moments(df, columns))
    n = col("n")

    # Safe to broadcast: one row per column pair, regardless of table size.
    global_means = moments.groupBy(*_PAIR_COLUMNS).agg(
        *(
            (F.sum(n * col(f"mean_{side}")) / F.sum(n)).alias(f"centre_{side}")
            for side in "ab"
        )
    )
    delta_a, delta_b = (col(f"mean_{side}") - col(f"centre_{side}") for side in "ab")
    coefficient = try_divide(
        F.sum(col("sum_ab") + n * delta_a * delta_b),
        sqrt(F.sum(col("sum_aa") + n * delta_a * delta_a))
        * sqrt(F.sum(col("sum_bb") + n * delta_b * delta_b)),
    )
    both_vary = (F.min("min_a") < F.max("max_a")) & (F.min("min_b") < F.max("max_b"))

    pairs = [
        dict(zip(_PAIR_COLUMNS, pair))
        for pair in combinations_with_replacement(columns, 2)
    ]
    correlations = (
        moments.join(broadcast(global_means), _PAIR_COLUMNS)
        .unionByName(
            df.sparkSession.createDataFrame(pa.Table.from_pylist(pairs)),
            allowMissingColumns=True,
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            zeroifnull(F.sum(n)).alias("n_pairs"),
            when(both_vary, coefficient).alias("raw"),
        )
    )
    a = col("col_a")
    b = col("col_b")
    raw_corr = col("raw")
    symmetric_pairs = array_distinct(
        F.array(record(col_a=a, col_b=b), record(col_a=b, col_b=a))
    )
    clamped_corr = when(F.abs(raw_corr) > 1, signum(raw_corr)).otherwise(raw_corr)
    return correlations.select(
        inline(symmetric_pairs), "n_pairs", clamped_corr.alias("correlation")
    )


def _batch_moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """Compute the count, means, centred sums of products and min/max per batch and unordered column pair."""
    fields = (*_PAIR_COLUMNS, "n", *_MOMENT_COLUMNS)

    # Closures are serialized by value, so executors need NumPy and Arrow but not this package.
    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = {
                name: array.to_numpy(zero_copy_only=False)
                for name, array in zip(columns, batch.columns)
            }
            finite_masks = {name: np.isfinite(array) for name, array in values.items()}
            rows = []
            for name_a, name_b in combinations_with_replacement(columns, 2):
                valid_indices = np.flatnonzero(
                    finite_masks[name_a] & finite_masks[name_b]
                )
                if valid_indices.size:
                    a = values[name_a][valid_indices]
                    b = values[name_b][valid_indices]
                    means = (a.mean(), b.mean())
                    centred_a, centred_b = a - means[0], b - means[1]
                    sums = (
                        (centred_a**2).sum(),
                        (centred_b**2).sum(),
                        (centred_a * centred_b).sum(),
                    )
                    rows.append(
                        (
                            name_a,
                            name_b,
                            valid_indices.size,
                            *means,
                            *sums,
                            a.min(),
                            a.max(),
                            b.min(),
                            b.max(),
                        )
                    )
            if rows:
                yield pa.record_batch(
                    [pa.array(column) for column in zip(*rows)], names=fields
                )

    schema = "col_a string, col_b string, n bigint, " + ", ".join(
        f"{name} double" for name in _MOMENT_COLUMNS
    )
    return df.selectExpr(*(f"double({quoted(name)})" for name in columns)).mapInArrow(
        reduce_batches, schema
    )
