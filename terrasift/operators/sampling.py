"""Exact stratified splits and class weights for a binary (0/1) label.

Rows in each class are ordered by a seeded hash of their key and split at exact positions. Only the boundary rows
are collected; all other rows are assigned to a split by comparison with them. This avoids a full sort or shuffle,
and the result is independent of row order, file layout and task retries. Keys must be unique.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    floor,
    lit,
    posexplode,
    row_number,
    shiftright,
    when,
)

from terrasift.columns import LABEL, ROW_ID
from terrasift.functions.numeric import flag
from terrasift.functions.randomness import DEFAULT_SEED, random_bits
from terrasift.functions.reshape import record
from terrasift.sizing import estimate_size_bytes

TEST_SHARE = 0.2
N_FOLDS = 5
N_REPEATS = 3
LAST_REPEAT = N_REPEATS - 1

# Each split boundary is first narrowed down to one of roughly sqrt(table size) equal-width hash ranges.
_MIN_RANGE_BITS, _MAX_RANGE_BITS = 8, 22


class LabelValues(NamedTuple):
    """A numeric value per class, such as a row count or a weight."""

    negative: float
    positive: float

    def column(self) -> Column:
        """Return an expression that selects the value for each row's label."""
        return when(col(LABEL) == 1, float(self.positive)).otherwise(
            float(self.negative)
        )


def count_labels(rows: DataFrame) -> LabelValues:
    return LabelValues(
        *rows.agg(count_if(col(LABEL) == 0), count_if(col(LABEL) == 1)).first()
    )


def balanced_class_weights(counts: LabelValues) -> LabelValues:
    """Return row weights that give each non-empty class the same total weight and sum to the row count."""
    n_classes = sum(count > 0 for count in counts)
    return LabelValues(
        *(sum(counts) / (n_classes * count) if count else 0.0 for count in counts)
    )


def stratified_holdout_flag(
    rows: DataFrame,
    key: str = ROW_ID,
    share: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return a flag that is true for exactly ``share`` of the rows in each class, rounded to the nearest row."""
    if not 0 <= share <= 1:
        raise ValueError(f"the held-out share must lie from 0 to 1, not {share}")
    (split_index,) = _assign_splits(
        rows, key, ["holdout"], lambda n: [floor(n * share + 0.5)], seed
    )
    return split_index == 0


def stratified_fold_numbers(
    rows: DataFrame,
    repeats: Sequence[int],
    key: str = ROW_ID,
    n_folds: int = N_FOLDS,
    seed: int = DEFAULT_SEED,
) -> list[Column]:
    """Return an independent fold assignment per repeat. Within a class, fold sizes differ by at most one row."""
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {n_folds}")
    salts = [f"folds-{repeat}" for repeat in repeats]
    return _assign_splits(
        rows,
        key,
        salts,
        lambda n: [floor(n * i / n_folds) for i in range(1, n_folds)],
        seed,
    )


def _assign_splits(
    rows: DataFrame,
    key: str,
    salts: Sequence[str],
    get_split_positions: Callable[[Column], list[Column]],
    seed: int,
) -> list[Column]:
    """Return a split index column per salt: the number of boundaries at or before the row.

    ``get_split_positions`` maps a class's row count to 0-based boundary positions.
    """
    is_positive = col(LABEL) == 1
    sort_keys = [
        record(bits=random_bits(col(key), salt, seed), key=col(key)) for salt in salts
    ]
    hashed = rows.select(
        is_positive.alias("is_positive"),
        posexplode(array(*sort_keys)).alias("draw", "ticket"),
    )
    boundaries = _find_split_boundaries(hashed, get_split_positions).collect()
    sort_key_type = hashed.schema["ticket"].dataType

    def build_split_index(salt_index: int, sort_key: Column) -> Column:
        # Plain comparisons use codegen. A higher-order function would be interpreted and rehash for every boundary.
        boundary_flags = [
            flag(
                (is_positive == lit(row.is_positive))
                & (record(**row.ticket.asDict()).cast(sort_key_type) <= sort_key)
            )
            for row in boundaries
            if row.draw == salt_index
        ]
        return _balanced_sum(boundary_flags) if boundary_flags else lit(0)

    return [
        build_split_index(salt_index, sort_key)
        for salt_index, sort_key in enumerate(sort_keys)
    ]


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum ``terms`` as a balanced binary tree to keep the expression shallow."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _find_split_boundaries(
    hashed: DataFrame, get_split_positions: Callable[[Column], list[Column]]
) -> DataFrame:
    """Find the sort key at each split position, per salt and class. Only hash ranges with a boundary are sorted."""
    stratum_keys = ["draw", "is_positive"]
    range_bits = min(
        max(estimate_size_bytes(hashed).bit_length() // 2, _MIN_RANGE_BITS),
        _MAX_RANGE_BITS,
    )
    hashed = hashed.withColumn("range", shiftright("ticket.bits", 64 - range_bits))
    stratum_window = Window.partitionBy(*stratum_keys)
    # Safe to broadcast: at most one row per salt, class and boundary.
    boundary_ranges = (
        hashed.groupBy(*stratum_keys, "range")
        .agg(F.count("*").alias("n"))
        .withColumns(
            {
                "end": F.sum("n").over(stratum_window.orderBy("range")),
                "size": F.sum("n").over(stratum_window),
            }
        )
        .select(
            "*",
            posexplode(array(*get_split_positions(col("size")))).alias(
                "cut", "position"
            ),
        )
        .withColumn("place", col("position") - (col("end") - col("n")) + 1)
        .where(col("place").between(1, col("n")))
    )
    rank_in_range = row_number().over(
        Window.partitionBy(*stratum_keys, "cut").orderBy("ticket.bits", "ticket.key")
    )
    return (
        hashed.join(broadcast(boundary_ranges), [*stratum_keys, "range"])
        .withColumn("is_at_cut", rank_in_range == col("place"))
        .where("is_at_cut")
        .select(*stratum_keys, "ticket")
    )
