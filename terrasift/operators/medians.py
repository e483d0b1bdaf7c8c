"""Exact medians for groups of any size. Spark's built-in ``median`` buffers a group's distinct values in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from terrasift.operators.joins import join_lookup
from terrasift.operators.ordering import (
    SLICE_COLUMN,
    build_quantile_slicer,
    running_totals,
)
from terrasift.sizing import fits_single_task
from terrasift.workspace import materialize

_COUNT_COLUMNS = ("known", "missing")


def exact_medians(
    df: DataFrame, groups: Sequence[str], value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Compute ``n_known``, ``n_missing`` and the ``median`` of ``value_col`` per group. Values must be finite or null.

    For an even count, the two middle values are averaged; an all-null group has a null median. ``weight_col`` holds
    optional frequency weights. A large table is scanned three times, but only values near a median are shuffled.
    """
    weight = col(weight_col) if weight_col else lit(1)
    is_known = col(value_col).isNotNull()
    counts = df.select(
        *groups,
        # Nulls have zero weight, so their position does not matter. Adding zero normalizes -0.0 to 0.0.
        (coalesce(value_col, lit(0.0)) + 0.0).alias("_position"),
        when(is_known, weight).otherwise(0).alias("known"),
        when(is_known, 0).otherwise(weight).alias("missing"),
    )
    if not fits_single_task(counts):
        counts = _compact_value_counts(counts, groups)
    totals = running_totals(
        counts, groups, "_position", {name: col(name) for name in _COUNT_COLUMNS}
    )
    twice_running = 2 * col("known_running")
    n_known = col("known_total")
    lower = F.min(when(twice_running >= n_known, col("_position")))
    upper = F.min(when(twice_running > n_known, col("_position")))
    return totals.groupBy(*groups).agg(
        F.sum("known").alias("n_known"),
        F.sum("missing").alias("n_missing"),
        when(lower == upper, lower).otherwise(lower / 2 + upper / 2).alias("median"),
    )


def _compact_value_counts(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Reduce ``counts`` to a much smaller table with the same medians.

    The one or two quantile slices containing a group's median keep their distinct values. Every other slice is
    aggregated into a single row, since only its total weight on its side of the median matters.
    """
    sliced = build_quantile_slicer(counts, "_position")(counts)
    sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    group_window = Window.partitionBy(*groups)
    known = col("known")
    cumulative = F.sum("known").over(group_window.orderBy(SLICE_COLUMN))
    contains_median = (known > 0) & F.sum("known").over(group_window).between(
        2 * (cumulative - known), 2 * cumulative
    )
    slices = materialize(
        sliced.groupBy(*groups, SLICE_COLUMN)
        .agg(F.min("_position").alias("_position"), *sums)
        .withColumn("holds_middle", contains_median)
    )
    join_keys = [*groups, SLICE_COLUMN]
    median_rows = join_lookup(
        sliced, slices.where("holds_middle").select(*join_keys), join_keys, "left_semi"
    )
    other_slices = slices.where(~col("holds_middle")).select(*counts.columns)
    return materialize(
        median_rows.groupBy(*groups, "_position").agg(*sums).unionByName(other_slices)
    )
