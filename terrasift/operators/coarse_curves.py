"""Approximate average precision and best F1 within a guaranteed tolerance, without sorting all scores.

A single pass counts labels in fixed score bins, reducing a group of any size to a few thousand rows. The counts
also bound the error from treating a bin's scores as ties. Only the bins that could push the error over the
tolerance, usually none, are rescanned at full resolution, so the guarantee holds for any score distribution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, greatest, least, lit, log, when

from terrasift.columns import SCORE, THRESHOLD
from terrasift.functions.numeric import share
from terrasift.operators import curves, thresholds
from terrasift.operators.joins import join_lookup
from terrasift.workspace import materialize

DEFAULT_TOLERANCE = 0.004

# Bins are uniform in log-odds, so they are narrow near 0 and 1, where most scores fall. There are at most 7,075.
_BINS_PER_LOG_ODDS = 128
_SCORE_EPSILON = 1e-12


def approx_average_precision(
    scores: DataFrame, groups: Sequence[str], tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Approximate ``curves.average_precision`` to within ``tolerance``. The counts are exact."""
    tp, fp, positives, negatives = map(col, ("tp", "fp", "positives", "negatives"))
    # Precision is highest for a bin's last positive ranked above its negatives, and lowest for its first ranked below.
    upper = share(tp, tp + fp - negatives)
    lower = share(tp - positives + 1, tp - positives + 1 + fp)
    max_error = when(
        col("is_mixed"), share(positives, col("n_positive")) * (upper - lower)
    ).otherwise(0.0)
    error_window = Window.partitionBy(*groups).orderBy(max_error, "bin")
    curve = _build_coarse_curve(
        scores, groups, F.sum(max_error).over(error_window) > tolerance
    )
    return curves.average_precision(curve, groups)


def approx_best_f1(
    scores: DataFrame, groups: Sequence[str], tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return a threshold with F1 within ``tolerance`` of the best, and its exact counts, per group with positives."""
    tp, fp, n_positive = map(col, ("tp", "fp", "n_positive"))
    f1 = share(2 * tp, tp + fp + n_positive)
    f1_upper_bound = share(2 * tp, tp + fp - col("negatives") + n_positive)
    curve = _build_coarse_curve(
        scores,
        groups,
        f1_upper_bound > F.max(f1).over(Window.partitionBy(*groups)) + tolerance,
    )
    best_points = thresholds.apply_policy(
        curve, [*groups, "n_positive"], thresholds.best_point(f1, n_positive > 0)
    )
    return best_points.select(
        *groups, "n_positive", THRESHOLD, "tp", "fp", f1.alias("f1")
    )


def _build_coarse_curve(
    scores: DataFrame, groups: Sequence[str], needs_refinement: Column
) -> DataFrame:
    """Build a subset of the exact curve: each bin's lowest score, plus every score in bins that need refinement."""
    probability = least(greatest(SCORE, lit(_SCORE_EPSILON)), lit(1 - _SCORE_EPSILON))
    binned_rows = curves.to_label_counts(scores, groups).withColumn(
        "bin", floor(log(probability / (1 - probability)) * _BINS_PER_LOG_ODDS)
    )
    group_window = Window.partitionBy(*groups)
    cumulative_window = group_window.orderBy(desc("bin"))
    bins = materialize(
        binned_rows.groupBy(*groups, "bin")
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            (F.min(SCORE) < F.max(SCORE)).alias("is_mixed"),
            F.min(SCORE).alias(SCORE),
        )
        .withColumns(
            {
                "tp": F.sum("positives").over(cumulative_window),
                "fp": F.sum("negatives").over(cumulative_window),
                "n_positive": F.sum("positives").over(group_window),
            }
        )
        .select(
            *binned_rows.columns,
            (col("is_mixed") & needs_refinement).alias("is_in_doubt"),
        )
    )
    counts = bins.where(~col("is_in_doubt")).drop("is_in_doubt")
    refine_keys = bins.where("is_in_doubt").select(*groups, "bin")
    if not refine_keys.isEmpty():
        counts = materialize(
            counts.unionByName(
                join_lookup(binned_rows, refine_keys, [*groups, "bin"], "left_semi")
            )
        )
    return curves.curve_from_counts(counts, groups)
