"""Policies for selecting a decision threshold on a precision-recall curve. Ties are broken by lowest threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from terrasift.columns import LABEL, SCORE, THRESHOLD
from terrasift.operators.curves import POINT_COLUMNS

# Avoids division by zero in F1 when precision and recall are both 0.
F1_SMOOTHING = 1e-9

# Default targets. Metrics on training data are optimistic, so the training precision target is higher.
PRECISION_TARGET = 0.8
TRAINING_PRECISION_TARGET = 0.85
RECALL_TARGET = 0.9

# Baseline thresholds from earlier tuning, used to evaluate new models: one tuned for F1, one that favours recall.
BALANCED_THRESHOLD = 0.1466639311252936
SCREENING_THRESHOLD = 0.042273085564374924


def smoothed_f1() -> Column:
    precision = col("precision")
    recall = col("recall")
    return 2 * precision * recall / (precision + recall + F1_SMOOTHING)


def best_point(objective: Column, constraint: Column | None = None) -> Column:
    """Return an aggregate for the curve point maximising ``objective`` subject to ``constraint`` (null if none).

    Every policy is an aggregate of this form, so several can be evaluated in a single pass over a curve.
    """
    sort_key = struct(objective, -col(THRESHOLD), struct(*POINT_COLUMNS).alias("point"))
    return F.max(sort_key if constraint is None else when(constraint, sort_key))[
        "point"
    ]


def best_f1() -> Column:
    return best_point(smoothed_f1())


def min_precision(target: Column | float) -> Column:
    """Maximise recall subject to a precision of at least ``target``."""
    return best_point(col("recall"), col("precision") >= target)


def min_recall(target: Column | float) -> Column:
    """Maximise precision subject to a recall of at least ``target``."""
    return best_point(col("precision"), col("recall") >= target)


def full_recall(precision_floor: Column | float) -> Column:
    """Maximise precision subject to a recall of 1 and a precision of at least ``precision_floor``."""
    return best_point(
        col("precision"), (col("recall") == 1) & (col("precision") >= precision_floor)
    )


def max_recall() -> Column:
    """Maximise recall. Because of the tie-breaking rule, this always selects the lowest score."""
    return best_point(col("recall"))


def standard_policies(
    full_recall_floor: float, precision_target: float = PRECISION_TARGET
) -> dict[str, Column]:
    """Return all five policies, keyed by name."""
    return {
        "best_f1": best_f1(),
        "min_precision": min_precision(precision_target),
        "min_recall": min_recall(RECALL_TARGET),
        "full_recall": full_recall(full_recall_floor),
        "max_recall": max_recall(),
    }


def apply_policy(curve: DataFrame, groups: Sequence[str], policy: Column) -> DataFrame:
    """Return the curve point selected by ``policy`` for each group, omitting groups with no qualifying point."""
    # Unpack the struct with the inline generator, which drops groups whose point is null (an empty compacted array).
    return curve.groupBy(*groups).agg(inline(array_compact(array(policy))))


def lowest_threshold_point(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute the curve point at each group's lowest score (all rows predicted 1) without building the curve."""
    tp = count_if(col(LABEL) == 1)
    return scores.groupBy(*groups).agg(
        F.min(SCORE).alias(THRESHOLD),
        tp.alias("tp"),
        (count("*") - tp).alias("fp"),
        try_divide(tp, count("*")).alias("precision"),
        lit(1.0).alias("recall"),
    )
