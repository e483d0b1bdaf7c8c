"""Exact precision-recall curves and average precision, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, when

from terrasift.columns import LABEL, SCORE, THRESHOLD
from terrasift.functions.numeric import share
from terrasift.operators.metrics import mean_std_aggregates, with_classification_metrics
from terrasift.operators.ordering import running_totals
from terrasift.sizing import fits_single_task
from terrasift.workspace import materialize

POINT_COLUMNS = (THRESHOLD, "tp", "fp", "precision", "recall")


def to_label_counts(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Convert labelled rows to the input schema of ``curve_from_counts``."""
    return scores.select(
        *groups,
        SCORE,
        col(LABEL).alias("positives"),
        (1 - col(LABEL)).alias("negatives"),
    )


def precision_recall_curve(scores: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Return one point per group and distinct score, predicting 1 at or above it. Scores must not be missing.

    In addition to ``POINT_COLUMNS``, each point has the ``positives`` and ``negatives`` at exactly its threshold and
    the group's ``n_positive``. Recall is always 1 for a group with no positives.
    """
    return curve_from_counts(to_label_counts(scores, groups), groups)


def curve_from_counts(counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Build a precision-recall curve from rows with a score and its ``positives`` and ``negatives`` counts."""
    weights = {name: col(name) for name in ("positives", "negatives")}
    tp = col("positives_running")
    fp = col("negatives_running")
    n_positive = col("positives_total")
    return running_totals(counts, groups, SCORE, weights, descending=True).select(
        *groups,
        col(SCORE).alias(THRESHOLD),
        tp.alias("tp"),
        fp.alias("fp"),
        share(tp, tp + fp).alias("precision"),
        share(tp, n_positive, if_empty=1.0).alias("recall"),
        *weights,
        n_positive.alias("n_positive"),
    )


def average_precision(curve: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows``, ``n_positive`` and average precision (mean precision at each positive's score) per group.

    Unlike MLlib's area under the curve, the metric is not interpolated. It is 0 for a group with no positives.
    """
    return curve.groupBy(*groups).agg(*_ranking_aggregates())


def compute_average_precision(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute ``average_precision`` from materialized probabilities, for a modest number of groups of any size.

    Order below a group's lowest positive score has no effect, so those rows are merged into one point without sorting.
    """
    if not fits_single_task(scores):
        keys = [col(name).alias(f"_{name}") for name in groups]
        min_positive = materialize(
            scores.where(col(LABEL) != 0)
            .groupBy(*keys)
            .agg(F.min(SCORE).alias("_floor"))
        )
        join_condition = [col(name).eqNullSafe(col(f"_{name}")) for name in groups]
        collapsed_score = when(col(SCORE) >= col("_floor"), col(SCORE)).otherwise(-1.0)
        scores = scores.join(
            broadcast(min_positive), join_condition, "left"
        ).withColumn(SCORE, collapsed_score)
    return average_precision(precision_recall_curve(scores, groups), groups)


def rate_predictions(predictions: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute average precision, the confusion matrix and classification metrics per group and ``threshold``.

    All are derived from the same curve, so the scores are aggregated only once.
    """
    curve = precision_recall_curve(
        predictions.withColumnRenamed(THRESHOLD, "_applied"), [*groups, "_applied"]
    )
    predicted_positive = col(THRESHOLD) >= col("_applied")
    confusion_matrix = {
        "tp": when(predicted_positive, col("positives")),
        "fp": when(predicted_positive, col("negatives")),
        "fn": when(~predicted_positive, col("positives")),
        "tn": when(~predicted_positive, col("negatives")),
    }
    counts = curve.groupBy(*groups, "_applied").agg(
        *_ranking_aggregates(),
        *(
            F.sum(count.otherwise(0)).alias(name)
            for name, count in confusion_matrix.items()
        ),
    )
    return with_classification_metrics(counts.withColumnRenamed("_applied", THRESHOLD))


def summarise_folds(folds: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Aggregate per-fold ``rate_predictions`` into a fold count and the mean and standard deviation of AP and F1."""
    return folds.groupBy(*groups).agg(
        F.count("*").alias("n_folds"),
        *mean_std_aggregates("average_precision", "ap"),
        *mean_std_aggregates("f1", "f1"),
    )


def _ranking_aggregates() -> list[Column]:
    positives = col("positives")
    return [
        F.sum(positives + col("negatives")).alias("n_rows"),
        F.sum(positives).alias("n_positive"),
        share(F.sum(positives * col("precision")), F.sum(positives)).alias(
            "average_precision"
        ),
    ]
