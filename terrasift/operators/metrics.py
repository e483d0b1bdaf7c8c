"""Confusion matrix counts and classification metrics per group, for DataFrames with a label and a score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    inline,
    isnan,
    lit,
    size,
    stddev_pop,
    when,
)

from terrasift.columns import LABEL, PREDICTED, SCORE, THRESHOLD
from terrasift.functions.numeric import nan_to_null, share
from terrasift.functions.reshape import record
from terrasift.operators.joins import join_dimension

DEFAULT_THRESHOLD = 0.5
METRIC_NAMES = ("precision", "recall", "f1")

# Maps each confusion matrix cell to its (true label, predicted label) pair.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def drop_failed_scores(scores: DataFrame) -> DataFrame:
    return scores.where(col(SCORE).isNotNull() & ~isnan(SCORE))


def with_prediction(
    scores: DataFrame, threshold: Column | float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``threshold`` and ``predicted`` (1 if score >= threshold, else 0; null if the score is null or NaN)."""
    cleaned = scores.withColumns(
        {SCORE: nan_to_null(col(SCORE)), THRESHOLD: lit(threshold).cast("double")}
    )
    return cleaned.withColumn(PREDICTED, (col(SCORE) >= col(THRESHOLD)).cast("int"))


def with_model_prediction(scores: DataFrame, models: DataFrame) -> DataFrame:
    """Add predictions using each model's registered threshold, falling back to the default."""
    joined = join_dimension(scores, models.select("model_id", THRESHOLD), "model_id")
    return with_prediction(
        joined, coalesce(nan_to_null(col(THRESHOLD)), lit(DEFAULT_THRESHOLD))
    )


def confusion_aggregates() -> list[Column]:
    """Return aggregates that count ``tp``, ``fp``, ``fn`` and ``tn``, ignoring rows with a null prediction."""
    label, predicted = col(LABEL), col(PREDICTED)
    return [
        count_if((label == true_label) & (predicted == predicted_label)).alias(cell)
        for cell, (true_label, predicted_label) in CONFUSION_CELLS.items()
    ]


def with_classification_metrics(counts: DataFrame) -> DataFrame:
    """Add positive-class precision, recall and F1 to confusion counts. A metric is 0 if its denominator is zero."""
    return counts.withColumns(_metric_expressions(col("tp"), col("fp"), col("fn")))


def binary_metrics(predictions: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 per group."""
    return with_classification_metrics(
        predictions.groupBy(*groups).agg(*confusion_aggregates())
    )


def classification_report(
    predictions: DataFrame, groups: Sequence[str] = ()
) -> DataFrame:
    """Report metrics and support for each class in a group's labels or predictions, plus accuracy and averages."""
    tp, fp, fn, tn = map(col, CONFUSION_CELLS)
    n_rows, n_errors = tp + fp + fn + tn, fp + fn
    class_metrics = array_compact(
        array(
            when(
                tn + n_errors > 0,
                record(entry="0", **_metric_expressions(tn, fn, fp), support=tn + fp),
            ),
            when(
                tp + n_errors > 0,
                record(entry="1", **_metric_expressions(tp, fp, fn), support=tp + fn),
            ),
        )
    )

    def macro_avg(metric: str) -> Column:
        return aggregate("classes", lit(0.0), lambda acc, x: acc + x[metric]) / size(
            "classes"
        )

    def weighted_avg(metric: str) -> Column:
        return (
            aggregate(
                "classes", lit(0.0), lambda acc, x: acc + x[metric] * x["support"]
            )
            / n_rows
        )

    null_metric = lit(None).cast("double")
    summaries = array(
        record(
            entry="accuracy",
            precision=null_metric,
            recall=null_metric,
            f1=(tp + tn) / n_rows,
            support=n_rows,
        ),
        record(
            entry="macro avg",
            **{name: macro_avg(name) for name in METRIC_NAMES},
            support=n_rows,
        ),
        record(
            entry="weighted avg",
            **{name: weighted_avg(name) for name in METRIC_NAMES},
            support=n_rows,
        ),
    )
    counts = predictions.groupBy(*groups).agg(*confusion_aggregates()).where(n_rows > 0)
    return counts.withColumn("classes", class_metrics).select(
        *groups, inline(concat("classes", summaries))
    )


def mean_std_aggregates(column: str, name: str) -> list[Column]:
    """Aggregate a per-fold metric into ``mean_<name>`` (unweighted) and ``std_<name>`` (population stddev)."""
    return [avg(column).alias(f"mean_{name}"), stddev_pop(column).alias(f"std_{name}")]


def _metric_expressions(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": share(tp, tp + fp),
        "recall": share(tp, tp + fn),
        "f1": share(2 * tp, 2 * tp + fp + fn),
    }
