"""Evaluation reports that training jobs write alongside a model.

Each report takes a single DataFrame of labelled scores, whose ``dataset`` column identifies the evaluation set.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from terrasift.columns import IS_TEST, LABEL, SCORE, THRESHOLD
from terrasift.functions.reshape import explode_records, record
from terrasift.operators import curves, metrics, thresholds

DATASET = "dataset"
TRAINING = "training"
OUT_OF_FOLD = "out_of_fold"
HELD_OUT = "held_out"
PROBE = "probe"
STRESS = "stress"


def union_datasets(scores_by_dataset: Mapping[str, DataFrame]) -> DataFrame:
    """Union the labelled scores of several datasets, tagging each row with its dataset name."""
    tagged_dfs = (
        df.select(lit(name).alias(DATASET), LABEL, SCORE)
        for name, df in scores_by_dataset.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def split_by_holdout(scores_df: DataFrame) -> dict[str, DataFrame]:
    """Split scores into training and held-out sets, in the format expected by ``union_datasets``."""
    return {
        TRAINING: scores_df.where(~col(IS_TEST)),
        HELD_OUT: scores_df.where(col(IS_TEST)),
    }


def build_threshold_report(
    scores_df: DataFrame, policies: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Return the precision-recall curve point selected by each dataset's ``policies``, or null if none qualifies."""
    selected_points = (
        record(tuned_on=dataset, policy=name, point=policy)
        for dataset, dataset_policies in policies.items()
        for name, policy in dataset_policies.items()
    )
    return (
        curves.precision_recall_curve(
            scores_df.where(col(DATASET).isin(*policies)), [DATASET]
        )
        .groupBy(DATASET)
        .agg(explode_records(selected_points))
        .where(col("tuned_on") == col(DATASET))
        .select(DATASET, "policy", "point.*")
        .withColumn("f1", thresholds.smoothed_f1())
    )


def metrics_report(scores_df: DataFrame, cutoffs: Mapping[str, float]) -> DataFrame:
    """Compute average precision, confusion counts, precision, recall and F1 per dataset and named threshold."""
    ap_df = curves.average_precision(
        curves.precision_recall_curve(scores_df, [DATASET]), [DATASET]
    )
    exploded_df = scores_df.select(
        "*",
        explode_records(
            record(threshold_name=name, cutoff=value) for name, value in cutoffs.items()
        ),
    )
    metrics_df = metrics.binary_metrics(
        metrics.with_prediction(exploded_df, col("cutoff")),
        [DATASET, "threshold_name", THRESHOLD],
    )
    return metrics_df.join(ap_df, DATASET)


def class_report(scores_df: DataFrame) -> DataFrame:
    """Return the classification report for the held-out set at the default threshold."""
    return metrics.classification_report(
        metrics.with_prediction(scores_df.where(col(DATASET) == HELD_OUT))
    )
