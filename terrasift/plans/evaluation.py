"""Evaluate previously trained models from their logged scores.

Failed scores (null or NaN) are excluded from all metrics; retries are not deduplicated. Unless stated
otherwise, metrics are computed per model, stage and repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, row_number, zeroifnull

from terrasift.columns import LABEL, PREDICTED, ROW_ID, SCORE, STAR_CLASS, THRESHOLD
from terrasift.operators import coarse_curves, curves, metrics
from terrasift.operators.joins import join_lookup
from terrasift.operators.ordering import get_latest_rows
from terrasift.sources.schemas import MODEL_RUNS, MODEL_SCORES, PLANET_EXPORT
from terrasift.sources.tables import read_table

__all__ = [
    "apply_threshold",
    "binary_metrics",
    "classification_report",
    "precision_recall_curve",
    "average_precision",
    "approx_average_precision",
    "fold_score_summary",
    "select_best_candidate",
    "last_repeat_scores",
    "metrics_by_star_class",
]

RUN_KEYS = ("model_id", "stage", "repeat_no")
FOLD_KEYS = ("model_id", "repeat_no", "fold_no")

# Candidates whose mean average precisions agree to this many decimals are tied.
_RANKING_DECIMALS = 9


def read_valid_scores(
    spark: SparkSession, data_dir: str, stage: str | None = None
) -> DataFrame:
    """Read the score log, dropping failed scores and optionally filtering by ``stage``."""
    scores_df = metrics.drop_failed_scores(read_table(spark, data_dir, MODEL_SCORES))
    return scores_df if stage is None else scores_df.where(col("stage") == stage)


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each logged probability to a prediction using its model's threshold; failed scores yield null."""
    scores_df = read_table(spark, data_dir, MODEL_SCORES)
    models_df = read_table(spark, data_dir, MODEL_RUNS)
    predictions_df = metrics.with_model_prediction(scores_df, models_df)
    return predictions_df.select(
        "score_id", "model_id", ROW_ID, SCORE, THRESHOLD, PREDICTED
    )


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts, precision, recall and F1 for the habitable class."""
    return metrics.binary_metrics(
        _load_predictions(spark, data_dir), [*RUN_KEYS, THRESHOLD]
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per class, with accuracy and macro and weighted averages."""
    return metrics.classification_report(_load_predictions(spark, data_dir), RUN_KEYS)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall curves, with one point per distinct score."""
    return curves.precision_recall_curve(
        read_valid_scores(spark, data_dir), RUN_KEYS
    ).select(*RUN_KEYS, *curves.POINT_COLUMNS)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact average precision, the metric used for model selection."""
    return curves.average_precision(
        curves.precision_recall_curve(read_valid_scores(spark, data_dir), RUN_KEYS),
        RUN_KEYS,
    )


def approx_average_precision(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = coarse_curves.DEFAULT_TOLERANCE,
) -> DataFrame:
    """Estimate average precision to within a guaranteed tolerance, without sorting the full score log."""
    estimates_df = coarse_curves.approx_average_precision(
        read_valid_scores(spark, data_dir), RUN_KEYS, tolerance
    )
    return estimates_df.withColumnRenamed("average_precision", "approx_ap")


def fold_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean and standard deviation of average precision and F1 across validation folds."""
    fold_metrics_df = curves.rate_predictions(
        _load_predictions(spark, data_dir, "cv"), FOLD_KEYS
    )
    return curves.summarise_folds(fold_metrics_df, ["model_id"])


def select_best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidates of each hyperparameter search by mean validation average precision and flag the best."""
    curve_df = curves.precision_recall_curve(
        read_valid_scores(spark, data_dir, "cv"), FOLD_KEYS
    )
    mean_ap_df = (
        curves.average_precision(curve_df, FOLD_KEYS)
        .groupBy("model_id")
        .agg(count("*").alias("n_folds"), avg("average_precision").alias("mean_ap"))
    )
    rank_window = Window.partitionBy("search_name").orderBy(
        F.round("mean_ap", _RANKING_DECIMALS).desc_nulls_last(), "model_id"
    )
    return (
        read_table(spark, data_dir, MODEL_RUNS)
        .where(col("search_name").isNotNull())
        .join(mean_ap_df, "model_id", "left")
        .select(
            "search_name",
            "model_id",
            "params.*",
            zeroifnull("n_folds").alias("n_folds"),
            "mean_ap",
        )
        .withColumn("place", row_number().over(rank_window))
        .withColumn("is_best", (col("place") == 1) & col("mean_ap").isNotNull())
    )


def last_repeat_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate out-of-fold scores by model and row, keeping the latest retry of the latest repeat."""
    key_columns = ["model_id", ROW_ID]
    order_columns = ["repeat_no", "score_id"]
    scores_df = read_valid_scores(spark, data_dir, "cv").select(
        *key_columns, *order_columns, "fold_no", LABEL, SCORE
    )
    return get_latest_rows(scores_df, key_columns, order_columns).drop("score_id")


def metrics_by_star_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test set metrics per model and star class; rows with no match in the export have a null class."""
    star_classes_df = read_table(spark, data_dir, PLANET_EXPORT).select(
        ROW_ID, STAR_CLASS
    )
    predictions_df = join_lookup(
        _load_predictions(spark, data_dir, "test"), star_classes_df, [ROW_ID]
    )
    return metrics.binary_metrics(predictions_df, ["model_id", STAR_CLASS])


def _load_predictions(
    spark: SparkSession, data_dir: str, stage: str | None = None
) -> DataFrame:
    models_df = read_table(spark, data_dir, MODEL_RUNS)
    return metrics.with_model_prediction(
        read_valid_scores(spark, data_dir, stage), models_df
    )
