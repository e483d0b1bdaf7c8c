"""Decision threshold selection from logged scores, per model, stage and repeat unless stated otherwise.

Every distinct score is a candidate threshold, and a score at or above the threshold predicts 1. Ties are broken by
choosing the lowest threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, when

from terrasift.columns import LABEL, SCORE, THRESHOLD
from terrasift.functions.reshape import explode_records, record
from terrasift.operators import coarse_curves, curves, metrics, thresholds
from terrasift.operators.joins import join_lookup
from terrasift.plans.evaluation import FOLD_KEYS, RUN_KEYS, read_valid_scores
from terrasift.sizing import with_accurate_size_stats

__all__ = [
    "threshold_best_f1",
    "approx_best_f1_threshold",
    "threshold_min_precision",
    "threshold_min_recall",
    "threshold_full_recall",
    "threshold_max_recall",
    "evaluate_tuned_threshold",
    "compare_threshold_policies",
    "threshold_stability",
]


def threshold_best_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the threshold with the best F1."""
    selected_df = thresholds.apply_policy(
        _compute_pr_curve(spark, data_dir), RUN_KEYS, thresholds.best_f1()
    )
    return selected_df.withColumn("f1", thresholds.smoothed_f1())


def approx_best_f1_threshold(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = coarse_curves.DEFAULT_TOLERANCE,
) -> DataFrame:
    """Find a threshold whose F1 is guaranteed within ``tolerance`` of the best, without building the full curve."""
    return coarse_curves.approx_best_f1(
        read_valid_scores(spark, data_dir), RUN_KEYS, tolerance
    )


def threshold_min_precision(
    spark: SparkSession,
    data_dir: str,
    target: float = thresholds.PRECISION_TARGET,
    training_target: float = thresholds.TRAINING_PRECISION_TARGET,
) -> DataFrame:
    """Choose the highest-recall threshold that meets a target precision, omitting runs where none does."""
    target_precision = when(col("stage") == "train", float(training_target)).otherwise(
        float(target)
    )
    selected_df = thresholds.apply_policy(
        _compute_pr_curve(spark, data_dir),
        RUN_KEYS,
        thresholds.min_precision(target_precision),
    )
    return selected_df.select(
        *RUN_KEYS, target_precision.alias("target_precision"), *curves.POINT_COLUMNS
    )


def threshold_min_recall(
    spark: SparkSession, data_dir: str, target: float = thresholds.RECALL_TARGET
) -> DataFrame:
    """Choose the highest-precision threshold that meets a target recall."""
    return thresholds.apply_policy(
        _compute_pr_curve(spark, data_dir), RUN_KEYS, thresholds.min_recall(target)
    )


def threshold_full_recall(
    spark: SparkSession, data_dir: str, floors: Sequence[float] = (0.3, 0.6)
) -> DataFrame:
    """Find the highest-precision threshold with full recall, and report whether it meets each precision floor.

    That threshold is the minimum score among positives, since a lower one only adds false positives. It can
    therefore be computed with two aggregations, without building a precision-recall curve.
    """
    scores_df = read_valid_scores(spark, data_dir)
    min_positive_score = F.min(when(col(LABEL) == 1, col(SCORE)))
    thresholds_df = with_accurate_size_stats(
        scores_df.groupBy(*RUN_KEYS).agg(
            coalesce(min_positive_score, F.min(SCORE)).alias("cut")
        )
    )
    points_df = thresholds.lowest_threshold_point(
        join_lookup(scores_df, thresholds_df, RUN_KEYS).where(col(SCORE) >= col("cut")),
        RUN_KEYS,
    )
    meets_floor = col("precision") >= col("precision_floor")
    return points_df.withColumn(
        "precision_floor", explode(lit([float(floor) for floor in floors]))
    ).select(
        *RUN_KEYS,
        "precision_floor",
        meets_floor.alias("reachable"),
        *(when(meets_floor, col(name)).alias(name) for name in curves.POINT_COLUMNS),
    )


def threshold_max_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-recall threshold (always the minimum score) as a baseline for the other policies."""
    return thresholds.lowest_threshold_point(
        read_valid_scores(spark, data_dir), RUN_KEYS
    )


def evaluate_tuned_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune two best-F1 thresholds per model and evaluate both on its holdout set.

    One is tuned on the training scores, the other on the out-of-fold scores from the model's last repeat.
    """
    tuning_df = _get_last_repeat_scores(spark, data_dir).unionByName(
        read_valid_scores(spark, data_dir, "train")
    )
    group_keys = ["model_id", "tuned_on"]
    curve_df = curves.precision_recall_curve(
        tuning_df.withColumnRenamed("stage", "tuned_on"), group_keys
    )
    return _evaluate_on_holdout(
        spark,
        data_dir,
        thresholds.apply_policy(curve_df, group_keys, thresholds.best_f1()),
        group_keys,
    )


def compare_threshold_policies(
    spark: SparkSession, data_dir: str, full_recall_floor: float = 0.3
) -> DataFrame:
    """Tune every threshold policy on each model's last out-of-fold scores, and evaluate it on the holdout set.

    This shows whether a precision or recall target still holds on unseen data. An unreachable target produces no row.
    """
    policies = thresholds.standard_policies(full_recall_floor)
    tuned_df = (
        curves.precision_recall_curve(
            _get_last_repeat_scores(spark, data_dir), ["model_id"]
        )
        .groupBy("model_id")
        .agg(
            explode_records(
                record(policy=name, threshold=policy[THRESHOLD])
                for name, policy in policies.items()
            )
        )
        .where(col(THRESHOLD).isNotNull())
    )
    return _evaluate_on_holdout(spark, data_dir, tuned_df, ["model_id", "policy"])


def threshold_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how each model's best-F1 threshold varies across the validation folds that contain positives."""
    curve_df = curves.precision_recall_curve(
        read_valid_scores(spark, data_dir, "cv"), FOLD_KEYS
    )
    return (
        thresholds.apply_policy(
            curve_df.where(col("n_positive") > 0), FOLD_KEYS, thresholds.best_f1()
        )
        .groupBy("model_id")
        .agg(
            count("*").alias("n_folds"),
            F.min(THRESHOLD).alias("min_threshold"),
            F.max(THRESHOLD).alias("max_threshold"),
            *metrics.mean_std_aggregates(THRESHOLD, THRESHOLD),
        )
    )


def _compute_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.precision_recall_curve(read_valid_scores(spark, data_dir), RUN_KEYS)


def _get_last_repeat_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's out-of-fold scores from its highest-numbered repeat with valid scores."""
    cv_scores_df = read_valid_scores(spark, data_dir, "cv")
    last_repeats_df = with_accurate_size_stats(
        cv_scores_df.groupBy("model_id").agg(F.max("repeat_no").alias("repeat_no"))
    )
    return join_lookup(
        cv_scores_df, last_repeats_df, ["model_id", "repeat_no"], "left_semi"
    )


def _evaluate_on_holdout(
    spark: SparkSession, data_dir: str, tuned_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Compute holdout metrics for each threshold in ``tuned_df``, which has a few per model keyed by ``group_keys``."""
    thresholds_df = with_accurate_size_stats(tuned_df.select(*group_keys, THRESHOLD))
    holdout_df = join_lookup(
        read_valid_scores(spark, data_dir, "test"), thresholds_df, ["model_id"], "inner"
    )
    return metrics.binary_metrics(
        metrics.with_prediction(holdout_df, col(THRESHOLD)), [*group_keys, THRESHOLD]
    )
