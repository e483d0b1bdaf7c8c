"""Stratified splits and class weights for the labelled export, and synthetic test datasets of the same size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, posexplode

from terrasift.columns import IS_TEST, LABEL, ROW_ID
from terrasift.functions.randomness import DEFAULT_SEED
from terrasift.operators import sampling, synthetic
from terrasift.operators.sampling import N_FOLDS, N_REPEATS, TEST_SHARE
from terrasift.sources.schemas import PLANET_EXPORT
from terrasift.sources.tables import read_table

__all__ = [
    "stratified_split",
    "stratified_kfold",
    "repeated_stratified_kfold",
    "class_weights",
    "generate_rule_labelled",
    "generate_class_controlled",
]


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Flag a random fraction of rows as the holdout set, preserving the exact minority class proportion."""
    labels_df = _read_labels(spark, data_dir)
    return labels_df.withColumn(
        IS_TEST,
        sampling.stratified_holdout_flag(labels_df, share=test_share, seed=seed),
    )


def stratified_kfold(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign rows to shuffled, stratified folds and return each fold's training and validation rows."""
    labels_df = _read_labels(spark, data_dir)
    (validation_fold,) = sampling.stratified_fold_numbers(
        labels_df, [0], n_folds=n_folds, seed=seed
    )
    return (
        labels_df.withColumn("own_fold", validation_fold)
        .withColumn("fold_no", explode(lit(list(range(n_folds)))))
        .select(
            ROW_ID,
            "fold_no",
            LABEL,
            (col("fold_no") == col("own_fold")).alias("is_validation"),
        )
    )


def repeated_stratified_kfold(
    spark: SparkSession,
    data_dir: str,
    n_repeats: int = N_REPEATS,
    n_folds: int = N_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each row a validation fold for each independent repeat of stratified k-fold."""
    labels_df = _read_labels(spark, data_dir)
    fold_exprs = sampling.stratified_fold_numbers(
        labels_df, range(n_repeats), n_folds=n_folds, seed=seed
    )
    assignments_df = labels_df.withColumn("folds", array(*fold_exprs)).select(
        "*", posexplode("folds").alias("repeat_no", "fold_no")
    )
    return assignments_df.select(ROW_ID, "repeat_no", LABEL, "fold_no")


def class_weights(
    spark: SparkSession, data_dir: str, positive_weight: float = 50.0
) -> DataFrame:
    """Add balanced and fixed class weights to each row to offset class imbalance, as habitable planets are rare."""
    labels_df = _read_labels(spark, data_dir)
    return labels_df.withColumns(
        {
            "balanced_weight": sampling.balanced_class_weights(
                sampling.count_labels(labels_df)
            ).column(),
            "positive_weight": sampling.LabelValues(1.0, positive_weight).column(),
        }
    )


def generate_rule_labelled(
    spark: SparkSession,
    data_dir: str,
    n_rows: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate synthetic model test data labelled by the habitability rule, by default the same size as the export."""
    return synthetic.rule_labelled(
        spark, _resolve_row_count(spark, data_dir, n_rows), seed
    )


def generate_class_controlled(
    spark: SparkSession,
    data_dir: str,
    n_rows: int | None = None,
    positive_share: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate a stress test dataset per range profile with an exact fraction of positives.

    Each dataset defaults to the same size as the export.
    """
    row_count = _resolve_row_count(spark, data_dir, n_rows)
    profile_dfs = (
        synthetic.class_controlled(spark, row_count, name, positive_share, seed).select(
            lit(name).alias("profile"), "*"
        )
        for name in synthetic.PROFILES
    )
    return reduce(DataFrame.unionByName, profile_dfs)


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PLANET_EXPORT).select(ROW_ID, LABEL)


def _resolve_row_count(spark: SparkSession, data_dir: str, n_rows: int | None) -> int:
    return _read_labels(spark, data_dir).count() if n_rows is None else n_rows
