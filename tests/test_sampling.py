"""Stratified splits are exactly sized, unbiased and reproducible."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, lit

from terrasift.operators import sampling
from terrasift.plans import sampling as plans
from tests.helpers import frame, collect_tuples


@pytest.mark.parametrize("sizes", [(0, 0), (1, 0), (2, 3), (7, 8), (503, 12)])
def test_split_sizes_are_exact_for_small_inputs(spark, sizes):
    labelled_rows = [
        (f"{label}-{n}", label) for label, size in enumerate(sizes) for n in range(size)
    ]
    df = frame(spark, "name string, pt_habitable int", labelled_rows)
    assignments = collect_tuples(
        df.select(
            "pt_habitable",
            sampling.stratified_holdout_flag(df, "name"),
            *sampling.stratified_fold_numbers(df, [0], "name"),
        )
    )
    for label, size in enumerate(sizes):
        assert sum(
            is_test for row_label, is_test, _ in assignments if row_label == label
        ) == math.floor(0.2 * size + 0.5)
        folds = Counter(
            fold for row_label, _, fold in assignments if row_label == label
        )
        fold_sizes = [folds[fold] for fold in range(5)]
        assert sum(fold_sizes) == size and max(fold_sizes) - min(fold_sizes) <= 1


def test_fold_sizes_are_exact_with_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(sampling, "random_bits", lambda key, purpose, seed: key % 3)
    df = spark.range(100).select(
        col("id").alias("row_id"), lit(0).alias("pt_habitable")
    )
    assert Counter(
        collect_tuples(df.select(*sampling.stratified_fold_numbers(df, [0])))
    ) == {(fold,): 20 for fold in range(5)}


def test_holdout_depends_on_seed_but_not_partitioning_or_row_order(spark):
    df = spark.range(2000).selectExpr("id AS row_id", "int(id % 9 = 0) AS pt_habitable")

    def collect_holdout(input_df, **options):
        return set(
            collect_tuples(
                input_df.where(sampling.stratified_holdout_flag(input_df, **options))
            )
        )

    assert collect_holdout(df) == collect_holdout(
        df.repartition(13).sortWithinPartitions(desc("row_id"))
    )
    assert 50 < len(collect_holdout(df) & collect_holdout(df, seed=1)) < 110


def test_split_preserves_class_ratio_and_is_uniform_across_ids(spark, learning_dir):
    split = plans.stratified_split(spark, learning_dir).toPandas()
    assert split.row_id.is_unique
    for _, rows in split.groupby("pt_habitable"):
        assert rows.is_test.sum() == math.floor(0.2 * len(rows) + 0.5)
    for id_buckets in (split.row_id % 4, split.row_id * 4 // (split.row_id.max() + 1)):
        assert split.groupby(id_buckets).is_test.mean().between(0.16, 0.24).all()


def test_kfold_assigns_each_row_to_exactly_one_validation_fold(spark, learning_dir):
    folds = plans.stratified_kfold(spark, learning_dir).toPandas()
    counts_per_row = folds.groupby("row_id").agg(
        {"fold_no": "nunique", "is_validation": "sum"}
    )
    assert (counts_per_row == [5, 1]).all(axis=None)
    sizes = folds.pivot_table("is_validation", "fold_no", "pt_habitable", "sum")
    assert (sizes.max() - sizes.min() <= 1).all()


def test_repeats_are_balanced_and_independent(spark, learning_dir):
    folds = plans.repeated_stratified_kfold(spark, learning_dir).toPandas()
    sizes = folds.pivot_table(
        "row_id", "fold_no", ["repeat_no", "pt_habitable"], "count"
    )
    assert sizes.shape == (5, 6) and (sizes.max() - sizes.min() <= 1).all()
    folds_by_repeat = folds.pivot(index="row_id", columns="repeat_no", values="fold_no")
    for repeat_a, repeat_b in ((0, 1), (0, 2), (1, 2)):
        assert (
            0.17
            < (folds_by_repeat[repeat_a] == folds_by_repeat[repeat_b]).mean()
            < 0.23
        )


def test_balanced_class_weights_handle_missing_class():
    assert sampling.balanced_class_weights(sampling.LabelValues(6, 2)) == (8 / 12, 2)
    assert sampling.balanced_class_weights(sampling.LabelValues(6, 0)) == (1, 0)
