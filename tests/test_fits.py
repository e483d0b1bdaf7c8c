"""Tests for fit caching, cancellation, staged scoring and feature importance. Small inputs are synthetic."""

import threading
import time
from collections import Counter
from dataclasses import replace
from functools import partial

import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql.functions import col, when

from terrasift import filesystem
from terrasift.concurrency import run_together
from terrasift.learning import dataset, model
from terrasift.learning.importance import permutation_importance, with_permuted_rows
from terrasift.learning.learners import (
    BoostedTrees,
    RandomForest,
    get_fit_partition_count,
)
from terrasift.learning.ledger import FitCache
from terrasift.learning.model import Classifier, HabitabilityModel
from terrasift.learning.stages import (
    ThresholdPredictor,
    FeatureAssembler,
    MedianImputer,
)
from terrasift.operators.features import FEATURE_SETS, prepare_features
from terrasift.operators.profiling import NullCountObserver
from terrasift.plans import validation
from terrasift.plans.training import learning_set
from terrasift.sources.schemas import PLANET_EXPORT
from terrasift.sources.tables import read_table
from terrasift.workspace import materialize
from tests.helpers import assert_same_rows, average_precision, collect_tuples

SMALL_BOOSTED = BoostedTrees(
    n_estimators=3, max_depth=2, learning_rate=0.3, subsample=0.8
)
SMALL_FOREST = RandomForest(n_estimators=3, max_depth=3)
parametrize_model_families = pytest.mark.parametrize(
    "learner", [SMALL_BOOSTED, SMALL_FOREST], ids=["boosted", "forest"]
)


@pytest.fixture(scope="module")
def rows(spark):
    """Return training data where ``x`` predicts the label, apart from label noise and nulls in ``x``."""
    columns = [
        "id AS row_id",
        "if(id % 11 = 0, NULL, id % 10) AS x",
        "hash(id) % 7 AS noise",
        "1 AS flat",
        "2 AS even",
    ]
    label = "int(id % 10 > 6 OR id % 37 = 0) AS pt_habitable"
    return materialize(spark.range(0, 200, 1, 1).selectExpr(*columns, label))


@pytest.fixture
def fitted(monkeypatch):
    """Record the learner of every fit that actually runs."""
    learners, grow_trees = [], model._grow_trees

    def spy_grow_trees(examples, learner, counts, seed):
        learners.append(learner)
        return grow_trees(examples, learner, counts, seed)

    monkeypatch.setattr(model, "_grow_trees", spy_grow_trees)
    return learners


@parametrize_model_families
def test_fit_cache_is_keyed_by_training_data_and_params(
    spark, rows, tmp_path, fitted, learner
):
    cache = FitCache(spark, str(tmp_path))
    fit = partial(Classifier.fit, ledger=cache)
    first = fit(rows, ["x", "noise"], learner)
    cached = fit(
        rows.repartition(3).drop("flat"),
        ("x", "noise"),
        replace(learner, n_partitions=1),
    )
    assert len(fitted) == 1
    assert collect_tuples(cached.score_stages(rows, [1, 3])) == collect_tuples(
        first.score_stages(rows, [1, 3])
    )

    fit(
        rows.withColumn("x", when(col("row_id") != 5, col("x"))),
        ["x", "noise"],
        learner,
    )
    fit(rows, ["noise", "x"], learner)
    fit(rows, ["x", "noise"], replace(learner, n_partitions=2))
    fit(rows, ["x", "noise"], learner, seed=1)
    assert len(fitted) == 5
    assert collect_tuples(cache.records().groupBy("family", "n_rows").count()) == [
        (learner.family, 200, 5)
    ]


def test_resumed_validation_skips_completed_fits(
    spark, sample_dir, tmp_path, monkeypatch, fitted
):
    learner = BoostedTrees(n_estimators=1, max_depth=2)
    write_text = filesystem.write_text
    attempted_paths = []

    def fail_after_four_writes(spark, path, text):
        attempted_paths.append(path)
        if attempted_paths.index(path) >= 4:
            raise OSError("power cut")
        write_text(spark, path, text)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(dataset, "MAX_CONCURRENT_FITS", 5)
        patch.setattr(filesystem, "write_text", fail_after_four_writes)
        validation.cross_val_average_precision(
            spark, sample_dir, learner, output_dir=str(tmp_path)
        )
    fitted.clear()
    resumed = collect_tuples(
        validation.cross_val_average_precision(
            spark, sample_dir, learner, output_dir=str(tmp_path)
        )
    )
    assert len(resumed) == 15 and len(fitted) == 11
    validation.out_of_fold_scores(
        spark,
        sample_dir,
        replace(learner, positive_weight=50),
        output_dir=str(tmp_path),
    )
    assert len(fitted) == 11
    assert_same_rows(
        resumed,
        collect_tuples(
            validation.cross_val_average_precision(spark, sample_dir, learner)
        ),
    )


def test_failure_promptly_cancels_concurrent_fits_but_not_unrelated_jobs(
    spark, rows, fitted
):
    failed_at, unrelated_result = [], []
    slow_query = spark.range(0, 1, 1, 1).selectExpr(
        "java_method('java.lang.Thread', 'sleep', id + 5000)"
    )
    unrelated_thread = threading.Thread(
        target=lambda: unrelated_result.extend(slow_query.collect())
    )

    def fail():
        while len(fitted) < 2:
            time.sleep(0.1)
        unrelated_thread.start()
        time.sleep(2)
        failed_at.append(time.monotonic())
        raise OSError("lost the input")

    slow_fit = partial(
        Classifier.fit, rows, ["x", "noise"], BoostedTrees(n_estimators=3000)
    )
    nested_fit = partial(run_together, spark, [slow_fit], 1)
    with pytest.raises(OSError, match="lost the input"):
        run_together(spark, [slow_fit, nested_fit, fail, *[slow_fit] * 9], at_once=3)
    assert time.monotonic() - failed_at[0] < 10 and len(fitted) <= 3
    unrelated_thread.join()
    assert len(unrelated_result) == 1 and not spark.sparkContext.getJobTags()


def test_staged_scores_match_fits_with_fewer_boosting_rounds(rows):
    full_model = Classifier.fit(
        rows, ["x", "noise"], replace(SMALL_BOOSTED, n_estimators=12)
    )
    staged = (
        full_model.score_stages(rows, [11, 1, 12, 1])
        .toPandas()
        .groupby("n_estimators")
        .score.apply(list)
    )
    assert staged.index.tolist() == [1, 11, 12] and staged[11] != staged[12]
    for n_rounds in (1, 11):
        reference_model = Classifier.fit(
            rows, ["x", "noise"], replace(SMALL_BOOSTED, n_estimators=n_rounds)
        )
        assert staged[n_rounds] == reference_model.score(rows).toPandas().score.tolist()
    with pytest.raises(ValueError, match="cannot be cut to 13"):
        full_model.first_trees(13)


def test_truncated_forest_averages_only_retained_trees(rows):
    forest = Classifier.fit(rows, ["x", "noise"], SMALL_FOREST)
    scored_rows = (
        FeatureAssembler(forest.features, "vector")
        .transform(forest.first_trees(2).score(rows))
        .take(12)
    )
    for row in scored_rows:
        probabilities = [
            tree.predictProbability(row.vector)[1] for tree in forest.ensemble.trees[:2]
        ]
        assert row.score == pytest.approx(sum(probabilities) / 2)


@parametrize_model_families
def test_scoring_succeeds_after_observed_write_in_same_session(rows, learner):
    materialize(NullCountObserver(rows, {"x": "x"}).rows)
    assert len(Classifier.fit(rows, ["x"], learner).score(rows).collect()) == 200


def test_fit_partition_count_scales_with_row_count_unless_configured():
    assert [
        get_fit_partition_count(BoostedTrees(), n_rows)
        for n_rows in (1, 32_000, 2 * 10**9)
    ] == [1, 4, 1000]
    assert {
        get_fit_partition_count(RandomForest(n_partitions=7), n_rows)
        for n_rows in (1, 10**12)
    } == {7}


def test_stages_work_in_mllib_pipeline_after_save_and_load(
    spark, awkward_dir, tmp_path
):
    export_df = read_table(spark, awkward_dir, PLANET_EXPORT)
    tree = DecisionTreeClassifier(labelCol="pt_habitable", maxDepth=2)
    stages = [
        MedianImputer(),
        FeatureAssembler(FEATURE_SETS["wide"]),
        tree,
        ThresholdPredictor(0.3),
    ]
    Pipeline(stages=stages).save(f"{tmp_path}/recipe")
    pipeline = Pipeline.load(f"{tmp_path}/recipe").fit(export_df)
    pipeline.save(f"{tmp_path}/fitted")
    scored_df = PipelineModel.load(f"{tmp_path}/fitted").transform(export_df)
    assert collect_tuples(scored_df) == collect_tuples(
        pipeline.copy().transform(export_df)
    )
    assert collect_tuples(
        scored_df.drop("score", "threshold", "predicted")
    ) == collect_tuples(prepare_features(export_df))
    assert all(row.predicted == (row.score >= 0.3) for row in scored_df.collect())


def test_permutations_are_independent_and_unaffected_by_partitioning(
    spark, rows, request
):
    def collect_permutations(df):
        return sorted(
            collect_tuples(
                with_permuted_rows(df, 2).select("shuffle_no", "row_id", "donor.row_id")
            )
        )

    assignments = collect_permutations(rows)
    donor_ids = [
        [donor_id for shuffle_no, _, donor_id in assignments if shuffle_no == i]
        for i in range(3)
    ]
    assert (
        donor_ids[0] == sorted(donor_ids[1]) == sorted(donor_ids[2]) == list(range(200))
    )
    assert (
        max(Counter(len(set(ids)) for ids in zip(*donor_ids))[n] for n in (1, 2)) < 15
    )
    request.getfixturevalue("large_table_plans")
    assert collect_permutations(rows.repartition(5)) == assignments


def test_permutation_importance_matches_manual_calculation(rows):
    classifier = Classifier.fit(
        rows, ["noise", "x", "flat", "even"], replace(SMALL_BOOSTED, feature_share=1.0)
    )
    ranked = (
        permutation_importance(classifier, rows, n_shuffles=3)
        .toPandas()
        .set_index("feature")
    )
    permuted = classifier.score(
        with_permuted_rows(rows, 3).withColumn("x", col("donor.x")).drop("donor")
    ).toPandas()
    baseline_ap, *permuted_aps = (
        average_precision(group) for _, group in permuted.groupby("shuffle_no")
    )
    ap_drops = baseline_ap - pd.Series(permuted_aps)
    assert tuple(ranked.loc["x"]) == pytest.approx(
        (200, 64, baseline_ap, ap_drops.mean(), ap_drops.std(ddof=0), 1)
    )
    assert ranked.importance["even"] == ranked.std_importance["flat"] == 0
    assert ranked.place["flat"] == ranked.place["even"] + 1
    assert permutation_importance(classifier, rows.limit(0)).first() == (
        "even",
        0,
        0,
        0,
        0,
        0,
        1,
    )


def test_feature_importance_uses_saved_model_without_refitting(
    spark, learning_dir, tmp_path, fitted
):
    data = learning_set(spark, learning_dir, None, SMALL_FOREST)
    HabitabilityModel(
        data.fit(FEATURE_SETS["compact"], SMALL_FOREST).first_trees(2), data.fill_values
    ).save(str(tmp_path))
    ranked = validation.rank_feature_importance(
        spark, learning_dir, model_dir=str(tmp_path)
    )
    ranked = ranked.orderBy("place").toPandas()
    assert len(fitted) == 1 and sorted(ranked.feature) == sorted(
        FEATURE_SETS["compact"]
    )
    assert (
        set(ranked.n_rows) == {800}
        and ranked.importance.is_monotonic_decreasing
        and ranked.importance[0] > 0
    )
