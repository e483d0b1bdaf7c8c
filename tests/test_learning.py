"""Tests for training jobs with small ensembles: output structure, data leakage and held-out accuracy."""

import math
import shutil
import threading
from dataclasses import replace
from functools import partial

import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from terrasift.learning import search
from terrasift.learning.dataset import LearningSet
from terrasift.learning.learners import BoostedTrees, RandomForest, ModelSpec
from terrasift.learning.model import Classifier, HabitabilityModel
from terrasift.operators.features import FEATURE_SETS
from terrasift.plans import evaluation, scoring, thresholds, training, validation
from terrasift.plans.enrichment_sql import ENRICHED
from terrasift.sources.schemas import (
    MODEL_RUNS,
    MODEL_SCORES,
    PLANET_EXPORT,
    PROBE_PLANETS,
)
from terrasift.sources.stores import AppendTable
from terrasift.sources.tables import read_table
from terrasift.streaming.revisions import (
    stream_enrich_revisions,
    stream_score_revisions,
)
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    average_precision,
    best_f1,
    frame,
    session_settings,
    collect_tuples,
    write_rows,
)

BOOSTED = BoostedTrees(n_estimators=6, learning_rate=0.3)
FOREST = RandomForest(n_estimators=10, max_depth=6)
RULE_LABELS_SQL = f"SELECT pl_name, st_spectype_group_en, pt_habitable FROM {ENRICHED}"


def assert_predictions_match_threshold(predictions, threshold=0.5):
    assert predictions.score.between(0, 1).all()
    assert (predictions.predicted == 1).equals(predictions.score >= threshold)


def assert_stratified_holdout(predictions):
    for _, label_group in predictions.groupby("pt_habitable"):
        assert label_group.is_test.sum() == math.floor(len(label_group) / 5 + 0.5)


@pytest.mark.parametrize("learner", [BOOSTED, FOREST], ids=["boosted", "forest"])
def test_fit_handles_missing_values_and_single_class_but_rejects_empty_input(
    spark, learner
):
    edge_case_rows = [
        (None, 1),
        (math.nan, 1),
        (math.inf, 1),
        (-999.0, 0),
        (0.0, 0),
        (5.0, 0),
    ] * 20
    df = frame(spark, "x double, pt_habitable int", edge_case_rows).coalesce(1)
    scored = Classifier.fit(df, ["x"], learner).score(df).toPandas()
    assert (scored.score > 0.5).equals(scored.pt_habitable == 1)
    negatives_only_model = Classifier.fit(df.where("pt_habitable = 0"), ["x"], learner)
    assert negatives_only_model.score(df).where("score < 0.5").count() == len(
        edge_case_rows
    )
    with pytest.raises(ValueError, match="no rows"):
        Classifier.fit(df.limit(0), ["x"], learner)


@pytest.mark.parametrize("learner", [BOOSTED, FOREST], ids=["boosted", "forest"])
def test_individual_trees_are_wrapped_lazily(spark, learner):
    df = frame(spark, "x double, pt_habitable int", [(0, 0), (1, 1)] * 5).coalesce(1)
    ensemble = Classifier.fit(df, ["x"], learner).ensemble
    assert "trees" not in vars(ensemble)
    assert len(ensemble.trees) == learner.n_estimators


def test_concurrent_fits_have_isolated_local_properties(spark):
    dataset = LearningSet(
        spark.range(1), fill_values=None, n_rows=1, n_partitions=1, repeats=(), seed=0
    )
    barrier = threading.Barrier(2, timeout=60)

    def set_and_read(value):
        spark.sparkContext.setLocalProperty("fit", value)
        barrier.wait()
        return spark.sparkContext.getLocalProperty("fit")

    assert dataset.run(
        [partial(set_and_read, "first"), partial(set_and_read, "second")]
    ) == ["first", "second"]


def test_overfitting_random_labels_does_not_leak_into_holdout_or_folds(
    spark, learning_dir
):
    export = read_table(spark, learning_dir, PLANET_EXPORT)
    randomly_labeled = export.withColumn(
        "pt_habitable", (pmod(F.hash("row_id"), 10) == 0).cast("int")
    )
    deep_forest = RandomForest(n_estimators=8, max_depth=16)
    dataset = LearningSet.prepare(randomly_labeled, deep_forest, [0])
    classifier = dataset.fit(FEATURE_SETS["forest"], deep_forest)
    assert average_precision(classifier.score(dataset.training).toPandas()) > 0.7
    assert average_precision(classifier.score(dataset.held_out).toPandas()) < 0.2
    assert (
        average_precision(
            dataset.cross_validate(FEATURE_SETS["forest"], deep_forest).toPandas()
        )
        < 0.2
    )


@pytest.mark.parametrize(
    ("job", "feature_set"),
    [
        (training.train_final_model, "boosted"),
        (training.train_wide_model, "wide"),
        (training.train_compact_model, "compact"),
    ],
)
def test_training_job_tunes_reports_and_saves(
    spark, learning_dir, tmp_path, monkeypatch, job, feature_set
):
    export = read_table(spark, learning_dir, PLANET_EXPORT)
    predictions = job(spark, learning_dir, str(tmp_path), BOOSTED).toPandas()
    held_out = predictions[predictions.is_test]
    out_of_fold = predictions[~predictions.is_test]
    (threshold,) = predictions.threshold.unique()
    assert predictions.row_id.is_unique and len(predictions) == export.count()
    assert_stratified_holdout(predictions)
    assert_predictions_match_threshold(predictions, threshold)
    assert threshold == best_f1(out_of_fold)[0]
    assert average_precision(held_out) >= 0.5

    model = HabitabilityModel.load(spark, str(tmp_path))
    assert (model.classifier.features, model.threshold) == (
        FEATURE_SETS[feature_set],
        threshold,
    )
    for scored in (
        model.predict(export),
        PipelineModel.load(f"{tmp_path}/model").transform(export),
    ):
        rescored = scored.toPandas().set_index("row_id").loc[held_out.row_id]
        assert rescored.score.tolist() == held_out.score.tolist()
        assert rescored.predicted.tolist() == held_out.predicted.tolist()

    metrics = pd.read_parquet(tmp_path / "metrics").set_index(
        ["dataset", "threshold_name"]
    )
    assert metrics.average_precision["held_out", "default"] == pytest.approx(
        average_precision(held_out)
    )
    assert (
        metrics.tp["held_out", "chosen"]
        == (held_out.predicted & held_out.pt_habitable).sum()
    )
    assert (metrics.n_rows["probe", "chosen"], metrics.n_rows["stress", "chosen"]) == (
        48,
        len(predictions),
    )
    choices = pd.read_parquet(tmp_path / "thresholds")
    assert choices.dataset.value_counts().to_dict() == {"out_of_fold": 5, "training": 5}
    for choice in choices[choices.dataset == "out_of_fold"].dropna().itertuples():
        flagged_labels = out_of_fold.pt_habitable[out_of_fold.score >= choice.threshold]
        assert (choice.tp, choice.tp + choice.fp) == (
            flagged_labels.sum(),
            len(flagged_labels),
        )
    assert pd.read_parquet(tmp_path / "fold_summary").n_folds.tolist() == [5]
    assert pd.read_parquet(tmp_path / "classification_report").support.max() == len(
        held_out
    )

    monkeypatch.delattr(Classifier, "fit")
    actual = validation.evaluate_saved_model(
        spark, learning_dir, threshold=threshold, model_dir=str(tmp_path)
    )
    expected = (
        metrics.xs("chosen", level=1)
        .rename({"held_out": "test"})
        .loc[["test", "probe", "stress"]]
    )
    assert_same_rows(collect_tuples(actual), expected[actual.columns[1:]].itertuples())


@pytest.mark.usefixtures("large_table_plans")
def test_training_job_scores_every_edge_case_row(spark, awkward_dir, tmp_path):
    predictions = training.train_wide_model(
        spark, awkward_dir, str(tmp_path), BoostedTrees(n_estimators=2)
    ).toPandas()
    assert len(predictions) == read_table(spark, awkward_dir, PLANET_EXPORT).count()
    assert_predictions_match_threshold(predictions, predictions.threshold)
    assert set(
        pd.read_parquet(tmp_path / "metrics").query("dataset == 'probe'").n_rows
    ) == {8}


def test_random_forest_is_accurate_and_independent_of_file_layout(
    spark, learning_dir, tmp_path
):
    read_table(spark, learning_dir, PLANET_EXPORT).repartition(5).write.parquet(
        f"{tmp_path}/planet_export.parquet"
    )
    predictions = training.train_random_forest(spark, learning_dir, FOREST).toPandas()
    rerun = training.train_random_forest(spark, str(tmp_path), FOREST).toPandas()
    assert_stratified_holdout(predictions)
    assert_predictions_match_threshold(predictions)
    assert average_precision(predictions[predictions.is_test]) >= 0.5
    pd.testing.assert_frame_equal(
        *(pdf.sort_values("row_id", ignore_index=True) for pdf in (predictions, rerun))
    )


def test_every_training_row_gets_one_out_of_fold_score(spark, learning_dir):
    scores = validation.out_of_fold_scores(spark, learning_dir, BOOSTED).toPandas()
    fold_sizes = scores.pivot_table("row_id", "fold_no", "pt_habitable", "count")
    assert scores.row_id.is_unique and len(scores) == 3200
    assert (
        fold_sizes.shape == (5, 2) and (fold_sizes.max() - fold_sizes.min() <= 1).all()
    )
    assert average_precision(scores) >= 0.5

    splits = validation.cross_val_average_precision(
        spark, learning_dir, BOOSTED
    ).toPandas()
    last_repeat = splits[splits.repeat_no == 2].sort_values("fold_no").average_precision
    assert last_repeat.tolist() == pytest.approx(
        [average_precision(fold) for _, fold in scores.groupby("fold_no")]
    )
    assert splits.mean_ap.tolist() == pytest.approx(
        [splits.average_precision.mean()] * 15
    )
    assert splits.std_ap.tolist() == pytest.approx(
        [splits.average_precision.std(ddof=0)] * 15
    )


def test_fixed_threshold_is_evaluated_on_five_folds(spark, learning_dir):
    folds = validation.cross_val_f1(
        spark, learning_dir, FOREST, threshold=0.3
    ).toPandas()
    assert folds[["tp", "fp", "fn", "tn"]].to_numpy().sum() == 3200
    assert set(folds.threshold) == {0.3} and folds.f1.min() >= 0.2
    assert folds.mean_f1.tolist() == pytest.approx(
        [(2 * folds.tp / (2 * folds.tp + folds.fp + folds.fn)).mean()] * 5
    )


def test_feature_sets_are_compared_on_the_same_holdout(spark, learning_dir):
    comparison = (
        validation.compare_feature_sets(spark, learning_dir, BOOSTED)
        .toPandas()
        .set_index("feature_set")
    )
    assert comparison.n_features[list(FEATURE_SETS)].tolist() == [
        12,
        13,
        16,
        17,
        13,
        17,
        5,
    ]
    assert set(zip(comparison.n_train, comparison.n_test)) == {(3200, 800)}
    assert comparison.average_precision.min() >= 0.4


@pytest.mark.parametrize(
    ("job", "name", "n_rows", "floor"),
    [
        (validation.evaluate_probe_set, "probe", 48, 0.6),
        (validation.evaluate_stress_set, "stress", 4000, 0.45),
    ],
)
def test_evaluation_sets_are_scored_and_reported(
    spark, learning_dir, tmp_path, monkeypatch, job, name, n_rows, floor
):
    predictions = job(
        spark, learning_dir, str(tmp_path), BOOSTED, threshold=0.2
    ).toPandas()
    assert len(predictions) == n_rows
    assert_predictions_match_threshold(predictions, 0.2)
    (reported_ap,) = pd.read_parquet(tmp_path / f"{name}_metrics").average_precision
    assert (
        reported_ap == pytest.approx(average_precision(predictions))
        and reported_ap >= floor
    )
    monkeypatch.delattr(Classifier, "fit")
    assert_same_rows(
        collect_tuples(
            job(spark, learning_dir, threshold=0.2, model_dir=str(tmp_path))
        ),
        predictions.itertuples(False),
    )


def test_missing_probe_table_or_model_raises_and_empty_probe_yields_zero_metrics(
    spark, sample_dir, tmp_path
):
    shutil.copyfile(
        f"{sample_dir}/planet_export.parquet", tmp_path / "planet_export.parquet"
    )
    for job in (
        validation.evaluate_probe_set,
        validation.evaluate_saved_model,
        training.train_final_model,
    ):
        with pytest.raises(FileNotFoundError, match="probe_planets"):
            job(spark, str(tmp_path))
    write_rows(tmp_path, PROBE_PLANETS, [])
    with pytest.raises(FileNotFoundError, match="no saved model"):
        validation.evaluate_saved_model(spark, str(tmp_path), model_dir=str(tmp_path))
    metrics = validation.evaluate_saved_model(
        spark, str(tmp_path), learner=BoostedTrees(n_estimators=1), threshold=0.5
    )
    assert collect_tuples(metrics.where("eval_set = 'probe'")) == [
        ("probe", 0, 0, 0.5, 0, 0, 0, 0, 0, 0, 0, 0)
    ]


@pytest.mark.parametrize(
    "learner",
    [BoostedTrees(n_estimators=3, subsample=0.8), FOREST],
    ids=["boosted", "forest"],
)
def test_multi_partition_fit_is_independent_of_core_count(
    spark, learning_dir, monkeypatch, learner
):
    learner = replace(learner, n_partitions=3)

    def fit_and_score(n_cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        conf = dict.fromkeys(
            ["spark.sql.shuffle.partitions", "spark.sql.leafNodeDefaultParallelism"],
            str(n_cores),
        )
        with session_settings(spark, conf):
            dataset = LearningSet.prepare(
                read_table(spark, learning_dir, PLANET_EXPORT).repartition(n_cores),
                learner,
            )
            classifier = dataset.fit(FEATURE_SETS["forest"], learner)
            assert classifier.n_partitions == 3
            return sorted(
                collect_tuples(classifier.score(dataset.rows).select("row_id", "score"))
            )

    assert fit_and_score(2) == fit_and_score(7)


def test_both_model_families_are_validated_and_logged_on_the_same_splits(
    spark, learning_dir, tmp_path
):
    forest = ModelSpec(
        "forest", RandomForest(n_estimators=4, max_depth=4), "trial", threshold=0.3
    )
    stump = {
        "feature_set": "compact",
        "learner": {"n_estimators": 1, "max_depth": 1},
        "search_name": "trial",
    }
    log = training.train_and_log_models(
        spark, learning_dir, str(tmp_path), {7: forest, "8": stump}
    ).toPandas()
    assert log.score_id.is_unique and log.score.between(0, 1).all()
    assert not log.duplicated(["model_id", "stage", "repeat_no", "row_id"]).any()
    assert log.stage.value_counts().to_dict() == {
        "cv": 2 * 3 * 3200,
        "train": 2 * 3200,
        "test": 2 * 800,
    }
    assert log.fold_no.notna().equals(log.stage == "cv")
    assert log.groupby(["stage", "repeat_no", "row_id"]).fold_no.nunique().max() == 1
    assert (
        spark.read.parquet(f"{tmp_path}/model_scores.parquet").schema
        == MODEL_SCORES.schema
    )
    assert sorted(collect_tuples(read_table(spark, str(tmp_path), MODEL_RUNS))) == [
        (7, "trial", "forest", "forest", (4, 4, None), 0.3),
        (8, "trial", "boosted", "compact", (1, 1, 0.05), None),
    ]
    ranking = (
        evaluation.select_best_candidate(spark, str(tmp_path))
        .toPandas()
        .set_index("model_id")
    )
    assert ranking.is_best.to_dict() == {7: True, 8: False}
    assert thresholds.evaluate_tuned_threshold(spark, str(tmp_path)).count() == 4
    with pytest.raises(ValueError, match="another output folder"):
        training.train_and_log_models(spark, str(tmp_path), f"file://{tmp_path}/")

    splits = validation.cross_validate_models(
        spark, learning_dir, {"7": forest, "8": stump}, 0.3
    ).toPandas()
    logged_folds = log[log.stage == "cv"].groupby(["model_id", "repeat_no", "fold_no"])
    assert len(splits) == 30
    for split in splits.itertuples():
        fold = logged_folds.get_group(
            (int(split.model_name), split.repeat_no, split.fold_no)
        )
        first_repeat = splits[
            (splits.model_name == split.model_name) & (splits.repeat_no == 0)
        ]
        assert (split.n_rows, split.tp) == (
            len(fold),
            fold.pt_habitable[fold.score >= 0.3].sum(),
        )
        assert split.average_precision == pytest.approx(average_precision(fold))
        assert split.mean_ap == pytest.approx(ranking.mean_ap[int(split.model_name)])
        assert split.std_f1 == pytest.approx(first_repeat.f1.std(ddof=0))


def test_expand_grid_yields_all_combinations_and_rejects_unknown_hyperparameters():
    assert len(set(search.expand_grid(RandomForest, search.FOREST_GRID))) == 540
    assert (
        len(set(search.expand_grid(RandomForest, search.SHALLOW_FOREST_GRID))) == 1440
    )
    assert len(set(search.expand_grid(BoostedTrees, search.BOOSTED_GRID))) == 864
    assert search.expand_grid(RandomForest, {"max_features": [0.5, "0.5"]}) == [
        RandomForest(max_features="0.5")
    ]
    with pytest.raises(ValueError, match="reg_lambda"):
        search.expand_grid(BoostedTrees, {"reg_lambda": [1, 5]})


def test_saved_model_scores_match_in_batch_and_streaming(
    spark, learning_dir, tmp_path, monkeypatch
):
    batch_dir = f"{tmp_path}/batch"
    stream_dir = f"{tmp_path}/stream"
    scores = scoring.score_catalog_with_saved_model(
        spark, learning_dir, batch_dir, learner=BOOSTED
    )
    assert_matches_sql(scores.drop("score", "predicted"), RULE_LABELS_SQL, learning_dir)
    assert_predictions_match_threshold(scores.toPandas())
    assert average_precision(scores.toPandas()) >= 0.5

    stream_score_revisions(spark, learning_dir, stream_dir, learner=BOOSTED)
    monkeypatch.delattr(Classifier, "fit")
    resumed = stream_score_revisions(spark, learning_dir, stream_dir)
    stream_enrich_revisions(spark, learning_dir, stream_dir)
    enriched = AppendTable(spark, f"{stream_dir}/enriched_revisions").read()
    batch_scores = HabitabilityModel.load(spark, batch_dir).predict(enriched)
    assert_same_rows(
        collect_tuples(resumed), collect_tuples(batch_scores.select(*resumed.columns))
    )
    assert_same_rows(
        collect_tuples(resumed),
        collect_tuples(
            stream_score_revisions(spark, learning_dir, model_dir=batch_dir)
        ),
    )


def test_pipeline_resumes_after_failure_and_detects_new_input(
    spark, learning_dir, sample_dir, tmp_path, monkeypatch
):
    def copy_inputs(source_dir):
        for name in ("planet_catalog.parquet", "host_spectypes.parquet"):
            shutil.copyfile(f"{source_dir}/{name}", tmp_path / name)

    def run_pipeline():
        return scoring.catalog_to_predictions(
            spark, str(tmp_path), f"{tmp_path}/out", BOOSTED
        )

    copy_inputs(learning_dir)
    with monkeypatch.context() as patch, pytest.raises(AttributeError, match="fit"):
        patch.delattr(Classifier, "fit")
        run_pipeline()
    with monkeypatch.context() as patch:
        patch.delattr(scoring, "enriched_planets")
        patch.delattr(LearningSet, "prepare")
        predictions = run_pipeline().toPandas()
    assert_stratified_holdout(predictions)
    assert_predictions_match_threshold(predictions)
    (reported_ap,) = pd.read_parquet(tmp_path / "out" / "metrics").average_precision
    assert (
        reported_ap
        == pytest.approx(average_precision(predictions[predictions.is_test]))
        and reported_ap >= 0.5
    )

    copy_inputs(sample_dir)
    assert_matches_sql(
        run_pipeline().drop("is_test", "score", "predicted"),
        RULE_LABELS_SQL,
        sample_dir,
    )
