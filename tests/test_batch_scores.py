"""Batch scoring for models fitted on large datasets matches MLlib's probabilities. Small inputs are synthetic."""

from dataclasses import replace

import pytest
from pyspark.ml import PipelineModel

from terrasift.learning import histograms
from terrasift.learning.estimators import BoostedModel, EnsembleMixin
from terrasift.learning.learners import BoostedTrees, RandomForest
from terrasift.learning.model import Classifier, HabitabilityModel
from terrasift.learning.stages import FeatureAssembler, with_score
from terrasift.plans.scoring import fit_and_save_model
from terrasift.sources.schemas import PLANET_EXPORT
from terrasift.sources.tables import read_table
from tests.helpers import assert_same_rows, collect_tuples
from tests.large_fits import FEATURES, collect_ordered_scores, make_large_dataset


@pytest.mark.parametrize(
    "learner",
    [BoostedTrees(3, 4), RandomForest(3, 14), RandomForest(3, 0)],
    ids=["boosted", "deep", "unsplit"],
)
def test_batch_scores_match_mllib_for_each_ensemble_size(spark, monkeypatch, learner):
    df = make_large_dataset(spark, monkeypatch)
    classifier = Classifier.fit(df, FEATURES, learner)
    assembled_df = FeatureAssembler(
        FEATURES, classifier.ensemble.getFeaturesCol()
    ).transform(df)
    expected = {
        n: collect_ordered_scores(
            with_score(classifier.ensemble.first_trees(n).transform(assembled_df))
        )
        for n in (3, 1)
    }
    monkeypatch.setattr(learner.model_type, "transform", None)

    restored = replace(classifier, ensemble=EnsembleMixin.of(classifier.ensemble))
    staged_df = restored.score_stages(df, [3, 1, 3])
    assert staged_df.dtypes == [
        *df.dtypes,
        ("n_estimators", "int"),
        ("score", "double"),
    ]
    for n_trees, scores in expected.items():
        actual = collect_ordered_scores(classifier.first_trees(n_trees).score(df))
        assert actual == pytest.approx(scores, abs=1e-14)
        assert actual == collect_ordered_scores(
            staged_df.where(f"n_estimators = {n_trees}")
        )
    assert classifier.score(df.where("row_id < 0")).collect() == []
    with pytest.raises(ValueError, match="cannot be cut to 4"):
        classifier.score_stages(df, [4])


def test_saved_large_model_batch_predictions_match_pipeline(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(histograms, "MIN_ROWS", 100)
    export_df = read_table(spark, sample_dir, PLANET_EXPORT)
    fit_and_save_model(export_df, BoostedTrees(2, 2), str(tmp_path))
    expected_df = PipelineModel.load(f"{tmp_path}/model").transform(export_df)
    monkeypatch.setattr(BoostedModel, "transform", None)
    predicted_df = HabitabilityModel.load(spark, str(tmp_path)).predict(export_df)
    assert predicted_df.dtypes == expected_df.dtypes
    assert_same_rows(collect_tuples(predicted_df), collect_tuples(expected_df))
