"""Scoring and evaluation jobs that fit a single model materialize only the data needed for that fit."""

from terrasift.learning.dataset import LearningSet
from terrasift.learning.learners import BoostedTrees
from terrasift.operators.features import FEATURE_SETS
from terrasift.plans.scoring import fit_and_save_model
from terrasift.sources.schemas import PLANET_EXPORT
from terrasift.sources.tables import read_table
from tests.large_fits import collect_ordered_scores


def test_materializes_only_training_rows_and_features_without_changing_scores(
    spark, sample_dir, tmp_path, monkeypatch
):
    export_df = read_table(spark, sample_dir, PLANET_EXPORT)
    features = FEATURE_SETS["boosted"]
    learner = BoostedTrees(2)
    full_dataset = LearningSet.prepare(export_df, learner)
    original_fit = LearningSet.fit
    fit_inputs = []
    expected = collect_ordered_scores(
        full_dataset.fit(features, learner).score(full_dataset.rows)
    )

    def spy_fit(dataset, *args):
        fit_inputs.append((dataset.rows.count(), set(dataset.rows.columns)))
        return original_fit(dataset, *args)

    monkeypatch.setattr(LearningSet, "fit", spy_fit)
    assert (
        collect_ordered_scores(
            fit_and_save_model(export_df, learner, str(tmp_path), 0.2).score(
                full_dataset.rows
            )
        )
        == expected
    )
    assert fit_inputs == [(320, {"row_id", "pt_habitable", "is_test", *features})]
