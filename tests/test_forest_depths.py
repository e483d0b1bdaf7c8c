"""On large datasets, forests that differ only in max depth share one fit. Small inputs are synthetic."""

from dataclasses import replace

from terrasift.learning import growth, histograms
from terrasift.learning.dataset import Trial
from terrasift.learning.learners import RandomForest
from terrasift.learning.ledger import FitCache
from terrasift.learning.model import Classifier
from terrasift.operators.features import FEATURE_SETS
from terrasift.plans.training import learning_set
from tests.large_fits import FEATURES, make_large_dataset


def test_depth_truncated_forest_matches_shallower_fit(spark, monkeypatch, tmp_path):
    df = make_large_dataset(spark, monkeypatch)
    learner = RandomForest(4)
    cache = FitCache(spark, str(tmp_path))
    for depth, classifier in Classifier.fit_depths(
        df, FEATURES, learner, [6, 3], ledger=cache
    ).items():
        reference_model = Classifier.fit(
            df, FEATURES, replace(learner, max_depth=depth)
        )
        assert classifier.ensemble.nodes(spark) == reference_model.ensemble.nodes(spark)
        assert classifier.ensemble.getMaxDepth() == depth
    assert Classifier.fit_depths(df, FEATURES, learner, [3, 6], ledger=cache) == {}
    assert cache.records().count() == 2


def test_cross_validating_two_depths_fits_one_forest_per_fold(
    spark, sample_dir, monkeypatch
):
    fit_configs, grow_forest = [], growth.grow_forest
    monkeypatch.setattr(histograms, "MIN_ROWS", 0)
    monkeypatch.setattr(
        growth,
        "grow_forest",
        lambda *args: fit_configs.append(args[-1]) or grow_forest(*args),
    )
    trials = [
        Trial(FEATURE_SETS["forest"], RandomForest(3, depth), [2, 3])
        for depth in (0, 2)
    ]
    scores = (
        learning_set(spark, sample_dir, None, trials[0].learner, [0])
        .cross_validate_all(trials)
        .toPandas()
    )
    assert [(config.n_trees, config.rule.max_depth) for config in fit_configs] == [
        (3, 2)
    ] * 5
    assert scores.groupby(["model_no", "n_estimators"]).size().tolist() == [320] * 4
    distinct_counts = scores.groupby(
        ["model_no", "fold_no", "n_estimators"]
    ).score.nunique()
    assert distinct_counts[0].max() == 1 < distinct_counts[1].min()
