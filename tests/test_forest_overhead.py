"""Forest validation on large datasets avoids loading MLlib models and running near-empty tasks. Uses synthetic data."""

from dataclasses import replace

from terrasift.learning import growth
from terrasift.learning.estimators import EnsembleMixin, ForestModel
from terrasift.learning.learners import RandomForest
from terrasift.learning.model import Classifier
from tests.large_fits import FEATURES, collect_ordered_scores, make_large_dataset


def test_forests_score_without_loading_mllib_models(spark, monkeypatch):
    df = make_large_dataset(spark, monkeypatch)
    with monkeypatch.context() as patch:
        patch.setattr(ForestModel, "restore", None)
        classifiers = Classifier.fit_depths(
            df, FEATURES, RandomForest(3), [2, 4]
        ).values()
        scores = [
            collect_ordered_scores(classifier.score(df)) for classifier in classifiers
        ]
    loaded = [
        replace(classifier, ensemble=EnsembleMixin.of(classifier.ensemble.model))
        for classifier in classifiers
    ]
    assert (
        scores
        == [collect_ordered_scores(classifier.score(df)) for classifier in loaded]
        and scores[0] != scores[1]
    )


def test_small_input_uses_one_partition_and_yields_same_forest(spark, monkeypatch):
    df = make_large_dataset(spark, monkeypatch)
    learner = RandomForest(3, 3, n_partitions=3)
    partition_blocks, block_rdds = growth._deal, []
    monkeypatch.setattr(
        growth,
        "_deal",
        lambda *args: block_rdds.append(partition_blocks(*args)) or block_rdds[-1],
    )
    expected = Classifier.fit(df, FEATURES, learner).ensemble.nodes(spark)
    monkeypatch.setattr(growth, "MIN_FOREST_TASK_ROWS", 1)
    assert Classifier.fit(df, FEATURES, learner).ensemble.nodes(spark) == expected
    assert [rdd.getNumPartitions() for rdd in block_rdds] == [
        1,
        min(3, spark.sparkContext.defaultParallelism),
    ]
