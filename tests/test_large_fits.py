"""Tests for histogram-based training on synthetic data: MLlib parity, shared Spark jobs and cleanup."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark import SparkContext

from terrasift.learning import growth, histograms
from terrasift.learning.estimators import ForestEstimator
from terrasift.learning.learners import BoostedTrees, RandomForest
from terrasift.learning.ledger import FitCache
from terrasift.learning.model import Classifier
from terrasift.plans import training
from terrasift.workspace import materialize
from tests.executor_loss import losing_executors
from tests.helpers import average_precision

FEATURES = ["x", "y", "steps", "flat"]
BOOSTED = BoostedTrees(
    n_estimators=8, max_depth=2, learning_rate=0.3, subsample=0.8, n_partitions=3
)
STUMP = BoostedTrees(n_estimators=1, max_depth=1)
FOREST = RandomForest(n_estimators=4, max_depth=3, n_partitions=3)


class NoBootstrapForest(RandomForest):
    def estimator(self, counts):
        return super().estimator(counts).setBootstrap(False)


@pytest.fixture(scope="module")
def rows(spark):
    """Return training rows labeled from ``x`` and ``y``, with some label noise and nulls in ``x``."""
    columns = [
        "if(id % 11 = 0, NULL, sin(id)) AS x",
        "hash(id) / 2e9 AS y",
        "id % 7 AS steps",
        "1 AS flat",
    ]
    label = (
        "int(sin(id) + hash(id) / 2e9 > 0.9 OR hash(id, 1) % 13 = 0) AS pt_habitable"
    )
    return materialize(
        spark.range(0, 2003, 1, 2).selectExpr("id AS row_id", *columns, label)
    )


@pytest.fixture
def large_fits(monkeypatch):
    monkeypatch.setattr(histograms, "MIN_ROWS", 0)


def scores(classifier, df):
    return classifier.score(df).toPandas().sort_values("row_id").score.tolist()


@pytest.mark.parametrize(
    "learner",
    [
        BoostedTrees(
            8,
            3,
            0.3,
            feature_share=1.0,
            min_split_gain=2.0,
            min_leaf_weight=30,
            n_partitions=2,
        ),
        BoostedTrees(
            2, 7, feature_share=1.0, positive_weight=2.7183, min_leaf_weight=20
        ),
        NoBootstrapForest(
            2, 7, min_samples_leaf=15, max_features="all", n_partitions=2
        ),
        NoBootstrapForest(
            1, 4, max_features="1.0", criterion="entropy", min_impurity_decrease=0.02
        ),
    ],
    ids=["boosted", "deep boosted", "gini", "entropy"],
)
def test_scores_match_mllib_without_random_sampling(rows, request, learner):
    expected = scores(Classifier.fit(rows, FEATURES, learner), rows)
    request.getfixturevalue("large_fits")
    assert scores(Classifier.fit(rows, FEATURES, learner), rows) == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.usefixtures("large_fits")
@pytest.mark.parametrize(
    "learner", [BOOSTED, FOREST], ids=lambda learner: learner.family
)
def test_fit_is_unaffected_by_partitioning_or_executor_loss_and_cleans_up(
    spark, rows, monkeypatch, learner
):
    def get_persisted_rdds_and_checkpoints():
        sc = spark.sparkContext
        return {
            *sc._jsc.getPersistentRDDs(),
            *Path(urlparse(sc.getCheckpointDir()).path).rglob("rdd-*"),
        }

    before = get_persisted_rdds_and_checkpoints()
    expected = scores(Classifier.fit(rows, FEATURES, learner), rows)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    monkeypatch.setattr(growth, "ROUNDS_PER_UPDATE", 1)
    monkeypatch.setattr(growth, "MAX_DIRECT_RESULTS", 1)
    with losing_executors(spark, every_jobs=5):
        refitted = Classifier.fit(materialize(rows.repartition(5)), FEATURES, learner)
    assert (
        scores(refitted, rows) == expected
        and get_persisted_rdds_and_checkpoints() <= before
    )


@pytest.mark.usefixtures("large_fits")
def test_batched_fits_match_individual_fits_and_are_cached(spark, rows, tmp_path):
    cache = FitCache(spark, str(tmp_path))
    fits = {
        "long": (rows, FEATURES, BOOSTED),
        "deep": (rows.where("row_id % 3 > 0"), ["y", "x"], BoostedTrees(2, 4)),
    }
    batched_models = Classifier.boost_together(fits, ledger=cache)
    seven_tree_model = Classifier.fit(rows, FEATURES, replace(BOOSTED, n_estimators=7))
    assert scores(batched_models["long"].first_trees(7), rows) == scores(
        seven_tree_model, rows
    )
    assert scores(batched_models["deep"], rows) == scores(
        Classifier.fit(*fits["deep"]), rows
    )
    assert scores(batched_models["deep"], rows) == scores(
        Classifier.fit(*fits["deep"], ledger=cache), rows
    )
    assert (
        Classifier.boost_together(fits, ledger=cache) == {}
        and cache.records().count() == 2
    )


@pytest.mark.usefixtures("large_fits")
@pytest.mark.parametrize(
    "learner", [BoostedTrees(2), FOREST], ids=lambda learner: learner.family
)
def test_fit_accepts_single_row_and_rejects_invalid_hyperparameters(rows, learner):
    single_negative = rows.where("pt_habitable = 0").orderBy("row_id").limit(1)
    assert max(scores(Classifier.fit(single_negative, FEATURES, learner), rows)) < 0.5
    with pytest.raises(Exception, match="maxDepth"):
        Classifier.fit(rows, FEATURES, replace(learner, max_depth=-1))


@pytest.mark.usefixtures("large_fits")
def test_large_forest_trains_from_histograms_and_is_accurate(
    spark, learning_dir, monkeypatch
):
    monkeypatch.setattr(ForestEstimator, "fit", None)
    scored = training.train_random_forest(
        spark, learning_dir, RandomForest(n_estimators=10)
    ).toPandas()
    assert len(scored) == 4000 and average_precision(scored[scored.is_test]) >= 0.5


def test_each_tree_samples_rows_independently():
    block = growth.Block((0, 0), np.zeros((1, 100_000), np.uint8))
    config = growth.GrowthConfig(
        None, n_trees=2, n_rows=100_000, n_bins=2, n_features=1, n_tried=1, seed=-1
    )
    first, second = (
        config._replace(bootstrap=True).row_draws(tree_index, block)
        for tree_index in (0, 1)
    )
    assert (
        first.mean(),
        first.var(),
        np.corrcoef(first, second)[0, 1],
    ) == pytest.approx((1, 1, 0), abs=0.02)
    assert config._replace(subsample=0.8).row_draws(0, block).mean() == pytest.approx(
        0.8, abs=0.01
    )
