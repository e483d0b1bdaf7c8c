"""Tests that boosting tasks serialize only non-empty histogram bins, using synthetic data."""

import pickle

import numpy as np

from terrasift.learning import growth
from terrasift.learning.trees import SplitRule


def test_histogram_serialization_is_sparse_and_lossless(monkeypatch, tmp_path):
    monkeypatch.setenv("SPARK_LOCAL_DIRS", str(tmp_path))
    monkeypatch.setattr(growth, "settle_worker", list)
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=500)
    cells = (2 * rng.integers(8, size=(17, 500)) + labels).astype(np.uint8)
    config = growth.GrowthConfig(
        SplitRule("variance", (1.0, 1.0), 2, 1, 0.0, 0.0), 1, 500, 128, 17, 9, 0
    )
    history = growth._StepHistory.of("run", {0: growth._Booster(config)}, range(1))
    payload = pickle.dumps(
        dict(
            growth._compute_histograms_from_new_copy(
                history, {0}, 0, iter([(0, growth.Block((0, 0), cells))])
            )
        )
    )
    expected = np.array(
        [
            [np.bincount(feature, weights, 256) for feature in cells]
            for weights in (None, 2 * labels - 1)
        ]
    )
    assert (
        np.array_equal(pickle.loads(payload)[0], expected)
        and len(payload) < expected.nbytes / 10
    )
