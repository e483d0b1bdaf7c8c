"""Every strategy for computing forest leaf histograms matches row-by-row tree traversal. Uses synthetic data."""

import numpy as np
import pytest

from terrasift.learning import growth
from terrasift.learning.row_sets import mask_to_bitset, bitset_to_indices
from terrasift.learning.trees import SplitRule, Tree


@pytest.mark.parametrize("share", [0, 0.001, 0.04, 0.5, 1])
def test_bitset_indices_match_mask(share):
    mask = np.random.default_rng(0).random(10_007) < share
    assert np.array_equal(
        bitset_to_indices(mask_to_bitset(mask), share), np.flatnonzero(mask)
    )


@pytest.mark.parametrize("bootstrap", [True, False])
def test_histograms_are_exact_for_all_leaf_sizes(monkeypatch, bootstrap):
    monkeypatch.setattr(growth, "_MAX_LEAVES_AS_SETS", 20)
    rng = np.random.default_rng(0)
    cells = (2 * rng.integers(8, size=(5, 9001)) + rng.integers(2, size=9001)).astype(
        np.uint8
    )
    blocks = [
        growth.Block((0, index), chunk)
        for index, chunk in enumerate(np.array_split(cells, 3, axis=1))
    ]
    config = growth.GrowthConfig(
        SplitRule("gini", (1.0, 1.0), 9, 1, 0.0, 0.0), 1, 9001, 8, 5, 3, 0, bootstrap
    )
    sample_weights = np.concatenate([config.row_draws(0, block) for block in blocks])
    tree, nodes = Tree.seedling(), np.zeros(9001, int)
    while len(tree.open):
        candidate_features = config.tried_features(0, tree)
        ((_, counts),) = growth._compute_group_histograms(
            config, {0: tree}, {0: candidate_features}, blocks
        )
        expected = [
            [
                np.bincount(cells[feature], sample_weights * (nodes == leaf), 16)
                for feature in features
            ]
            for leaf, features in zip(tree.open, candidate_features)
        ]
        assert np.array_equal(counts, np.hstack(expected))
        tree = tree.split(
            growth._reshape_by_label(counts[None], 8), candidate_features, config.rule
        )
        feature, split_threshold, left, depth = tree.routes
        nodes = left[nodes] + (
            cells[feature[nodes], np.arange(9001)] > split_threshold[nodes]
        )
    assert depth == 9 and len(candidate_features) > 20
