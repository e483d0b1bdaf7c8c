"""Vectorised batch scoring for MLlib tree ensembles.

MLlib traverses each tree one row at a time and repeats the work for every truncated ensemble. This module applies
each split to a bitset of rows and derives the scores for all ensemble sizes from a single cumulative sum.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from terrasift.learning.binning import BLOCK_ROWS, to_feature_major, batch_by_size
from terrasift.learning.row_sets import (
    RowsAboveFn,
    bitset_to_mask,
    mask_to_bitset,
    make_rows_above_fn,
)
from terrasift.learning.workers import settle_worker
from terrasift.shipping import ship_source

# Deeper levels can have so many nodes that per-row node lookups are faster than splitting bitsets.
_BITSET_LEVELS = 10


class _ScoringTree(NamedTuple):
    """A decision tree stored as arrays indexed by node id. Leaves have child ids of -1.

    ``votes`` has a single row of margins for a boosted tree, or one row of probabilities per class for a forest tree.
    """

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    votes: np.ndarray


def staged_scores(
    spark: SparkSession,
    nodes: pa.Table,
    weights: Sequence[float] | None,
    features: Column,
    tree_counts: Sequence[int],
) -> Column:
    """Return the positive-class probability for ``features`` using the first n trees, for each n in ``tree_counts``.

    ``nodes`` is the node table of a saved model. ``weights`` holds the boosted tree weights, or is None for a forest.
    """
    trees, tree_counts = _read_trees(nodes, weights), list(tree_counts)
    for n_trees in tree_counts:
        if not 1 <= n_trees <= len(trees):
            raise ValueError(
                f"a model of {len(trees)} trees cannot be cut to {n_trees}"
            )
    ship_source(spark)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        settle_worker()
        for group in batch_by_size(filter(len, batches), len, BLOCK_ROWS):
            scores = _score_block(
                trees,
                tree_counts,
                np.ascontiguousarray(to_feature_major(pa.concat_arrays(group))),
            )
            yield pa.ListArray.from_arrays(
                np.arange(len(scores) + 1, dtype=np.int32) * len(tree_counts),
                scores.ravel(),
            )

    return arrow_udf(score, "array<double>")(features)


def _read_trees(nodes: pa.Table, weights: Sequence[float] | None) -> list[_ScoringTree]:
    nodes = (
        nodes.flatten()
        .flatten()
        .sort_by([("treeID", "ascending"), ("nodeData.id", "ascending")])
    )
    tree_ids = nodes["treeID"].to_numpy()
    children = np.column_stack(
        [nodes[f"nodeData.{side}Child"].to_numpy() for side in ("left", "right")]
    )
    is_internal = children[:, 0] >= 0
    thresholds = np.zeros(len(nodes))
    thresholds[is_internal] = pc.list_flatten(
        nodes["nodeData.split.leftCategoriesOrThreshold"].filter(is_internal)
    )
    if weights is None:
        votes = (
            pc.list_flatten(nodes["nodeData.impurityStats"]).to_numpy().reshape(-1, 2)
        )
        totals = votes.sum(axis=1, keepdims=True)
        votes = votes / np.where(totals > 0, totals, 1)
    else:
        votes = (nodes["nodeData.prediction"].to_numpy() * np.take(weights, tree_ids))[
            :, None
        ]
    columns = (
        nodes["nodeData.split.featureIndex"].to_numpy(),
        thresholds,
        children,
        votes,
    )
    tree_arrays = zip(
        *(np.split(column, np.flatnonzero(np.diff(tree_ids)) + 1) for column in columns)
    )
    return [
        _ScoringTree(*split_arrays, votes.T) for *split_arrays, votes in tree_arrays
    ]


def _score_block(
    trees: Sequence[_ScoringTree], tree_counts: Sequence[int], features: np.ndarray
) -> np.ndarray:
    rows_above = make_rows_above_fn(features)
    all_rows = mask_to_bitset(np.ones(features.shape[1], bool))
    sums = np.zeros((len(trees[0].votes), features.shape[1]))
    scores = {}
    for n_trees, tree in enumerate(trees[: max(tree_counts)], 1):
        leaf_ids, leaf_indices = _find_leaves(tree, features, rows_above, all_rows)
        for total, votes in zip(sums, tree.votes):
            total += votes.take(leaf_ids).take(leaf_indices)
        if n_trees in tree_counts:
            with np.errstate(over="ignore"):
                scores[n_trees] = (
                    sums[1] / sums.sum(axis=0)
                    if len(sums) == 2
                    else 1 - 1 / (1 + np.exp(2 * sums[0]))
                )
    return np.column_stack([scores[n_trees] for n_trees in tree_counts])


def _find_leaves(
    tree: _ScoringTree,
    features: np.ndarray,
    rows_above: RowsAboveFn,
    all_rows: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a lookup array of node ids and, for each row, the index of its leaf in that array.

    For trees up to ``_BITSET_LEVELS`` deep, the index encodes the decision path: one bit per level, 1 for right.
    """
    split_features = tree.feature.tolist()
    thresholds = tree.threshold.tolist()
    children = tree.children.tolist()
    node_by_path, frontier, path_bits = (
        np.zeros(2**_BITSET_LEVELS, np.intp),
        [(0, 0, all_rows)],
        [],
    )
    while (
        frontier := [entry for entry in frontier if children[entry[0]][0] >= 0]
    ) and len(path_bits) < _BITSET_LEVELS:
        parents, frontier, level_bits, bit = (
            frontier,
            [],
            np.zeros_like(all_rows),
            1 << len(path_bits),
        )
        for node, path, rows in parents:
            right_rows = rows & rows_above(split_features[node], thresholds[node])
            level_bits |= right_rows
            left, right = node_by_path[path], node_by_path[path | bit] = children[node]
            frontier += [
                (left, path, rows ^ right_rows),
                (right, path | bit, right_rows),
            ]
        path_bits.append(level_bits)
    paths = np.zeros(features.shape[1], np.min_scalar_type(2 ** len(path_bits) - 1))
    for level_bits in reversed(path_bits):
        paths += paths
        paths += bitset_to_mask(level_bits, len(paths))
    if not frontier:
        return node_by_path, paths.astype(np.intp)

    nodes = node_by_path.take(paths)
    rows = np.arange(len(paths))
    while len(rows := rows[tree.children[nodes[rows], 0] >= 0]):
        node_ids = nodes[rows]
        nodes[rows] = tree.children.take(
            2 * node_ids
            + (features[tree.feature[node_ids], rows] > tree.threshold[node_ids])
        )
    return np.arange(len(split_features)), nodes
