"""Histogram-based training for large datasets, using MLlib's algorithms and parameters and producing MLlib models.

MLlib allocates several objects per row, traverses each tree one row at a time, and shuffles at every tree level of
every boosted fit. Here rows are binned into byte columns, and boosted fits share Spark jobs. Binning, loss functions,
split rules and pruning match MLlib, and every row is counted. Random sampling differs, as it would with another seed.
"""

from __future__ import annotations

import io
import json
import math
from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from terrasift import filesystem
from terrasift.concurrency import run_together
from terrasift.learning import growth
from terrasift.learning.binning import Block, compute_bin_edges, build_binned_blocks
from terrasift.learning.estimators import EnsembleMixin
from terrasift.learning.learners import BoostedTrees, Learner
from terrasift.learning.trees import SplitRule, Tree
from terrasift.operators.sampling import LabelValues
from terrasift.workspace import scratch_folder, get_shared_folder

# Smaller datasets are trained with MLlib, whose tasks have less startup overhead than Python worker tasks.
MIN_ROWS = 100_000
# Maximum number of fits to prepare concurrently.
MAX_CONCURRENT_STEPS = 4

_BOOSTED_TREE_CLASS = "org.apache.spark.ml.regression.DecisionTreeRegressionModel"
_FOREST_TREE_CLASS = (
    "org.apache.spark.ml.classification.DecisionTreeClassificationModel"
)


class FitInput(NamedTuple):
    """Inputs to a fit. ``examples`` has the label, ``values`` array and ``order`` hash; ``counts`` is rows per label."""

    examples: DataFrame
    learner: Learner
    counts: LabelValues
    seed: int


class LazyEnsemble:
    """Trained trees that act as a proxy for their MLlib ``model``, which is loaded on first access.

    Scoring only needs the nodes and weights, and most cross-validation models are used only for scoring.
    """

    def __init__(
        self,
        features_col: str,
        fit: FitInput,
        bin_edges: Sequence[np.ndarray],
        config: growth.GrowthConfig,
        trees: Sequence[Tree],
    ):
        thresholds = np.array(
            [np.pad(edges, (0, config.n_bins - len(edges))) for edges in bin_edges]
        )
        self._origin = (features_col, fit, config)
        self._nodes = _build_node_table(thresholds, config.rule, trees)
        self.n_trees = len(trees)
        weights = [config.tree_weight(tree_id) for tree_id in range(len(trees))]
        self._weights = weights if isinstance(fit.learner, BoostedTrees) else None

    def margin_weights(self) -> list[float] | None:
        return self._weights

    def nodes(self, spark: SparkSession) -> pa.Table:
        return self._nodes

    @cached_property
    def model(self) -> EnsembleMixin:
        return _to_mllib_model(*self._origin, self._nodes)

    def __getattr__(self, name: str):
        if name.startswith("_") or name == "model":
            raise AttributeError(name)
        return getattr(self.model, name)


def is_large(n_rows: int) -> bool:
    return n_rows >= MIN_ROWS


def train_ensemble(fit: FitInput, features_col: str) -> EnsembleMixin:
    """Train a boosted or random forest model that reads its feature vectors from ``features_col``."""
    if isinstance(fit.learner, BoostedTrees):
        return boost([fit], features_col)[0].model
    return train_forests(fit, [fit.learner.max_depth], features_col)[0].model


def train_forests(
    fit: FitInput, depths: Sequence[int], features_col: str
) -> list[LazyEnsemble]:
    """Return a random forest for each of ``depths`` by training only the deepest and truncating its trees."""
    fits_by_depth = {
        depth: fit._replace(learner=replace(fit.learner, max_depth=depth))
        for depth in depths
    }
    bin_edges, blocks, config = _prepare_fit(fits_by_depth[max(depths)])
    trees = growth.grow_forest(fit.examples.sparkSession, blocks, config)
    return [
        LazyEnsemble(
            features_col,
            fits_by_depth[depth],
            bin_edges,
            config,
            [tree.top_levels(depth) for tree in trees],
        )
        for depth in depths
    ]


def boost(fits: Sequence[FitInput], features_col: str) -> list[LazyEnsemble]:
    """Train several boosted ensembles together, using only as many Spark jobs as the longest fit needs on its own."""
    spark = fits[0].examples.sparkSession
    bin_edges, blocks, configs = zip(
        *run_together(
            spark, [partial(_prepare_fit, fit) for fit in fits], MAX_CONCURRENT_STEPS
        )
    )
    ensemble_args = zip(fits, bin_edges, configs, growth.boost(spark, blocks, configs))
    return [LazyEnsemble(features_col, *args) for args in ensemble_args]


def _prepare_fit(
    fit: FitInput,
) -> tuple[list[np.ndarray], RDD[Block], growth.GrowthConfig]:
    learner = fit.learner
    estimator = fit.learner.estimator(fit.counts)
    # Fail fast: transferring the parameters makes MLlib validate them before any work is done.
    estimator._transfer_params_to_java()
    get_shared_folder(fit.examples.sparkSession)
    class_weights = tuple(map(float, learner.weights(fit.counts)))
    if min(class_weights) < 0:
        raise ValueError(f"weights must not be negative, but are {class_weights}")
    bin_edges = compute_bin_edges(
        fit.examples, class_weights, estimator.getMaxBins(), fit.seed
    )
    split_rule = SplitRule(
        estimator.getImpurity().lower(),
        class_weights,
        estimator.getMaxDepth(),
        estimator.getMinInstancesPerNode(),
        estimator.getMinWeightFractionPerNode(),
        estimator.getMinInfoGain(),
    )
    is_boosted = isinstance(learner, BoostedTrees)
    config = growth.GrowthConfig(
        split_rule,
        n_trees=max(learner.n_estimators, 1),
        n_rows=sum(fit.counts),
        n_bins=estimator.getMaxBins(),
        n_features=len(bin_edges),
        n_tried=_features_per_node(
            estimator.getFeatureSubsetStrategy().lower(),
            len(bin_edges),
            learner.n_estimators,
        ),
        seed=fit.seed,
        bootstrap=not is_boosted and estimator.getBootstrap(),
        subsample=estimator.getSubsamplingRate(),
        learning_rate=estimator.getStepSize() if is_boosted else 1.0,
    )
    return (
        bin_edges,
        build_binned_blocks(fit.examples, bin_edges, learner.n_partitions),
        config,
    )


def _features_per_node(strategy: str, n_features: int, n_trees: int) -> int:
    """Resolve MLlib's ``featureSubsetStrategy`` to the number of features considered at each node."""
    subset_sizes = {
        "all": n_features,
        "sqrt": n_features**0.5,
        "log2": math.log2(n_features),
        "onethird": n_features / 3,
    }
    subset_sizes["auto"] = subset_sizes["all" if n_trees == 1 else "sqrt"]
    if strategy in subset_sizes:
        return max(math.ceil(subset_sizes[strategy]), 1)
    return (
        min(int(strategy), n_features)
        if strategy.isdigit()
        else math.ceil(float(strategy) * n_features)
    )


def _to_mllib_model(
    features_col: str, fit: FitInput, config: growth.GrowthConfig, nodes: pa.Table
) -> EnsembleMixin:
    """Write the trees in MLlib's saved model format and load them back, the only way MLlib accepts prebuilt trees."""
    spark = fit.examples.sparkSession
    model_type = fit.learner.model_type
    estimator = fit.learner.estimator(fit.counts).setParams(
        featuresCol=features_col, weightCol="weight", seed=fit.seed
    )
    params = {
        param.name: value
        for param, value in estimator.extractParamMap().items()
        if estimator.isSet(param)
    }
    params["impurity"] = config.rule.impurity

    def build_metadata(class_name: str, params: dict, **sizes: int) -> str:
        header = {
            "class": class_name,
            "uid": estimator.uid,
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {**header, "paramMap": params, "defaultParamMap": {}, **sizes}
        )

    sizes = {
        "numFeatures": config.n_features,
        "numClasses": 2,
        "numTrees": config.n_trees,
    }
    model_metadata = build_metadata(
        f"org.apache.spark.ml.classification.{model_type._java_name}", params, **sizes
    )
    tree_class = (
        _BOOSTED_TREE_CLASS
        if isinstance(fit.learner, BoostedTrees)
        else _FOREST_TREE_CLASS
    )
    tree_metadata = build_metadata(
        tree_class, {name: params[name] for name in ("featuresCol", "maxDepth")}
    )
    tree_ids = np.arange(config.n_trees, dtype=np.int32)
    weights = [config.tree_weight(tree_id) for tree_id in tree_ids]
    tables = {
        "treesMetadata": pa.table(
            {"_1": tree_ids, "_2": [tree_metadata] * len(tree_ids), "_3": weights}
        ),
        "data": nodes,
    }
    with scratch_folder(spark) as model_dir:
        filesystem.write_text(spark, f"{model_dir}/metadata/part-00000", model_metadata)
        for name, table in tables.items():
            pq.write_table(table, buffer := io.BytesIO())
            filesystem.write_bytes(
                spark, f"{model_dir}/{name}/part-00000.parquet", buffer.getvalue()
            )
        return model_type.restore(model_dir, nodes)


def _build_node_table(
    thresholds: np.ndarray, split_rule: SplitRule, trees: Sequence[Tree]
) -> pa.Table:
    """Build the node table in MLlib's saved model schema. ``thresholds`` is indexed by feature and bin."""
    tree_columns = [_build_node_columns(thresholds, split_rule, tree) for tree in trees]
    nodes = {
        name: np.concatenate([columns[name] for columns in tree_columns])
        for name in tree_columns[0]
    }
    feature_indices = nodes.pop("featureIndex")
    stats = nodes["impurityStats"]

    def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(lengths)).astype(np.int32), values
        )

    split = {
        "featureIndex": feature_indices,
        "leftCategoriesOrThreshold": to_list_array(
            nodes.pop("thresholds"), feature_indices >= 0
        ),
        "numCategories": np.full(len(feature_indices), -1, np.int32),
    }
    nodes["impurityStats"] = to_list_array(
        stats.ravel(), np.full(len(stats), stats.shape[1])
    )
    nodes["split"] = pa.record_batch(split).to_struct_array()
    tree_ids = np.arange(len(trees), dtype=np.int32).repeat(
        [len(columns["id"]) for columns in tree_columns]
    )
    return pa.table(
        {"treeID": tree_ids, "nodeData": pa.record_batch(nodes).to_struct_array()}
    )


def _build_node_columns(
    thresholds: np.ndarray, split_rule: SplitRule, tree: Tree
) -> dict[str, np.ndarray]:
    routes, totals = tree.routes, tree.totals
    is_leaf = routes.left == np.arange(len(routes.left))
    left, right = routes.left, routes.left + ~is_leaf
    if split_rule.impurity == "variance":
        # Within-leaf variance does not affect splits and is not tracked, so nodes report only between-leaf variance.
        weight = split_rule.weighted(totals[0])
        prediction = split_rule.mean_residual(totals)
        sum_squares = weight * prediction**2
        for _ in range(routes.depth):
            sum_squares = np.where(
                is_leaf, sum_squares, sum_squares[left] + sum_squares[right]
            )
        impurity = np.maximum(
            sum_squares / np.where(weight > 0, weight, 1) - prediction**2, 0
        )
        stats = np.column_stack([weight, weight * prediction, sum_squares])
    else:
        stats = totals[0].T * split_rule.weights
        impurity = split_rule.class_impurity(totals)
        prediction = stats.argmax(axis=1).astype(float)
        # Prune sibling leaves that predict the same label, as MLlib does.
        for _ in range(routes.depth):
            is_leaf = is_leaf | (
                is_leaf[left] & is_leaf[right] & (prediction[left] == prediction[right])
            )

    retained_ids = np.unique(np.concatenate([[0], left[~is_leaf], right[~is_leaf]]))
    is_internal = ~is_leaf[retained_ids]
    internal_ids = retained_ids[is_internal]

    def mask_leaves(values: np.ndarray) -> np.ndarray:
        return np.where(is_internal, values[retained_ids], -1).astype(np.int32)

    return {
        "id": np.arange(len(retained_ids), dtype=np.int32),
        "prediction": prediction[retained_ids],
        "impurity": impurity[retained_ids],
        "impurityStats": stats[retained_ids],
        "rawCount": totals[0].sum(axis=0)[retained_ids].astype(np.int64),
        "gain": np.where(is_internal, tree.gains[retained_ids], -1),
        "leftChild": mask_leaves(np.searchsorted(retained_ids, left)),
        "rightChild": mask_leaves(np.searchsorted(retained_ids, right)),
        "featureIndex": mask_leaves(routes.feature),
        "thresholds": thresholds[
            routes.feature[internal_ids], routes.last_cell[internal_ids] // 2
        ],
    }
