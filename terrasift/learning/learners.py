"""Hyperparameters for the two model families and their mapping to MLlib estimators."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from terrasift.learning.estimators import (
    BoostedEstimator,
    BoostedModel,
    EnsembleMixin,
    ForestEstimator,
    ForestModel,
)
from terrasift.operators.features import get_feature_columns
from terrasift.operators.sampling import LabelValues, balanced_class_weights

# Bins per feature for boosting. The label depends on narrow ranges of flux and mass, which coarse bins cannot resolve.
BOOSTING_BINS = 128
# Each task is serialized with all trees built since the intermediate predictions were last checkpointed.
ROUNDS_PER_CHECKPOINT = 5


@dataclass(frozen=True)
class BoostedTrees:
    """Hyperparameters for gradient-boosted trees with log loss.

    ``subsample`` is the fraction of rows sampled per tree, and ``feature_share`` the fraction of features considered
    at each node. ``min_split_gain`` and ``min_leaf_weight`` are weighted sums over rows, where positive rows have
    weight ``positive_weight`` and negative rows weight 1. For ``n_partitions``, see ``get_fit_partition_count``.
    """

    n_estimators: int = 300
    max_depth: int = 5
    learning_rate: float = 0.05
    subsample: float = 1.0
    feature_share: float = 0.5
    min_split_gain: float = 0.0
    min_leaf_weight: float = 1.0
    positive_weight: float = 50.0
    n_partitions: int | None = field(default=None, kw_only=True)

    family: ClassVar[str] = "boosted"
    model_type: ClassVar[type[EnsembleMixin]] = BoostedModel
    # Each level of each tree is a separate Spark job that does little work per row.
    rows_per_task_start: ClassVar[int] = 2_000

    def weights(self, label_counts: LabelValues) -> LabelValues:
        return LabelValues(1.0, self.positive_weight)

    def estimator(self, label_counts: LabelValues) -> BoostedEstimator:
        total_weight = (
            label_counts.negative + label_counts.positive * self.positive_weight
        )
        return BoostedEstimator(
            maxIter=self.n_estimators,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.subsample,
            featureSubsetStrategy=str(float(self.feature_share)),
            # MLlib expects both limits normalized by weight, and requires the weight fraction to be below 0.5.
            minInfoGain=self.min_split_gain / total_weight,
            minWeightFractionPerNode=min(self.min_leaf_weight / total_weight, 0.5)
            * (1 - 1e-9),
            maxBins=BOOSTING_BINS,
            checkpointInterval=ROUNDS_PER_CHECKPOINT,
        )


@dataclass(frozen=True)
class RandomForest:
    """Hyperparameters for a random forest with balanced class weights.

    ``max_features`` is ``sqrt``, ``log2`` or a fraction such as ``0.5``; ``criterion`` is ``gini`` or ``entropy``.
    For ``n_partitions``, see ``get_fit_partition_count``.
    """

    n_estimators: int = 200
    max_depth: int = 10
    min_samples_leaf: int = 1
    max_features: str = "sqrt"
    criterion: str = "gini"
    min_impurity_decrease: float = 0.0
    n_partitions: int | None = field(default=None, kw_only=True)

    family: ClassVar[str] = "forest"
    model_type: ClassVar[type[EnsembleMixin]] = ForestModel
    # All trees are trained in the same few jobs, so each job does more work per row.
    rows_per_task_start: ClassVar[int] = 800

    def weights(self, label_counts: LabelValues) -> LabelValues:
        return balanced_class_weights(label_counts)

    def estimator(self, label_counts: LabelValues) -> ForestEstimator:
        return ForestEstimator(
            numTrees=self.n_estimators,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_samples_leaf,
            featureSubsetStrategy=str(self.max_features),
            impurity=self.criterion,
            minInfoGain=self.min_impurity_decrease,
        )


Learner = BoostedTrees | RandomForest
FAMILIES = {learner.family: learner for learner in (BoostedTrees, RandomForest)}


def get_fit_partition_count(learner: Learner, n_rows: int) -> int:
    """Return the number of training partitions: the learner's ``n_partitions``, or a default based on ``n_rows``.

    MLlib samples per partition, so the count affects the model just as the seed does, and never depends on the
    cluster. The default is the count at which launching all of a job's tasks takes as long as running one of them,
    assuming each launch costs as much as processing the family's ``rows_per_task_start`` rows.
    """
    return learner.n_partitions or max(
        1, math.isqrt(n_rows // learner.rows_per_task_start)
    )


@dataclass(frozen=True)
class ModelSpec:
    """Specification of a model to train: feature set, learner, and optional search name and decision threshold."""

    feature_set: str
    learner: Learner
    search_name: str | None = None
    threshold: float | None = None

    @property
    def features(self) -> tuple[str, ...]:
        return get_feature_columns(self.feature_set)

    @classmethod
    def of(cls, spec: ModelSpec | Mapping) -> ModelSpec:
        """Return a ``ModelSpec`` unchanged, or build one from parsed JSON.

        Example: ``{"feature_set": "wide", "family": "forest", "learner": {"max_depth": 4}}``.
        """
        if isinstance(spec, ModelSpec):
            return spec
        fields = dict(spec)
        family = fields.pop("family", BoostedTrees.family)
        if family not in FAMILIES:
            raise ValueError(
                f"unknown model family {family!r}; choose from {', '.join(FAMILIES)}"
            )
        return cls(learner=FAMILIES[family](**fields.pop("learner", {})), **fields)
