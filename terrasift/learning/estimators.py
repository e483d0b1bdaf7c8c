"""MLlib tree ensembles whose fitted models support truncation and wrap their trees lazily.

PySpark 4.1 evaluates a model's cached ``trees`` attribute during parameter discovery. That takes over two
seconds for 300 trees and holds the GIL, which blocks concurrent fits. A plain property is not evaluated.
Saved models are standard MLlib models.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import SparkSession

from terrasift.workspace import scratch_folder


class EnsembleMixin:
    """Shared extensions to MLlib's gradient-boosted tree and random forest models."""

    _java_name: str
    # JVM model attributes with one entry per tree, in constructor argument order.
    _per_tree: tuple[str, ...]
    _nodes: pa.Table | None = None

    @classmethod
    def of(
        cls, model: GBTClassificationModel | RandomForestClassificationModel
    ) -> EnsembleMixin:
        """Convert a plain MLlib model to the equivalent ``BoostedModel`` or ``ForestModel``."""
        model_class = (
            BoostedModel if isinstance(model, GBTClassificationModel) else ForestModel
        )
        # A wrapper releases its JVM object when garbage collected, so each needs its own copy.
        return model._copyValues(
            model_class(model._java_obj.copy(model._empty_java_param_map()))
        )

    @classmethod
    def restore(cls, path: str, nodes: pa.Table | None = None) -> EnsembleMixin:
        """Load a model written by ``save``. Pass ``nodes``, if available, to avoid reading them again."""
        model = cls(cls._java_class().load(path))
        model._transfer_params_from_java()
        model._nodes = nodes
        return model

    @property
    def n_trees(self) -> int:
        return len(self._java_obj.trees())

    @property
    def model(self) -> EnsembleMixin:
        """The MLlib model itself, for callers that may hold either a model or a proxy for one."""
        return self

    def margin_weights(self) -> list[float] | None:
        """Return each boosted tree's weight in the margin, or ``None`` for a forest."""
        return self.treeWeights if "treeWeights" in self._per_tree else None

    def nodes(self, spark: SparkSession) -> pa.Table:
        """Return one row per tree node, in MLlib's saved format. Saving is the only way to read nodes in bulk."""
        if self._nodes is None:
            with scratch_folder(spark) as temp_dir:
                self.save(temp_dir)
                self._nodes = spark.read.parquet(f"{temp_dir}/data").toArrow()
        return self._nodes

    def first_trees(self, count: int) -> EnsembleMixin:
        """Return a model truncated to the first ``count`` trees. The trees are shared, not copied."""
        java_model = self._java_obj
        if not 1 <= count <= self.n_trees:
            raise ValueError(
                f"a model of {self.n_trees} trees cannot be cut to {count}"
            )
        per_tree_arrays = [
            _java_array_prefix(getattr(java_model, name)(), count)
            for name in self._per_tree
        ]
        truncated = type(self)(
            self._java_class()(
                java_model.uid(),
                *per_tree_arrays,
                java_model.numFeatures(),
                java_model.numClasses(),
            )
        )
        truncated._nodes = self._nodes and self._nodes.filter(
            pc.less(self._nodes["treeID"], count)
        )
        return self._copyValues(truncated)._set(
            **{"numTrees" if self.hasParam("numTrees") else "maxIter": count}
        )

    @classmethod
    def _java_class(cls):
        return getattr(
            SparkContext._jvm, f"org.apache.spark.ml.classification.{cls._java_name}"
        )


class BoostedModel(GBTClassificationModel, EnsembleMixin):
    _java_name, _per_tree = "GBTClassificationModel", ("trees", "treeWeights")
    trees = property(lambda model: GBTClassificationModel.trees.__get__(model))


class ForestModel(RandomForestClassificationModel, EnsembleMixin):
    _java_name, _per_tree = "RandomForestClassificationModel", ("trees",)
    trees = property(lambda model: RandomForestClassificationModel.trees.__get__(model))


class BoostedEstimator(GBTClassifier):
    def _create_model(self, java_model) -> BoostedModel:
        return BoostedModel(java_model)


class ForestEstimator(RandomForestClassifier):
    def _create_model(self, java_model) -> ForestModel:
        # Drop the training summary: it references the session, which Spark 4.1 cannot serialize after an Observation.
        return ForestModel(
            java_model.setSummary(SparkContext._jvm.scala.Option.empty())
        )


def _java_array_prefix(java_array, count: int):
    """Copy the first ``count`` elements to a JVM array of the same type. Slicing would lose the element type."""
    java_lang = SparkContext._jvm.java.lang
    prefix = java_lang.reflect.Array.newInstance(
        java_array.getClass().getComponentType(), count
    )
    java_lang.System.arraycopy(java_array, 0, prefix, 0, count)
    return prefix
