"""A fitted classifier, and the saved model that bundles it with everything needed for scoring."""

from __future__ import annotations

import json
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import TypeVar

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, posexplode, xxhash64

from terrasift import filesystem
from terrasift.columns import LABEL, N_TREES, ROW_ID, SCORE
from terrasift.concurrency import run_together
from terrasift.functions.randomness import DEFAULT_SEED
from terrasift.functions.reshape import explode_records, record
from terrasift.learning import histograms
from terrasift.learning.batch_scores import staged_scores
from terrasift.learning.estimators import EnsembleMixin
from terrasift.learning.learners import (
    BoostedTrees,
    Learner,
    RandomForest,
    get_fit_partition_count,
)
from terrasift.learning.ledger import FitKey, FitCache
from terrasift.learning.stages import (
    ThresholdPredictor,
    FeatureAssembler,
    MedianImputerModel,
    feature_values,
    feature_vector,
    with_score,
)
from terrasift.operators.features import FillValues, prepare_features
from terrasift.operators.metrics import DEFAULT_THRESHOLD, with_prediction
from terrasift.operators.sampling import LabelValues
from terrasift.workspace import checkpointed

Name = TypeVar("Name")

_VECTOR_COLUMN = "_features"
# Declare two classes so that single-class training data still produces a model with two probabilities.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_MANIFEST_FILE = "model.json"


@dataclass(frozen=True)
class Classifier:
    """A fitted tree ensemble with its ordered feature columns and its training partition and row counts.

    Models trained on large datasets use batch scoring; the rest use MLlib. Both give the same scores up to rounding.
    """

    features: tuple[str, ...]
    ensemble: EnsembleMixin | histograms.LazyEnsemble
    n_partitions: int
    n_rows: int = 0

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        learner: Learner,
        seed: int = DEFAULT_SEED,
        ledger: FitCache | None = None,
    ) -> Classifier:
        """Train a classifier on ``rows``, which also determine the class weights, or load it if cached in ``ledger``.

        Rows are partitioned and sorted by content hash, so a seed gives the same model on any machine and file layout.
        """
        examples, counts, key = _prepare_examples_and_key(
            rows, features, learner, seed, ledger
        )
        fit_fn = partial(_grow_trees, examples, key.learner, counts, seed)
        return cls._of(key, ledger.recall_or_fit(key, fit_fn) if ledger else fit_fn())

    @classmethod
    def boost_together(
        cls,
        fits: Mapping[Name, tuple[DataFrame, Sequence[str], BoostedTrees]],
        seed: int = DEFAULT_SEED,
        ledger: FitCache | None = None,
    ) -> dict[Name, Classifier]:
        """Train each named ``(rows, features, learner)`` tuple in shared Spark jobs, with the same results as ``fit``.

        Fits that are small or already cached in ``ledger`` would not benefit and are omitted from the result.
        """
        spark = next(iter(fits.values()))[0].sparkSession
        start = time.monotonic()
        prepare_steps = [
            partial(_prepare_examples_and_key, *fit_args, seed, ledger)
            for fit_args in fits.values()
        ]
        pending = {
            (name, key): histograms.FitInput(examples, key.learner, counts, seed)
            for name, (examples, counts, key) in zip(
                fits,
                run_together(spark, prepare_steps, histograms.MAX_CONCURRENT_STEPS),
            )
            if histograms.is_large(key.n_rows) and not (ledger and ledger.find(key))
        }
        classifiers = {}
        for (name, key), ensemble in zip(
            pending,
            histograms.boost(list(pending.values()), _VECTOR_COLUMN) if pending else (),
        ):
            if ledger:
                ledger.record(key, ensemble.model, start)
            classifiers[name] = cls._of(key, ensemble)
        return classifiers

    @classmethod
    def fit_depths(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        learner: RandomForest,
        depths: Sequence[int],
        seed: int = DEFAULT_SEED,
        ledger: FitCache | None = None,
    ) -> dict[int, Classifier]:
        """Return a forest for each ``max_depth`` in ``depths``, as ``fit`` would, by training only the deepest.

        Fits that are small or already cached in ``ledger`` are omitted from the result.
        """
        start = time.monotonic()
        examples, counts, key = _prepare_examples_and_key(
            rows, features, learner, seed, ledger
        )
        keys = {
            depth: replace(key, learner=replace(key.learner, max_depth=depth))
            for depth in depths
        }
        pending = [
            depth
            for depth in keys
            if histograms.is_large(key.n_rows)
            and not (ledger and ledger.find(keys[depth]))
        ]
        fit_input = histograms.FitInput(examples, key.learner, counts, seed)
        classifiers = {}
        for depth, ensemble in zip(
            pending,
            (
                histograms.train_forests(fit_input, pending, _VECTOR_COLUMN)
                if pending
                else ()
            ),
        ):
            if ledger:
                ledger.record(keys[depth], ensemble.model, start)
            classifiers[depth] = cls._of(keys[depth], ensemble)
        return classifiers

    @classmethod
    def _of(
        cls, key: FitKey, ensemble: EnsembleMixin | histograms.LazyEnsemble
    ) -> Classifier:
        return cls(key.features, ensemble, key.learner.n_partitions, key.n_rows)

    def first_trees(self, count: int) -> Classifier:
        """Return a classifier of the first ``count`` trees. For boosting, this equals training for ``count`` rounds."""
        return replace(self, ensemble=self.ensemble.first_trees(count))

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1. Rows with missing values are also scored."""
        if histograms.is_large(self.n_rows):
            return rows.withColumn(
                SCORE, self._batch_scores(rows.sparkSession, [self.ensemble.n_trees])[0]
            )
        return with_score(self.ensemble.transform(self._with_vector(rows))).drop(
            _VECTOR_COLUMN
        )

    def score_stages(self, rows: DataFrame, lengths: Sequence[int]) -> DataFrame:
        """Return one row per input row and tree count in ``lengths``, with ``n_estimators`` and the staged ``score``.

        The input is scanned only once.
        """
        score_cols = {n_trees: f"_score_{n_trees}" for n_trees in lengths}
        if histograms.is_large(self.n_rows):
            scores = posexplode(
                self._batch_scores(rows.sparkSession, list(score_cols))
            ).alias(N_TREES, SCORE)
            scored_df = rows.drop(N_TREES, SCORE).select("*", scores)
            return scored_df.withColumn(N_TREES, lit(list(score_cols))[col(N_TREES)])
        scored_df = self._with_vector(rows)
        for n_trees, name in score_cols.items():
            scored_df = with_score(
                self.ensemble.first_trees(n_trees).transform(scored_df), name
            )
        stages = explode_records(
            record(**{N_TREES: n_trees, SCORE: col(name)})
            for n_trees, name in score_cols.items()
        )
        return (
            scored_df.drop(_VECTOR_COLUMN, N_TREES, SCORE)
            .select("*", stages)
            .drop(*score_cols.values())
        )

    def _batch_scores(self, spark: SparkSession, lengths: Sequence[int]) -> Column:
        weights = self.ensemble.margin_weights()
        return staged_scores(
            spark,
            self.ensemble.nodes(spark),
            weights,
            feature_values(self.features),
            lengths,
        )

    def _with_vector(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(_VECTOR_COLUMN, feature_vector(self.features))


@dataclass(frozen=True)
class HabitabilityModel:
    """A classifier bundled with the imputation values from its training data and its decision threshold."""

    classifier: Classifier
    fill_values: FillValues
    threshold: float = DEFAULT_THRESHOLD

    def pipeline(self) -> PipelineModel:
        """Build the full pipeline from enriched planet records to predictions."""
        assembler = FeatureAssembler(self.classifier.features, _VECTOR_COLUMN)
        predictor = ThresholdPredictor(self.threshold, _VECTOR_COLUMN)
        return PipelineModel(
            [
                MedianImputerModel(self.fill_values),
                assembler,
                self.classifier.ensemble.model,
                predictor,
            ]
        )

    def predict(self, planets: DataFrame) -> DataFrame:
        """Apply the training-time preprocessing to enriched ``planets``, then add ``score`` and ``predicted``."""
        return with_prediction(
            self.classifier.score(prepare_features(planets, self.fill_values)),
            self.threshold,
        )

    def save(self, output_dir: str) -> None:
        """Overwrite ``output_dir/model`` with this model, in a format that ``PipelineModel.load`` can also read.

        The manifest is written last and marks the save as complete.
        """
        model_dir = f"{output_dir}/model"
        spark = self.fill_values.by_class.sparkSession
        self.pipeline().write().session(spark).overwrite().save(model_dir)
        manifest = {
            "features": self.classifier.features,
            "threshold": self.threshold,
            "n_partitions": self.classifier.n_partitions,
            "n_rows": self.classifier.n_rows,
        }
        filesystem.write_text(
            spark, f"{model_dir}/{_MANIFEST_FILE}", json.dumps(manifest, indent=2)
        )

    @staticmethod
    def is_saved(spark: SparkSession, output_dir: str) -> bool:
        return filesystem.exists(spark, f"{output_dir}/model/{_MANIFEST_FILE}")

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str) -> HabitabilityModel:
        """Load the model saved in ``output_dir``."""
        model_dir = f"{output_dir}/model"
        if not cls.is_saved(spark, output_dir):
            raise FileNotFoundError(f"{model_dir} holds no saved model")
        manifest = json.loads(
            filesystem.read_text(spark, f"{model_dir}/{_MANIFEST_FILE}")
        )
        imputer, assembler, tree_model, predictor = PipelineModel.load(model_dir).stages
        training_sizes = manifest["n_partitions"], manifest.get("n_rows", 0)
        classifier = Classifier(
            tuple(assembler.getInputCols()),
            EnsembleMixin.of(tree_model),
            *training_sizes,
        )
        return cls(classifier, imputer.fill_values, predictor.getThreshold())


def _prepare_examples_and_key(
    rows: DataFrame,
    features: Sequence[str],
    learner: Learner,
    seed: int,
    ledger: FitCache | None,
) -> tuple[DataFrame, LabelValues, FitKey]:
    """Return the training examples, label counts and cache key. The checksum is computed only if ``ledger`` is set."""
    examples = rows.select(
        feature_vector(features).alias(_VECTOR_COLUMN),
        feature_values(features).alias("values"),
        LABEL,
        xxhash64(*features, LABEL, *{ROW_ID} & set(rows.columns)).alias("order"),
    )
    # Hash the vector as well, because the column hash does not capture which columns are null.
    checksum = (
        F.sum(xxhash64(_VECTOR_COLUMN, "order").cast("decimal(38)")).cast("string")
        if ledger
        else lit("")
    )
    *label_counts, checksum = examples.agg(
        *(count_if(col(LABEL) == label) for label in (0, 1)), checksum
    ).first()
    counts = LabelValues(*label_counts)
    if not sum(counts):
        raise ValueError("there are no rows to train on")
    learner = replace(
        learner, n_partitions=get_fit_partition_count(learner, sum(counts))
    )
    return (
        examples,
        counts,
        FitKey(sum(counts), checksum, tuple(features), learner, seed),
    )


def _grow_trees(
    examples: DataFrame, learner: Learner, counts: LabelValues, seed: int
) -> EnsembleMixin:
    if histograms.is_large(sum(counts)):
        return histograms.train_ensemble(
            histograms.FitInput(examples, learner, counts, seed), _VECTOR_COLUMN
        )
    label = col(LABEL).cast("double").alias("label", metadata=_BINARY_LABEL_METADATA)
    partitioned_df = examples.repartition(
        learner.n_partitions, "order"
    ).sortWithinPartitions("order")
    estimator = learner.estimator(counts).setParams(
        featuresCol=_VECTOR_COLUMN, weightCol="weight", seed=seed
    )
    # Checkpoint to truncate the lineage; otherwise each of the fit's many jobs sends the full input plan to every task.
    with checkpointed(
        partitioned_df.select(
            _VECTOR_COLUMN, label, learner.weights(counts).column().alias("weight")
        )
    ) as train_df:
        return estimator.fit(train_df)
