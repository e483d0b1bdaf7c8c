"""Jobs that train habitability classifiers on the labelled export.

The label is derived by a rule from most of the features, so a good score shows that the model learned that rule,
not that it predicts real habitability.

Jobs with an output directory cache each fitted model in its ``fits`` cache and skip fits that are already cached.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import asdict
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from terrasift import filesystem
from terrasift.columns import IS_TEST, LABEL, PREDICTED, ROW_ID, SCORE, THRESHOLD
from terrasift.concurrency import run_together
from terrasift.learning import reports
from terrasift.learning.dataset import LearningSet, Trial
from terrasift.learning.learners import BoostedTrees, Learner, RandomForest, ModelSpec
from terrasift.learning.ledger import FitCache
from terrasift.learning.model import HabitabilityModel
from terrasift.operators import curves, metrics, synthetic, thresholds
from terrasift.operators.features import (
    FEATURE_SETS,
    complete_probe_features,
    with_encoded_type,
)
from terrasift.operators.joins import join_dimension
from terrasift.operators.sampling import LAST_REPEAT, N_REPEATS
from terrasift.sources.schemas import (
    MODEL_RUNS,
    MODEL_SCORES,
    PLANET_EXPORT,
    PROBE_PLANETS,
)
from terrasift.sources.tables import conform_to_schema, read_table, write_table
from terrasift.workspace import materialize, resolve_output_folder

__all__ = [
    "train_final_model",
    "train_wide_model",
    "train_compact_model",
    "train_random_forest",
    "train_and_log_models",
]


class ModelVariant(NamedTuple):
    """A boosted model's feature set, stress test profile and minimum precision at full recall."""

    feature_set: str
    stress_profile: str
    full_recall_floor: float


FINAL_VARIANT = ModelVariant("boosted", "base", 0.3)
WIDE_VARIANT = ModelVariant("wide", "wide", 0.3)
COMPACT_VARIANT = ModelVariant("compact", "compact", 0.6)

LOGGED_MODELS = {
    1: ModelSpec("forest", RandomForest()),
    2: ModelSpec("boosted", BoostedTrees()),
}


def train_final_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: BoostedTrees = BoostedTrees(),
) -> DataFrame:
    """Train the 13-feature boosted classifier, tune its threshold on out-of-fold scores, then evaluate and save it.

    All returned scores are out of sample: training rows are scored out of fold, and holdout rows by the model fitted
    on the full training set, which is saved as ``model``. The selected threshold maximises out-of-fold F1.
    Also writes ``thresholds`` (each policy's threshold), ``metrics`` (for every dataset, including the probe and
    stress sets), ``classification_report`` and ``fold_summary``.
    """
    return _train_variant(FINAL_VARIANT, spark, data_dir, output_dir, learner)


def train_wide_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: BoostedTrees = BoostedTrees(),
) -> DataFrame:
    """Train and evaluate the 17-feature variant, which adds planet type, water flag, gravity and temperature.

    See ``train_final_model`` for the steps and outputs.
    """
    return _train_variant(WIDE_VARIANT, spark, data_dir, output_dir, learner)


def train_compact_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: BoostedTrees = BoostedTrees(),
) -> DataFrame:
    """Train and evaluate the five-feature variant, which needs no star measurements.

    See ``train_final_model`` for the steps and outputs.
    """
    return _train_variant(COMPACT_VARIANT, spark, data_dir, output_dir, learner)


def train_random_forest(
    spark: SparkSession, data_dir: str, learner: RandomForest = RandomForest()
) -> DataFrame:
    """Train one class-balanced random forest on the training rows, and score every planet with it."""
    dataset = LearningSet.prepare(read_table(spark, data_dir, PLANET_EXPORT), learner)
    scores = dataset.fit(FEATURE_SETS["forest"], learner).score(dataset.rows)
    return metrics.with_prediction(scores).select(
        ROW_ID, LABEL, IS_TEST, SCORE, PREDICTED
    )


def train_and_log_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Mapping[int, ModelSpec | Mapping] = LOGGED_MODELS,
) -> DataFrame:
    """Train and cross-validate models on shared splits, and log them by id for the evaluation and threshold jobs.

    Overwrites ``model_runs.parquet``, ``model_scores.parquet`` and the ``planet_export.parquet`` that the scores
    reference, so ``output_dir`` can be used as those jobs' ``data_dir``. Returns the persisted score log, joined with
    each model's family and feature set.
    """
    if output_dir and filesystem.qualify_path(
        spark, output_dir
    ) == filesystem.qualify_path(spark, data_dir):
        raise ValueError(
            "the log would replace tables of the data folder; choose another output folder"
        )
    specs = {int(model_id): ModelSpec.of(model) for model_id, model in models.items()}
    if not specs:
        raise ValueError("there are no models to train")
    dataset = learning_set(
        spark,
        data_dir,
        output_dir,
        next(iter(specs.values())).learner,
        range(N_REPEATS),
    )
    trials = [Trial(spec.features, spec.learner) for spec in specs.values()]
    dataset = dataset.fitted_ahead(trials, trials)
    output_dir = resolve_output_folder(spark, output_dir)

    def fit_and_score(spec: ModelSpec) -> DataFrame:
        scores = dataset.fit(spec.features, spec.learner).score(dataset.rows)
        stage = when(col(IS_TEST), "test").otherwise("train")
        return materialize(
            scores.select(
                ROW_ID, LABEL, SCORE, stage.alias("stage"), lit(0).alias("repeat_no")
            )
        )

    tasks = [
        (model_id, task)
        for model_id, spec in specs.items()
        for task in (
            partial(fit_and_score, spec),
            *dataset.fold_tasks(Trial(spec.features, spec.learner)),
        )
    ]
    score_dfs = dataset.run_mixed(
        [(specs[model_id].learner, task) for model_id, task in tasks]
    )
    score_dfs = (
        df.withColumn("model_id", lit(model_id))
        for (model_id, _), df in zip(tasks, score_dfs)
    )
    score_log = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), score_dfs
    ).fillna({"stage": "cv"})
    score_log = score_log.withColumns(
        {"score_id": monotonically_increasing_id(), "scored_at": current_timestamp()}
    )

    write_table(
        read_table(spark, data_dir, PLANET_EXPORT),
        output_dir,
        f"{PLANET_EXPORT.name}.parquet",
    )
    model_runs = write_table(
        _build_model_runs(spark, specs), output_dir, f"{MODEL_RUNS.name}.parquet"
    )
    scores = write_table(
        conform_to_schema(score_log, MODEL_SCORES),
        output_dir,
        f"{MODEL_SCORES.name}.parquet",
    )
    model_columns = ["model_id", "model_family", "feature_set"]
    return join_dimension(scores, model_runs.select(*model_columns), "model_id").select(
        "score_id",
        *model_columns,
        "stage",
        "repeat_no",
        "fold_no",
        ROW_ID,
        LABEL,
        SCORE,
    )


def learning_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    learner: Learner,
    repeats: Iterable[int] = (),
) -> LearningSet:
    """Prepare and split the export into a training dataset that uses the fit cache in ``output_dir``."""
    export_df = read_table(spark, data_dir, PLANET_EXPORT)
    return LearningSet.prepare(
        export_df, learner, repeats, ledger=FitCache.of_output(spark, output_dir)
    )


def read_probe_planets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hand-labelled probe planets with the features required by every boosted variant."""
    return complete_probe_features(read_table(spark, data_dir, PROBE_PLANETS))


def generate_stress_rows(
    spark: SparkSession, n_rows: int, features: tuple[str, ...]
) -> DataFrame:
    """Generate a synthetic stress set for the variant matching ``features``, defaulting to the final variant."""
    variant = next(
        (
            v
            for v in (WIDE_VARIANT, COMPACT_VARIANT)
            if FEATURE_SETS[v.feature_set] == features
        ),
        FINAL_VARIANT,
    )
    return with_encoded_type(
        synthetic.class_controlled(spark, n_rows, variant.stress_profile)
    )


def _build_model_runs(spark: SparkSession, specs: Mapping[int, ModelSpec]) -> DataFrame:
    records = [
        dict(
            asdict(spec),
            model_id=model_id,
            model_family=spec.learner.family,
            params=asdict(spec.learner),
        )
        for model_id, spec in specs.items()
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(MODEL_RUNS.schema))
    )


def _train_variant(
    variant: ModelVariant,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    learner: BoostedTrees,
) -> DataFrame:
    features = FEATURE_SETS[variant.feature_set]
    probe_df = read_probe_planets(spark, data_dir)
    dataset = learning_set(spark, data_dir, output_dir, learner, [LAST_REPEAT])
    output_dir = resolve_output_folder(spark, output_dir)
    stress_df = generate_stress_rows(spark, dataset.n_rows, features)

    trial = Trial(features, learner)
    dataset = dataset.fitted_ahead([trial], [trial])
    classifier, *fold_scores = dataset.run(
        [partial(dataset.fit, features, learner), *dataset.fold_tasks(trial)]
    )
    oof_scores = reduce(DataFrame.unionByName, fold_scores)

    def score_dataset(df: DataFrame, *extra_columns: str) -> DataFrame:
        return materialize(classifier.score(df).select(*extra_columns, LABEL, SCORE))

    tasks = [
        partial(score_dataset, dataset.rows, ROW_ID, IS_TEST),
        partial(score_dataset, probe_df),
        partial(score_dataset, stress_df),
    ]
    final_scores, probe_scores, stress_scores = run_together(spark, tasks, len(tasks))
    scores = reports.union_datasets(
        {
            **reports.split_by_holdout(final_scores),
            reports.OUT_OF_FOLD: oof_scores,
            reports.PROBE: probe_scores,
            reports.STRESS: stress_scores,
        }
    )

    policies = {
        reports.OUT_OF_FOLD: thresholds.standard_policies(variant.full_recall_floor),
        reports.TRAINING: thresholds.standard_policies(
            variant.full_recall_floor, thresholds.TRAINING_PRECISION_TARGET
        ),
    }
    threshold_report = write_table(
        reports.build_threshold_report(scores, policies), output_dir, "thresholds"
    )
    is_oof_best_f1 = (col(reports.DATASET) == reports.OUT_OF_FOLD) & (
        col("policy") == "best_f1"
    )
    threshold = threshold_report.where(is_oof_best_f1).first()[THRESHOLD]

    eval_thresholds = {"default": metrics.DEFAULT_THRESHOLD, "chosen": threshold}
    evaluate_folds = partial(
        curves.rate_predictions,
        metrics.with_prediction(oof_scores, threshold),
        ["fold_no"],
    )
    tasks = [
        lambda: HabitabilityModel(classifier, dataset.fill_values, threshold).save(
            output_dir
        ),
        lambda: write_table(
            reports.metrics_report(scores, eval_thresholds), output_dir, "metrics"
        ),
        lambda: write_table(
            reports.class_report(scores), output_dir, "classification_report"
        ),
        lambda: write_table(
            curves.summarise_folds(evaluate_folds()), output_dir, "fold_summary"
        ),
    ]
    run_together(spark, tasks, len(tasks))

    train_oof_scores = oof_scores.select(
        ROW_ID, LABEL, lit(False).alias(IS_TEST), SCORE
    )
    return metrics.with_prediction(
        train_oof_scores.unionByName(final_scores.where(col(IS_TEST))), threshold
    )
