"""Model validation jobs: cross-validation, feature set comparison and evaluation on external datasets.

Given an output directory, jobs that fit many models store each one in its ``fits`` cache. An interrupted job resumes
by fitting only the missing models, and jobs that share the directory reuse each other's cached fits.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    explode,
    lit,
    rank,
    stddev_pop,
    when,
)

from terrasift.columns import LABEL, N_TREES, ROW_ID, SCORE, THRESHOLD
from terrasift.learning import reports
from terrasift.learning.dataset import Trial
from terrasift.learning.importance import N_SHUFFLES, permutation_importance
from terrasift.learning.learners import BoostedTrees, Learner, RandomForest, ModelSpec
from terrasift.learning.model import Classifier, HabitabilityModel
from terrasift.operators import curves, metrics, synthetic
from terrasift.operators.features import (
    FEATURE_SETS,
    get_feature_columns,
    prepare_features,
)
from terrasift.operators.sampling import (
    LAST_REPEAT,
    N_REPEATS,
    TEST_SHARE,
    stratified_holdout_flag,
)
from terrasift.operators.thresholds import BALANCED_THRESHOLD, SCREENING_THRESHOLD
from terrasift.plans.scoring import fit_and_save_model
from terrasift.plans.training import (
    learning_set,
    read_probe_planets,
    generate_stress_rows,
)
from terrasift.sources.schemas import PLANET_EXPORT
from terrasift.sources.tables import read_table, write_table
from terrasift.workspace import materialize, resolve_output_folder

__all__ = [
    "out_of_fold_scores",
    "cross_val_average_precision",
    "cross_val_f1",
    "cross_validate_models",
    "rate_boosting_rounds",
    "compare_feature_sets",
    "evaluate_probe_set",
    "evaluate_stress_set",
    "evaluate_saved_model",
    "rank_feature_importance",
]

COMPARED_MODELS = {
    "forest": ModelSpec("forest", RandomForest()),
    "wide": ModelSpec("wide", BoostedTrees()),
    "compact": ModelSpec("compact", BoostedTrees()),
}
EVAL_TREE_COUNTS = range(10, 301, 10)

_SPLIT_COLUMNS = ("repeat_no", "fold_no")


def out_of_fold_scores(
    spark: SparkSession,
    data_dir: str,
    learner: Learner = BoostedTrees(),
    feature_set: str = "boosted",
    output_dir: str | None = None,
) -> DataFrame:
    """Compute an out-of-fold score for every training row, for use in threshold tuning.

    Only the last cross-validation repeat is used, so only its folds are fitted.
    """
    dataset = learning_set(spark, data_dir, output_dir, learner, [LAST_REPEAT])
    return dataset.cross_validate(get_feature_columns(feature_set), learner).select(
        ROW_ID, LABEL, "fold_no", SCORE
    )


def cross_val_average_precision(
    spark: SparkSession,
    data_dir: str,
    learner: Learner = BoostedTrees(),
    feature_set: str = "boosted",
    output_dir: str | None = None,
) -> DataFrame:
    """Compute average precision on each of 15 stratified splits to measure a model's stability."""
    dataset = learning_set(spark, data_dir, output_dir, learner, range(N_REPEATS))
    fold_metrics = curves.compute_average_precision(
        dataset.cross_validate(get_feature_columns(feature_set), learner),
        _SPLIT_COLUMNS,
    )
    return _with_mean_and_stddev(fold_metrics, col("average_precision"), "ap")


def cross_val_f1(
    spark: SparkSession,
    data_dir: str,
    learner: Learner = RandomForest(),
    threshold: float = BALANCED_THRESHOLD,
    feature_set: str = "forest",
    output_dir: str | None = None,
) -> DataFrame:
    """Compute confusion counts and F1 at a fixed decision threshold on each of five stratified folds."""
    dataset = learning_set(spark, data_dir, output_dir, learner, [0])
    predictions = metrics.with_prediction(
        dataset.cross_validate(get_feature_columns(feature_set), learner), threshold
    )
    fold_metrics = metrics.binary_metrics(predictions, ["fold_no", THRESHOLD]).drop(
        "precision", "recall"
    )
    return _with_mean_and_stddev(fold_metrics, col("f1"), "f1")


def cross_validate_models(
    spark: SparkSession,
    data_dir: str,
    models: Mapping[str, ModelSpec | Mapping] = COMPARED_MODELS,
    threshold: float = BALANCED_THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Cross-validate named models of any family and feature set on the same 15 splits, and return per-split metrics.

    Each row also includes its model's mean and standard deviation of average precision (over all splits) and of F1
    (over the five folds of the first repeat).
    """
    specs = [ModelSpec.of(model) for model in models.values()]
    if not specs:
        raise ValueError("there are no models to validate")
    dataset = learning_set(
        spark, data_dir, output_dir, specs[0].learner, range(N_REPEATS)
    )
    scores = dataset.cross_validate_all(
        [Trial(spec.features, spec.learner) for spec in specs]
    )
    named_scores = scores.withColumn("model_name", lit(list(models))[col("model_no")])
    fold_metrics = curves.rate_predictions(
        metrics.with_prediction(named_scores, threshold),
        ["model_name", *_SPLIT_COLUMNS],
    ).select(
        "model_name",
        *_SPLIT_COLUMNS,
        "n_rows",
        "n_positive",
        "average_precision",
        THRESHOLD,
        *metrics.CONFUSION_CELLS,
        "f1",
    )
    fold_metrics = _with_mean_and_stddev(
        fold_metrics, col("average_precision"), "ap", "model_name"
    )
    return _with_mean_and_stddev(
        fold_metrics, when(col("repeat_no") == 0, col("f1")), "f1", "model_name"
    )


def rate_boosting_rounds(
    spark: SparkSession,
    data_dir: str,
    learner: BoostedTrees = BoostedTrees(),
    lengths: Sequence[int] = EVAL_TREE_COUNTS,
    feature_set: str = "boosted",
    output_dir: str | None = None,
) -> DataFrame:
    """Compute per-fold average precision for each number of boosting rounds in ``lengths``.

    Fits one model per fold of ``out_of_fold_scores`` with the largest round count, since truncating it is equivalent
    to fitting fewer rounds. ``is_best`` flags the round count with the highest mean, preferring fewer rounds on ties.
    """
    if min(lengths, default=0) < 1:
        raise ValueError("name at least one length, and none below 1")
    dataset = learning_set(spark, data_dir, output_dir, learner, [LAST_REPEAT])
    scores = dataset.cross_validate(
        get_feature_columns(feature_set), learner, lengths
    ).withColumnRenamed(N_TREES, "n_rounds")
    fold_metrics = curves.compute_average_precision(scores, ["fold_no", "n_rounds"])
    is_best = rank().over(Window.orderBy(desc("mean_ap"), "n_rounds")) == 1
    return _with_mean_and_stddev(
        fold_metrics, col("average_precision"), "ap", "n_rounds"
    ).withColumn("is_best", is_best)


def compare_feature_sets(
    spark: SparkSession,
    data_dir: str,
    learner: BoostedTrees = BoostedTrees(),
    output_dir: str | None = None,
) -> DataFrame:
    """Train the same boosted model on each named feature set, and compare the results on a shared holdout set."""
    trials = [Trial(features, learner) for features in FEATURE_SETS.values()]
    dataset = learning_set(spark, data_dir, output_dir, learner).fitted_ahead(
        whole=trials
    )

    def fit_and_score_holdout(features: tuple[str, ...]) -> DataFrame:
        return materialize(
            dataset.fit(features, learner).score(dataset.held_out).select(LABEL, SCORE)
        )

    scores = dataset.run(
        [partial(fit_and_score_holdout, features) for features in FEATURE_SETS.values()]
    )
    predictions = metrics.with_prediction(
        reports.union_datasets(dict(zip(FEATURE_SETS, scores)))
    )
    name = col(reports.DATASET)
    return curves.rate_predictions(predictions, [reports.DATASET]).select(
        name.alias("feature_set"),
        coalesce(
            *(
                when(name == key, len(features))
                for key, features in FEATURE_SETS.items()
            )
        ).alias("n_features"),
        (dataset.n_rows - col("n_rows")).alias("n_train"),
        col("n_rows").alias("n_test"),
        "average_precision",
        *metrics.METRIC_NAMES,
    )


def evaluate_probe_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: BoostedTrees = BoostedTrees(),
    threshold: float = SCREENING_THRESHOLD,
    model_dir: str | None = None,
) -> DataFrame:
    """Score hand-labelled planets from outside the training data, and write their metrics to ``probe_metrics``.

    ``model_dir`` is the output directory of a training job. If omitted, a model is fitted and saved first.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    probe_df = read_probe_planets(spark, data_dir)
    classifier = _classifier(spark, data_dir, output_dir, model_dir, learner)
    scores = classifier.score(probe_df)
    return _report_external_dataset(
        reports.PROBE, scores.select("pl_name", LABEL, SCORE), threshold, output_dir
    )


def evaluate_stress_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: BoostedTrees = BoostedTrees(),
    threshold: float = SCREENING_THRESHOLD,
    model_dir: str | None = None,
) -> DataFrame:
    """Score a synthetic, out-of-distribution dataset the size of the export, and write ``stress_metrics``.

    ``model_dir`` is the output directory of a training job. If omitted, a model is fitted and saved first.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    n_rows = read_table(spark, data_dir, PLANET_EXPORT).count()
    classifier = _classifier(spark, data_dir, output_dir, model_dir, learner)
    scores = classifier.score(generate_stress_rows(spark, n_rows, classifier.features))
    return _report_external_dataset(
        reports.STRESS,
        scores.select(synthetic.SAMPLE_ID, LABEL, SCORE),
        threshold,
        output_dir,
    )


def evaluate_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: BoostedTrees = BoostedTrees(),
    threshold: float = SCREENING_THRESHOLD,
    model_dir: str | None = None,
) -> DataFrame:
    """Evaluate a saved model on the holdout, probe and stress sets without refitting it.

    ``model_dir`` is the output directory of a training job on the same export, and is not modified. If omitted, a
    model is fitted and saved first.
    """
    export_df = read_table(spark, data_dir, PLANET_EXPORT)
    probe_df = read_probe_planets(spark, data_dir)
    model = _load_or_fit_model(
        spark, data_dir, resolve_output_folder(spark, output_dir), model_dir, learner
    )
    eval_sets = {
        "test": prepare_features(
            export_df.where(stratified_holdout_flag(export_df)), model.fill_values
        ),
        reports.PROBE: probe_df,
        reports.STRESS: generate_stress_rows(
            spark, export_df.count(), model.classifier.features
        ),
    }
    scores = materialize(
        reports.union_datasets(
            {name: model.classifier.score(df) for name, df in eval_sets.items()}
        )
    )
    metrics_df = curves.rate_predictions(
        metrics.with_prediction(scores, threshold), [reports.DATASET]
    )
    eval_set_names_df = spark.range(1).select(
        explode(lit(list(eval_sets))).alias(reports.DATASET)
    )
    return (
        eval_set_names_df.join(metrics_df, reports.DATASET, "left")
        .fillna(0)
        .select(
            col(reports.DATASET).alias("eval_set"),
            "n_rows",
            "n_positive",
            lit(float(threshold)).alias(THRESHOLD),
            *metrics.CONFUSION_CELLS,
            *metrics.METRIC_NAMES,
            "average_precision",
        )
    )


def rank_feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: BoostedTrees = BoostedTrees(),
    n_shuffles: int = N_SHUFFLES,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank a saved model's features by permutation importance, measured as the drop in holdout average precision.

    ``model_dir`` is the output directory of a training or search job on the same export, and is not modified. If
    omitted, a model is fitted and saved first.
    """
    export_df = read_table(spark, data_dir, PLANET_EXPORT)
    model = _load_or_fit_model(
        spark, data_dir, resolve_output_folder(spark, output_dir), model_dir, learner
    )
    holdout_df = prepare_features(
        export_df.where(stratified_holdout_flag(export_df)), model.fill_values
    )
    return permutation_importance(model.classifier, holdout_df, n_shuffles)


def _classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    model_dir: str | None,
    learner: BoostedTrees,
) -> Classifier:
    """Like ``_load_or_fit_model``, but return only the classifier and skip reloading a newly fitted model."""
    if model_dir is None:
        return fit_and_save_model(
            read_table(spark, data_dir, PLANET_EXPORT), learner, output_dir, TEST_SHARE
        )
    return HabitabilityModel.load(spark, model_dir).classifier


def _load_or_fit_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    model_dir: str | None,
    learner: BoostedTrees,
) -> HabitabilityModel:
    """Load the model from ``model_dir`` if given; otherwise fit a 13-feature model on the training set and save it."""
    if model_dir is None:
        fit_and_save_model(
            read_table(spark, data_dir, PLANET_EXPORT), learner, output_dir, TEST_SHARE
        )
    return HabitabilityModel.load(spark, model_dir or output_dir)


def _report_external_dataset(
    name: str, scores: DataFrame, threshold: float, output_dir: str
) -> DataFrame:
    predictions = write_table(
        metrics.with_prediction(scores, threshold), output_dir, f"{name}_scores"
    )
    write_table(curves.rate_predictions(predictions), output_dir, f"{name}_metrics")
    return predictions


def _with_mean_and_stddev(
    fold_metrics: DataFrame, metric: Column, name: str, *groups: str
) -> DataFrame:
    """Add the per-group mean and population standard deviation of ``metric``. Expects one row per fold."""
    group_window = Window.partitionBy(*groups)
    return fold_metrics.withColumns(
        {
            f"mean_{name}": avg(metric).over(group_window),
            f"std_{name}": stddev_pop(metric).over(group_window),
        }
    )
