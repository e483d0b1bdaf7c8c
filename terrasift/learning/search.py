"""Grid search by cross-validated average precision.

Candidates that differ only in tree count share their fits: the largest ensemble is trained, and the others are
evaluated on its first trees. For boosting, this gives exactly the same models as separate fits. For random forests, it
is statistically equivalent because the trees are independent. On large datasets, forests that differ only in depth
also share their fits: each shallower forest is exactly the deepest one truncated to that depth.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, fields, replace
from functools import partial
from itertools import product
from typing import NamedTuple, get_type_hints

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from terrasift.columns import N_TREES
from terrasift.learning.dataset import LearningSet, Trial, group_trials_by_shared_fit
from terrasift.learning.learners import Learner
from terrasift.learning.model import Classifier
from terrasift.operators import curves, metrics
from terrasift.sources.stores import AppendTable
from terrasift.workspace import scratch_scope

Grid = Mapping[str, Sequence]

# Default hyperparameter grids for each search.
FOREST_GRID: Grid = {
    "n_estimators": (200, 300, 400, 500, 600),
    "max_depth": (5, 10, 15),
    "min_samples_leaf": (1, 2, 5),
    "max_features": ("sqrt", "log2", "0.5"),
    "criterion": ("gini", "entropy"),
    "min_impurity_decrease": (0.0, 0.001),
}
SHALLOW_FOREST_GRID: Grid = {
    "n_estimators": (300, 400, 500, 600, 800),
    "max_depth": (3, 5, 7, 10),
    "min_samples_leaf": (2, 5, 10, 20),
    "max_features": ("sqrt", "log2", "0.5"),
    "criterion": ("gini", "entropy"),
    "min_impurity_decrease": (0.0, 0.001, 0.005),
}
BOOSTED_GRID: Grid = {
    "n_estimators": (300, 600),
    "max_depth": (3, 5, 7),
    "learning_rate": (0.05, 0.1),
    "subsample": (0.8, 1.0),
    "feature_share": (0.5, 0.8),
    "min_split_gain": (0.0, 0.1),
    "min_leaf_weight": (1.0, 5.0, 10.0),
    "positive_weight": (10.0, 30.0, 50.0),
}

# Evaluate trials in batches and discard the fold scores after each batch to keep scratch space bounded.
TRIALS_PER_BATCH = 4
_ARROW_TYPES = {int: pa.int32(), float: pa.float64(), str: pa.string()}


class Rating(NamedTuple):
    """Cross-validation metrics: average precision over all splits, and F1 over the folds of the first repeat."""

    n_splits: int
    mean_ap: float
    std_ap: float
    mean_f1: float
    std_f1: float


class Outcome(NamedTuple):
    ratings: dict[Learner, Rating]
    best: Learner
    classifier: Classifier


def expand_grid(
    learner_cls: type[Learner], grid: Grid, n_partitions: int | None = None
) -> list[Learner]:
    """Return a learner per grid combination. Omitted hyperparameters use defaults; unknown ones raise ``ValueError``."""
    param_types = _get_hyperparameter_types(learner_cls)
    unknown_params = sorted(set(grid) - set(param_types))
    if unknown_params:
        raise ValueError(
            f"{learner_cls.__name__} has no setting {', '.join(unknown_params)}; it has {', '.join(param_types)}"
        )
    distinct_values = [
        dict.fromkeys(map(param_types[name], values)) for name, values in grid.items()
    ]
    return [
        learner_cls(**dict(zip(grid, values)), n_partitions=n_partitions)
        for values in product(*distinct_values)
    ]


def run_grid_search(
    data: LearningSet,
    features: Sequence[str],
    candidates: Sequence[Learner],
    threshold: float,
    progress: AppendTable,
) -> Outcome:
    """Cross-validate every candidate on the same splits, computing F1 at ``threshold``, and refit the best one.

    Each batch's metrics are appended to ``progress``, and candidates already recorded there are not evaluated again.
    """
    trials = _merge_into_trials(features, candidates)
    # If only the tree count varies, the best model is a prefix of the same refit, which need not wait for the metrics.
    if len(trials) == 1:
        data = data.fitted_ahead(
            _get_pending_trials(
                features, candidates, _load_saved_metrics(progress, candidates[0])
            ),
            trials,
        )
    early_refit = (
        [partial(data.fit, features, trials[0].learner)] if len(trials) == 1 else []
    )
    cv_metrics, *refit = data.run(
        [
            partial(_rate_all, data, features, candidates, threshold, progress),
            *early_refit,
        ]
    )
    best = max(candidates, key=lambda candidate: cv_metrics[candidate].mean_ap)
    return Outcome(
        cv_metrics,
        best,
        refit[0].first_trees(best.n_estimators) if refit else data.fit(features, best),
    )


def build_metrics_table(
    spark: SparkSession, cv_metrics: Mapping[Learner, Rating]
) -> DataFrame:
    """Return one row per candidate, with its hyperparameters followed by its metrics."""
    column_types = {
        **_get_hyperparameter_types(type(next(iter(cv_metrics)))),
        **get_type_hints(Rating),
    }
    schema = pa.schema(
        {name: _ARROW_TYPES[python_type] for name, python_type in column_types.items()}
    )
    rows = [
        {**asdict(learner), **learner_metrics._asdict()}
        for learner, learner_metrics in cv_metrics.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def _get_hyperparameter_types(learner_cls: type[Learner]) -> dict[str, type]:
    """Return the name and type of each hyperparameter that a grid can vary."""
    hints = get_type_hints(learner_cls)
    return {
        field.name: hints[field.name]
        for field in fields(learner_cls)
        if not field.kw_only
    }


def _merge_into_trials(
    features: Sequence[str], candidates: Sequence[Learner]
) -> list[Trial]:
    """Return one trial for each group of candidates that differ only in ``n_estimators``."""
    groups: dict[Learner, list[int]] = {}
    for candidate in candidates:
        groups.setdefault(replace(candidate, n_estimators=0), []).append(
            candidate.n_estimators
        )
    return [
        Trial(features, replace(learner, n_estimators=max(tree_counts)), tree_counts)
        for learner, tree_counts in groups.items()
    ]


def _get_pending_trials(
    features: Sequence[str],
    candidates: Sequence[Learner],
    cv_metrics: Mapping[Learner, Rating],
) -> list[Trial]:
    return _merge_into_trials(
        features, [candidate for candidate in candidates if candidate not in cv_metrics]
    )


def _rate_all(
    data: LearningSet,
    features: Sequence[str],
    candidates: Sequence[Learner],
    threshold: float,
    progress: AppendTable,
) -> dict[Learner, Rating]:
    spark = data.rows.sparkSession
    cv_metrics = _load_saved_metrics(progress, candidates[0])
    pending = [
        trial
        for group in group_trials_by_shared_fit(
            _get_pending_trials(features, candidates, cv_metrics)
        )
        for trial in group.values()
    ]
    for start in range(0, len(pending), TRIALS_PER_BATCH):
        with scratch_scope(spark):
            batch_metrics = _evaluate_batch(
                data, pending[start : start + TRIALS_PER_BATCH], threshold
            )
        progress.append(build_metrics_table(spark, batch_metrics), len(cv_metrics))
        cv_metrics |= batch_metrics
    return {candidate: cv_metrics[candidate] for candidate in candidates}


def _load_saved_metrics(
    progress: AppendTable, base_learner: Learner
) -> dict[Learner, Rating]:
    rows = progress.read().collect() if progress.committed() else []
    param_types = _get_hyperparameter_types(type(base_learner))
    return {
        replace(base_learner, **dict(zip(param_types, row))): Rating(
            *row[len(param_types) :]
        )
        for row in rows
    }


def _evaluate_batch(
    data: LearningSet, trials: Sequence[Trial], threshold: float
) -> dict[Learner, Rating]:
    candidate_cols = ["model_no", N_TREES]
    predictions_df = metrics.with_prediction(data.cross_validate_all(trials), threshold)
    summary_rows = (
        curves.rate_predictions(
            predictions_df, [*candidate_cols, "repeat_no", "fold_no"]
        )
        .withColumn("f1", when(col("repeat_no") == data.repeats[0], col("f1")))
        .transform(curves.summarise_folds, candidate_cols)
        .collect()
    )
    return {
        replace(trials[model_no].learner, n_estimators=n_trees): Rating(*values)
        for model_no, n_trees, *values in summary_rows
    }
