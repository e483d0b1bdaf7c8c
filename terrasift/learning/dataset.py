"""Labelled training data that is prepared once and shared by all model fits in a job."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from terrasift.columns import IS_TEST, LABEL, N_TREES, ROW_ID, SCORE
from terrasift.concurrency import run_together
from terrasift.functions.randomness import DEFAULT_SEED
from terrasift.learning import histograms
from terrasift.learning.learners import (
    BoostedTrees,
    Learner,
    RandomForest,
    get_fit_partition_count,
)
from terrasift.learning.ledger import FitCache
from terrasift.learning.model import Classifier
from terrasift.operators import sampling
from terrasift.operators.features import FillValues, prepare_features
from terrasift.session import tuned_for_many_jobs
from terrasift.workspace import materialize

Result = TypeVar("Result")

# This many concurrent boosted fits saturate Spark's single scheduler thread.
MAX_CONCURRENT_FITS = 16


class Trial(NamedTuple):
    """A model to validate. If ``lengths`` is set, fit once with the largest tree count and score at each count."""

    features: Sequence[str]
    learner: Learner
    lengths: Sequence[int] = ()


def group_trials_by_shared_fit(trials: Sequence[Trial]) -> list[dict[int, Trial]]:
    """Group forests that differ only in depth; other trials get their own group. Each group maps index to trial."""
    groups: dict[_FitSpec | int, dict[int, Trial]] = {}
    for index, trial in enumerate(trials):
        group_key = _FitSpec.of(
            trial._replace(learner=replace(trial.learner, max_depth=0))
        )
        groups.setdefault(
            group_key if isinstance(trial.learner, RandomForest) else index, {}
        )[index] = trial
    return list(groups.values())


class _FitSpec(NamedTuple):
    """A model to fit on the training rows. ``left_out`` is the ``(repeat, fold)`` to exclude, if any."""

    features: tuple[str, ...]
    learner: Learner
    left_out: tuple[int, int] | None

    @classmethod
    def of(cls, trial: Trial, left_out: tuple[int, int] | None = None) -> _FitSpec:
        max_trees = max(trial.lengths, default=trial.learner.n_estimators)
        return cls(
            tuple(trial.features),
            replace(trial.learner, n_estimators=max_trees),
            left_out,
        )


@dataclass(frozen=True)
class LearningSet:
    """Prepared features with a holdout flag and, for training rows, a fold assignment for each of ``repeats``.

    If ``ledger`` is set, each fit is cached as it finishes, and cached fits are reused.
    """

    rows: DataFrame
    fill_values: FillValues
    n_rows: int
    n_partitions: int
    repeats: tuple[int, ...]
    seed: int
    ledger: FitCache | None = None
    ready: Mapping[_FitSpec, Classifier] = field(default_factory=dict)

    @classmethod
    def prepare(
        cls,
        planets: DataFrame,
        learner: Learner,
        repeats: Iterable[int] = (),
        test_share: float = sampling.TEST_SHARE,
        seed: int = DEFAULT_SEED,
        store: Callable[[DataFrame], DataFrame] = materialize,
        ledger: FitCache | None = None,
    ) -> LearningSet:
        """Prepare and split labelled ``planets`` with a unique ``row_id``, and persist the result with ``store``."""
        repeats = tuple(repeats)

        def build_split_columns() -> list[Column]:
            held_out = (
                sampling.stratified_holdout_flag(planets, share=test_share, seed=seed)
                if test_share
                else lit(False)
            )
            return [
                held_out,
                *(
                    sampling.stratified_fold_numbers(
                        planets.where(~held_out), repeats, seed=seed
                    )
                    if repeats
                    else []
                ),
            ]

        steps = [partial(FillValues.fit, planets), build_split_columns, planets.count]
        fill_values, (is_test, *folds), n_rows = run_together(
            planets.sparkSession, steps, len(steps)
        )
        prepared_df = (
            prepare_features(planets, fill_values)
            .withColumn(IS_TEST, is_test)
            .withColumns(
                {
                    _fold_column(repeat): when(~col(IS_TEST), fold)
                    for repeat, fold in zip(repeats, folds)
                }
            )
        )
        return cls(
            store(prepared_df),
            fill_values,
            n_rows,
            get_fit_partition_count(learner, n_rows),
            repeats,
            seed,
            ledger,
        )

    @property
    def training(self) -> DataFrame:
        return self.rows.where(~col(IS_TEST))

    @property
    def held_out(self) -> DataFrame:
        return self.rows.where(col(IS_TEST))

    @property
    def fits_at_once(self) -> int:
        """The number of fits the cluster can run concurrently. This affects run time only, not results."""
        capacity = (
            4
            * self.rows.sparkSession.sparkContext.defaultParallelism
            // self.n_partitions
        )
        min_concurrency = (
            histograms.MAX_CONCURRENT_STEPS if histograms.is_large(self.n_rows) else 1
        )
        return min(max(capacity, min_concurrency), MAX_CONCURRENT_FITS)

    def fit(self, features: Sequence[str], learner: Learner) -> Classifier:
        """Fit on all training rows."""
        return self._classifier(_FitSpec.of(Trial(features, learner)))

    def fitted_ahead(
        self, by_fold: Sequence[Trial] = (), whole: Sequence[Trial] = ()
    ) -> LearningSet:
        """Return this dataset with boosted models pre-fitted: ``by_fold`` per fold, ``whole`` on all training rows.

        Only applies to large datasets. The fits share Spark jobs, which affects run time only, not results.
        """
        if not histograms.is_large(self.n_rows):
            return self
        requested = [
            *map(_FitSpec.of, whole),
            *(
                _FitSpec.of(trial, split)
                for trial in by_fold
                for split in self._splits()
            ),
        ]
        pending = [
            fit
            for fit in dict.fromkeys(requested)
            if isinstance(fit.learner, BoostedTrees) and fit not in self.ready
        ]
        fitted = dict(self.ready)
        for start in range(0, len(pending), MAX_CONCURRENT_FITS):
            batch = pending[start : start + MAX_CONCURRENT_FITS]
            fits = {
                fit: (self._rows_of(fit), fit.features, fit.learner) for fit in batch
            }
            fitted |= Classifier.boost_together(fits, self.seed, self.ledger)
        return replace(self, ready=fitted)

    def fold_tasks(self, trial: Trial) -> list[Callable[[], DataFrame]]:
        """Return one task per repeat and fold for ``run``. Each scores its fold with a model fitted on the others."""
        return [
            partial(self._score_fold, trial, repeat, fold)
            for repeat, fold in self._splits()
        ]

    def cross_validate_all(self, trials: Sequence[Trial]) -> DataFrame:
        """Cross-validate several models. The ``model_no`` column holds each model's index in ``trials``."""
        dataset = self.fitted_ahead(trials)
        tasks = [
            (group[min(group)].learner, partial(dataset._score_group, group, *split))
            for group in group_trials_by_shared_fit(trials)
            for split in self._splits()
        ]
        return reduce(DataFrame.unionByName, chain(*self.run_mixed(tasks)))

    def cross_validate(
        self, features: Sequence[str], learner: Learner, lengths: Sequence[int] = ()
    ) -> DataFrame:
        """Return the out-of-fold ``score`` and ``fold_no`` per training row, ``repeat_no`` and ``n_estimators``."""
        trial = Trial(features, learner, lengths)
        return reduce(
            DataFrame.unionByName,
            self.run(self.fitted_ahead([trial]).fold_tasks(trial)),
        )

    def run(self, tasks: Sequence[Callable[[], Result]]) -> list[Result]:
        """Run model-fitting tasks, concurrently if a single fit would leave cores idle. Any failure stops all tasks."""
        with tuned_for_many_jobs(self.rows.sparkSession):
            return run_together(self.rows.sparkSession, tasks, self.fits_at_once)

    def run_mixed(
        self, fits: Sequence[tuple[Learner, Callable[[], Result]]]
    ) -> list[Result]:
        """Run a mix of boosting and forest tasks. Boosting leaves most cores idle, so some forests run concurrently."""
        boosted_tasks = [
            task for learner, task in fits if isinstance(learner, BoostedTrees)
        ]
        forest_tasks = [
            task for learner, task in fits if not isinstance(learner, BoostedTrees)
        ]
        if not (boosted_tasks and forest_tasks):
            return self.run(boosted_tasks or forest_tasks)
        spark = self.rows.sparkSession
        runners = [
            partial(self.run, boosted_tasks),
            partial(run_together, spark, forest_tasks, max(self.fits_at_once // 8, 1)),
        ]
        results = dict(
            zip(
                boosted_tasks + forest_tasks,
                chain(*run_together(spark, runners, min(self.fits_at_once, 2))),
            )
        )
        return [results[task] for _, task in fits]

    def _splits(self) -> list[tuple[int, int]]:
        return [
            (repeat, fold)
            for repeat in self.repeats
            for fold in range(sampling.N_FOLDS)
        ]

    def _rows_of(self, fit: _FitSpec) -> DataFrame:
        if fit.left_out is None:
            return self.training
        repeat, fold = fit.left_out
        return self.training.where(col(_fold_column(repeat)) != fold)

    def _classifier(self, fit: _FitSpec) -> Classifier:
        if fit in self.ready:
            return self.ready[fit]
        return Classifier.fit(
            self._rows_of(fit), fit.features, fit.learner, self.seed, self.ledger
        )

    def _score_group(
        self, trials: Mapping[int, Trial], repeat: int, fold: int
    ) -> list[DataFrame]:
        """Score a fold for each trial in a group from ``group_trials_by_shared_fit``, adding ``model_no``.

        On large datasets, the forest is fitted only once for all depths.
        """
        dataset, fits_by_depth = self, {
            trial.learner.max_depth: _FitSpec.of(trial, (repeat, fold))
            for trial in trials.values()
        }
        if len(fits_by_depth) > 1 and histograms.is_large(self.n_rows):
            features, learner, _ = deepest = fits_by_depth[max(fits_by_depth)]
            classifiers = Classifier.fit_depths(
                self._rows_of(deepest),
                features,
                learner,
                list(fits_by_depth),
                self.seed,
                self.ledger,
            )
            dataset = replace(
                self,
                ready={
                    fits_by_depth[depth]: classifier
                    for depth, classifier in classifiers.items()
                },
            )
        return [
            dataset._score_fold(trial, repeat, fold).withColumn("model_no", lit(index))
            for index, trial in trials.items()
        ]

    def _score_fold(self, trial: Trial, repeat: int, fold: int) -> DataFrame:
        in_fold = col(_fold_column(repeat)) == fold
        tree_counts = trial.lengths or [trial.learner.n_estimators]
        classifier = self._classifier(_FitSpec.of(trial, (repeat, fold)))
        scores_df = classifier.score_stages(
            self.training.where(in_fold).select(ROW_ID, LABEL, *trial.features),
            tree_counts,
        )
        split_columns = lit(repeat).alias("repeat_no"), lit(fold).alias("fold_no")
        return materialize(
            scores_df.select(ROW_ID, LABEL, *split_columns, N_TREES, SCORE)
        )


def _fold_column(repeat: int) -> str:
    return f"fold_in_repeat_{repeat}"
