"""Tests for threshold and evaluation jobs against hand-computed results on small score logs."""

import math

import pytest

from terrasift.plans import evaluation, thresholds
from terrasift.sources.schemas import MODEL_RUNS, MODEL_SCORES, PLANET_EXPORT
from tests.helpers import assert_same_rows, collect_tuples, write_rows

# (model, stage, repeat, fold, positive scores, negative scores). Row IDs are assigned per entry, positives first.
SCORE_LOG = [
    (1, "train", 0, None, [0.9, 0.8], [0.1]),
    (1, "cv", 0, 0, [0.7], [0.2, None]),
    # Thresholds 0.9 and 0.3 tie with an F1 of 2/3.
    (1, "cv", 1, 0, [0.9, 0.3], [0.6, 0.5, 0.1]),
    (1, "test", 0, None, [0.85, 0.3], [0.4, 0.2, math.nan]),
    (2, "cv", 0, 0, [0.2], [0.6]),
    (2, "cv", 0, 1, [], [0.4]),
]


@pytest.fixture(scope="module")
def assert_result(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("worked_scores")
    scores = [
        dict(
            model_id=model_id,
            stage=stage,
            repeat_no=repeat,
            fold_no=fold,
            row_id=row_id,
            pt_habitable=label,
            score=score,
        )
        for model_id, stage, repeat, fold, positives, negatives in SCORE_LOG
        for row_id, (label, score) in enumerate(
            [*((1, value) for value in positives), *((0, value) for value in negatives)]
        )
    ]
    write_rows(
        input_dir,
        MODEL_SCORES,
        [{"score_id": score_id, **row} for score_id, row in enumerate(scores)],
    )
    models = [
        {
            "model_id": model_id,
            "search_name": "trial",
            "params": {"max_depth": model_id},
        }
        for model_id in (1, 2, 3)
    ]
    write_rows(input_dir, MODEL_RUNS, models)
    write_rows(
        input_dir,
        PLANET_EXPORT,
        [
            {"row_id": row_id, "st_spectype_group_en": star_class}
            for row_id, star_class in enumerate("GMG")
        ],
    )

    def assert_job_output(job, columns, expected, where="true"):
        assert_same_rows(
            collect_tuples(
                job(spark, str(input_dir)).where(where).select(*columns.split())
            ),
            expected,
        )

    return assert_job_output


def test_full_recall_threshold_is_lowest_positive_score_if_precision_floor_is_met(
    assert_result,
):
    columns = "precision_floor reachable threshold tp fp precision recall"
    expected = [
        (0.3, True, 0.3, 2, 2, 0.5, 1),
        (0.6, False, None, None, None, None, None),
    ]
    assert_result(thresholds.threshold_full_recall, columns, expected, "repeat_no = 1")


def test_max_recall_threshold_is_lowest_score(assert_result):
    expected = [
        (1, 0, 0.2, 1, 1, 0.5),
        (1, 1, 0.1, 2, 3, 0.4),
        (2, 0, 0.2, 1, 2, 1 / 3),
    ]
    columns = "model_id repeat_no threshold tp fp precision"
    assert_result(thresholds.threshold_max_recall, columns, expected, "stage = 'cv'")


def test_tuning_uses_last_repeat_and_breaks_ties_by_lowest_threshold(assert_result):
    expected = [(1, "cv", 0.3, 2, 1, 0, 1, 0.8), (1, "train", 0.8, 1, 0, 1, 2, 2 / 3)]
    assert_result(
        thresholds.evaluate_tuned_threshold,
        "model_id tuned_on threshold tp fp fn tn f1",
        expected,
    )


def test_threshold_policies_are_evaluated_on_holdout_set(assert_result):
    expected = [
        ("best_f1", 0.3, 2, 1),
        ("min_precision", 0.9, 0, 0),
        ("min_recall", 0.3, 2, 1),
        ("full_recall", 0.3, 2, 1),
        ("max_recall", 0.1, 2, 2),
    ]
    assert_result(
        thresholds.compare_threshold_policies, "policy threshold tp fp", expected
    )


def test_stability_counts_only_folds_with_positives(assert_result):
    columns = (
        "model_id n_folds min_threshold max_threshold mean_threshold std_threshold"
    )
    assert_result(
        thresholds.threshold_stability,
        columns,
        [(1, 2, 0.3, 0.7, 0.5, 0.2), (2, 1, 0.2, 0.2, 0.2, 0)],
    )


def test_fold_summary_is_unweighted(assert_result):
    expected = [(1, 2, 0.875, 0.125, 0.7, 0.3), (2, 2, 0.25, 0.25, 0, 0)]
    assert_result(
        evaluation.fold_score_summary,
        "model_id n_folds mean_ap std_ap mean_f1 std_f1",
        expected,
    )


def test_candidate_without_scores_ranks_last(assert_result):
    expected = [(1, 2, 0.875, 1, True), (2, 2, 0.25, 2, False), (3, 0, None, 3, False)]
    assert_result(
        evaluation.select_best_candidate,
        "max_depth n_folds mean_ap place is_best",
        expected,
    )


def test_latest_score_is_selected_by_repeat_then_retry(assert_result):
    expected = [(1, 0, 1, 0.9), (1, 1, 1, 0.3), (2, 0, 0, 0.4), (2, 1, 0, 0.6)]
    assert_result(
        evaluation.last_repeat_scores,
        "model_id row_id repeat_no score",
        expected,
        "row_id < 2",
    )


def test_metrics_by_star_class_include_rows_missing_from_export(assert_result):
    expected = [("G", 1, 0, 0, 1, 1), ("M", 0, 0, 1, 0, 0), (None, 0, 0, 0, 1, 0)]
    assert_result(
        evaluation.metrics_by_star_class,
        "st_spectype_group_en tp fp fn tn f1",
        expected,
    )
