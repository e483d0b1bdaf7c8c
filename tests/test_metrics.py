"""Tests for precision-recall curves, threshold policies, reports and correlations against known values."""

import math

import numpy as np
import pandas as pd
import pytest

from terrasift.operators import curves, metrics, thresholds
from terrasift.operators.correlation import pairwise_correlations
from tests.helpers import assert_same_rows, frame, session_settings, collect_tuples

SCORE_SCHEMA = "pt_habitable int, score double"


@pytest.fixture
def scores(spark):
    return frame(spark, SCORE_SCHEMA, [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)])


def test_precision_recall_curve_and_average_precision(scores):
    curve = curves.precision_recall_curve(scores)
    assert_same_rows(
        collect_tuples(curve.select("threshold", "precision", "recall")),
        [(0.1, 1 / 2, 1), (0.35, 2 / 3, 1), (0.4, 1 / 2, 1 / 2), (0.8, 1, 1 / 2)],
    )
    assert_same_rows(collect_tuples(curves.average_precision(curve)), [(4, 2, 5 / 6)])


def test_each_policy_selects_expected_threshold(scores):
    expected = [
        (thresholds.best_f1(), 0.35),
        (thresholds.min_precision(0.8), 0.8),
        (thresholds.min_precision(0.5), 0.1),
        (thresholds.min_recall(0.9), 0.35),
        (thresholds.full_recall(0.6), 0.35),
        (thresholds.full_recall(0.7), None),
        (thresholds.max_recall(), 0.1),
    ]
    selected = curves.precision_recall_curve(scores).agg(
        *(policy["threshold"] for policy, _ in expected)
    )
    assert collect_tuples(selected) == [tuple(threshold for _, threshold in expected)]


def test_unreachable_target_returns_no_rows(scores):
    assert thresholds.apply_policy(
        curves.precision_recall_curve(scores), [], thresholds.full_recall(0.7)
    ).isEmpty()


def test_score_equal_to_threshold_predicts_positive(scores):
    result = curves.rate_predictions(metrics.with_prediction(scores, 0.35)).first()
    assert (result.tp, result.fp, result.fn, result.tn, result.f1) == (2, 1, 0, 1, 0.8)


def test_report_omits_class_absent_from_labels_and_predictions(spark):
    report = metrics.classification_report(
        metrics.with_prediction(frame(spark, SCORE_SCHEMA, [(0, 0.1), (0, 0.2)]))
    )
    assert collect_tuples(report) == [
        ("0", 1, 1, 1, 2),
        ("accuracy", None, None, 1, 2),
        ("macro avg", 1, 1, 1, 2),
        ("weighted avg", 1, 1, 1, 2),
    ]


def test_correlations_use_pairwise_complete_rows_and_are_numerically_stable(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=900)
    pdf = pd.DataFrame(
        {
            "x": x,
            "far": 1e9 + x + rng.normal(size=900),
            "gappy": np.where(x > 0, x**2, math.nan),
            "flat_where_gappy": np.where(x > 0, 0.1, x),
            "absent": math.nan,
        }
    )
    df = spark.createDataFrame(pdf.assign(name="text", flag=True)).repartition(3)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}
    ):
        actual = pairwise_correlations(df).toPandas().set_index(["col_a", "col_b"])
    expected = pdf.assign(far=pdf.far - 1e9).corr()
    assert len(actual) == 25
    assert math.isnan(actual.correlation["gappy", "flat_where_gappy"])
    for (a, b), row in actual.iterrows():
        assert row.n_pairs == (pdf[a].notna() & pdf[b].notna()).sum()
        assert row.correlation == pytest.approx(expected[a][b], abs=1e-7, nan_ok=True)
