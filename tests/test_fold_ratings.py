"""Validation jobs sort only the scores that affect their metrics. Uses synthetic scores."""

from types import SimpleNamespace

import pytest

from terrasift.operators import curves
from terrasift.plans import validation
from terrasift.workspace import materialize

# Each group of 100 scores has two positives, ranked first and third.
EXPECTED_AP = (1 + 2 / 3) / 2


@pytest.fixture
def sorted_scores(spark, monkeypatch, large_table_plans):
    """Stub the fold scores and record the number of distinct scores passed to each precision-recall curve."""
    group_exprs = [
        "id % 2 AS fold_no",
        "id DIV 2 % 2 AS repeat_no",
        "id DIV 2 % 2 + 1 AS n_estimators",
    ]
    score_label_exprs = [
        "id DIV 4 / 100 AS score",
        "int(id DIV 4 IN (97, 99)) AS pt_habitable",
    ]
    scores_df = materialize(
        spark.range(400).selectExpr(*group_exprs, *score_label_exprs)
    )
    original_curve = curves.precision_recall_curve
    distinct_counts = []

    def spy_curve(df, group_cols):
        distinct_counts.append(df.select("score").distinct().count())
        return original_curve(df, group_cols)

    monkeypatch.setattr(
        validation,
        "learning_set",
        lambda *_: SimpleNamespace(cross_validate=lambda *_: scores_df),
    )
    monkeypatch.setattr(curves, "precision_recall_curve", spy_curve)
    return distinct_counts


def test_cross_validation_metrics_sort_only_top_scores(spark, sorted_scores):
    metrics = validation.cross_val_average_precision(spark, "unread").toPandas()
    assert metrics.average_precision.tolist() == pytest.approx([EXPECTED_AP] * 4)
    assert set(metrics.n_rows) == {100} and sorted_scores == [4]


def test_boosting_round_metrics_sort_only_top_scores(spark, sorted_scores):
    metrics = validation.rate_boosting_rounds(
        spark, "unread", lengths=[1, 2]
    ).toPandas()
    assert metrics.average_precision.tolist() == pytest.approx([EXPECTED_AP] * 4)
    assert metrics.n_rounds[metrics.is_best].tolist() == [1, 1] and sorted_scores == [4]
