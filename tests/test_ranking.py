"""Tests that large-scale evaluation limits the scores it sorts and runs in parallel, using synthetic data."""

import pytest

from terrasift.learning.importance import with_permuted_rows
from terrasift.operators import curves
from terrasift.workspace import materialize
from tests.helpers import assert_same_rows, collect_tuples


@pytest.mark.usefixtures("large_table_plans")
def test_scores_below_lowest_positive_collapse_without_changing_average_precision(
    spark, monkeypatch
):
    columns = ["nullif(id % 3, 0) AS part", "id % 100 / 99 AS score"]
    label = "int(id % 3 < 2 AND id % 100 >= 90 AND hash(id) % 2 = 0) AS pt_habitable"
    scores = materialize(spark.range(900).selectExpr(*columns, label))
    curve_fn = curves.precision_recall_curve
    point_counts = []
    expected = collect_tuples(
        curves.average_precision(curve_fn(scores, ["part"]), ["part"])
    )

    def spy_on_curve(df, group_cols):
        point_counts.append(df.select(*group_cols, "score").distinct().count())
        return curve_fn(df, group_cols)

    monkeypatch.setattr(curves, "precision_recall_curve", spy_on_curve)
    assert_same_rows(
        collect_tuples(curves.compute_average_precision(scores, ["part"])), expected
    )
    assert len(expected) == 3 and point_counts[0] <= 11 + 11 + 1


def test_permuted_rows_span_all_partitions_even_for_small_input(spark):
    paired = with_permuted_rows(spark.range(0, 400, 1, 1).selectExpr("id AS row_id"), 2)
    assert paired.selectExpr("spark_partition_id()").distinct().count() == 8
