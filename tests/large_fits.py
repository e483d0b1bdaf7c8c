"""Synthetic labelled data for exercising the large-table training path."""

from terrasift.learning import histograms
from terrasift.workspace import materialize

FEATURES = ["x", "y", "steps"]


def make_large_dataset(spark, monkeypatch, n_rows=2003):
    """Build a dataset that is treated as large. The label is a noisy function of ``x`` and ``y``; ``x`` has nulls."""
    monkeypatch.setattr(histograms, "MIN_ROWS", 0)
    columns = [
        "if(id % 11 = 0, NULL, sin(id)) AS x",
        "hash(id) / 2e9 AS y",
        "id % 7 AS steps",
    ]
    label = "int(sin(id) + hash(id) / 2e9 > 0.9 OR hash(id, 1) % 5 = 0) AS pt_habitable"
    return materialize(
        spark.range(0, n_rows, 1, 2).selectExpr("id AS row_id", *columns, label)
    )


def collect_ordered_scores(scored_df):
    return (
        scored_df.select("row_id", "score")
        .toPandas()
        .sort_values("row_id")
        .score.tolist()
    )
