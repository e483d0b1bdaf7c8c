"""Monitoring of deployed models from the stream of their logged scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull

from terrasift.columns import PREDICTED
from terrasift.functions.times import utc_date
from terrasift.operators import metrics
from terrasift.sources.schemas import MODEL_RUNS, MODEL_SCORES
from terrasift.sources.stores import UpsertTable, create_empty_df
from terrasift.sources.tables import read_table
from terrasift.streaming.runner import Pace, run_table_stream
from terrasift.workspace import resolve_output_folder

__all__ = ["stream_daily_metrics"]

_DAILY_GROUP_KEYS = ("model_id", "stage", "scored_day")


def stream_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each model's daily confusion counts, precision, recall, F1 and failure count in ``daily_metrics``.

    Each batch increments the counts only for the models, stages and UTC days it contains, and writes no other rows.
    There is no watermark, so late-arriving scores always count toward the day they were scored.
    """
    models_df = read_table(spark, data_dir, MODEL_RUNS)

    def compute_counts(scores_df: DataFrame) -> DataFrame:
        return (
            metrics.with_model_prediction(
                scores_df.withColumn("scored_day", utc_date(col("scored_at"))),
                models_df,
            )
            .groupBy(*_DAILY_GROUP_KEYS)
            .agg(
                count_if(isnull(PREDICTED)).alias("n_failed"),
                *metrics.confusion_aggregates(),
            )
        )

    path = f"{resolve_output_folder(spark, output_dir)}/daily_metrics"
    table = UpsertTable(
        spark,
        path,
        _aggregate_daily_metrics(
            compute_counts(create_empty_df(spark, MODEL_SCORES.schema))
        ).schema,
        _aggregate_daily_metrics,
    )
    run_table_stream(
        spark,
        data_dir,
        MODEL_SCORES,
        lambda df, batch_id: table.upsert(compute_counts(df), batch_id),
        path,
        pace,
    )
    return table.read()


def _aggregate_daily_metrics(counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_failed", *metrics.CONFUSION_CELLS))
    return metrics.with_classification_metrics(
        counts.groupBy(*_DAILY_GROUP_KEYS).agg(*sums)
    )
