"""DuckDB reference query for the output of the ``monitoring`` stream once all input is processed."""

from terrasift.plans.evaluation_sql import CONFUSION_METRICS, DECISIONS

DAILY_METRICS = f"""
SELECT model_id, stage, make_timestamp(epoch_us(scored_at))::DATE AS scored_day,
    count(*) - count(score) AS n_failed, {CONFUSION_METRICS}
FROM {DECISIONS} GROUP BY model_id, stage, scored_day
"""
