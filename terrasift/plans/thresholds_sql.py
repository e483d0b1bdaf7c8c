"""DuckDB reference queries for the ``thresholds`` jobs."""

from terrasift.plans.evaluation_sql import (
    CONFUSION_METRICS,
    FOLD_KEYS,
    RUN_KEYS,
    VALID_SCORES,
    CV_SCORES,
    precision_recall_curve_sql,
)

_PR_CURVES = precision_recall_curve_sql(VALID_SCORES, RUN_KEYS)
_CURVE_POINT_COLUMNS = 'threshold, tp, fp, "precision", recall'
_F1 = '2 * "precision" * recall / ("precision" + recall + 1e-9)'


def _build_argmax_clause(objective: str, group_keys: str = RUN_KEYS) -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY {group_keys} ORDER BY {objective} DESC, threshold) = 1"


def _build_best_f1_sql(scores_sql: str, group_keys: str) -> str:
    return f"(SELECT *, {_F1} AS f1 FROM {precision_recall_curve_sql(scores_sql, group_keys)} {_build_argmax_clause('f1', group_keys)})"


def _build_holdout_metrics_sql(thresholds_sql: str, group_column: str) -> str:
    return f"""
    SELECT model_id, {group_column}, threshold, {CONFUSION_METRICS}
    FROM (
        SELECT model_id, {group_column}, threshold, pt_habitable, (score >= threshold)::INT AS predicted
        FROM {VALID_SCORES} JOIN {thresholds_sql} USING (model_id) WHERE stage = 'test'
    )
    GROUP BY model_id, {group_column}, threshold"""


BEST_F1_THRESHOLDS = f"FROM {_build_best_f1_sql(VALID_SCORES, RUN_KEYS)}"

MIN_PRECISION_THRESHOLDS = f"""
SELECT {RUN_KEYS}, if(stage = 'train', 0.85, 0.8)::DOUBLE AS target_precision, {_CURVE_POINT_COLUMNS}
FROM {_PR_CURVES} WHERE "precision" >= target_precision {_build_argmax_clause("recall")}
"""

MIN_RECALL_THRESHOLDS = (
    f"""FROM {_PR_CURVES} WHERE recall >= 0.9 {_build_argmax_clause('"precision"')}"""
)

FULL_RECALL_THRESHOLDS = f"""
WITH points AS (FROM {_PR_CURVES} WHERE recall = 1 {_build_argmax_clause('"precision"')}),
    attempts AS (SELECT *, unnest([0.3, 0.6])::DOUBLE AS precision_floor FROM points)
SELECT {RUN_KEYS}, precision_floor, true AS reachable, {_CURVE_POINT_COLUMNS} FROM attempts WHERE "precision" >= precision_floor
UNION ALL BY NAME SELECT {RUN_KEYS}, precision_floor, false AS reachable FROM attempts WHERE "precision" < precision_floor
"""

MAX_RECALL_THRESHOLDS = f"FROM {_PR_CURVES} {_build_argmax_clause('recall')}"

_LAST_REPEAT = f"(FROM {CV_SCORES} QUALIFY repeat_no = max(repeat_no) OVER (PARTITION BY model_id))"
_TUNING_ROWS = f"(SELECT *, stage AS tuned_on FROM (FROM {VALID_SCORES} WHERE stage = 'train' UNION ALL FROM {_LAST_REPEAT}))"
TUNED_THRESHOLD_METRICS = _build_holdout_metrics_sql(
    _build_best_f1_sql(_TUNING_ROWS, "model_id, tuned_on"), "tuned_on"
)

# Policy name -> (objective to maximise, constraint on the precision-recall curve points).
_POLICIES = {
    "best_f1": (_F1, "true"),
    "min_precision": ("recall", '"precision" >= 0.8'),
    "min_recall": ('"precision"', "recall >= 0.9"),
    "full_recall": ('"precision"', 'recall = 1 AND "precision" >= 0.3'),
    "max_recall": ("recall", "true"),
}
_POLICY_THRESHOLDS = " UNION ALL ".join(
    f"""SELECT model_id, '{name}' AS policy, threshold FROM {precision_recall_curve_sql(_LAST_REPEAT, "model_id")}
    WHERE {constraint} {_build_argmax_clause(objective, "model_id")}"""
    for name, (objective, constraint) in _POLICIES.items()
)
POLICY_METRICS = _build_holdout_metrics_sql(f"({_POLICY_THRESHOLDS})", "policy")

THRESHOLD_FOLD_STATS = f"""
SELECT model_id, count(*) AS n_folds, min(threshold) AS min_threshold, max(threshold) AS max_threshold,
    avg(threshold) AS mean_threshold, stddev_pop(threshold) AS std_threshold
FROM {_build_best_f1_sql(CV_SCORES, FOLD_KEYS)} WHERE tp > 0 GROUP BY model_id
"""
