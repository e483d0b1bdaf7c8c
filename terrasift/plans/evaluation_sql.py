"""DuckDB reference queries for the ``evaluation`` jobs, plus shared SQL fragments over the score log."""

RUN_KEYS = "model_id, stage, repeat_no"
FOLD_KEYS = "model_id, repeat_no, fold_no"

VALID_SCORES = "(FROM model_scores WHERE NOT isnan(score))"
CV_SCORES = f"(FROM {VALID_SCORES} WHERE stage = 'cv')"

DECISIONS = """(
    SELECT *, (score >= threshold)::INT AS predicted FROM (
        SELECT s.* REPLACE (if(isnan(score), NULL, score) AS score),
            if(NOT isnan(r.threshold), r.threshold, 0.5) AS threshold
        FROM model_scores s LEFT JOIN model_runs r USING (model_id)
    )
)"""
_PREDICTIONS = f"(FROM {DECISIONS} WHERE score NOT NULL)"

CONFUSION_METRICS = """
    count(*) FILTER (pt_habitable = 1 AND predicted = 1) AS tp, count(*) FILTER (pt_habitable < predicted) AS fp,
    count(*) FILTER (pt_habitable > predicted) AS fn, count(*) FILTER (pt_habitable = 0 AND predicted = 0) AS tn,
    if(tp = 0, 0, tp / (tp + fp)) AS "precision", if(tp = 0, 0, tp / (tp + fn)) AS recall,
    if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
"""


def precision_recall_curve_sql(scores_sql: str, group_keys: str) -> str:
    """Build a subquery that computes the precision-recall curve of each group."""
    return f"""(
        SELECT DISTINCT {group_keys}, score AS threshold,
            sum(pt_habitable) OVER from_top::BIGINT AS tp, sum(1 - pt_habitable) OVER from_top::BIGINT AS fp,
            tp / (tp + fp) AS "precision",
            coalesce(tp / nullif(sum(pt_habitable) OVER (PARTITION BY {group_keys}), 0), 1) AS recall
        FROM {scores_sql} WINDOW from_top AS (PARTITION BY {group_keys} ORDER BY score DESC)
    )"""


def _average_precision_sql(scores_sql: str, group_keys: str) -> str:
    return f"""(
        SELECT {group_keys}, count(*) AS n_rows, count(*) FILTER (pt_habitable = 1) AS n_positive,
            coalesce(avg(precision_here) FILTER (pt_habitable = 1), 0) AS average_precision
        FROM (SELECT *, avg(pt_habitable) OVER (PARTITION BY {group_keys} ORDER BY score DESC) AS precision_here
            FROM {scores_sql})
        GROUP BY {group_keys}
    )"""


THRESHOLDED_SCORES = (
    f"SELECT score_id, model_id, row_id, score, threshold, predicted FROM {DECISIONS}"
)

BINARY_METRICS = f"SELECT {RUN_KEYS}, threshold, {CONFUSION_METRICS} FROM {_PREDICTIONS} GROUP BY {RUN_KEYS}, threshold"

CLASSIFICATION_REPORT = f"""
WITH one_class_positive AS (
    SELECT {RUN_KEYS}, '1' AS entry, pt_habitable, predicted FROM {_PREDICTIONS}
    UNION ALL SELECT {RUN_KEYS}, '0', 1 - pt_habitable, 1 - predicted FROM {_PREDICTIONS}
), classes AS (
    SELECT {RUN_KEYS}, entry, {CONFUSION_METRICS}, tp + fn AS support
    FROM one_class_positive GROUP BY {RUN_KEYS}, entry HAVING tp + fp + fn > 0
)
SELECT {RUN_KEYS}, entry, "precision", recall, f1, support FROM classes
UNION ALL SELECT {RUN_KEYS}, 'accuracy', NULL, NULL, sum(tp) / sum(support), sum(support)::BIGINT FROM classes GROUP BY {RUN_KEYS}
UNION ALL SELECT {RUN_KEYS}, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
    FROM classes GROUP BY {RUN_KEYS}
UNION ALL SELECT {RUN_KEYS}, 'weighted avg', wavg("precision", support), wavg(recall, support), wavg(f1, support),
    sum(support)::BIGINT FROM classes GROUP BY {RUN_KEYS}
"""

PRECISION_RECALL_CURVES = f"FROM {precision_recall_curve_sql(VALID_SCORES, RUN_KEYS)}"

AVERAGE_PRECISIONS = f"FROM {_average_precision_sql(VALID_SCORES, RUN_KEYS)}"

CV_FOLD_SUMMARIES = f"""
SELECT model_id, count(f1) AS n_folds, avg(average_precision) AS mean_ap, stddev_pop(average_precision) AS std_ap,
    avg(f1) AS mean_f1, stddev_pop(f1) AS std_f1
FROM (
    FROM {_average_precision_sql(CV_SCORES, FOLD_KEYS)}
    UNION ALL BY NAME SELECT {FOLD_KEYS}, {CONFUSION_METRICS} FROM {_PREDICTIONS} WHERE stage = 'cv' GROUP BY {FOLD_KEYS}
)
GROUP BY model_id
"""

RANKED_CANDIDATES = f"""
SELECT *, row_number() OVER (PARTITION BY search_name ORDER BY round(mean_ap, 9) DESC NULLS LAST, model_id)::INT
    AS place, place = 1 AND mean_ap NOT NULL AS is_best
FROM (
    SELECT search_name, model_id, params.n_estimators, params.max_depth, params.learning_rate,
        count(average_precision) AS n_folds, avg(average_precision) AS mean_ap
    FROM model_runs LEFT JOIN {_average_precision_sql(CV_SCORES, FOLD_KEYS)} USING (model_id)
    WHERE search_name NOT NULL GROUP BY ALL
)
"""

LAST_REPEAT_SCORES = f"""
SELECT model_id, row_id, repeat_no, fold_no, pt_habitable, score FROM {CV_SCORES}
QUALIFY row_number() OVER (PARTITION BY model_id, row_id ORDER BY repeat_no DESC, score_id DESC) = 1
"""

METRICS_BY_STAR_CLASS = f"""
SELECT model_id, st_spectype_group_en, {CONFUSION_METRICS}
FROM {_PREDICTIONS} LEFT JOIN (SELECT row_id, st_spectype_group_en FROM planet_export) USING (row_id)
WHERE stage = 'test' GROUP BY model_id, st_spectype_group_en
"""
