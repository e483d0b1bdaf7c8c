"""Column names shared across jobs."""

ROW_ID = "row_id"
LABEL = "pt_habitable"
STAR_CLASS = "st_spectype_group_en"
SCORE = "score"
THRESHOLD = "threshold"
PREDICTED = "predicted"
IS_TEST = "is_test"
N_TREES = "n_estimators"
