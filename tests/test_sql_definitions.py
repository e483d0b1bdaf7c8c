"""Every job with an exact result matches its SQL definition under both small-table and large-table plans."""

import pytest

from terrasift.plans import (
    catalog,
    catalog_sql,
    enrichment,
    enrichment_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    habitability,
    habitability_sql,
    ingestion,
    ingestion_sql,
    reporting,
    reporting_sql,
    revisions,
    revisions_sql,
    sampling,
    sampling_sql,
    thresholds,
    thresholds_sql,
)
from terrasift.streaming import ingestion as streamed_ingestion
from terrasift.streaming import monitoring as streamed_monitoring
from terrasift.streaming import monitoring_sql as streamed_monitoring_sql
from terrasift.streaming import revisions as streamed_revisions
from terrasift.streaming import revisions_sql as streamed_revisions_sql
from tests.helpers import assert_matches_sql

SQL_BY_JOB = {
    habitability.habitable_shortlist: habitability_sql.HABITABLE_SHORTLIST,
    habitability.habitability_funnel: habitability_sql.HABITABILITY_FUNNEL,
    habitability.near_miss_planets: habitability_sql.NEAR_MISSES,
    habitability.fill_coverage_report: habitability_sql.IMPUTATION_COVERAGE,
    habitability.host_system_summary: habitability_sql.HOST_SYSTEMS,
    habitability.top_similarity_per_class: habitability_sql.MOST_EARTH_LIKE_PER_CLASS,
    enrichment.enrich_catalog: enrichment_sql.ENRICHED_CATALOG,
    enrichment.export_enriched_csv: enrichment_sql.EXPORTED_LEARNING_COLUMNS,
    enrichment.build_learning_export: enrichment_sql.LEARNING_EXPORT,
    enrichment.backfill_spectral_type: enrichment_sql.BACKFILLED_SPECTRAL_TYPES,
    enrichment.fill_luminosity_by_class: enrichment_sql.FILLED_LUMINOSITIES,
    enrichment.complete_orbit: enrichment_sql.COMPLETED_ORBITS,
    enrichment.complete_bulk_properties: enrichment_sql.COMPLETED_BULK_PROPERTIES,
    enrichment.classify_rocky_planets: enrichment_sql.PLANET_TYPES,
    enrichment.earth_similarity_components: enrichment_sql.SIMILARITY_COMPONENTS,
    catalog.profile_catalog_columns: catalog_sql.COLUMN_PROFILE,
    catalog.preview_catalog: catalog_sql.FIRST_ROWS,
    catalog.drop_duplicate_rows: catalog_sql.DISTINCT_ROWS,
    catalog.classify_spectral_types: catalog_sql.SPECTRAL_TYPE_CLASSES,
    catalog.lookup_conflicts: catalog_sql.LOOKUP_CONFLICTS,
    catalog.validate_catalog: catalog_sql.FAILED_CHECKS,
    revisions.upsert_catalog_revisions: revisions_sql.REVISED_CATALOG,
    revisions.refresh_enriched_catalog: revisions_sql.HABITABILITY_CHANGES,
    ingestion.ingest_catalog_csv: ingestion_sql.CATALOG_RECORDS,
    ingestion.load_csv_inferred_types: ingestion_sql.TYPED_CELLS,
    ingestion.rejected_catalog_lines: ingestion_sql.REJECTED_LINES,
    ingestion.infer_csv_schema: ingestion_sql.INFERRED_COLUMN_TYPES,
    ingestion.compare_old_export: ingestion_sql.PLANET_CHANGES,
    reporting.load_report_table: reporting_sql.LINE_COUNTS_BY_OUTCOME,
    reporting.publish_fact_view: reporting_sql.FACT_VIEW_ROWS,
    reporting.download_to_fact_view: reporting_sql.ENRICHED_FACT_VIEW_ROWS,
    reporting.fact_not_null_checks: reporting_sql.NOT_NULL_RESULTS,
    reporting.fact_method_rollup: reporting_sql.METHOD_ROLLUP,
    features.build_feature_table: features_sql.FEATURE_TABLE,
    features.prepare_feature_sets: features_sql.FOREST_FLAGS_SET,
    features.imputation_medians: features_sql.IMPUTATION_VALUES,
    features.impute_catalog_from_export: features_sql.IMPUTED_CATALOG,
    features.check_feature_drift: features_sql.FEATURE_DRIFT,
    features.correlation_matrix: features_sql.CORRELATIONS,
    features.label_value_counts: features_sql.VALUE_COUNTS,
    features.top_similarity: features_sql.MOST_EARTH_LIKE,
    features.audit_export_labels: features_sql.LABEL_MISMATCHES,
    sampling.class_weights: sampling_sql.CLASS_WEIGHTS,
    evaluation.apply_threshold: evaluation_sql.THRESHOLDED_SCORES,
    evaluation.binary_metrics: evaluation_sql.BINARY_METRICS,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.precision_recall_curve: evaluation_sql.PRECISION_RECALL_CURVES,
    evaluation.average_precision: evaluation_sql.AVERAGE_PRECISIONS,
    evaluation.fold_score_summary: evaluation_sql.CV_FOLD_SUMMARIES,
    evaluation.select_best_candidate: evaluation_sql.RANKED_CANDIDATES,
    evaluation.last_repeat_scores: evaluation_sql.LAST_REPEAT_SCORES,
    evaluation.metrics_by_star_class: evaluation_sql.METRICS_BY_STAR_CLASS,
    thresholds.threshold_best_f1: thresholds_sql.BEST_F1_THRESHOLDS,
    thresholds.threshold_min_precision: thresholds_sql.MIN_PRECISION_THRESHOLDS,
    thresholds.threshold_min_recall: thresholds_sql.MIN_RECALL_THRESHOLDS,
    thresholds.threshold_full_recall: thresholds_sql.FULL_RECALL_THRESHOLDS,
    thresholds.threshold_max_recall: thresholds_sql.MAX_RECALL_THRESHOLDS,
    thresholds.evaluate_tuned_threshold: thresholds_sql.TUNED_THRESHOLD_METRICS,
    thresholds.compare_threshold_policies: thresholds_sql.POLICY_METRICS,
    thresholds.threshold_stability: thresholds_sql.THRESHOLD_FOLD_STATS,
    streamed_ingestion.stream_ingest_catalog_csv: ingestion_sql.CATALOG_RECORDS,
    streamed_monitoring.stream_daily_metrics: streamed_monitoring_sql.DAILY_METRICS,
    streamed_revisions.stream_distinct_revisions: streamed_revisions_sql.REVISION_HISTORY,
    streamed_revisions.stream_latest_revisions: streamed_revisions_sql.LATEST_REVISIONS,
    streamed_revisions.stream_not_null_checks: streamed_revisions_sql.DAILY_NOT_NULL_RESULTS,
    streamed_revisions.stream_enrich_revisions: streamed_revisions_sql.ENRICHED_REVISIONS,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_job_matches_sql_on_sample_tables(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), SQL_BY_JOB[job], sample_dir)


@parametrize_jobs
@pytest.mark.usefixtures("large_table_plans")
def test_job_matches_sql_on_edge_case_tables(spark, awkward_dir, job):
    assert_matches_sql(job(spark, awkward_dir), SQL_BY_JOB[job], awkward_dir)
