"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id

from terrasift.operators import enrichment, sketches
from terrasift.operators.joins import join_lookup
from terrasift.plans import enrichment as enrichment_jobs
from terrasift.plans import (
    catalog,
    evaluation,
    features,
    habitability,
    ingestion,
    sampling,
)
from terrasift.sizing import is_broadcastable
from terrasift.sources.landed_csv import LandedCsv, read_lines
from terrasift.sources.schemas import CATALOG_CSV_LINES, PLANET_CATALOG
from terrasift.workspace import materialize


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.usefixtures("large_table_plans")
@pytest.mark.parametrize(
    "job",
    [
        evaluation.fold_score_summary,
        habitability.habitable_shortlist,
        ingestion.compare_old_export,
    ],
)
def test_large_table_plans_avoid_broadcasts_cross_joins_and_python_udfs(
    spark, sample_dir, job
):
    assert not re.search(
        "Broadcast|Cartesian|Python", get_final_plan(job(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "job", [sampling.stratified_split, sampling.repeated_stratified_kfold]
)
def test_stratified_splits_do_not_shuffle(spark, sample_dir, job):
    assert "Exchange" not in get_final_plan(job(spark, sample_dir))


@pytest.mark.parametrize(
    ("text_length", "is_broadcast"), [(10, True), (100_000, False)]
)
def test_lookup_is_broadcast_only_if_small_when_uncompressed(
    spark, text_length, is_broadcast
):
    lookup = materialize(
        spark.range(1000).withColumn("text", repeat(lit("x"), text_length))
    )
    assert is_broadcastable(lookup)
    assert (
        "Broadcast" in get_final_plan(join_lookup(spark.range(3), lookup, ["id"]))
    ) == is_broadcast


def test_report_scan_prunes_unused_columns(spark, sample_dir):
    plan = get_final_plan(enrichment_jobs.classify_rocky_planets(spark, sample_dir))
    assert (
        "ReadSchema: struct<pl_name:string,pl_rade:double,pl_bmasse:double,pl_dens:double>"
        in plan
    )


def test_stage_filter_is_pushed_down_to_scan(spark, sample_dir):
    assert "EqualTo(stage,cv)" in get_final_plan(
        evaluation.last_repeat_scores(spark, sample_dir)
    )


@pytest.mark.usefixtures("large_table_plans")
def test_partitioned_curve_scans_scores_once_and_reuses_exchange(spark, sample_dir):
    plan = get_final_plan(evaluation.average_precision(spark, sample_dir))
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_top_n_applies_partial_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_final_plan(habitability.top_similarity_per_class(spark, sample_dir)),
    )


def test_label_filter_does_not_duplicate_derived_expressions(spark, sample_dir):
    derived = enrichment.derive_columns(
        spark.read.parquet(f"{sample_dir}/planet_catalog.parquet"), {"M": 0.02}
    )
    assert get_final_plan(derived.where("pt_habitable = 1")).count(
        "SQRT"
    ) == get_final_plan(derived).count("SQRT")


@pytest.mark.parametrize(
    "job", [catalog.approx_catalog_profile, features.approx_class_medians]
)
def test_sketches_merge_in_two_stages_without_coalescing_scan(spark, sample_dir, job):
    plan = get_final_plan(job(spark, sample_dir))
    assert "Coalesce" not in plan and plan.count("Exchange hashpartitioning") == 2


def test_sketches_preserve_scan_parallelism_and_error_bounds(spark):
    df = spark.range(0, 400_000, 1, 40).select(
        col("id").cast("double"), spark_partition_id().alias("task")
    )
    aggregations = {
        "tasks": sketches.distinct_count(col("task")),
        "median": sketches.quantiles(col("id"), 0.5),
    }
    assert sketches.estimate(df, [], aggregations).first() == (
        40,
        pytest.approx(200_000, abs=400),
    )


def test_csv_load_parses_each_line_once(spark, sample_dir):
    plan = get_final_plan(
        LandedCsv(
            read_lines(spark, sample_dir, CATALOG_CSV_LINES), PLANET_CATALOG
        ).parsed()
    )
    assert plan.count("Join") == plan.count("Generate inline") == 1


def test_report_scans_catalog_once_and_excludes_citation_column_from_shuffle(
    spark, sample_dir, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        enrichment,
        "materialize",
        lambda df: plans.append(get_final_plan(df)) or materialize(df),
    )
    habitability.habitability_funnel(spark, sample_dir)
    (shuffle,) = re.findall("Exchange hashpartitioning.*pl_rade.*", plans[0])
    assert "_digest" in shuffle and "disc_refname" not in shuffle
    assert len(re.findall(r"FileScan parquet \[pl_name", plans[0])) == 1
