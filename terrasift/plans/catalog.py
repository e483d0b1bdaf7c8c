"""Profiling, deduplication and validation of the raw catalogue and the host lookup before enrichment."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    count_distinct,
    count_if,
    isnull,
    lit,
    size,
    when,
)

from terrasift.columns import STAR_CLASS
from terrasift.functions.numeric import finite, nan_to_null
from terrasift.operators import profiling, sketches
from terrasift.operators.cleaning import deduplicate_with_counts, nullify_non_finite
from terrasift.operators.enrichment import with_star_class
from terrasift.operators.joins import join_null_safe
from terrasift.operators.ordering import get_top_rows
from terrasift.sources.schemas import HOST_SPECTYPES, PLANET_CATALOG
from terrasift.sources.tables import read_table, write_table
from terrasift.workspace import resolve_output_folder

__all__ = [
    "profile_catalog_columns",
    "preview_catalog",
    "approx_catalog_profile",
    "drop_duplicate_rows",
    "classify_spectral_types",
    "lookup_conflicts",
    "validate_catalog",
]

PREVIEW_COLUMNS = (
    "pl_name",
    "hostname",
    "discoverymethod",
    "st_spectype",
    "pl_rade",
    "pl_bmasse",
)
# Measurements that must be positive and finite for the physics formulas to be valid.
POSITIVE_MEASURES = (
    "pl_rade",
    "pl_bmasse",
    "pl_dens",
    "pl_orbsmax",
    "pl_insol",
    "pl_eqt",
)
RADIUS_QUANTILES = {"radius_p05": 0.05, "radius_p50": 0.5, "radius_p95": 0.95}


def profile_catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalogue column's data type and counts of present and missing values."""
    return profiling.profile_columns(read_table(spark, data_dir, PLANET_CATALOG))


def preview_catalog(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` catalogue rows in a deterministic order, independent of file layout."""
    catalog = nullify_non_finite(
        read_table(spark, data_dir, PLANET_CATALOG).select(*PREVIEW_COLUMNS)
    )
    return get_top_rows(
        catalog, [asc_nulls_last(name) for name in PREVIEW_COLUMNS], count
    )


def approx_catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct planet and host counts and radius quantiles per discovery method with single-pass sketches."""
    aggregates = {
        "n_rows": sketches.exact_count(lit(1)),
        "approx_planets": sketches.distinct_count(col("pl_name")),
        "approx_hosts": sketches.distinct_count(col("hostname")),
        "radii": sketches.quantiles(
            finite(col("pl_rade")), list(RADIUS_QUANTILES.values())
        ),
    }
    profile = sketches.estimate(
        read_table(spark, data_dir, PLANET_CATALOG), ["discoverymethod"], aggregates
    )
    return profile.withColumns(
        {name: col("radii")[i] for i, name in enumerate(RADIUS_QUANTILES)}
    ).drop("radii")


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalogue on all columns and add each row's occurrence count. NaN is treated as null."""
    return deduplicate_with_counts(
        nullify_non_finite(read_table(spark, data_dir, PLANET_CATALOG))
    )


def classify_spectral_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct spectral type string to its star class, with its row count in each table."""
    catalog_types = read_table(spark, data_dir, PLANET_CATALOG).select(
        "st_spectype", lit(True).alias("in_catalog")
    )
    lookup_types = read_table(spark, data_dir, HOST_SPECTYPES).select(
        "st_spectype", lit(False).alias("in_catalog")
    )
    return (
        catalog_types.unionByName(lookup_types)
        .groupBy("st_spectype")
        .agg(
            count_if("in_catalog").alias("n_catalog"),
            count_if(~col("in_catalog")).alias("n_lookup"),
        )
        .transform(with_star_class)
        .select("st_spectype", "st_spectype_group", STAR_CLASS, "n_catalog", "n_lookup")
    )


def lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts with multiple spectral types in the lookup, and count the planets affected by the join fan-out."""
    conflicts = (
        deduplicate_with_counts(read_table(spark, data_dir, HOST_SPECTYPES))
        .transform(with_star_class)
        .groupBy("hostname")
        .agg(
            F.sum("n_copies").alias("n_lookup_rows"),
            F.count("*").alias("n_types"),
            # There are at most nine classes, so use collect_set to avoid the extra shuffle of a distinct count.
            size(collect_set(STAR_CLASS)).cast("bigint").alias("n_classes"),
        )
        .where(col("n_types") > 1)
    )
    missing_spectype_counts = (
        read_table(spark, data_dir, PLANET_CATALOG)
        .where(col("st_spectype").isNull())
        .groupBy("hostname")
        .agg(count_distinct("pl_name").alias("n_planets_affected"))
    )
    return join_null_safe(
        conflicts, missing_spectype_counts, ["hostname"], "left"
    ).fillna(0, ["n_planets_affected"])


def validate_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rows with a missing identifier or a physically invalid value, and count failures per check.

    A single pass writes every row, unchanged and with the names of its failed checks, to either
    ``validated_catalog/outcome=clean`` or ``validated_catalog/outcome=quarantine``. Null and NaN numeric values
    are treated as missing and do not fail any check.
    """
    eccentricity = nan_to_null(col("pl_orbeccen"))
    failure_conditions = {
        **{f"{name}_null": isnull(name) for name in ("hostname", "discoverymethod")},
        **{
            f"{name}_range": (col(name) <= 0) | (col(name) == math.inf)
            for name in POSITIVE_MEASURES
        },
        "pl_orbeccen_range": (eccentricity < 0) | (eccentricity >= 1),
    }
    validated = (
        read_table(spark, data_dir, PLANET_CATALOG, keep_extra=True)
        .transform(profiling.with_failed_checks, failure_conditions)
        .withColumn(
            "outcome",
            when(size(profiling.FAILED_CHECKS) == 0, "clean").otherwise("quarantine"),
        )
    )
    written = write_table(
        validated,
        resolve_output_folder(spark, output_dir),
        "validated_catalog",
        partition_by="outcome",
    )
    quarantined = written.where(col("outcome") == "quarantine")
    summary = profiling.summarise_failed_checks(
        quarantined, list(failure_conditions), "pl_name"
    )
    return summary.withColumnRenamed("n_keys", "n_planets")
