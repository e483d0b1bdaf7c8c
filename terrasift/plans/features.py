"""Feature preparation and exploratory analysis for the labelled export used in model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc_nulls_last

from terrasift.columns import LABEL, ROW_ID, STAR_CLASS
from terrasift.functions import habitability
from terrasift.functions.reshape import explode_records, record
from terrasift.operators import enrichment, profiling, sketches
from terrasift.operators.cleaning import nullify_non_finite
from terrasift.operators.correlation import pairwise_correlations
from terrasift.operators.drift import compare_distributions
from terrasift.operators.features import (
    ECCENTRICITY,
    FEATURE_SETS,
    CLASS_IMPUTED_COLUMNS,
    LOG_LUMINOSITY,
    STAR_MEASURES,
    FillValues,
    prepare_features,
)
from terrasift.operators.ordering import get_top_rows
from terrasift.plans.enrichment import enriched_planets
from terrasift.sources.schemas import PLANET_CATALOG, PLANET_EXPORT
from terrasift.sources.tables import read_table, write_table
from terrasift.workspace import resolve_output_folder

__all__ = [
    "build_feature_table",
    "prepare_feature_sets",
    "imputation_medians",
    "approx_class_medians",
    "impute_catalog_from_export",
    "check_feature_drift",
    "correlation_matrix",
    "label_value_counts",
    "top_similarity",
    "audit_export_labels",
]

CATEGORICAL_COLUMNS = (LABEL, "eau_possible", "pl_type", STAR_CLASS)
CORRELATED_COLUMNS = (*FEATURE_SETS["wide"], LABEL)
PRE_IMPUTATION_FEATURES = tuple(
    LOG_LUMINOSITY if name == "st_lum_calc" else name
    for name in FEATURE_SETS["boosted"]
)
CANDIDATE_FEATURE_SETS = ("physical", "forest", "physical_flags", "forest_flags")


def build_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag and impute the export's missing values and encode the planet type. Overwrites the ``features`` table."""
    features_df = prepare_features(read_table(spark, data_dir, PLANET_EXPORT))
    return write_table(
        features_df, resolve_output_folder(spark, output_dir), "features"
    )


def prepare_feature_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = "forest_flags",
) -> DataFrame:
    """Prepare the four candidate feature sets for exploration, and return the one called ``name``.

    The sets overlap, so they are stored in one table, ``candidate_features``; use ``read_candidate_feature_set``
    to read one by name. The returned set's column types and non-null counts are written to ``<name>_profile``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    features_df = prepare_features(read_table(spark, data_dir, PLANET_EXPORT))
    write_table(
        features_df.select(ROW_ID, *FEATURE_SETS["forest_flags"]),
        output_dir,
        "candidate_features",
    )
    feature_set_df = read_candidate_feature_set(spark, output_dir, name)
    write_table(
        profiling.profile_columns(feature_set_df.drop(ROW_ID)),
        output_dir,
        f"{name}_profile",
    )
    return feature_set_df


def read_candidate_feature_set(
    spark: SparkSession, output_dir: str, name: str
) -> DataFrame:
    """Read a feature set written by ``prepare_feature_sets``.

    Rows with a null ``sim_earth`` are dropped for ``forest_flags`` only.
    """
    if name not in CANDIDATE_FEATURE_SETS:
        raise ValueError(
            f"unknown candidate set {name!r}; choose from {', '.join(CANDIDATE_FEATURE_SETS)}"
        )
    features_df = spark.read.parquet(f"{output_dir}/candidate_features").select(
        ROW_ID, *FEATURE_SETS[name]
    )
    return (
        features_df.where(col("sim_earth").isNotNull())
        if name == "forest_flags"
        else features_df
    )


def imputation_medians(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the exact imputation value per star class and column. Overwrites the ``fill_values`` table."""
    fill_values = FillValues.fit(read_table(spark, data_dir, PLANET_EXPORT))
    return write_table(
        fill_values.to_table(), resolve_output_folder(spark, output_dir), "fill_values"
    ).drop("table_median")


def approx_class_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the star class medians in a single pass that shuffles only sketches."""
    stars_df = nullify_non_finite(
        read_table(spark, data_dir, PLANET_EXPORT).select(
            STAR_CLASS, *CLASS_IMPUTED_COLUMNS
        )
    )
    counts = {
        f"n_{name}": sketches.exact_count(col(name)) for name in CLASS_IMPUTED_COLUMNS
    }
    medians = {
        name: sketches.quantiles(col(name), 0.5) for name in CLASS_IMPUTED_COLUMNS
    }
    column_stats = (
        record(column_name=name, n_known=col(f"n_{name}"), approx_median=col(name))
        for name in medians
    )
    return sketches.estimate(stars_df, [STAR_CLASS], counts | medians).select(
        STAR_CLASS, explode_records(column_stats)
    )


def impute_catalog_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing catalogue values with the export's medians, so new planets never affect the statistics."""
    fill_values = FillValues.fit(read_table(spark, data_dir, PLANET_EXPORT))
    catalog_df = enrichment.with_star_class(read_table(spark, data_dir, PLANET_CATALOG))
    return fill_values.apply(catalog_df).select(
        "pl_name", STAR_CLASS, ECCENTRICITY, *STAR_MEASURES
    )


def check_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the export and the enriched catalogue, as a check before model scoring.

    Features are compared before median imputation, so changes in null rates are detected too.
    """
    catalog_df = enriched_planets(spark, data_dir, carry=[ECCENTRICITY, *STAR_MEASURES])
    export_df = read_table(spark, data_dir, PLANET_EXPORT)
    return compare_distributions(
        export_df, catalog_df, PRE_IMPUTATION_FEATURES, ("export", "catalog")
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the 17 prepared features and the label, using pairwise-complete rows."""
    return pairwise_correlations(
        prepare_features(read_table(spark, data_dir, PLANET_EXPORT)), CORRELATED_COLUMNS
    )


def label_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for the label and the other categorical columns to show class imbalance."""
    return profiling.value_counts(
        read_table(spark, data_dir, PLANET_EXPORT), CATEGORICAL_COLUMNS
    )


def top_similarity(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the top ``count`` export rows by Earth similarity."""
    export_df = read_table(spark, data_dir, PLANET_EXPORT).select(
        ROW_ID, "pl_name", "sim_earth", LABEL
    )
    return get_top_rows(
        nullify_non_finite(export_df),
        [desc_nulls_last("sim_earth"), asc(ROW_ID)],
        count,
    )


def audit_export_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return export rows whose stored label disagrees with the habitability rule, with the first failed condition."""
    export_df = enrichment.with_atmosphere(
        nullify_non_finite(read_table(spark, data_dir, PLANET_EXPORT))
    )
    return export_df.select(
        ROW_ID,
        "pl_name",
        LABEL,
        habitability.habitable_flag().alias("rule_label"),
        habitability.first_failed_condition().alias("first_failed"),
        "atm_survival_score",
    ).where(col(LABEL) != col("rule_label"))
