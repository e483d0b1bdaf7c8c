"""The catalogue enrichment job, plus a standalone report for each of its steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from terrasift.columns import LABEL, ROW_ID, STAR_CLASS
from terrasift.functions import physics
from terrasift.functions.numeric import flag
from terrasift.operators import enrichment
from terrasift.operators.cleaning import nullify_non_finite
from terrasift.operators.ordering import with_row_number
from terrasift.sources.csv_export import export_csv
from terrasift.sources.partitioned import PartitionedTable
from terrasift.sources.schemas import HOST_SPECTYPES, PLANET_CATALOG, PLANET_EXPORT
from terrasift.sources.tables import read_table, write_table
from terrasift.workspace import resolve_output_folder, scratch_scope

__all__ = [
    "enrich_catalog",
    "approx_enrich_catalog",
    "export_enriched_csv",
    "build_learning_export",
    "backfill_spectral_type",
    "fill_luminosity_by_class",
    "complete_orbit",
    "complete_bulk_properties",
    "classify_rocky_planets",
    "earth_similarity_components",
]

ORBIT_COLUMNS = ("pl_orbsmax", "pl_insol", "pl_eqt")
LEARNING_COLUMNS = tuple(name for name in PLANET_EXPORT.columns if name != ROW_ID)


def enriched_planets(
    spark: SparkSession,
    data_dir: str,
    carry: Sequence[str] | None = None,
    approximate: bool = False,
) -> DataFrame:
    """Read and enrich the catalogue in ``data_dir``; see ``operators.enrichment.enrich``."""
    catalog_df = read_table(spark, data_dir, PLANET_CATALOG, keep_extra=True)
    return enrichment.enrich(
        catalog_df, read_table(spark, data_dir, HOST_SPECTYPES), carry, approximate
    )


def get_enriched_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return a handle to the enriched catalogue table in ``output_dir``."""
    return PartitionedTable(spark, f"{output_dir}/enriched_catalog", "pl_name")


def enrich_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_partitions: int = 1,
) -> DataFrame:
    """Backfill spectral types, deduplicate, impute missing values, then score and label every planet.

    The output has all catalogue columns followed by the 20 derived ones. Overwrites the ``enriched_catalog`` table.
    Writing more than one partition requires a shuffle, which is otherwise deferred to the table's first refresh.
    """
    with scratch_scope(spark):
        table = get_enriched_table(spark, resolve_output_folder(spark, output_dir))
        return table.replace(enriched_planets(spark, data_dir), n_partitions)


def approx_enrich_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the catalogue using the approximate median luminosity of each star class.

    Results are exact for planets with a measured luminosity.
    """
    return enriched_planets(
        spark, data_dir, carry=["pl_name"], approximate=True
    ).select(
        "pl_name",
        "st_spectype",
        STAR_CLASS,
        "st_lum_lin",
        "pl_type",
        "st_lum_lin_calc",
        *(f"{name}_calc" for name in ORBIT_COLUMNS),
        "sim_earth",
        LABEL,
    )


def export_enriched_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the enriched catalogue as CSV to ``enriched_csv``, then read back and return ``LEARNING_COLUMNS``."""
    with scratch_scope(spark):
        enriched_df = enriched_planets(spark, data_dir)
        return export_csv(
            enriched_df, resolve_output_folder(spark, output_dir), "enriched_csv"
        ).select(*LEARNING_COLUMNS)


def build_learning_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Turn the raw catalogue into the labelled table ``planet_export.parquet``, with rows numbered by content.

    The output folder can then serve as the data folder of every feature, search and training job.
    """
    raw_columns = [name for name in LEARNING_COLUMNS if name in PLANET_CATALOG.types]
    with scratch_scope(spark):
        planets_df = enriched_planets(spark, data_dir, carry=raw_columns).select(
            *LEARNING_COLUMNS
        )
        numbered_df = with_row_number(
            planets_df, [], [asc_nulls_last(name) for name in LEARNING_COLUMNS]
        )
        export_df = numbered_df.select(col("place").alias(ROW_ID), *LEARNING_COLUMNS)
        return write_table(
            export_df,
            resolve_output_folder(spark, output_dir),
            f"{PLANET_EXPORT.name}.parquet",
        )


def backfill_spectral_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each planet to its host's lookup rows and report the resolved spectral type and its source."""
    catalog_df = read_table(spark, data_dir, PLANET_CATALOG).select(
        "pl_name", "hostname", "st_spectype"
    )
    return enrichment.trace_spectral_types(
        catalog_df, read_table(spark, data_dir, HOST_SPECTYPES)
    )


def fill_luminosity_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linear luminosity for each raw catalogue row, imputing nulls with the exact star class median."""
    catalog_df = _read_clean_catalog(spark, data_dir)
    stars_df = enrichment.with_linear_luminosity(enrichment.with_star_class(catalog_df))
    imputed_df = enrichment.fill_luminosity(
        stars_df, enrichment.class_luminosities(catalog_df)
    )
    return imputed_df.select("pl_name", STAR_CLASS, "st_lum_lin", "st_lum_lin_calc")


def complete_orbit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive missing distance, flux and temperature from each other, using only measured stellar luminosity."""
    stars_df = enrichment.with_linear_luminosity(_read_clean_catalog(spark, data_dir))
    n_filled = sum(
        flag(col(name).isNull() & col(f"{name}_calc").isNotNull())
        for name in ORBIT_COLUMNS
    )
    return enrichment.complete_orbit(stars_df, col("st_lum_lin")).select(
        "pl_name",
        *(f"{name}_calc" for name in ORBIT_COLUMNS),
        n_filled.alias("n_filled"),
    )


def complete_bulk_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive missing mass, gravity and density from each other and the radius."""
    return enrichment.complete_bulk_properties(
        _read_clean_catalog(spark, data_dir)
    ).select(
        "pl_name",
        "pl_rade",
        "gravity_g_earth",
        "pl_bmasse_calc",
        "gravity_g_earth_calc",
        "pl_dens_calc",
        "masse_10_24kg",
        "masse_10_24kg_calc",
    )


def classify_rocky_planets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each planet's rockiness score and classify it as rocky or gaseous/mixed."""
    classified_df = enrichment.with_planet_type(
        enrichment.complete_bulk_properties(_read_clean_catalog(spark, data_dir))
    )
    return classified_df.select(
        "pl_name", "pl_rade", "pl_dens_calc", "score_roch", "pl_type"
    )


def earth_similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Earth similarity index and its four components from measured values only."""
    radius = col("pl_rade")
    components = physics.similarity_components(
        radius,
        col("pl_dens"),
        physics.surface_gravity(col("pl_bmasse"), radius),
        col("pl_eqt"),
    )
    return (
        _read_clean_catalog(spark, data_dir)
        .select(
            "pl_name",
            *(component.alias(f"sim_{name}") for name, component in components.items()),
        )
        .withColumn(
            "sim_earth",
            physics.similarity_index({name: col(f"sim_{name}") for name in components}),
        )
    )


def _read_clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return nullify_non_finite(read_table(spark, data_dir, PLANET_CATALOG))
