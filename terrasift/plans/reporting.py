"""Reporting mart: a warehouse table loaded from CSV files, its fact view, data quality checks and a rollup.

The tables and the view are registered in the session's current database. Each load writes a new release to a versioned
folder and is promoted only once complete, so a failed load leaves the table and the view unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, lit, try_divide

from terrasift.operators.enrichment import enrich
from terrasift.operators.joins import join_null_safe
from terrasift.operators.medians import exact_medians
from terrasift.operators.profiling import (
    NullCountObserver,
    audit_columns,
    run_not_null_checks,
)
from terrasift.plans.enrichment import enriched_planets
from terrasift.plans.ingestion import ingest_catalog_csv
from terrasift.sources.landed_csv import (
    LOADED,
    OUTCOME,
    LandedCsv,
    get_loaded_records,
    read_lines,
)
from terrasift.sources.releases import Release, create_or_alter_view
from terrasift.sources.schemas import HOST_SPECTYPES, REPORT_CSV_LINES, REPORT_TABLE
from terrasift.sources.stores import SnapshotTable
from terrasift.sources.tables import conform_to_schema, read_table, write_table
from terrasift.workspace import materialize, resolve_output_folder, scratch_scope

__all__ = [
    "load_report_table",
    "publish_fact_view",
    "download_to_fact_view",
    "switch_fact_release",
    "fact_not_null_checks",
    "fact_method_rollup",
]

FACT_VIEW = "fact_mesures_planet"
DOWNLOAD_TABLE = "enriched_download"
CATALOG_TABLE = "catalog_release"

# Maps each fact view column (the French name used by dashboards) to its source table column.
FACT_COLUMNS = {
    "nom_planete": "pl_name",
    "nom_etoile_hote": "hostname",
    "methode_decouverte": "discoverymethod",
    "periode_orbitale": "pl_orbper",
    "periode_orbitale_ind_limite": "pl_orbperlim",
    "demi_grand_axe_orbite": "pl_orbsmax",
    "rayon_planete_terre": "pl_rade",
    "rayon_planete_jupiter": "pl_radj",
    "masse_planete_terre_ou_msin_i": "pl_bmasse",
    "masse_planete_jupiter_ou_msin_i": "pl_bmassj",
    "provenance_masse_planete": "pl_bmassprov",
    "densite_planete": "pl_dens",
    "excentricite_orbite": "pl_orbeccen",
    "temperature_equilibre": "pl_eqt",
    "milieu_transit": "pl_tranmid",
    "ind_variations_temps_transit": "ttv_flag",
    "profondeur_occultation": "pl_occdep",
    "masse_10_24kg": "masse_10_24kg",
    "gravite_terre": "gravity_g_earth",
    "score_roch": "score_roch",
    "type_planete": "pl_type",
}
REQUIRED_FACT_COLUMNS = (
    "nom_planete",
    "nom_etoile_hote",
    "methode_decouverte",
    "type_planete",
)


class _StagedLoad(NamedTuple):
    """A staged release, all rows written by the load, and the null counts for each fact view column."""

    release: Release
    stored: DataFrame
    null_counts: DataFrame


def load_report_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the warehouse table ``dataframefinal`` from the reporting CSV files and return line counts by outcome.

    The table is stored in ``report_records/<release>/outcome=loaded``. The same pass writes malformed lines and invalid
    files, with a rejection reason, to the sibling partition ``outcome=rejected``.
    """
    landed_csv = _read_landed_reports(spark, data_dir)
    staged_load = _stage_reports(landed_csv, resolve_output_folder(spark, output_dir))
    staged_load.release.go_live()
    return landed_csv.account(staged_load.stored)


def publish_fact_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the warehouse table, publish and validate the view ``fact_mesures_planet``, and return its rows.

    Nulls are counted during the load. Counts for all columns are written to ``fact_null_counts`` and not-null check
    results to ``fact_test_results``. Failing rows remain in the view.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    return _publish_release(
        _stage_reports(_read_landed_reports(spark, data_dir), output_dir), output_dir
    )


def download_to_fact_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest and enrich the landed catalogue download, publish and validate the fact view, and return its rows.

    Writes ``catalog_records`` (including quarantined lines), replaces the warehouse table ``enriched_download`` and the
    view ``fact_mesures_planet``, and writes check results to ``fact_test_results``. Duplicate file deliveries do not
    affect the result.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    catalog_df = ingest_catalog_csv(spark, data_dir, output_dir).drop(
        "file_id", "line_no"
    )
    with scratch_scope(spark):
        staged_load = _stage_release(
            enrich(catalog_df, read_table(spark, data_dir, HOST_SPECTYPES)),
            DOWNLOAD_TABLE,
            output_dir,
        )
    return _publish_release(staged_load, output_dir)


def switch_fact_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str = "catalog",
) -> DataFrame:
    """Stage and audit a new release, switch the live fact view to it, and return the audit results.

    ``source`` is either ``catalog`` (enriched into the table ``catalog_release``) or ``reports`` (the reporting files).
    The audit is also saved to ``release_audits`` and checks the four required columns three times: in the staging table
    (``staged``), and in the view before (``live_before``) and after (``live_after``) the switch. A missing view is
    treated as empty. Failed checks neither remove rows nor block the switch.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    if source == "catalog":
        with scratch_scope(spark):
            staged_load = _stage_release(
                conform_to_schema(enriched_planets(spark, data_dir), REPORT_TABLE),
                CATALOG_TABLE,
                output_dir,
            )
    elif source == "reports":
        staged_load = _stage_reports(_read_landed_reports(spark, data_dir), output_dir)
    else:
        raise ValueError(f"unknown source {source!r}; choose catalog or reports")

    def run_audit(phase: str, facts_df: DataFrame) -> DataFrame:
        return materialize(
            audit_columns(facts_df, REQUIRED_FACT_COLUMNS).select(
                lit(phase).alias("reading"), "*"
            )
        )

    staged_df = spark.table(staged_load.release.staging_name).selectExpr(
        *_build_alias_exprs(REQUIRED_FACT_COLUMNS)
    )
    live_df = (
        spark.table(FACT_VIEW)
        if spark.catalog.tableExists(FACT_VIEW)
        else staged_df.limit(0)
    )
    audit_dfs = [run_audit("staged", staged_df), run_audit("live_before", live_df)]
    audit_dfs.append(run_audit("live_after", _publish_release(staged_load, output_dir)))
    return SnapshotTable(spark, f"{output_dir}/release_audits").replace(
        reduce(DataFrame.union, audit_dfs)
    )


def fact_not_null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run not-null checks on planet, host, discovery method and planet type without publishing anything."""
    return run_not_null_checks(
        _read_fact_columns(spark, data_dir, REQUIRED_FACT_COLUMNS),
        REQUIRED_FACT_COLUMNS,
    )


def fact_method_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up planet counts and size statistics by discovery method and type (level 0), method (1) and overall (2)."""
    dimensions = ["methode_decouverte", "type_planete"]
    mass_col = "masse_10_24kg"
    mean_cols = {"mean_radius": "rayon_planete_terre", "mean_gravity": "gravite_terre"}
    facts_df = _read_fact_columns(
        spark, data_dir, [*dimensions, mass_col, *mean_cols.values()]
    )

    # Pre-aggregate by rollup group and mass so the files are parsed only once for both the means and the medians.
    by_mass_df = materialize(
        facts_df.groupingSets(
            [[*dimensions[:n_dims], mass_col] for n_dims in (2, 1, 0)],
            *dimensions,
            mass_col,
        ).agg(
            sum(grouping(name).cast("int") for name in dimensions).alias(
                "rollup_level"
            ),
            count("*").alias("n"),
            *(F.sum(name).alias(f"sum_{name}") for name in mean_cols.values()),
            *(count(name).alias(f"n_{name}") for name in mean_cols.values()),
        )
    )
    group_keys = ["rollup_level", *dimensions]
    empty_grand_total_df = spark.range(1).select(
        lit(len(dimensions)).alias("rollup_level"), lit(0).alias("n")
    )
    totals_df = (
        by_mass_df.unionByName(empty_grand_total_df, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.sum("n").alias("n_rows"),
            *(
                try_divide(F.sum(f"sum_{name}"), F.sum(f"n_{name}")).alias(alias)
                for alias, name in mean_cols.items()
            ),
        )
    )
    medians_df = exact_medians(by_mass_df, group_keys, mass_col, "n").select(
        *group_keys, col("median").alias("median_mass")
    )
    return join_null_safe(totals_df, medians_df, group_keys, "left")


def _read_landed_reports(spark: SparkSession, data_dir: str) -> LandedCsv:
    return LandedCsv(read_lines(spark, data_dir, REPORT_CSV_LINES), REPORT_TABLE)


def _stage_release(df: DataFrame, table_name: str, output_dir: str) -> _StagedLoad:
    releases = SnapshotTable(df.sparkSession, f"{output_dir}/{table_name}")
    observer = NullCountObserver(df, FACT_COLUMNS)
    stored_df = releases.replace(observer.rows)
    return _StagedLoad(
        Release.stage(table_name, stored_df, releases.folder(releases.version())),
        stored_df,
        observer.checks(),
    )


def _stage_reports(landed_csv: LandedCsv, output_dir: str) -> _StagedLoad:
    """Write valid records and quarantined lines in one pass, then stage the valid records."""
    releases = SnapshotTable(
        landed_csv.lines.sparkSession, f"{output_dir}/report_records"
    )
    observer = NullCountObserver(
        landed_csv.parsed(), FACT_COLUMNS, among=col(OUTCOME) == LOADED
    )
    stored_df = releases.replace(observer.rows, partition_by=OUTCOME)
    loaded_path = f"{releases.folder(releases.version())}/{OUTCOME}={LOADED}"
    return _StagedLoad(
        Release.stage(REPORT_TABLE.name, get_loaded_records(stored_df), loaded_path),
        stored_df,
        observer.checks(),
    )


def _publish_release(staged_load: _StagedLoad, output_dir: str) -> DataFrame:
    release = staged_load.release
    release.go_live()
    create_or_alter_view(
        release.spark,
        FACT_VIEW,
        f"SELECT {', '.join(_build_alias_exprs(list(FACT_COLUMNS)))} FROM {release.table}",
    )
    write_table(staged_load.null_counts.drop("passed"), output_dir, "fact_null_counts")
    write_table(
        staged_load.null_counts.where(col("column_name").isin(*REQUIRED_FACT_COLUMNS)),
        output_dir,
        "fact_test_results",
    )
    return release.spark.table(FACT_VIEW)


def _build_alias_exprs(fact_cols: Sequence[str]) -> list[str]:
    return [f"{FACT_COLUMNS[name]} AS {name}" for name in fact_cols]


def _read_fact_columns(
    spark: SparkSession, data_dir: str, fact_cols: Sequence[str]
) -> DataFrame:
    """Read the given fact view columns directly from the reporting CSV files."""
    records_df = _read_landed_reports(spark, data_dir).records(
        [FACT_COLUMNS[name] for name in fact_cols]
    )
    return records_df.selectExpr(*_build_alias_exprs(fact_cols))
