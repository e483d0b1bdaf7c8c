"""Incremental updates of the stored catalogues from the archive's revisions, avoiding a full download.

The latest revision of every revised planet, including retractions, is stored alongside each catalogue. Merges are
therefore idempotent and independent of ordering and batching: an older revision never overwrites a newer one.

All these tables are hash-partitioned by planet name into ``n_partitions`` partitions, which by default is estimated
from the table size. A run rewrites only the partitions that contain changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, lit, xxhash64

from terrasift.operators import enrichment
from terrasift.operators.cleaning import nullify_non_finite
from terrasift.operators.revisions import (
    filter_superseding_revisions,
    find_verdict_changes,
    winning_revisions,
    without_revised,
)
from terrasift.plans.enrichment import enrich_catalog, get_enriched_table
from terrasift.sizing import with_accurate_size_stats
from terrasift.sources.partitioned import PartitionedTable, estimate_partition_count
from terrasift.sources.schemas import CATALOG_REVISIONS, HOST_SPECTYPES, PLANET_CATALOG
from terrasift.sources.tables import read_table, write_table
from terrasift.workspace import materialize, resolve_output_folder

__all__ = ["upsert_catalog_revisions", "refresh_enriched_catalog"]

# Each stored revision is tagged with the run that wrote it. A catalogue keeps its last applied run as a watermark.
_RUN_NO = "run_no"


def upsert_catalog_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_partitions: int | None = None,
) -> DataFrame:
    """Merge updates, new planets and retractions into the table ``catalog``, and return it.

    The first run initialises the table from the downloaded catalogue. Each revised planet has one row, with its
    ``revision_id``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    table = PartitionedTable(spark, f"{output_dir}/catalog", "pl_name")
    pending_df, metadata = _merge_and_get_pending_revisions(table, data_dir, output_dir)
    upserts_df = pending_df.where(~col("is_retracted")).select(
        *PLANET_CATALOG.columns, "revision_id"
    )

    def merge_revisions(stored_df: DataFrame) -> DataFrame:
        return without_revised(stored_df, pending_df).unionByName(
            upserts_df, allowMissingColumns=True
        )

    if table.exists():
        return table.update(
            pending_df, merge_revisions, lambda old_df, new_df: metadata, n_partitions
        )
    download_df = nullify_non_finite(
        read_table(spark, data_dir, PLANET_CATALOG, keep_extra=True)
    )
    return table.replace(
        merge_revisions(download_df),
        n_partitions or estimate_partition_count(download_df),
        metadata,
    )


def refresh_enriched_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_partitions: int | None = None,
) -> DataFrame:
    """Apply revisions to the table ``enriched_catalog`` and report additions, removals and habitability changes.

    The table is built first if it does not exist. Unrevised rows are already deduplicated and have their spectral types
    backfilled, so only revised rows are joined to the lookup table. If the lookup table changes, run ``enrich_catalog``
    first. Class medians are recomputed, and partitions whose imputed luminosities change are also rewritten, so the
    result matches a full rebuild.

    The report is written to ``refresh_reports`` before the new table version is committed. Rerunning the latest
    refresh, for example after an interruption, is a no-op that returns the same report.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    table = get_enriched_table(spark, output_dir)
    current_df = (
        table.read() if table.exists() else enrich_catalog(spark, data_dir, output_dir)
    )
    version = table.version()
    fingerprint = _compute_delivery_fingerprint(spark, data_dir)
    if table.note().get("delivery") == fingerprint:
        return spark.read.parquet(f"{output_dir}/refresh_reports/{version}")

    pending_df, metadata = _merge_and_get_pending_revisions(table, data_dir, output_dir)
    host_types_df = with_accurate_size_stats(
        read_table(spark, data_dir, HOST_SPECTYPES).distinct()
    )
    upserts_df = pending_df.where(~col("is_retracted")).select(*PLANET_CATALOG.columns)
    upserts_df = materialize(
        enrichment.complete_spectral_types(upserts_df, host_types_df)
    )
    unrevised_df = without_revised(
        current_df.drop(*enrichment.DERIVED_COLUMNS), pending_df, reread=True
    )
    luminosity_cols = ["st_spectype", "st_lum"]
    luminosities = enrichment.class_luminosities(
        unrevised_df.select(*luminosity_cols).union(upserts_df.select(*luminosity_cols))
    )
    stale_df = enrichment.find_luminosity_mismatches(current_df, luminosities)

    def rebuild_partitions(stored_df: DataFrame) -> DataFrame:
        # When every partition is rewritten, reuse the anti-join above to avoid computing it twice.
        is_full_rewrite = stored_df.sameSemantics(current_df)
        retained_df = (
            unrevised_df
            if is_full_rewrite
            else without_revised(
                stored_df.drop(*enrichment.DERIVED_COLUMNS), pending_df
            )
        )
        return enrichment.derive_columns(
            retained_df.unionByName(upserts_df, allowMissingColumns=True), luminosities
        )

    def write_change_report(old_df: DataFrame, new_df: DataFrame) -> dict:
        write_table(
            find_verdict_changes(old_df, new_df),
            output_dir,
            f"refresh_reports/{version + 1}",
        )
        return {**metadata, "delivery": fingerprint}

    table.update(
        pending_df.select("pl_name").union(stale_df.select("pl_name")),
        rebuild_partitions,
        write_change_report,
        n_partitions,
    )
    return spark.read.parquet(f"{output_dir}/refresh_reports/{version + 1}")


def _compute_delivery_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Return a fingerprint of the delivered revision IDs that ignores order and duplicates."""
    ids_df = (
        read_table(spark, data_dir, CATALOG_REVISIONS).select("revision_id").distinct()
    )
    return "{} revisions with checksum {}".format(
        *ids_df.agg(count("*"), bit_xor(xxhash64("revision_id"))).first()
    )


def _merge_and_get_pending_revisions(
    catalog: PartitionedTable, data_dir: str, output_dir: str
) -> tuple[DataFrame, dict]:
    """Upsert revisions from ``data_dir`` into ``winning_revisions`` and return those not yet applied to ``catalog``.

    Pending revisions include any left by an interrupted run. The second return value is the metadata to store with the
    catalogue once they are applied.
    """
    table = PartitionedTable(
        catalog.spark, f"{output_dir}/winning_revisions", "pl_name"
    )
    run_no = table.version() + 1
    incoming_df = nullify_non_finite(
        read_table(catalog.spark, data_dir, CATALOG_REVISIONS)
    )
    incoming_df = winning_revisions(incoming_df).withColumn(_RUN_NO, lit(run_no))
    if table.exists():
        newer_df = materialize(filter_superseding_revisions(incoming_df, table.read()))
        latest_df = table.update(
            newer_df,
            lambda stored_df: without_revised(stored_df, newer_df).unionByName(
                newer_df
            ),
        )
    else:
        latest_df = table.replace(incoming_df)
    last_applied_run = catalog.note().get(_RUN_NO, -1) if catalog.exists() else -1
    # If no run has been applied, the entire stored table is pending, and its size is known without materializing it.
    pending_df = (
        latest_df
        if last_applied_run < 0
        else with_accurate_size_stats(latest_df.where(col(_RUN_NO) > last_applied_run))
    )
    return pending_df, {_RUN_NO: run_no}
