"""Streaming jobs for catalogue revisions, which can arrive late, out of order or duplicated.

No watermark is used, since both late revisions and late duplicates must be handled correctly. Rather than keeping
every ID in streaming state, jobs deduplicate against a compacted index of processed IDs.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from terrasift import filesystem
from terrasift.columns import LABEL, PREDICTED, SCORE, STAR_CLASS
from terrasift.functions.times import utc_date, whole_seconds_between
from terrasift.learning.learners import BoostedTrees
from terrasift.learning.model import HabitabilityModel
from terrasift.operators import enrichment
from terrasift.operators.cleaning import nullify_non_finite
from terrasift.operators.revisions import winning_revisions
from terrasift.plans.scoring import fit_and_save_model
from terrasift.sizing import with_accurate_size_stats
from terrasift.sources.schemas import (
    CATALOG_REVISIONS,
    HOST_SPECTYPES,
    PLANET_CATALOG,
    PLANET_EXPORT,
)
from terrasift.sources.stores import (
    AppendTable,
    SeenKeyIndex,
    UpsertTable,
    create_empty_df,
)
from terrasift.sources.tables import read_table, write_table
from terrasift.streaming.runner import BatchHandler, Pace, run_table_stream
from terrasift.workspace import materialize, resolve_output_folder, scratch_scope

__all__ = [
    "stream_distinct_revisions",
    "stream_latest_revisions",
    "stream_not_null_checks",
    "stream_enrich_revisions",
    "stream_score_revisions",
]

ENRICHED_COLUMNS = (
    "revision_id",
    "st_spectype",
    "pl_name",
    STAR_CLASS,
    "st_lum_lin_calc",
    "pl_orbsmax_calc",
    "pl_insol_calc",
    "pl_eqt_calc",
    "pl_bmasse_calc",
    "pl_dens_calc",
    "gravity_g_earth_calc",
    "pl_type",
    "sim_earth",
    "eau_possible",
    LABEL,
)
REQUIRED_COLUMNS = ("hostname", "discoverymethod")


def stream_distinct_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append full, deduplicated revisions to ``revision_history`` and return the history with arrival delays."""
    path = f"{resolve_output_folder(spark, output_dir)}/revision_history"
    history_df = _append_deduplicated(spark, data_dir, lambda df: df, path, pace)
    delay = whole_seconds_between(col("revised_at"), col("received_at")).alias(
        "delay_seconds"
    )
    return history_df.select(
        "revision_id", "pl_name", "is_retracted", "revised_at", "received_at", delay
    )


def stream_latest_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert each planet's latest revision into ``latest_revisions``. Retracted planets are kept and flagged."""
    path = f"{resolve_output_folder(spark, output_dir)}/latest_revisions"
    table = UpsertTable(
        spark,
        path,
        CATALOG_REVISIONS.schema,
        lambda df: winning_revisions(nullify_non_finite(df)),
    )
    run_table_stream(spark, data_dir, CATALOG_REVISIONS, table.upsert, path, pace)
    return table.read().select(
        "pl_name",
        "revision_id",
        "revised_at",
        "is_retracted",
        "hostname",
        "pl_rade",
        "pl_bmasse",
        "pl_insol",
    )


def stream_not_null_checks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Check revisions for a null host or discovery method, maintaining results per UTC day in ``daily_checks``."""
    failure_columns = [f"null_{name}" for name in REQUIRED_COLUMNS]

    def flag_nulls(revisions_df: DataFrame) -> DataFrame:
        return _get_active_revisions(revisions_df).select(
            utc_date(col("revised_at")).alias("revised_day"),
            lit(1).alias("n_revisions"),
            *(
                isnull(name).cast("int").alias(alias)
                for name, alias in zip(REQUIRED_COLUMNS, failure_columns)
            ),
        )

    def aggregate_by_day(counts_df: DataFrame) -> DataFrame:
        totals_df = counts_df.groupBy("revised_day").agg(
            *(F.sum(name).alias(name) for name in ("n_revisions", *failure_columns))
        )
        return totals_df.withColumn("passed", sum(map(col, failure_columns)) == 0)

    path = f"{resolve_output_folder(spark, output_dir)}/daily_checks"
    table = UpsertTable(
        spark,
        path,
        aggregate_by_day(
            flag_nulls(create_empty_df(spark, CATALOG_REVISIONS.schema))
        ).schema,
        aggregate_by_day,
    )
    _run_deduplicated_stream(
        spark,
        data_dir,
        lambda df, batch_id: table.upsert(flag_nulls(df), batch_id),
        path,
        pace,
    )
    return table.read()


def stream_enrich_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Enrich and label revised planets as they arrive, appending them to ``enriched_revisions``."""
    output_dir = resolve_output_folder(spark, output_dir)
    enrich = _build_revision_enricher(spark, data_dir, output_dir)
    return _append_deduplicated(
        spark, data_dir, enrich, f"{output_dir}/enriched_revisions", pace
    ).select(*ENRICHED_COLUMNS)


def stream_score_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    model_dir: str | None = None,
    learner: BoostedTrees = BoostedTrees(),
) -> DataFrame:
    """Score new and revised planets with a fixed model as they arrive, appending them to ``revision_scores``.

    The first run copies the model from ``model_dir``, or fits one on the full export. Later runs reuse that model.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    if not HabitabilityModel.is_saved(spark, output_dir):
        if model_dir is None:
            fit_and_save_model(
                read_table(spark, data_dir, PLANET_EXPORT), learner, output_dir
            )
        else:
            HabitabilityModel.load(spark, model_dir).save(output_dir)
    model = HabitabilityModel.load(spark, output_dir)
    enrich = _build_revision_enricher(spark, data_dir, output_dir)

    def score(revisions_df: DataFrame) -> DataFrame:
        return model.predict(enrich(revisions_df)).select(
            "revision_id", "st_spectype", "pl_name", LABEL, SCORE, PREDICTED
        )

    return _append_deduplicated(
        spark, data_dir, score, f"{output_dir}/revision_scores", pace
    )


def _run_deduplicated_stream(
    spark: SparkSession,
    data_dir: str,
    batch_handler: BatchHandler,
    path: str,
    pace: Pace,
) -> None:
    """Stream revisions to ``batch_handler``, deduplicated within and across batches."""
    seen_ids = SeenKeyIndex(spark, f"{path}/seen_ids", "revision_id")

    def deduplicate_and_write(batch_df: DataFrame, batch_id: int) -> None:
        new_revisions_df = seen_ids.unseen(batch_df, batch_id).dropDuplicates(
            ["revision_id"]
        )
        batch_handler(new_revisions_df, batch_id)
        seen_ids.add(new_revisions_df, batch_id)

    run_table_stream(
        spark, data_dir, CATALOG_REVISIONS, deduplicate_and_write, path, pace
    )


def _get_active_revisions(revisions_df: DataFrame) -> DataFrame:
    """Filter out retractions and replace non-finite numbers with null."""
    return nullify_non_finite(revisions_df.where(~col("is_retracted")))


def _append_deduplicated(
    spark: SparkSession,
    data_dir: str,
    transform: Callable[[DataFrame], DataFrame],
    path: str,
    pace: Pace,
) -> DataFrame:
    """Deduplicate revisions, apply ``transform`` and append the result to the table at ``path``."""
    table = AppendTable(spark, path)
    _run_deduplicated_stream(
        spark,
        data_dir,
        lambda df, batch_id: table.append(transform(df), batch_id),
        path,
        pace,
    )
    return (
        table.read()
        if table.holds(0)
        else transform(create_empty_df(spark, CATALOG_REVISIONS.schema))
    )


def _build_revision_enricher(
    spark: SparkSession, data_dir: str, output_dir: str
) -> Callable[[DataFrame], DataFrame]:
    """Build an enrichment function using the host lookup and catalogue class medians as of the stream's first run.

    Both are stored in ``enrichment_basis``, so neither batch boundaries nor restarts change a planet's result.
    """
    reference_dir = f"{output_dir}/enrichment_basis"
    medians_file = f"{reference_dir}/class_luminosities.json"
    if not filesystem.exists(spark, medians_file):
        lookup_df = write_table(
            read_table(spark, data_dir, HOST_SPECTYPES).distinct(),
            reference_dir,
            "host_types",
        )
        catalog_df = read_table(spark, data_dir, PLANET_CATALOG, keep_extra=True)
        with scratch_scope(spark):
            medians = enrichment.class_luminosities(
                materialize(
                    enrichment.select_distinct_planet_stars(catalog_df, lookup_df)
                )
            )
        filesystem.write_text(spark, medians_file, json.dumps(medians, indent=2))
    luminosities = json.loads(filesystem.read_text(spark, medians_file))
    host_types_df = spark.read.parquet(f"{reference_dir}/host_types")

    def enrich(revisions_df: DataFrame) -> DataFrame:
        backfilled_df = enrichment.complete_spectral_types(
            with_accurate_size_stats(_get_active_revisions(revisions_df)), host_types_df
        )
        return enrichment.derive_columns(backfilled_df, luminosities)

    return enrich
