"""Reports on potentially habitable planets in the enriched catalogue and the robustness of their labels."""

from __future__ import annotations

from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from terrasift.columns import LABEL, STAR_CLASS
from terrasift.functions import habitability
from terrasift.functions.reshape import explode_records, record
from terrasift.operators.ordering import get_latest_rows, get_top_rows, with_rank
from terrasift.plans.enrichment import enriched_planets
from terrasift.workspace import materialize

__all__ = [
    "habitable_shortlist",
    "habitability_funnel",
    "near_miss_planets",
    "fill_coverage_report",
    "host_system_summary",
    "top_similarity_per_class",
]

SHORTLIST_COLUMNS = (
    "pl_name",
    "hostname",
    STAR_CLASS,
    "pl_rade",
    "pl_bmasse_calc",
    "gravity_g_earth_calc",
    "pl_insol_calc",
    "pl_eqt_calc",
    "sim_earth",
)
IMPUTED_QUANTITIES = (
    "st_lum_lin",
    "pl_insol",
    "pl_eqt",
    "pl_orbsmax",
    "pl_bmasse",
    "pl_dens",
    "gravity_g_earth",
)


def habitable_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every potentially habitable planet with its rank by Earth similarity.

    Ties share a rank, and planets with a null similarity rank last.
    """
    planets_df = enriched_planets(spark, data_dir, carry=["pl_name", "hostname"])
    habitable_df = materialize(
        planets_df.where(col(LABEL) == 1).select(*SHORTLIST_COLUMNS)
    )
    ranked_df = with_rank(habitable_df, coalesce("sim_earth", lit(-1.0)), "earth_rank")
    # The partition ID is only a salt against skew: it lets rows with equal sort keys spread across tasks.
    return ranked_df.select("earth_rank", *SHORTLIST_COLUMNS).orderBy(
        "earth_rank", "pl_name", spark_partition_id()
    )


def habitability_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per star class, the planets remaining after each successive habitability condition."""
    conditions = habitability.habitability_conditions()
    passes_step = dict(zip(conditions, accumulate(conditions.values(), and_)))
    return (
        enriched_planets(spark, data_dir, carry=[])
        .groupBy(STAR_CLASS)
        .agg(
            F.count("*").alias("n_rows"),
            *(
                count_if(passes_step[step]).alias(f"n_{step}")
                for step in ("rocky", "water", "gravity", "mass")
            ),
            count_if(col(LABEL) == 1).alias("n_habitable"),
        )
    )


def near_miss_planets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the planets that fail exactly one habitability condition, where a new measurement could flip the label.

    Deduplicates by planet and failed condition, keeping the row with the highest Earth similarity. Planets with
    any habitable row are excluded.
    """
    n_failed = sum(
        (~condition).cast("int")
        for condition in habitability.habitability_conditions().values()
    )
    planets_df = enriched_planets(spark, data_dir, carry=["pl_name", "hostname"]).where(
        n_failed <= 1
    )
    candidates_df = planets_df.select(
        habitability.first_failed_condition().alias("failed_condition"),
        *SHORTLIST_COLUMNS,
    )
    is_habitable = bool_or(isnull("failed_condition")).over(
        Window.partitionBy("pl_name")
    )
    deduplicated_df = get_latest_rows(
        candidates_df, ["pl_name", "failed_condition"], ["sim_earth"]
    )
    return (
        deduplicated_df.withColumn("is_habitable", is_habitable)
        .where("NOT is_habitable")
        .drop("is_habitable")
    )


def fill_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count measured, imputed and missing values per star class, and the habitable rows with imputed values."""

    def build_coverage_record(quantity: str) -> Column:
        is_unmeasured = col(quantity).isNull()
        is_imputed = is_unmeasured & col(f"{quantity}_calc").isNotNull()
        return record(
            quantity=quantity,
            n_measured=F.count(quantity),
            n_filled=count_if(is_imputed),
            n_missing=count_if(is_unmeasured & ~is_imputed),
            n_filled_habitable=count_if(is_imputed & (col(LABEL) == 1)),
        )

    planets_df = enriched_planets(spark, data_dir, carry=[])
    return planets_df.groupBy(STAR_CLASS).agg(
        explode_records(map(build_coverage_record, IMPUTED_QUANTITIES))
    )


def host_system_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each host star's system: total, rocky and habitable planet counts, and the most Earth-like planet."""
    planets_df = (
        enriched_planets(spark, data_dir, carry=["pl_name", "hostname"])
        .where(col("hostname").isNotNull())
        .groupBy("hostname", "pl_name")
        .agg(
            bool_or(col("pl_type") == habitability.ROCKY).alias("is_rocky"),
            bool_or(col(LABEL) == 1).alias("is_habitable"),
            F.max("sim_earth").alias("sim_earth"),
        )
    )
    similarity_sort_key = when(
        col("sim_earth").isNotNull(), struct(-col("sim_earth"), "pl_name")
    )
    return planets_df.groupBy("hostname").agg(
        F.count("*").alias("n_planets"),
        count_if("is_rocky").alias("n_rocky"),
        count_if("is_habitable").alias("n_habitable"),
        F.min(similarity_sort_key)["pl_name"].alias("best_planet"),
        F.max("sim_earth").alias("best_sim_earth"),
    )


def top_similarity_per_class(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the top ``count`` planets by Earth similarity for each star class.

    A planet appears at most once per class, with its highest similarity.
    """
    planets_df = (
        enriched_planets(spark, data_dir, carry=["pl_name"])
        .groupBy(STAR_CLASS, "pl_name")
        .agg(F.max("sim_earth").alias("sim_earth"))
        .where(col("sim_earth").isNotNull())
    )
    top_planets_df = get_top_rows(
        planets_df, [desc("sim_earth"), asc("pl_name")], count, groups=[STAR_CLASS]
    )
    return top_planets_df.select(STAR_CLASS, "place", "pl_name", "sim_earth")
